"""Helpers for comparing Spark results with DuckDB and measuring shuffle size."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart import catalogue
from reelmart.sources.datasets import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def get_sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=get_sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, including duplicates, in any row order."""
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}\nwanted {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def get_expected_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``duckdb_sql`` module, if any."""
    module = (
        catalogue.queries()[query_name].__module__.rpartition(".")[0] + ".duckdb_sql"
    )
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


def compute_expected_rows(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_expected_sql(query_name)).to_arrow_table()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written by its plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
