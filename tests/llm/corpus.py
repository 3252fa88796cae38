"""Helpers for building and inspecting small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "score",
    "spans",
    "kept",
    "digest",
    "content",
    "identity",
    "leaks",
    "fingerprint",
    "host",
    "shard",
    "words",
    "word",
    "terms",
    "length",
    "version",
    "toxic",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (None, "a row that has no id but is long enough to be a passage on its own"),
    (None, None),
    (903, "a row that has no id but is long enough to be a passage on its own"),
    (904, "the very same row comes twice, and it is longer than fifty bytes too"),
    (904, "the very same row comes twice, and it is longer than fifty bytes too"),
    (
        905,
        "one id with a first text, the very same row comes twice, and it is longer than fifty",
    ),
    (905, "one id with a second text"),
    (-(2**63), "ÄÖÜ İstanbul 영화 🎬 no\u00a0break nul\0byte"),
]


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in CONFLICTING_COLUMNS."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(frame(spark, "doc_id long, text string", rows))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 400) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    syllables = "ka lo mi ren tus ö vi sha ne dor".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan contains operators that run outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
