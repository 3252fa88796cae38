"""Helpers for selecting and renaming columns and blocking predicate pushdown."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.schemas import Fields, snake_case


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order. A missing column raises an error."""
    return df.selectExpr(*schema.names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema, filling missing ones with null."""
    return df.to(schema)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def with_model_names(raw_df: DataFrame, fields: Fields) -> DataFrame:
    """Rename a raw table's columns to the snake_case names used by the models."""
    return raw_df.withColumnsRenamed(
        {name.lower(): snake_case(name) for name in fields}
    )


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do so
    through a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
