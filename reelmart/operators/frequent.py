"""Single-pass detection of frequent values (heavy hitters)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The count error is below 3.5 / _TRACKED_VALUES of the total row count, about 0.1 percent.
_TRACKED_VALUES = 3_000
_MERGE_GROUPS = 256


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find non-null values of string columns estimated to occur in at least ``min_share`` of rows.

    Each task builds one sketch per column, so no input rows are shuffled. Sketches are merged in
    two levels so that no single task receives a sketch from every other task.
    """

    def apply_to_columns(function_name: str, *args: int) -> list:
        return [
            F.call_function(function_name, F.col(column), *map(F.lit, args)).alias(
                column
            )
            for column in columns
        ]

    partial_sketches = (
        df.select(*columns, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            F.count("*").alias("_rows"),
            *apply_to_columns("approx_top_k_accumulate", _TRACKED_VALUES),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *apply_to_columns("approx_top_k_combine", _TRACKED_VALUES),
    )
    # At most 1 / min_share values can qualify. Request one more, because null also takes a slot.
    top_k = merged.select(
        "_rows",
        *apply_to_columns("approx_top_k_estimate", math.ceil(1 / min_share) + 1),
    )
    return (
        top_k.unpivot("_rows", list(columns), "column_name", "top")
        .select(
            "_rows", "column_name", F.inline("top").alias("key_value", "rows_estimate")
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("rows_estimate") >= min_share * F.col("_rows"))
        .drop("_rows")
    )
