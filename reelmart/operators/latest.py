"""Top-N and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task. Null keys form their own group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``precedence_cols`` descending, nulls last."""
    order_by = [F.desc_nulls_last(column) for column in precedence_cols]
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
