"""Exact ranks and medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join

_BLOCK_BITS = 16
_BRACKET_ACCURACY = 10_000


def _count_preceding_rows(keys: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("count").over(window), F.lit(0))


def with_rank(df: DataFrame, key: str, score: Column, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with the same key and a lower integer ``score``.

    Rows are first counted per score. Cumulative counts are then computed within and across blocks
    of 65,536 scores, so for 32-bit scores no window partition exceeds about 65,536 rows.
    """
    scored = df.withColumn("_score", score)
    histogram = (
        scored.groupBy(key, "_score")
        .count()
        .withColumn("block", F.shiftright("_score", _BLOCK_BITS))
    )
    block_offsets = (
        histogram.groupBy(key, "block")
        .agg(F.sum("count").alias("count"))
        .select(
            key,
            "block",
            _count_preceding_rows([key], "block").alias("in_earlier_blocks"),
        )
    )
    local_offsets = histogram.withColumn(
        "in_own_block", _count_preceding_rows([key, "block"], "_score")
    )
    rank = (F.col("in_earlier_blocks") + F.col("in_own_block") + 1).cast("int")
    ranks = lookup_join(local_offsets, block_offsets, [key, "block"]).select(
        key, "_score", rank.alias(rank_col)
    )
    return lookup_join(scored, ranks, [key, "_score"]).drop("_score")


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact ``median`` of non-null ``value_col`` per group.

    Spark's built-in median collects a whole group in one buffer. Here, approximate percentiles
    first bound the median, with a margin wider than their error guarantee. Clamping to those bounds
    preserves the median and leaves under 0.1 percent of the values distinct; only those are sorted.
    """
    margin = 3 / _BRACKET_ACCURACY
    values = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    bounds = F.approx_percentile(
        value_col, [0.5 - margin, 0.5 + margin], _BRACKET_ACCURACY
    )
    group_stats = values.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.avg(value_col).alias("mean"),
        bounds.alias("bracket"),
    )
    clamped = F.greatest(
        F.col("bracket")[0], F.least(F.col("bracket")[1], F.col(value_col))
    )
    histogram = (
        lookup_join(values, group_stats, keys)
        .groupBy(*keys, clamped.alias("level"))
        .agg(
            F.count("*").alias("count"),
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
        )
        .withColumn("before", _count_preceding_rows(keys, "level"))
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("before") < position, F.col("level")))

    lower = F.floor((F.col("size") + 1) / 2)
    upper = F.floor(F.col("size") / 2) + 1
    return histogram.groupBy(*keys).agg(
        F.max("size").alias("count"),
        F.max("mean").alias("mean"),
        ((value_at(lower) + value_at(upper)) / 2).alias("median"),
    )


def with_day_number(days: DataFrame) -> DataFrame:
    """Add a zero-based ``day_no``, ordered by the first column, which must be a unique date.

    With one row per date, the input is small enough to collect into an array at any data volume.
    """
    sorted_days = F.sort_array(F.collect_list(F.struct(*days.columns)))
    numbered = days.select(F.posexplode(sorted_days).alias("day_no", "day"))
    return numbered.select("day.*", "day_no")
