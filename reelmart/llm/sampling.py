"""Bounded sampling where the final task's input does not grow with the source table."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Doubles span about 2,100 powers of two, which bounds the histogram at 17,000 levels.
_LEVELS_PER_DOUBLING = 8
_PIVOT_CANDIDATES = 4_096


def deterministic_uniform(*columns: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1] that is stable across runs and retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def take_smallest(
    df: DataFrame, k: int, sort_key: Column, *tiebreakers: str
) -> DataFrame:
    """Return the first ``k`` rows by a non-null, non-negative ``sort_key``, then ``tiebreakers``.

    ``orderBy`` and ``limit`` alone would send ``k`` rows from every partition to a single task.
    This sends only the output of :func:`prefilter_smallest`. ``df`` is scanned twice, or more if
    many sort keys tie.
    """
    return (
        prefilter_smallest(df, k, sort_key, *tiebreakers)
        .orderBy(sort_key, *tiebreakers)
        .limit(k)
    )


def prefilter_smallest(
    df: DataFrame, k: int, sort_key: Column, *tiebreakers: str
) -> DataFrame:
    """Return the :func:`take_smallest` rows, plus some whose sort key is less than 10% higher."""
    level = F.floor(_LEVELS_PER_DOUBLING * F.log2(sort_key + sys.float_info.min))
    running_count = 0
    for max_level, level_count in sorted(df.groupBy(level).count().collect()):
        running_count += level_count
        if running_count >= k:
            return _prune_by_pivots(
                df.filter(level <= max_level),
                running_count,
                k,
                F.struct(sort_key, *tiebreakers),
            )
    return df


def _prune_by_pivots(
    df: DataFrame, row_count: int, k: int, sort_key: Column
) -> DataFrame:
    """Repeatedly drop the rows above a sampled pivot, as long as the first ``k`` rows remain.

    Sampling affects only how many extra rows remain. Rows tied on ``sort_key`` are never split.
    """
    while row_count > 2 * k + _PIVOT_CANDIDATES:
        fraction = _PIVOT_CANDIDATES / row_count
        candidates = df.select(sort_key.alias("order")).sample(fraction, seed=row_count)
        smallest = candidates.orderBy("order").take(int(1.25 * k * fraction) + 32)
        pivot = F.struct(*map(F.lit, smallest[-1].order)).cast(
            candidates.schema["order"].dataType
        )
        pruned = df.filter(sort_key <= pivot)
        if not k <= (remaining_count := pruned.count()) < row_count:
            break
        df, row_count = pruned, remaining_count
    return df
