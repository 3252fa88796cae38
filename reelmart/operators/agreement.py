"""Record linkage for items that match on both of two multi-valued attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import salted_left_join, semi_join, anti_join
from reelmart.runtime import materialize

# Items with more value combinations than this are linked without enumerating the combinations.
MAX_ENUMERATED_COMBINATIONS = 1_024


def link_items_matching_both(
    first: DataFrame,
    second: DataFrame,
    max_combinations: int = MAX_ENUMERATED_COMBINATIONS,
) -> DataFrame:
    """Return ``item`` and ``link`` rows connecting any two items that share a value in both inputs.

    Each input has distinct (item, value) rows, and ``first`` should be the more selective one. An
    item's link keys are normally the cross product of its first and second values, so a thousand
    duplicates of an item produce a thousand rows rather than a million pairs.
    """
    first = materialize(_drop_singleton_values(first.toDF("item", "first"), "first"))
    second = materialize(
        _drop_singleton_values(
            semi_join(second.toDF("item", "second"), first, "item"), "second"
        )
    )
    first_counts = first.groupBy("item").agg(F.count("*").alias("firsts"))
    second_counts = second.groupBy("item").agg(F.count("*").alias("seconds"))
    is_oversized = F.col("firsts") * F.col("seconds") > max_combinations
    oversized = first_counts.join(second_counts, "item").filter(is_oversized)

    combinations = anti_join(first, oversized, "item").join(
        anti_join(second, oversized, "item"), "item"
    )
    links = combinations.select("item", F.array("first", "second").alias("link"))
    if oversized.isEmpty():
        return links

    # For oversized items, find candidates by first value, then check for a shared second value.
    hubs = semi_join(first, oversized, "item").toDF("hub", "first")
    candidates = salted_left_join(hubs, first, "first").select("hub", "item").distinct()
    matches = candidates.join(second, "item").join(
        second.toDF("hub", "second"), ["hub", "second"]
    )
    return links.unionByName(
        matches.select("item", F.array("hub").alias("link")).distinct()
    )


def _drop_singleton_values(df: DataFrame, column: str) -> DataFrame:
    """Drop values that belong to only one item, since they cannot produce a match."""
    return semi_join(df, df.groupBy(column).count().filter(F.col("count") > 1), column)
