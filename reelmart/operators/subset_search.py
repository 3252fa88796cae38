"""Set overlap search by level-wise frequent subset mining, avoiding an all-pairs comparison.

All profiles sort their traits in the same order: links first, and rare before frequent. A subset
starts as a single link and is extended by one later trait per level, as long as its support (the
number of profiles containing it) stays high. For any two linked profiles, either a prefix of their
intersection is rare, and the profiles containing it are paired, or the whole intersection is a
frequent subset. Having many traits costs little in itself, as most subsets quickly become rare.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.runtime import materialize, release

# A subset is identified by a 128-bit hash, stored in two 64-bit columns.
SUBSET_KEY = ["subset_high", "subset_low"]
MAX_RARE_SUPPORT = 6

_MAX_ENUMERATED_TRAITS = 1_024


@dataclass(frozen=True)
class SharedSubsets:
    """The result of :func:`search_subsets`.

    ``crowds`` has a row per ``profile`` and frequent subset, with the subset key, its size
    (``shared``) and the number of traits remaining to extend it (``left``). ``pairs`` has the
    profiles ``a`` < ``b`` that share a rare subset, with their full overlap size (``shared``).
    Together they cover every linked pair in which neither profile was skipped (``given_up``).
    """

    crowds: DataFrame
    pairs: DataFrame
    given_up: DataFrame


def search_subsets(
    profile_traits: DataFrame, max_rare_support: int = MAX_RARE_SUPPORT
) -> SharedSubsets:
    """Find shared subsets in materialized, distinct rows of ``profile``, ``trait`` and ``is_link``.

    A profile is skipped if it has too many traits to enumerate, or once its subsets would outnumber
    its linked profiles. The caller must compare it with its linked profiles directly.
    """
    trait_counts = profile_traits.groupBy("profile").count()
    oversized = trait_counts.filter(F.col("count") > _MAX_ENUMERATED_TRAITS).select(
        "profile"
    )
    encoded = _encode_profiles(
        lookup_join(profile_traits, oversized, "profile", "left_anti")
    )

    seeds = {key_col: F.lit(seed) for seed, key_col in enumerate(SUBSET_KEY)}
    frontier = encoded.withColumns({**seeds, "used": F.lit(0), "left": F.col("links")})
    levels: list[DataFrame] = []
    active_profiles = budgets = encoded.select("profile", "traits", "budget")
    while not levels or not active_profiles.isEmpty():
        levels.append(
            _extend_subsets(frontier).withColumn("shared", F.lit(len(levels) + 1))
        )
        extendable = levels[-1].filter(
            (F.col("holders") > max_rare_support) & (F.col("left") > 0)
        )
        costs = extendable.groupBy("profile").agg(F.sum("left").alias("cost"))
        updated = active_profiles.join(costs, "profile")
        updated = updated.selectExpr("profile", "traits", "budget - cost AS budget")
        previous_budgets = budgets
        budgets = materialize(updated.union(budgets.filter("budget < 0")))
        release(previous_budgets)
        active_profiles = budgets.filter("budget >= 0")
        frontier = lookup_join(extendable, active_profiles, "profile", "inner")

    subsets = reduce(DataFrame.union, levels)
    is_frequent = F.col("holders") > max_rare_support
    return SharedSubsets(
        subsets.filter(is_frequent).select("profile", *SUBSET_KEY, "shared", "left"),
        _rare_subset_pairs(subsets.filter(~is_frequent), encoded),
        oversized.union(budgets.filter("budget < 0").select("profile")),
    )


def _encode_profiles(profile_traits: DataFrame) -> DataFrame:
    """Encode each profile's shared ``traits`` as numeric IDs and compute its subset ``budget``."""
    shared_traits = profile_traits.groupBy("trait").count().filter("count > 1")
    trait_ids = materialize(
        shared_traits.withColumn("trait_no", F.monotonically_increasing_id())
    )
    sorted_traits = F.sort_array(
        F.collect_list(F.struct(~F.col("is_link"), "count", "trait_no"))
    )
    encoded = materialize(
        lookup_join(profile_traits, trait_ids, "trait", "inner")
        .groupBy("profile")
        .agg(
            sorted_traits["trait_no"].alias("traits"),
            F.count_if("is_link").cast("int").alias("links"),
            F.sum(F.when(F.col("is_link"), F.col("count"))).alias("budget"),
        )
        .filter("links > 0")
    )
    release(trait_ids)
    return encoded


def _extend_subsets(subsets: DataFrame) -> DataFrame:
    """Extend each subset by one trait, keeping extensions with a support of at least two.

    The candidates are the next ``left`` traits after position ``used``.
    """
    next_trait = F.element_at("traits", F.col("used"))
    extended = subsets.withColumn(
        "used", F.expr("explode(sequence(used + 1, used + left))")
    ).select(
        "profile",
        "used",
        (F.size("traits") - F.col("used")).alias("left"),
        *(F.xxhash64(key_col, next_trait).alias(key_col) for key_col in SUBSET_KEY),
    )
    support = extended.groupBy(*SUBSET_KEY).agg(F.count("*").alias("holders"))
    return materialize(
        lookup_join(extended, support.filter("holders > 1"), SUBSET_KEY, "inner")
    )


def _rare_subset_pairs(rare_subsets: DataFrame, profiles: DataFrame) -> DataFrame:
    pairs = (
        rare_subsets.groupBy(*SUBSET_KEY)
        .agg(F.sort_array(F.collect_list("profile")).alias("profiles"))
        .select(F.posexplode("profiles").alias("before", "b"), "profiles")
        .select(F.explode(F.slice("profiles", 1, F.col("before"))).alias("a"), "b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, profiles.select("profile", "traits").toDF(side, f"of_{side}"), side
        )
    return pairs.select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared")
    )
