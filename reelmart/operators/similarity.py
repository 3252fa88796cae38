"""Exact nearest neighbours by Jaccard similarity, among items sharing a link (blocking) trait.

Generating all pairs for a skewed link would be quadratic, so pairs are generated only for rare
links. An item's remaining traits, called common traits here, form its profile. Among items with the
same overlap with a given item, the most similar are those with the fewest traits. The few smallest
items of a profile, or of any set of common traits, can therefore represent all the others.
:mod:`reelmart.operators.subset_search` finds the subsets that profiles share.

Each item is encoded as an ``entry``: a struct of its size and name, which sorts in that order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import salted_left_join, semi_join, lookup_join
from reelmart.operators.latest import top_per_key
from reelmart.operators.sets import fingerprint
from reelmart.operators.subset_search import SUBSET_KEY, search_subsets
from reelmart.runtime import materialize

# A link with up to this many items is rare. The threshold only selects between two exact methods.
RARE_LINK_ITEMS = 64

_LIMIT_SLACK_FACTOR = 4


def nearest_neighbours(
    traits: DataFrame, k: int, rare_threshold: int = RARE_LINK_ITEMS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each item, breaking ties by ascending name.

    ``traits`` has distinct rows of ``item``, ``trait`` and ``is_link``. The result has ``item``,
    ``place``, ``other``, ``shared`` and ``similarity``.
    """
    traits = materialize(traits)
    link_sizes = traits.filter("is_link").groupBy("trait").count()
    can_pair_all = _can_pair_all(link_sizes, rare_threshold)
    if can_pair_all:
        traits = traits.withColumn("is_rare", F.col("is_link"))
    else:
        hot_links = link_sizes.filter(F.col("count") > rare_threshold)
        is_rare = F.col("is_link") & F.col("count").isNull()
        traits = materialize(
            lookup_join(traits, hot_links, "trait").withColumn("is_rare", is_rare)
        )

    common_traits = traits.filter(~F.col("is_rare")).select("item", "trait", "is_link")
    items = traits.groupBy("item").agg(
        F.struct(F.count("*").alias("size"), "item").alias("entry"),
        fingerprint(F.when(~F.col("is_rare"), F.col("trait"))).alias("profile"),
        F.bool_or(F.col("is_link") & ~F.col("is_rare")).alias("has_common_link"),
    )
    candidates = _rare_link_candidates(traits.filter("is_rare"), items, common_traits)
    if not can_pair_all:
        # These may underestimate a pair's overlap, but never for a pair in the top k.
        common_candidates = _common_link_candidates(
            items.filter("has_common_link"), common_traits, k + 1
        )
        all_candidates = candidates.unionByName(common_candidates)
        candidates = all_candidates.groupBy("a", "b").agg(
            F.max("shared").alias("shared")
        )

    union_size = F.col("a.size") + F.col("b.size") - F.col("shared")
    scored = candidates.select(
        F.col("a.item").alias("item"),
        F.col("b.item").alias("other"),
        F.col("shared").cast("int").alias("shared"),
        (F.col("shared") / union_size).alias("similarity"),
    )
    top_k = top_per_key(scored, ["item"], [F.desc("similarity"), "other"], k)
    return top_k.select("item", "place", "other", "shared", "similarity")


def _can_pair_all(link_sizes: DataFrame, rare_threshold: int) -> bool:
    """Check that the total pair count is within budget and no link far exceeds the threshold."""
    size = F.col("count")
    within_budget = F.sum(F.pow(size, 2)) <= rare_threshold * F.sum(size)
    within_size_limit = F.max(size) <= _LIMIT_SLACK_FACTOR * rare_threshold
    return link_sizes.select(
        F.coalesce(within_budget & within_size_limit, F.lit(True))
    ).first()[0]


def _with_common_overlap(pairs: DataFrame, common_traits: DataFrame) -> DataFrame:
    """Add each pair's common-trait overlap to ``shared`` and emit the pair in both directions.

    ``a`` must be the smaller entry, so that a very large item's traits are probed, not replicated.
    """
    traits_a = common_traits.select(F.col("item").alias("item_a"), "trait")
    traits_b = common_traits.select(
        F.col("item").alias("item_b"), "trait", F.lit(1).alias("hit")
    )
    overlaps = (
        pairs.withColumns({"item_a": F.col("a.item"), "item_b": F.col("b.item")})
        .join(traits_a, "item_a", "left")
        .join(traits_b, ["item_b", "trait"], "left")
        .groupBy("a", "b")
        .agg((F.max("shared") + F.count("hit")).alias("shared"))
    )
    return _symmetrize_pairs(overlaps)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(F.inline(F.array(F.struct("a", "b"), swapped)), "shared")


def _rare_link_candidates(
    rare_links: DataFrame, items: DataFrame, common_traits: DataFrame
) -> DataFrame:
    pairs = (
        lookup_join(rare_links, items.select("item", "entry"), "item")
        .groupBy("trait")
        .agg(F.collect_list("entry").alias("entries"))
        .select(F.explode("entries").alias("a"), "entries")
        .select("a", F.explode("entries").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    return _with_common_overlap(pairs, common_traits)


def _smallest_entries_per_key(entries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Collect the ``k`` smallest entries per key into the sorted array ``stand_ins``."""
    smallest = top_per_key(entries, keys, ["entry"], k)
    return smallest.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).alias("stand_ins")
    )


def _explode_representatives() -> Column:
    return F.explode("stand_ins").alias("entry")


def _common_link_candidates(
    items: DataFrame, common_traits: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` smallest candidates for each item and common-trait overlap size.

    A profile is matched through its subsets, or compared directly with its linked profiles when
    that produces fewer rows.
    """
    items = materialize(items.select("entry", "profile"))
    profiles = materialize(_smallest_entries_per_key(items, ["profile"], k))
    representative = F.col("stand_ins")[0]
    representatives = profiles.select(
        "profile",
        representative["item"].alias("item"),
        representative.withField("profile", F.col("profile")).alias("model"),
    )
    profile_traits = materialize(common_traits.join(representatives, "item"))
    subsets = search_subsets(profile_traits.select("profile", "trait", "is_link"))

    self_pairs = (
        profile_traits.groupBy("profile").count().select("profile", "profile", "count")
    )
    fallback_pairs = _compare_linked_profiles(
        subsets.given_up, profile_traits.filter("is_link"), common_traits
    )
    overlaps = _symmetrize_pairs(subsets.pairs).union(self_pairs).union(fallback_pairs)
    candidates = (
        lookup_join(overlaps, profiles.toDF("b", "stand_ins"), "b")
        .select(F.col("a").alias("profile"), "shared", _explode_representatives())
        .unionByName(_frequent_subset_candidates(subsets.crowds, profiles, k))
        .distinct()
    )
    top_k = _smallest_entries_per_key(candidates, ["profile", "shared"], k)
    return (
        lookup_join(items, top_k, "profile", "inner")
        .select(F.col("entry").alias("a"), F.explode("stand_ins").alias("b"), "shared")
        .filter(F.col("a") != F.col("b"))
    )


def _frequent_subset_candidates(
    subsets: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """For each frequent subset of a profile, return the ``k`` smallest items that contain it."""
    entries = lookup_join(subsets, profiles, "profile").select(
        *SUBSET_KEY, _explode_representatives()
    )
    candidates = lookup_join(
        subsets, _smallest_entries_per_key(entries, SUBSET_KEY, k), SUBSET_KEY
    )
    return candidates.select("profile", "shared", _explode_representatives())


def _compare_linked_profiles(
    profiles: DataFrame, links: DataFrame, common_traits: DataFrame
) -> DataFrame:
    """Count traits ``shared`` between ``profiles`` and each linked profile, in both directions."""
    source_links = semi_join(links, profiles, "profile").select("trait", "model")
    linked = salted_left_join(
        source_links, links.select("trait", F.col("model").alias("other")), "trait"
    )
    pairs = linked.select(
        F.least("model", "other").alias("a"),
        F.greatest("model", "other").alias("b"),
        F.lit(0).alias("shared"),
    )
    return _with_common_overlap(pairs.distinct(), common_traits).select(
        "a.profile", "b.profile", "shared"
    )
