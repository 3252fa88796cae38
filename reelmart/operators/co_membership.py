"""Metrics on the co-membership graph, where an edge connects members that share a group.

A group of n members implies n * (n - 1) directed edges. These are never enumerated for large
groups: scores propagate through the groups themselves, and neighbours are counted with bitmaps.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import coalesce_zero
from reelmart.operators.joins import (
    MAX_HOT_KEYS,
    explode_salts,
    lookup_join,
    assign_salt,
)
from reelmart.operators.sets import fingerprint
from reelmart.runtime import materialize, release

# Edges are enumerated for groups up to this size, producing at most this many rows per membership.
MAX_ENUMERATED_GROUP_SIZE = 64
HOT_NODE_LINKS = 100_000

_ITERATIONS_PER_PLAN = 4


def shared_memberships(memberships: DataFrame) -> DataFrame:
    """Filter distinct ``member`` and ``group`` rows to groups of two or more, adding ``size``.

    Each row gets a unique ID, ``seat_no``. The minimum ID in a group is its ``group_no``.
    """
    indexed = materialize(
        memberships.withColumn("seat_no", F.monotonically_increasing_id())
    )
    groups = indexed.groupBy("group").agg(
        F.count("*").alias("size"), F.min("seat_no").alias("group_no")
    )
    return materialize(
        lookup_join(indexed, groups.filter(F.col("size") > 1), "group", "inner")
    )


def count_partners(
    memberships: DataFrame, max_enumerated_size: int = MAX_ENUMERATED_GROUP_SIZE
) -> DataFrame:
    """Return the exact number of distinct neighbours of each ``member`` as ``partners``."""
    is_large = F.col("size") > max_enumerated_size
    edges = (
        memberships.filter(~is_large)
        .groupBy("group")
        .agg(F.collect_list("member").alias("members"))
        .select(F.explode("members").alias("member"), "members")
        .select("member", F.explode("members").alias("partner"))
        .filter(F.col("member") != F.col("partner"))
        .distinct()
    )
    large_groups = memberships.filter(is_large)
    if large_groups.isEmpty():
        return edges.groupBy("member").agg(F.count("*").alias("partners"))
    return _count_partners_with_large_groups(edges, large_groups)


def _count_partners_with_large_groups(
    edges: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Count distinct neighbours across large groups and the enumerated small-group ``edges``.

    Each large group is encoded as bucketed bitmaps of its members. Members with the same set of
    large groups form a cohort (``circle``), whose bitmap union is counted once. A cohort's largest
    group (``home``) contributes its size directly, and its bitmaps are read only for the buckets
    in which the cohort's other groups have members.
    """
    members = materialize(
        large_groups.groupBy("member")
        .agg(
            fingerprint(F.col("group")).alias("circle"),
            F.max_by("group", F.struct("size", "group")).alias("home"),
            F.max("size").alias("home_size"),
            F.count("*").alias("groups"),
        )
        .orderBy("home", "member")
        .withColumn("member_no", F.monotonically_increasing_id() + 1)
    )
    memberships = lookup_join(large_groups, members, "member")
    bitmaps = materialize(
        memberships.groupBy(
            "group", F.bitmap_bucket_number("member_no").alias("bucket")
        ).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("member_no")).alias("bitmap")
        )
    )
    cohort_groups = memberships.select("circle", "home", "group").distinct()
    other_bitmaps = lookup_join(
        cohort_groups.filter(F.col("group") != F.col("home")), bitmaps, "group", "inner"
    )
    probe_keys = other_bitmaps.select(
        "circle", "home", F.col("home").alias("group"), "bucket"
    ).distinct()
    count_in_largest = F.max(
        F.when(F.col("group") == F.col("home"), F.bitmap_count("bitmap"))
    )
    extra_counts = (
        other_bitmaps.unionByName(
            lookup_join(probe_keys, bitmaps, ["group", "bucket"], "inner")
        )
        .groupBy("circle", "bucket")
        .agg(
            (
                F.bitmap_count(F.bitmap_or_agg("bitmap"))
                - coalesce_zero(count_in_largest)
            ).alias("away")
        )
        .groupBy("circle")
        .agg(F.sum("away").alias("away"))
    )
    large_counts = lookup_join(members, extra_counts, "circle").select(
        "member", (F.col("home_size") - 1 + coalesce_zero("away")).alias("partners")
    )
    small_only_edges = lookup_join(
        edges,
        _edges_in_large_groups(large_groups, edges, members),
        ["member", "partner"],
        "left_anti",
    )
    counts = large_counts.unionByName(
        small_only_edges.select("member", F.lit(1).alias("partners"))
    )
    return counts.groupBy("member").agg(F.sum("partners").alias("partners"))


def _edges_in_large_groups(
    large_groups: DataFrame, edges: DataFrame, members: DataFrame
) -> DataFrame:
    """Find edges whose endpoints share a large group, probing from the one with fewer groups."""
    endpoints = members.select("member", F.struct("groups", "member"))
    candidates = lookup_join(edges, endpoints.toDF("member", "one"), "member", "inner")
    candidates = lookup_join(
        candidates, endpoints.toDF("partner", "other"), "partner", "inner"
    ).select(
        "member",
        "partner",
        F.least("one", "other")["member"].alias("asker"),
        F.greatest("one", "other")["member"].alias("asked"),
    )
    memberships = large_groups.select("member", "group")
    probes = lookup_join(
        candidates, memberships.toDF("asker", "group"), "asker", "inner"
    )
    return lookup_join(
        probes, memberships.toDF("asked", "group"), ["asked", "group"], "left_semi"
    )


@dataclass(frozen=True)
class _Flow:
    """Weighted edges that propagate the value of each ``node`` to every adjacent ``target``."""

    links: DataFrame
    hot_nodes: list[int]

    @classmethod
    def along(cls, edges: DataFrame, skew_threshold: int) -> "_Flow":
        edges = edges.toDF("node", "target", "weight")
        high_degree_nodes = (
            edges.groupBy("node").count().filter(F.col("count") > skew_threshold)
        )
        hot_nodes = high_degree_nodes.orderBy(F.desc("count"), "node").limit(
            MAX_HOT_KEYS
        )
        return cls(edges, [row.node for row in hot_nodes.collect()])

    def carry(self, values: DataFrame) -> DataFrame:
        edges, join_keys = self.links, ["node"]
        # Without hot nodes, the values are already partitioned by the join key, saving a shuffle.
        if self.hot_nodes:
            is_hot = F.col("node").isin(self.hot_nodes)
            edges = edges.withColumn("salt", assign_salt(is_hot, "target"))
            values = values.withColumn("salt", explode_salts(is_hot))
            join_keys = ["node", "salt"]
            values = values.repartition(*join_keys)
        return (
            edges.join(values.hint("shuffle_hash"), join_keys)
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("value") * F.col("weight")).alias("value"))
        )


def page_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    skew_threshold: int = HOT_NODE_LINKS,
) -> DataFrame:
    """Compute each ``member``'s ``strength`` (weighted degree) and PageRank ``score``.

    An edge's weight is the number of groups its endpoints share. Each member sends score / strength
    to each of its groups and receives each group's total. A self-loop with negative weight cancels
    the member's own contribution. Members and groups use numeric IDs to keep the many shuffles
    small.
    """
    members = materialize(
        memberships.groupBy("member").agg(
            F.min("seat_no").alias("node"),
            F.count("*").alias("groups"),
            F.sum(F.col("size") - 1).alias("strength"),
        )
    )
    out_weight = (1 / F.col("strength")).alias("pays")
    group_edges = lookup_join(memberships, members, "member").select(
        "node", F.col("group_no").alias("pool"), out_weight, F.lit(1.0).alias("draws")
    )
    self_loops = members.select(
        "node", -1 - F.col("node"), out_weight, -F.col("groups")
    )
    edges = materialize(group_edges.union(self_loops))
    to_groups = _Flow.along(edges.select("node", "pool", "pays"), skew_threshold)
    to_members = _Flow.along(edges.select("pool", "node", "draws"), skew_threshold)

    uniform_score = 1 / max(members.count(), 1)
    damped_score = (1 - damping) * uniform_score + damping * F.col("value")
    checkpoint = scores = members.select("node", F.lit(uniform_score).alias("value"))
    for iteration in range(1, iterations + 1):
        scores = to_members.carry(to_groups.carry(scores)).withColumn(
            "value", damped_score
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
    release(edges)
    return members.join(scores, "node").select(
        "member", "strength", F.col("value").alias("score")
    )
