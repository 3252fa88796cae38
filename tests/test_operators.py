"""Tests for joins, ranks, medians and version histories on skewed data, against plain Python."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reelmart.operators.frequent import frequent_values
from reelmart.operators.joins import salted_left_join, semi_join, lookup_join, anti_join
from reelmart.operators.ranking import exact_medians, with_rank
from reelmart.operators.versions import version_history
from tests.rows import NOON, create_df, values


def test_joins_are_null_safe(spark):
    df = create_df(spark, "key string", [("a",), ("b",), (None,), ("",)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert values(lookup_join(df, lookup_df, "key")) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("b", None),
    ]
    assert values(semi_join(df, lookup_df.union(lookup_df), "key")) == [None, "a"]
    assert values(anti_join(df, lookup_df, "key")) == ["", "b"]


def test_lookup_join_to_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    df = session.range(100_000).withColumn("key", F.least("id", F.lit(1_000)))
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    result_df = joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    assert len(result_df.collect()) == 1_001
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_salted_left_join_matches_plain_left_join(spark):
    left_keys = ["hot", "hot", "barely hot", "cold", "unmatched", None]
    left_df = create_df(spark, "id int, key string", enumerate(left_keys))
    right_keys = ["hot"] * 500 + ["barely hot"] * 4 + ["cold"] + [None] * 10
    right_df = create_df(
        spark, "value int, key string", [(n // 2, k) for n, k in enumerate(right_keys)]
    )
    salted_df = salted_left_join(left_df, right_df, "key", hot_key_rows=3)
    columns = ("id", "key", "value")
    assert values(salted_df, *columns) == values(
        left_df.join(right_df, "key", "left"), *columns
    )


def test_ranks_count_smaller_scores_across_buckets(spark):
    rng = random.Random(2)
    scores = [
        0,
        0,
        0,
        65_535,
        65_536,
        -1,
        -65_537,
        2**31 - 1,
        *rng.sample(range(10**6), 40),
    ]
    rows = [(row_id, rng.choice("aab"), rng.choice(scores)) for row_id in range(600)]
    ranked_df = with_rank(
        create_df(spark, "id int, key string, score int", rows),
        "key",
        F.col("score"),
        "rank",
    )
    assert values(ranked_df, "id", "rank") == [
        (row_id, 1 + sum(k == key and s < score for _, k, s in rows))
        for row_id, key, score in rows
    ]


def test_medians_are_exact_for_tiny_tied_and_large_groups(spark):
    rng = random.Random(3)
    groups = {
        f"size {size}": [rng.random() for _ in range(size)] for size in range(1, 12)
    }
    groups["two levels"] = [1.0] * 5_000 + [3.0] * 5_000
    groups["dense"] = [1 + rng.random() * 1e-9 for _ in range(3_334)]
    groups[None] = [rng.gauss(0, 1) for _ in range(120_000)]
    rows = [
        (key, value) for key, members in groups.items() for value in [*members, None]
    ]
    medians_df = exact_medians(
        create_df(spark, "key string, value double", rows), ["key"], "value"
    )
    assert {row.key: (row["count"], row.median) for row in medians_df.collect()} == {
        key: (len(members), statistics.median(members))
        for key, members in groups.items()
    }


def test_versions_span_hour_boundaries(spark):
    rng = random.Random(4)
    histories = defaultdict(list)
    for minute in sorted(rng.sample(range(3_000), 400)):
        key = rng.choice(["hot", "hot", "steady", f"rare {rng.randrange(30)}"])
        histories[key].append(
            (minute, "a" if key == "steady" else rng.choice(["a", "a", "a", None]))
        )
    expected = []
    for key, history in sorted(histories.items()):
        starts = [
            next(run) for _, run in itertools.groupby(history, lambda event: event[1])
        ]
        ends = [minute for minute, _ in starts[1:]] + [None]
        expected += [
            (key, n + 1, state, start, ends[n])
            for n, (start, state) in enumerate(starts)
        ]

    rows = [
        (k, NOON + timedelta(minutes=m), s)
        for k, history in histories.items()
        for m, s in history
    ]
    events_df = create_df(spark, "key string, at timestamp, status string", rows)
    minute_offsets = [
        (F.unix_seconds(name) - NOON.timestamp()) / 60
        for name in ("valid_from", "valid_to")
    ]
    versions_df = version_history(events_df, "key", "at", ["status"])
    assert (
        values(versions_df, "key", "version_no", "status", *minute_offsets) == expected
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"hot": 60_000, "warm": 2_000, "": 3_000, "cool": 900, None: 20_000}
    keys = [*Counter(counts).elements(), *map(str, range(114_100))]
    random.Random(5).shuffle(keys)
    frequent_df = frequent_values(
        create_df(spark, "key string", zip(keys)), ["key"], 0.0075
    )
    estimates = dict(values(frequent_df, "key_value", "rows_estimate"))
    tolerance = 0.0025 * len(keys)
    assert estimates == pytest.approx(
        {"hot": 60_000, "warm": 2_000, "": 3_000}, abs=tolerance
    )
