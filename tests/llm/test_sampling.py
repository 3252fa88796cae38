"""Test that sampling matches a full sort and limit while prefiltering out most other rows."""

import pytest
from pyspark.sql import functions as F

from reelmart.llm.sampling import (
    take_smallest,
    deterministic_uniform,
    prefilter_smallest,
)


@pytest.mark.parametrize(
    ("size", "count"), [(0, 5), (3, 5), (5, 5), (2_000, 0), (2_000, 300)]
)
@pytest.mark.parametrize("draw", ["id % 7", "1 / (id + 1)", "0"])
def test_take_smallest_matches_full_sort(spark, size, count, draw):
    df = spark.range(size, numPartitions=4)
    expected = df.orderBy(F.expr(draw).cast("double"), "id").collect()[:count]
    assert (
        take_smallest(df, count, F.expr(draw).cast("double"), "id").collect()
        == expected
    )


@pytest.mark.parametrize("size", [10_000, 1_000_000])
def test_prefilter_output_does_not_grow_with_input_size(spark, size):
    df = spark.range(size, numPartitions=8)
    assert (
        1_000
        <= prefilter_smallest(df, 1_000, deterministic_uniform("id")).count()
        < 1_200
    )


def test_prefilter_prunes_rows_with_tied_sort_keys(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "string(nullif(id, 7)) AS word"
    )
    assert 100 <= prefilter_smallest(df, 100, F.lit(1.0), "word").count() < 5_000
    assert take_smallest(df, 100, F.lit(1.0), "word").collect() == df.orderBy(
        "word"
    ).take(100)


def test_take_smallest_returns_full_sample_when_all_rows_are_identical(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr("id * 0 AS id")
    assert (
        take_smallest(df, 3, deterministic_uniform("id"), "id").collect() == [(0,)] * 3
    )
