"""Tests for subquadratic scaling: 2x the input must yield well under the 4x rows of a self-join."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators import co_membership
from reelmart.operators.subset_search import search_subsets
from reelmart.runtime import materialize
from tests.rows import create_df


def _measure_peak_row_count(df: DataFrame) -> int:
    """Execute ``df`` and return the largest output row count of any physical plan node."""
    digest_df = df.select(F.max(F.hash("*")))
    digest_df.collect()
    peak_rows = 0
    nodes = [digest_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if (metric := node.metrics().get("numOutputRows")).isDefined():
            peak_rows = max(peak_rows, metric.get().value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return peak_rows


_XFAIL_QUADRATIC_GROWTH = pytest.mark.xfail(
    raises=AssertionError,
    strict=True,
    reason="At these sizes most pairs of actors become crowded, so their triples are tried too.",
)


@pytest.mark.parametrize(
    ("cast_size", "actors"),
    [(10, 100), pytest.param(20, 400, marks=_XFAIL_QUADRATIC_GROWTH)],
)
def test_subset_search_is_subquadratic_for_small_actor_pool(
    spark, record_property, cast_size, actors
):
    def count_intermediate_rows(num_movies: int) -> int:
        rng, rows = random.Random(num_movies), []
        for movie in range(num_movies):
            rows += [
                (movie, f"actor {n}", True)
                for n in rng.sample(range(actors), cast_size)
            ]
            rows += [(movie, f"genre {n}", False) for n in rng.sample(range(20), 2)]
            rows.append((movie, f"nation {rng.randrange(5)}", False))
        traits_df = create_df(
            spark, "profile long, trait string, is_link boolean", rows
        )
        result = search_subsets(materialize(traits_df))
        assert result.given_up.isEmpty()
        subsets_evaluated = (
            num_movies * cast_size + result.crowds.select(F.sum("left")).first()[0]
        )
        return subsets_evaluated + _measure_peak_row_count(result.pairs)

    baseline = count_intermediate_rows(2_000)
    doubled = count_intermediate_rows(4_000)
    record_property("rows", (baseline, doubled))
    assert doubled < 3.3 * baseline


def test_count_partners_is_subquadratic_for_large_overlapping_casts(
    spark, record_property
):
    def count_intermediate_rows(num_people: int) -> int:
        rng = random.Random(num_people)
        rows = [
            (person, cast)
            for person in range(num_people)
            for cast in rng.sample(range(40), 5)
        ]
        memberships_df = co_membership.shared_memberships(
            create_df(spark, "member long, group long", rows)
        )
        return _measure_peak_row_count(co_membership.count_partners(memberships_df))

    baseline = count_intermediate_rows(2_000)
    doubled = count_intermediate_rows(4_000)
    record_property("rows", (baseline, doubled))
    assert doubled < 2.5 * baseline
