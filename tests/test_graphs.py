"""Tests for graph operators against brute force. Thresholds affect the strategy, not the result."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from reelmart.operators import co_membership
from reelmart.operators.agreement import link_items_matching_both
from reelmart.operators.components import with_component
from reelmart.operators.similarity import nearest_neighbours
from tests.rows import create_df, values


def _group_by_label(pairs) -> list[set]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[str(label)].add(member)
    return list(members_by_label.values())


def _merge_overlapping_groups(groups: list[set]) -> set[frozenset]:
    merged: list[set] = []
    for group in groups:
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return set(map(frozenset, merged))


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(1)
    chain_edges = [
        (f"chain {n + step}", f"step {n}") for n in range(200) for step in (0, 1)
    ]
    hot_key_edges = [(f"crowd {n}", "hot") for n in range(300)]
    random_edges = [
        (f"node {rng.randrange(60)}", f"link {rng.randrange(60)}") for _ in range(70)
    ]
    memberships = [*chain_edges, *hot_key_edges, *random_edges, ("", "alone")]
    memberships_df = create_df(spark, "node string, link string", memberships)
    actual = values(with_component(memberships_df, "node", "link"), "node", "component")
    assert len(actual) == len(memberships)
    assert set(map(frozenset, _group_by_label(actual))) == _merge_overlapping_groups(
        _group_by_label(memberships)
    )


@pytest.mark.parametrize("listed_combinations", [0, 4, 1_000])
def test_items_are_linked_only_when_both_attributes_match(spark, listed_combinations):
    rng = random.Random(2)
    items = {
        f"item {n}": [
            set(rng.sample(range(25), 6 if n < 3 else rng.randrange(3))) for _ in "12"
        ]
        for n in range(90)
    }
    first_df, second_df = (
        create_df(
            spark,
            "item string, value string",
            [(i, str(v)) for i in items for v in items[i][n]],
        )
        for n in (0, 1)
    )
    matching_pairs = [
        {a, b}
        for a, b in itertools.combinations(items, 2)
        if items[a][0] & items[b][0] and items[a][1] & items[b][1]
    ]
    groups = _group_by_label(
        values(link_items_matching_both(first_df, second_df, listed_combinations))
    )
    assert _merge_overlapping_groups(
        [group for group in groups if len(group) > 1]
    ) == _merge_overlapping_groups(matching_pairs)


@pytest.fixture(scope="module")
def casts() -> list[set[str]]:
    rng = random.Random(3)
    people = [f"person {n}" for n in range(120)]
    sizes = [60, 50, 9, *(rng.randrange(1, 5) for _ in range(80))]
    casts = [set(rng.sample(people, size)) for size in sizes]
    return [cast | {"star"} if n % 3 == 0 else cast for n, cast in enumerate(casts)] + [
        {"loner"}
    ]


@pytest.fixture(scope="module")
def seats(spark, casts):
    rows = [(person, f"movie {n}") for n, cast in enumerate(casts) for person in cast]
    return co_membership.shared_memberships(
        create_df(spark, "member string, group string", rows)
    )


@pytest.fixture(scope="module")
def ties(casts) -> Counter:
    return Counter(pair for cast in casts for pair in itertools.permutations(cast, 2))


@pytest.mark.parametrize("listed_group_size", [1, 5, 100])
def test_partner_counts_are_exact(seats, ties, listed_group_size):
    counts_df = co_membership.count_partners(seats, listed_group_size)
    assert dict(values(counts_df)) == Counter(person for person, _ in ties)


@pytest.mark.parametrize("hot_node_links", [15, 100_000])
def test_group_based_page_rank_matches_edge_based_page_rank(
    seats, ties, hot_node_links
):
    weighted_degree = Counter()
    for (person, _), weight in ties.items():
        weighted_degree[person] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(5):
        next_scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for (src, dst), weight in ties.items():
            next_scores[dst] += 0.85 * scores[src] * weight / weighted_degree[src]
        scores = next_scores
    scores_df = co_membership.page_rank(seats, 5, 0.85, hot_node_links)
    assert dict(values(scores_df, "member", "score")) == pytest.approx(
        scores, rel=1e-10
    )


def _generate_trait_sets(seed: int) -> dict[str, set[str]]:
    """Generate traits per item. Linking traits start with "p"; one is in a third of the items."""
    rng = random.Random(seed)
    people = [f"p{n}" for n in range(150)]
    tags = [f"t{n}" for n in range(22)]
    items = {}
    for n in range(400):
        has_many_tags = n % 40 == 0
        item_tags = (
            rng.sample(tags, 19)
            if has_many_tags
            else rng.sample(tags[:7], rng.randrange(4))
        )
        hot_keys = ["p star"] * (n % 3 == 0) + ["p second star"] * (n % 5 == 0)
        items[f"{rng.random():.6f}"] = {
            *rng.sample(people, rng.randrange(4)),
            *item_tags,
            *hot_keys,
        }
    items.update({f"copy {n}": {"p1", "p2", "t1"} for n in range(20)})
    items["giant"] = {*people[:90], *tags, "p star"}
    return items


@pytest.mark.parametrize(
    ("seed", "rare_link_items"), [(1, 0), (2, 4), (3, 30), (4, 1_000)]
)
def test_nearest_neighbours_match_brute_force(spark, seed, rare_link_items):
    _assert_exact_neighbours(spark, _generate_trait_sets(seed), rare_link_items)


def test_nearest_neighbours_handle_large_and_near_duplicate_casts(spark):
    rng = random.Random(5)
    people = [f"p{n}" for n in range(200)]
    random_items = {
        f"drawn {n}": {*rng.sample(people, 20), f"t{n % 9}"} for n in range(150)
    }
    near_duplicates = {f"sequel {n}": set(people[:30]) - {people[n]} for n in range(25)}
    _assert_exact_neighbours(spark, random_items | near_duplicates, 4)


def _assert_exact_neighbours(
    spark, items: dict[str, set[str]], rare_link_items: int
) -> None:
    expected = []
    for item, traits in sorted(items.items()):
        candidates = [
            (
                -len(traits & other_traits) / len(traits | other_traits),
                other,
                len(traits & other_traits),
            )
            for other, other_traits in items.items()
            if other != item and any(trait[0] == "p" for trait in traits & other_traits)
        ]
        top_k = enumerate(sorted(candidates)[:5], 1)
        expected += [
            (item, rank, other, overlap, -score)
            for rank, (score, other, overlap) in top_k
        ]
    rows = [
        (item, trait, trait[0] == "p")
        for item, traits in items.items()
        for trait in traits
    ]
    traits_df = create_df(spark, "item string, trait string, is_link boolean", rows)
    assert values(nearest_neighbours(traits_df, 5, rare_link_items)) == expected
