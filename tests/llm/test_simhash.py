"""Test SimHash grouping against a reference using per-bit voting and all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelmart.llm import queries
from reelmart.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelmart.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    frame,
    generate_text,
    stored_rows,
)


def _compute_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def _compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, _compute_simhash(text)) for doc_id, text in rows]
    groups = {value: {value} for _, value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in rows_with_id if other in groups[value]), default=None
            ),
        )
        for doc_id, value in fingerprints
    ]


def _uses_broadcast(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    values = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(8)),
    ]
    for _ in range(150):
        bit = rng.choice([0, 1, 62, 63, rng.randrange(64)])
        values.append(rng.choice(values) ^ (-(2**63) if bit == 63 else 1 << bit))
    expected = [
        (a, b)
        for a, b in combinations(sorted(set(values)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    pairs_df = find_similar_pairs(
        frame(spark, "fingerprint long", zip(values)), max_distance
    )
    assert sort_rows(pairs_df) == sort_rows(expected)


def test_groups_near_duplicates_transitively(spark):
    rng = random.Random(5)
    words = generate_text(rng, 1500).split()
    rows = [*EDGE_CASE_ROWS, (50, generate_text(rng, 40_000)), (51, "Two")]
    for doc_id in range(12):
        words[rng.randrange(len(words))] = "EDITED"
        rows.append((doc_id, " ".join(words)))
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    unsigned = [
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ]
    assert sort_rows(unsigned) == sort_rows(_compute_expected_rows(rows))
    assert len({row.component_id for row in actual if row.doc_id in range(12)}) < 12


def test_find_similar_pairs_does_not_broadcast_materialized_input(spark):
    pairs_df = find_similar_pairs(
        materialize(frame(spark, "fingerprint long", zip([0, 3, 255])))
    )
    assert pairs_df.collect() == [(0, 3)]
    assert not _uses_broadcast(pairs_df)


def test_drop_near_duplicates_does_not_broadcast(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, "lo mi ren"), (2, "Lo mi ren"), (3, "other")])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    assert not _uses_broadcast(deduped_df)


def test_find_near_duplicate_groups_does_not_broadcast(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, [(1, "lo mi ren"), (2, "Lo mi ren"), (3, "other")])
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }
    assert not _uses_broadcast(groups_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    expected = _compute_expected_rows(
        stored_rows(corpus_dir, "documents", "doc_id", "text")
    )
    result_df = queries.simhash_near_dedup(spark, corpus_dir)
    assert sort_rows(result_df) == sort_rows(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )
