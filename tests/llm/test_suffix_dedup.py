"""Test suffix array deduplication against a brute-force dictionary of substrings."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries, suffix_dedup
from reelmart.llm.suffix_dedup import remove_duplicate_substrings
from reelmart.llm.suffixes import (
    SuffixCodec,
    get_anchors,
    hash_keys,
    multikey_quicksort,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    stored_rows,
)


def _compute_expected_rows(rows: list[tuple], length: int) -> list[tuple]:
    docs = [(2**63 if n is None else n, n, (text or "").encode()) for n, text in rows]
    first_seen, results = {}, []
    for sort_key, doc_id, data in sorted(docs, key=lambda doc: doc[0]):
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_seen.setdefault(data[start : start + length], sort_key) < sort_key:
                is_removed[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append(
            (doc_id, len(data), list(zip(boundaries[::2], boundaries[1::2])), deduped)
        )
    return results


def _collect_dedup_results(spark, rows: list[tuple], *dedup_args: int) -> list[tuple]:
    results = remove_duplicate_substrings(documents(spark, rows), *dedup_args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], row.kept) for row in results
    )


def _generate_overlapping_texts(seed: int) -> list[tuple]:
    """Generate texts with overlaps of varying length, about a third sharing a common passage."""
    rng = random.Random(seed)
    source = generate_text(rng, 900, 10**5)
    shared_passage = generate_text(rng, 12, 10**5)
    rows = [
        *EDGE_CASE_ROWS,
        (800, "a" * 3_000),
        (801, "a" * 70),
        (802, "ab" * 99),
        (803, "ba" * 40),
    ]
    rows += [
        (804, "\0" * 60),
        (805, "\0" * 55),
        *((n, source[:200]) for n in range(700, 760)),
    ]
    for doc_id in rng.sample(range(-200, 200), 240):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        substrings = [source[start : start + rng.randrange(10, 90)] for start in starts]
        parts = [
            *substrings,
            generate_text(rng, 5, 10**5),
            shared_passage * (doc_id % 3 == 0),
        ]
        rows.append((doc_id, "".join(rng.sample(parts, len(parts)))))
    return rows


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_multikey_quicksort_orders_rows_bytewise(count):
    byte_values = np.random.default_rng(count).choice(
        [0, 1, 200], (count, 24), p=[0.92, 0.04, 0.04]
    )
    keys = byte_values.astype(np.uint8).view(np.int64)
    strings = [row.tobytes() for row in keys]
    assert multikey_quicksort(keys).tolist() == [*map(sorted(strings).index, strings)]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"),
    [(50, 1 << 22), (50, 2_000), (16, 1_000), (33, 4_000), (80, 9_000)],
)
def test_removes_exactly_the_substrings_seen_in_earlier_documents(
    spark, length, bucket_bytes
):
    rows = _generate_overlapping_texts(length)
    assert _collect_dedup_results(spark, rows, length, bucket_bytes) == sort_rows(
        _compute_expected_rows(rows, length)
    )


def test_ranges_are_split_when_sample_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MOST_SAMPLES", 500)
    rows = _generate_overlapping_texts(1)
    assert _collect_dedup_results(spark, rows, 50, 500) == sort_rows(
        _compute_expected_rows(rows, 50)
    )


@pytest.mark.parametrize("first_above", [1, 3])
def test_deduplicates_when_range_boundary_isolates_one_occurrence(
    spark, monkeypatch, first_above
):
    text = "fifty bytes that all four documents have in common"
    codec = SuffixCodec(50)
    data = np.frombuffer(text.encode(), np.uint8)
    origin = np.array([[first_above, 0, 0]])
    (splitter,) = codec.of_texts(data, np.array([0, 50]), origin)
    partitioner = suffix_dedup._RangePartitioner(
        codec, splitter, hash_keys(get_anchors(splitter)), 1
    )
    monkeypatch.setattr(suffix_dedup, "_draw_buckets", lambda *_: partitioner)
    # Use one partition per document so that no duplicates are resolved before the shuffle.
    df = spark.range(4, numPartitions=4).toDF("doc_id").withColumn("text", F.lit(text))
    deduped_lengths = dict(
        remove_duplicate_substrings(df).select("doc_id", F.length("kept")).collect()
    )
    assert deduped_lengths == {0: 50, 1: 0, 2: 0, 3: 0}


def test_matches_substrings_up_to_last_byte_of_long_texts(spark):
    text = generate_text(random.Random(2), 60_000, 10**6)
    rows = [(2, text), (1, text[-50:]), (3, text[65_000:200_000]), (0, text[:30])]
    assert _collect_dedup_results(spark, rows) == sort_rows(
        _compute_expected_rows(rows, 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_null_and_short_inputs(spark, rows):
    assert _collect_dedup_results(spark, rows) == sort_rows(
        _compute_expected_rows(rows, 50)
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = _compute_expected_rows(
        stored_rows(corpus_dir, "documents", "doc_id", "text"), 50
    )
    assert sort_rows(queries.repeated_passages(spark, corpus_dir)) == sort_rows(
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in expected
    )
