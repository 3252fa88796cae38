"""Test the q-gram filter and banded alignment against brute-force pairwise alignment."""

import random
import re

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    frame,
    generate_text,
    stored_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "Which river flows through the old town of Velmora, and where does it end?"


def _normalize_text(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def _min_edit_distance(passage: str, text: str) -> int:
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        substitution_costs = costs[:-1] + (code_points != ord(char))
        costs = np.concatenate(
            [[costs[0] + 1], np.minimum(substitution_costs, costs[1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def _min_window_edit_distance(item: str, midpoints: range, text: str) -> int:
    """Return the minimum edit distance over 64-character item windows at the given midpoints."""
    windows = [item[n - 32 : n + 32] for n in midpoints if 32 <= n <= len(item) - 32]
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(windows), len(text) + 1), np.int16)
    for window_chars in zip(*windows):
        substitution_costs = costs[:, :-1] + (
            code_points != np.array([*map(ord, window_chars)])[:, None]
        )
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(substitution_costs, costs[:, 1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
    return int(costs.min(initial=64))


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "y" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(("q", "block_chars"), [(7, 10**6), (4, 400)])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, q, block_chars):
    rng = random.Random(q)
    items = [
        (n, generate_text(rng, num_words))
        for n, num_words in enumerate([2, 7, 12, 20, 30, 60])
    ]
    rows = [
        (
            n,
            " ".join(
                [generate_text(rng, n % 3 * 9), leak, generate_text(rng, n % 2 * 9)]
            ),
        )
        for n in range(150)
        for item in [rng.choice(items)[1]]
        for leak in [_apply_random_edits(rng, item, rng.randrange(len(item) // 6 + 1))]
    ]
    passage_matches, excerpt_matches = [], []
    for item_id, item in items:
        num_passages = -(-len(item) // 128) if len(item) >= 24 else 0
        for passage_idx in range(num_passages):
            passage = item[
                len(item)
                * passage_idx
                // num_passages : len(item)
                * (passage_idx + 1)
                // num_passages
            ]
            max_edits = min(len(passage) // 10, (len(passage) - q) // q)
            distances = [
                (doc_id, _min_edit_distance(passage, _normalize_text(text)))
                for doc_id, text in rows
            ]
            passage_matches += [
                (doc_id, item_id, passage_idx, n)
                for doc_id, n in distances
                if n <= max_edits
            ]
            midpoints = range(
                len(item) * passage_idx // num_passages,
                len(item) * (passage_idx + 1) // num_passages,
            )
            for doc_id in (doc_id for doc_id, n in distances if n > max_edits):
                if (
                    n := _min_window_edit_distance(
                        item, midpoints, _normalize_text(rows[doc_id][1])
                    )
                ) <= 6:
                    excerpt_matches.append((doc_id, item_id, passage_idx, n))
    benchmark_df = frame(spark, ITEMS_SCHEMA, items)
    result_df = find_leaks(
        documents(spark, rows), benchmark_df, MatchConfig(q=q), block_chars
    )
    assert sort_rows(
        result_df.selectExpr("doc_id", "inline(leaks)").drop("end")
    ) == sort_rows(passage_matches + excerpt_matches)
    assert excerpt_matches
    assert 50 < len({row[0] for row in passage_matches}) < 140


@pytest.mark.parametrize("edits", [0, 3])
def test_detects_excerpts_at_any_offset(spark, edits):
    rng = random.Random(edits)
    item = generate_text(rng, 60, 10**5)
    # The benchmark item and its misspellings are synthetic.
    excerpts = [
        _apply_random_edits(rng, item[n : n + 64], edits) for n in range(len(item) - 63)
    ]
    rows = [
        (n, f"{'xyz ' * (n % 3)}{text}{' zyx' * (n % 2)}")
        for n, text in enumerate(excerpts)
    ]
    too_short_rows = [(-1 - n, item[n : n + 50]) for n in range(len(item) - 49)]
    clean_df = drop_contaminated(
        documents(spark, rows + too_short_rows), frame(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(too_short_rows)


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    filler = generate_text(random.Random(1), 300_000)
    reformatted_question = QUESTION.upper().replace(" ", " |\n")
    rows = [
        (1, f"{filler} {reformatted_question} {filler}"),
        (2, QUESTION[:36]),
        (3, QUESTION[36:]),
        *EDGE_CASE_ROWS,
    ]
    items = [(7, QUESTION), (7, QUESTION), (None, None), (8, ""), (9, "row")]
    docs_df = documents(spark, rows)
    benchmark_df = frame(spark, ITEMS_SCHEMA, items)
    actual = find_leaks(docs_df, benchmark_df).collect()
    assert len(actual) == len(rows)
    end_offset = len(filler) + len(reformatted_question)
    assert [(row.doc_id, *leak) for row in actual for leak in row.leaks] == [
        (1, 7, 0, 0, end_offset)
    ]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        documents(spark, rows[1:])
    )


def test_reports_repeated_matches_once(spark):
    result_df = find_leaks(
        documents(spark, [(1, "a" * 20_000)]),
        frame(spark, ITEMS_SCHEMA, [(2, "a" * 50)]),
    )
    assert sort_rows(result_df.selectExpr("inline(leaks)")) == [(2, 0, 0, 50)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
    for items in ([], [(1, "short")]):
        result_df = find_leaks(
            documents(spark, [(1, QUESTION)]), frame(spark, ITEMS_SCHEMA, items)
        )
        assert sort_rows(result_df) == [(1, [])]


def test_query_flags_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        _normalize_text(text)
        for (text,) in stored_rows(corpus_dir, "benchmark", "text")
    ]
    rows = stored_rows(corpus_dir, "documents", "doc_id", "text")
    normalized_rows = [(n, _normalize_text(text)) for n, text in rows]
    result_df = queries.benchmark_decontamination(spark, corpus_dir).select(
        "doc_id", "contaminated"
    )
    assert sort_rows(result_df) == sort_rows(
        (n, any(item in text for item in items)) for n, text in normalized_rows
    )
