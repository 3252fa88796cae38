"""Test exact deduplication against Python and DuckDB reference implementations."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import duckdb
from pyspark.sql import functions as F

from reelmart.llm import duckdb_sql, queries
from reelmart.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    uses_python_workers,
)
from tests.support import assert_same_rows

LONG_TEXT = generate_text(random.Random(1), 200_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a\t\nb"),
    (3, " ab "),
    (4, "a\u00a0b"),
    (5, "A b"),
    (6, LONG_TEXT),
    (7, LONG_TEXT + "\n"),
    (8, LONG_TEXT + "x"),
    *((n, "a crowd of copies") for n in range(100, 400)),
]


def _compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id)
        groups[re.sub("[ \t-\r]", "", text or "")].append(sort_key)
    return [
        (
            sort_key[2],
            min(sort_keys)[2],
            len(sort_keys),
            sort_key == min(sort_keys),
            sha256(content.encode()),
        )
        for content, sort_keys in groups.items()
        for sort_key in sort_keys
    ]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    actual = sort_rows(find_duplicate_groups(documents(spark, ROWS)))
    assert actual == sort_rows(
        (*row[:4], row[4].hexdigest()) for row in _compute_expected_rows(ROWS)
    )
    assert {(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)} <= {
        row[:4] for row in actual
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_duplicate_groups(
        documents(spark, ROWS), digest=lambda content: F.substring(content, 1, 1)
    )
    assert sort_rows(result_df.drop("digest")) == sort_rows(
        row[:4] for row in _compute_expected_rows(ROWS)
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [-(2**63), 2, 4, 5, 7, 8, 100, 902, 903, 904, 905, 905]
    assert (
        sorted(row.doc_id for row in deduped_df.select("doc_id").collect())
        == expected_ids
    )


def test_skips_second_aggregation_when_ids_are_unique(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "a b"), (None, "c"), (4, None)])
    )
    assert sort_rows(deduped_df) == sort_rows(
        documents(spark, [(2, "a b"), (None, "c"), (4, None)])
    )
    assert "Aggregate" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_duckdb_and_avoids_python_workers(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(duckdb_sql.EXACT_DUPLICATES).to_arrow_table()
    result_df = queries.exact_copies(spark, corpus_dir)
    assert_same_rows(result_df.toArrow(), expected)
    assert not uses_python_workers(result_df)
