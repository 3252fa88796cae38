"""Test sharded Kneser-Ney perplexity against a recursive, in-memory reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.kneser_ney import NUM_VOCAB_IDS, NgramTable, merge_ngram_counts
from reelmart.llm.perplexity import (
    apply_perplexity_threshold,
    compute_perplexities,
    train_language_model,
)
from reelmart.llm.rows import filter_by_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    with_conflicting_columns,
    documents,
    frame,
    generate_text,
)

EDGE, UNKNOWN = "<edge>", "<unknown>"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney trigram model that scores one word at a time."""

    def __init__(self, texts: list[str]) -> None:
        self.words = {word for text in texts for word in text.split()}
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(ngram_counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [0]
            for k in (1, 2, 3):
                estimate = k - (k + 1) * scale * n[k + 1] / n[k] if n[k] else 0
                self.discounts[order].append(estimate if 0 < estimate < k else k / 2)
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            EDGE,
            EDGE,
            *(w if w in self.words else UNKNOWN for w in text.split()),
            EDGE,
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 2)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.following[ngram[:-1]]
        if not next_word_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(c, 3)] for c in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + total_discount * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text: str) -> float:
        probs = [self.probability(ngram) for ngram in self.trigrams(text)]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


@pytest.fixture(scope="module")
def trusted() -> list[str]:
    rng = random.Random(1)
    return ["", "lo mi " * 500, *(generate_text(rng, 60, 2_000) for _ in range(100))]


@pytest.fixture(scope="module")
def model(spark, trusted):
    return train_language_model(
        documents(spark, enumerate(trusted)), 700, shard_words=500
    )


def test_reference_probabilities_sum_to_one(trusted):
    reference = ReferenceKneserNeyModel(trusted)
    for context in [("lo", "mi"), (EDGE, EDGE), (UNKNOWN, "ren")]:
        probs = [
            reference.probability((*context, w))
            for w in [*reference.words, EDGE, UNKNOWN]
        ]
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("task_bytes", [1_000, 10**9])
def test_perplexities_match_reference_model(spark, trusted, model, task_bytes):
    rng = random.Random(2)
    reference = ReferenceKneserNeyModel(trusted)
    texts = [
        *trusted[1:5],
        "lo",
        "never seen",
        *(generate_text(rng, 40, 3_000) for _ in range(30)),
    ]
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [(n - 9, text, "en") for n, text in enumerate(texts)]
    )
    actual = dict(
        compute_perplexities(docs_df, model, task_bytes)
        .select("doc_id", "perplexity")
        .collect()
    )
    expected = {n - 9: reference.perplexity(text) for n, text in enumerate(texts)}
    assert actual == pytest.approx(expected, rel=1e-5)
    assert model.lexicon.spreads.max() > 1


@pytest.mark.parametrize("listed_words", [3, 10**6])
def test_models_all_training_words_regardless_of_vocab_limit(
    spark, trusted, listed_words
):
    model = train_language_model(
        documents(spark, enumerate(trusted)), listed_words, 500
    )
    rng = random.Random(3)
    reference = ReferenceKneserNeyModel(trusted)
    texts = [
        *trusted[1:9],
        *sorted(reference.words),
        "qq",
        f"qq {generate_text(rng, 99, 9_000)}",
    ]
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [(n, text, "en") for n, text in enumerate(texts)]
    )
    actual = dict(
        compute_perplexities(docs_df, model).select("doc_id", "perplexity").collect()
    )
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-5
    )


def test_assigns_hash_ids_to_unlisted_training_words_but_rarely_to_unseen_words(
    trusted, model
):
    unseen_texts = pa.array([" ".join(f"unseen{n}" for n in range(5_000))])
    assert (model.lexicon.trigrams(unseen_texts)[1] >= NUM_VOCAB_IDS).mean() < 0.02
    word_ids = model.lexicon.trigrams(pa.array(trusted))[1]
    assert (
        len(np.unique(word_ids[word_ids >= NUM_VOCAB_IDS]))
        == model.lexicon.unlisted_words
        > 0
    )


def test_aggregates_scores_by_doc_id_across_partitions(spark, trusted, model):
    texts = [trusted[2], "never seen lo mi", trusted[2]]
    reference = ReferenceKneserNeyModel(trusted)
    docs_df = spark.range(3, numPartitions=3).select(
        F.lit(7).alias("doc_id"),
        F.lit(texts)[F.col("id")].alias("text"),
        F.lit("en").alias("lang"),
    )
    neg_log_probs = [
        -math.log(reference.probability(g))
        for text in texts
        for g in reference.trigrams(text)
    ]
    expected = (
        7,
        "en",
        len(neg_log_probs) - 3,
        pytest.approx(math.exp(np.mean(neg_log_probs)), rel=1e-5),
    )
    assert compute_perplexities(docs_df, model).collect() == [expected]


def test_shard_supports_vocab_too_large_for_bit_packed_trigrams():
    word_ids = NUM_VOCAB_IDS + np.arange(1_200_000) * 2**42
    ngrams = np.stack([word_ids, word_ids[::-1], word_ids])
    ones = np.ones_like(word_ids)
    merged, counts = merge_ngram_counts(
        [(ngrams[:, ::-1], ones), (ngrams[:, :1], ones[:1])]
    )
    assert np.array_equal(merged, ngrams)
    ngram_table = NgramTable(merged, counts, np.array([0, 0.5, 0.5, 0.5]))
    assert ngram_table.interpolate(ngrams[:, [0, -1]], np.zeros(2)).tolist() == [
        0.75,
        0.5,
    ]


def test_applies_threshold_per_language_and_keeps_ties(spark, trusted, model):
    rows = [
        (n, text, "en")
        for n, text in enumerate([trusted[2], trusted[2], trusted[2], "x y"])
    ]
    rows += [(10, "Lo, mi. x", None), (11, "x y z", None)]
    rows += [
        (doc_id, text, "odd")
        for doc_id, text in [*EDGE_CASE_ROWS, (20, "lo mi " * 400_000)]
    ]
    scored_rows = apply_perplexity_threshold(
        with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)),
        model,
        quantile=0.5,
    ).collect()
    results_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len({row[0] for row in rows})
    assert [n for n in (0, 1, 2, 3, 10, 11, 20) if results_by_id[n].kept] == [
        0,
        1,
        2,
        10,
        20,
    ]
    assert {
        (results_by_id[n].perplexity, results_by_id[n].kept) for n in (900, 901, 902)
    } == {(None, False)}
    assert [results_by_id[n].words for n in (10, 20, 904, None)] == [3, 800_000, 28, 17]


def test_handles_empty_scoring_or_training_data(spark, model):
    assert (
        apply_perplexity_threshold(frame(spark, DOCUMENTS_SCHEMA, []), model).count()
        == 0
    )
    empty_model = train_language_model(documents(spark, []))
    actual = compute_perplexities(
        frame(spark, DOCUMENTS_SCHEMA, [(1, "any words", "en")]), empty_model
    ).first()
    assert actual.perplexity == pytest.approx(2)


def test_filter_by_ids_returns_only_matching_rows(spark):
    ids_df = frame(spark, "doc_id long", [(None,), (904,), (904,), (-(2**63),), (7,)])
    result_df = filter_by_ids(documents(spark, EDGE_CASE_ROWS), ids_df)
    assert sort_rows(result_df) == sort_rows(
        row for row in EDGE_CASE_ROWS if row[0] in (904, -(2**63))
    )


def test_threshold_separates_held_out_documents_by_quality(spark, corpus_dir):
    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter((F.col("quality") == 1) & ~queries.is_held_out())
    scored_df = apply_perplexity_threshold(
        docs_df, train_language_model(filter_by_ids(docs_df, train_labels_df))
    )
    held_out_df = scored_df.join(labels_df.subtract(train_labels_df), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.95
    assert retention_rates[0] <= 0.4
