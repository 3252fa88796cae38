"""Test the CRF against a sum over all tag sequences and evaluate it on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.crf import WordBatch, forward_backward
from reelmart.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_tagger,
    train_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, documents, frame, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults are made up for the test.
INSULTS = ["grobnik", "zazzler", "flumph"]


def _generate_toxic_text(rng: random.Random) -> str:
    return " ".join(f"{generate_text(rng, 20)} {rng.choice(INSULTS)}" for _ in range(3))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, _generate_toxic_text(rng) if n % 8 == 0 else generate_text(rng, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    duplicated_text = f"{_generate_toxic_text(rng)} the lighthouse keeper"
    rows += [(n, f"{duplicated_text} {n}") for n in range(400, 440)]
    labels += [(n, 1) for n in range(400, 440)]
    labels += [(None, 1), (900, 0), (901, None), (904, 0), (904, 0), (0, 0), (5000, 1)]
    return train_toxicity(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), frame(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize("count", [1, 2, 5, 8, 11])
def test_marginals_match_brute_force(count):
    rng = np.random.default_rng(count)
    scores = rng.normal(0, 3, count)
    transitions = rng.normal(0, 2, (2, 2))
    is_first = np.isin(np.arange(count), [0, 3, 4])
    expected = np.zeros((2, 2, count))
    for tags in map(np.array, product([0, 1], repeat=count)):
        prev_tags = np.where(is_first, 0, np.roll(tags, 1))
        weight = np.exp(scores @ tags + transitions[prev_tags, tags].sum())
        expected[prev_tags, tags, np.arange(count)] += weight
    pair_marginals, log_partition = forward_backward(scores, transitions, is_first)
    assert log_partition == pytest.approx(np.log(expected[:, :, 0].sum()))
    assert pair_marginals == pytest.approx(expected / expected[:, :, 0].sum())


def test_tagger_learns_phrases_from_labelled_spans(spark):
    rng = random.Random(2)
    prefixes = [generate_text(rng, 6) for _ in range(90)]
    rows = [
        (f"{prefix} wet sock ka", [(len(prefix) + 1, len(prefix) + 9)])
        for prefix in prefixes[:30]
    ]
    rows += [
        (f"{prefix} wet {generate_text(rng, rng.randint(1, 3))} sock", None)
        for prefix in prefixes[30:]
    ]
    schema = "text string, spans array<struct<start: long, end: long>>"
    predict_marginals = train_tagger(frame(spark, schema, rows)).reader()
    assert (
        predict_marginals(WordBatch(["mi wet sock ka", "wet mi sock"])) > 0.5
    ).tolist() == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_spans_give_character_offsets_of_toxic_words(spark, model):
    text = "🎬 lo ö mi, GROBNIK! ren tus\nzazzler; lo mi flumph"
    result = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [text[start:end] for start, end in result.spans] == [
        "GROBNIK",
        "zazzler",
        "flumph",
    ]
    assert result.score > 0.9


def test_keeps_non_toxic_edge_case_long_and_duplicated_texts(spark, model):
    rng = random.Random(3)
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(rng, 200_000)),
        (2, "the lighthouse keeper " * 3),
    ]
    df = documents(
        spark,
        [
            *clean_rows,
            (3, _generate_toxic_text(rng)),
            (None, _generate_toxic_text(rng)),
        ],
    )
    assert sort_rows(drop_toxic(df, model)) == sort_rows(documents(spark, clean_rows))
    assert all(0 <= row.score <= 1 for row in score_toxicity(df, model).collect())
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_trained_on_empty_input_drops_no_rows(spark):
    empty_model = train_toxicity(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert drop_toxic(documents(spark, EDGE_CASE_ROWS), empty_model).count() == len(
        EDGE_CASE_ROWS
    )


def test_classifies_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9
    assert positive_rates[0] <= 0.01
