"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels. When only document labels are available, :func:`mark_spans`
derives weak labels by tagging words whose form or stem is typical of toxic documents. Document
scores are computed from the forward-backward word marginals and calibrated on the document labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    build_list_array,
    concat_ranges,
    build_struct_array,
    chunk_texts,
)
from reelmart.llm.crf import Tagger, WordBatch, fit_tagger, minimise_lbfgs
from reelmart.llm.rows import sanitise_utf8
from reelmart.llm.sampling import take_smallest, deterministic_uniform
from reelmart.runtime import materialize, release

MAX_DOCUMENTS = 20_000
MAX_WINDOWS = 12_000
THRESHOLD = 0.5

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CHUNK_BYTES = 1 << 18
_CHUNKS_PER_COUNT = 8
_WINDOW_WORDS = 16
# Relative sampling weight of training windows that contain a word tagged as toxic.
_MARKED_SAMPLING_WEIGHT = 16
# A cue word's minimum log-likelihood ratio and minimum share of occurrences in toxic documents.
_MIN_CUE_EVIDENCE = 10.0
_MIN_CUE_PRECISION = 0.75
_MAX_CUES = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the logistic ``coefficients`` that map its marginals to a score."""

    tagger: Tagger
    coefficients: tuple[float, ...]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_windows: int = MAX_WINDOWS,
) -> ToxicityModel:
    """Train a model on up to ``max_documents`` ids with a 0/1 ``toxic`` label in ``labels``.

    Ids are sampled by hash, and scores depend only on the text. Label rows containing a null are
    ignored, and an id with conflicting labels is treated as toxic. A model trained without any
    toxic documents scores every text below the threshold.
    """
    doc_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = take_smallest(
        doc_labels, max_documents, deterministic_uniform("doc_id"), "doc_id"
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    examples = materialize(
        texts.select(sanitise_utf8().alias("text"), "toxic").distinct()
    )
    # Materialize, because two Python operators in one stage would double each executor's workers.
    annotated = materialize(mark_spans(examples))
    tagger = train_tagger(annotated, max_windows)
    model = ToxicityModel(tagger, _fit_calibration(tagger, examples, max_documents))
    release(examples, annotated)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and toxic ``spans``, without a shuffle.

    A span is a run of words with a toxic probability of at least 0.5, given as character offsets
    ``[start, end)``. A null, empty or wordless text gets the same score as a clean one. Ids are
    only passed through, so duplicate rows get the same result.
    """
    with_stats = documents.select(
        "doc_id", _toxicity_stats(model.tagger).alias("reading")
    )
    return with_stats.select("doc_id", _score(model).alias("score"), "reading.spans")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, with all columns."""
    with_stats = documents.select(
        F.struct("*").alias("row"), _toxicity_stats(model.tagger).alias("reading")
    )
    return with_stats.filter(_score(model) < threshold).select("row.*")


def mark_spans(examples: DataFrame) -> DataFrame:
    """Return each ``text`` with its cue word ``spans``, which are empty unless it is ``toxic``."""
    cue_hashes = _find_cue_words(examples)

    @F.arrow_udf(_SPANS_SCHEMA)
    def find_cue_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in _iter_word_batches(batches):
            is_cue = np.isin(np.stack(words.forms()).view(np.int64), cue_hashes).any(
                axis=0
            )
            text_index, start, end = words.spans(is_cue)
            yield build_list_array(text_index, len(words.counts), start=start, end=end)

    toxic_text = F.when(F.col("toxic"), sanitise_utf8()).otherwise("")
    return examples.select("text", find_cue_spans(toxic_text).alias("spans"))


def train_tagger(annotated: DataFrame, max_windows: int = MAX_WINDOWS) -> Tagger:
    """Train the CRF, treating words that start within ``spans`` (``start``, ``end``) as toxic.

    Each ``text`` is split into 16-word windows. Up to ``max_windows`` distinct windows are sampled
    by hash, oversampling those that contain a toxic word.
    """
    texts = annotated.select(
        sanitise_utf8().alias("text"), F.col("spans").cast(_SPANS_SCHEMA)
    )
    windows = texts.mapInArrow(_tag_windows, "window string, tags long").distinct()
    weight = F.when(F.col("tags") > 0, _MARKED_SAMPLING_WEIGHT).otherwise(1)
    sample_key = F.shiftrightunsigned(F.xxhash64("window", "tags"), 1) / weight
    sampled = windows.orderBy(sample_key, "window").limit(max_windows).toArrow()
    words = WordBatch(sampled["window"].to_pylist())
    is_toxic = (
        sampled["tags"].to_numpy()[words.text] >> concat_ranges(0, words.counts) & 1
        == 1
    )
    return fit_tagger(words, is_toxic, penalty=0.3, iterations=30)


def _iter_word_batches(batches: Iterator[pa.Array]) -> Iterator[WordBatch]:
    for texts in batches:
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            yield WordBatch(texts[chunk].to_pylist())


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word form occurrences with neighbours for toxic texts, and counts for clean texts."""
    columns = ["form", "before", "after", "clean"]
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for words in _iter_word_batches([batch["text"].filter(is_toxic)]):
            forms = np.stack(words.forms()).view(np.int64)
            for form in forms:
                yield pa.record_batch(
                    [form, *words.neighbours(forms[0]), 0 * form], columns
                )
        clean_forms = (
            np.stack(words.forms())
            for words in _iter_word_batches([batch["text"].filter(~is_toxic)])
        )
        for forms in batched(clean_forms, _CHUNKS_PER_COUNT):
            form, count = np.unique(np.hstack(forms).view(np.int64), return_counts=True)
            yield pa.record_batch([form, 0 * form, 0 * form, count], columns)


def _find_cue_words(examples: DataFrame) -> np.ndarray:
    """Return the hashes of word forms overrepresented in toxic texts, adjusted for text length.

    Occurrences that share a neighbouring word count once. Otherwise every rare word of a toxic
    document with many near-duplicates would look like a cue.
    """
    length = F.length("text")
    totals = examples.select(
        F.sum(F.when(F.col("toxic"), length)), F.sum(length)
    ).first()
    if not totals[0] or totals[0] == totals[1]:
        return np.empty(0, np.int64)
    prior = totals[0] / totals[1]

    occurrences = examples.mapInArrow(
        _extract_word_occurrences, "form long, before long, after long, clean long"
    )
    toxic_after = F.when(F.col("clean") == 0, F.col("after"))
    counts = (
        occurrences.groupBy("form", "before")
        .agg(F.min(toxic_after).alias("after"), F.sum("clean").alias("clean"))
        .groupBy("form")
        .agg(F.count_distinct("after").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = F.try_divide(toxic, toxic + clean)
    clean_term = F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - prior))
    ).otherwise(0)
    llr = toxic * F.log(precision / prior) + clean_term
    cues = counts.filter(
        (precision >= max(_MIN_CUE_PRECISION, prior)) & (llr >= _MIN_CUE_EVIDENCE)
    )
    return (
        cues.orderBy(F.desc("toxic"), "form")
        .limit(_MAX_CUES)
        .toArrow()["form"]
        .to_numpy()
    )


def _tag_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each window's text and its word tags as a bitmask."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk].to_pylist()
            words, joined = WordBatch(texts), "\0".join(texts)
            in_span = np.zeros(len(joined), bool)
            for offset, spans in zip(
                words.text_starts, batch["spans"][chunk].to_pylist()
            ):
                for span in spans or ():
                    in_span[offset + span["start"] : offset + span["end"]] = True
            pos = concat_ranges(0, words.counts) % _WINDOW_WORDS
            first_idx, last_idx = np.flatnonzero(pos == 0), np.flatnonzero(
                np.roll(pos == 0, -1)
            )
            windows = [
                joined[a:b]
                for a, b in zip(words.starts[first_idx], words.ends[last_idx])
            ]
            tags = np.add.reduceat(in_span[words.starts] << pos, first_idx)
            yield pa.record_batch(
                {"window": pa.array(windows, pa.string()), "tags": tags}
            )


def _toxicity_stats(tagger: Tagger) -> Column:
    """Return a struct of the word count (``words``), toxic ``mass`` and ``spans`` of ``text``.

    The mass is the sum of squared marginals, so low probabilities do not accumulate in long texts.
    """

    @F.arrow_udf(f"struct<words: long, mass: double, spans: {_SPANS_SCHEMA}>")
    def compute_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_marginals = tagger.reader()
        for words in _iter_word_batches(batches):
            marginals = predict_marginals(words)
            num_texts = len(words.counts)
            text_index, start, end = words.spans(marginals >= 0.5)
            yield build_struct_array(
                words=words.counts,
                mass=np.bincount(words.text, marginals**2, num_texts)
                .astype(np.float64)
                .round(9),
                spans=build_list_array(text_index, num_texts, start=start, end=end),
            )

    # Mark as nondeterministic so the optimizer does not copy the UDF call into each filter term.
    return compute_stats.asNondeterministic()(sanitise_utf8())


def _calibration_features() -> list[Column]:
    """Return the intercept and the log-scaled toxic mass and density (both 0 for clean text)."""
    mass = F.col("reading.mass")
    per_hundred_words = 100 * mass / (F.col("reading.words") + _WINDOW_WORDS)
    return [F.lit(1.0), F.log1p(mass), F.log1p(per_hundred_words)]


def _score(model: ToxicityModel) -> Column:
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _calibration_features())
    )
    return 1 / (1 + F.exp(-logit))


def _fit_calibration(
    tagger: Tagger, examples: DataFrame, max_documents: int
) -> tuple[float, ...]:
    """Fit a logistic regression of the document labels on :func:`_calibration_features`."""
    sample_key = F.xxhash64("text", "toxic").alias("draw")
    with_stats = examples.select(
        sample_key, "toxic", _toxicity_stats(tagger).alias("reading")
    )
    training_df = with_stats.select(
        "draw", F.col("toxic").cast("double"), *_calibration_features()
    )
    sampled = (
        training_df.orderBy("draw").limit(max_documents).toArrow().drop_columns("draw")
    )
    # Always include an empty text as a negative example.
    matrix = np.vstack([np.column_stack(sampled.columns), [0, 1, 0, 0]])
    is_toxic, features = matrix[:, 0], matrix[:, 1:]

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        softplus = np.logaddexp(0, logits)
        return (
            softplus.sum() - logits @ is_toxic,
            (np.exp(logits - softplus) - is_toxic) @ features,
        )

    return tuple(
        minimise_lbfgs(
            loss, np.ones(features.shape[1]), penalty=0.1, iterations=100
        ).tolist()
    )
