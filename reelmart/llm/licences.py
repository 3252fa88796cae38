"""Detect licence notices with a paragraph classifier, using only Spark SQL functions.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's licence
family. It is trained on notices augmented with random word dropout, with ordinary paragraphs and
hard negatives as the unknown class. Probabilities are calibrated on held-out examples. A prediction
is confirmed when the paragraph contains most of the terms in one of that family's templates.

A paragraph is a line plus its wrapped continuation lines: two lines are merged when the words on
either side of the break form a template bigram. This reassembles notices wrapped at any width while
keeping two notices on adjacent lines separate.

The model is sparse: its vocabulary is the notice terms, excluding stop words that are common in
ordinary text. A paragraph with no vocabulary terms would be classified as unknown by the intercepts
alone, so it is filtered out before the shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.licence_notices import FAMILIES, UNKNOWN, LicenceFamily, templates
from reelmart.llm.rows import create_literal_df, text_or_empty
from reelmart.llm.sampling import take_smallest, deterministic_uniform
from reelmart.operators.joins import lookup_join
from reelmart.runtime import materialize, release

MAX_PARAGRAPHS = 10_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# Negative samples must not match this pattern or a template, so no notice is labelled as unknown.
_LEGAL_TERMS_PATTERN = (
    "(?i)licen[cs]|rights|rechte|droits|derechos|public domain|creative ?commons"
)
# Terms found in more than this fraction of negative samples are dropped from the vocabulary, but
# only if they consist entirely of stop words. All other terms distinguish notices, however common.
_COMMON_TERM_FREQUENCY = 0.005
_STOP_WORDS = (
    "a all alle and any are as be been by can for has have in into is it los may no of one or"
    " shall should that the this to todos tous with you"
).split()
_NUM_VARIANTS = 24
_LONG_NOTICE_WORDS = 20
_FIRST_WORD_PATTERN = r"^[^\p{L}\p{N}]*+([\p{L}\p{N}]+)"
_FIRST_WORD_BEFORE_STOP_PATTERN = r"^[^\p{L}\p{N}.]*+([\p{L}\p{N}]+)"
_PARAGRAPH_KEYS = ["doc_id", "paragraph", "text_hash"]


@dataclass(frozen=True)
class LicenceModel:
    """A classifier with calibrated ``intercepts`` and per-term ``weights``, in ``families`` order.

    ``templates`` holds each family's notices as term lists, and ``joints`` holds all notice
    bigrams. The size of both DataFrames and of ``joints`` is bounded by the notices.
    """

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    joints: list[str]


def train_licence_model(
    documents: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_paragraphs: int = MAX_PARAGRAPHS,
) -> LicenceModel:
    """Train on ``families`` and up to ``max_paragraphs`` distinct, hash-sampled negatives."""
    spark = documents.sparkSession
    family_names = [UNKNOWN, *(name for name in families if name != UNKNOWN)]
    notice_rows = [
        {"label": family_names.index(name), "text": text}
        for name, family in families.items()
        for text in templates(family)
    ]
    notices = create_literal_df(spark, notice_rows, "label int, text string")
    terms = notices.select(
        F.explode(_extract_terms(_tokenize())).alias("term")
    ).distinct()
    bigrams = sorted(row.term for row in terms.collect() if " " in row.term)
    negatives = _sample_negatives(
        _split_paragraphs(documents, bigrams), notices, max_paragraphs
    )

    vocabulary = _build_vocabulary(terms, negatives)
    vocab_array = F.split(F.lit("|".join(vocabulary)), r"\|")
    examples = materialize(
        _build_training_examples(notices, negatives)
        .groupBy(
            "label",
            "is_held_out",
            F.array_intersect(vocab_array, "terms").alias("terms"),
        )
        .count()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    # The example set is bounded, so sort it in a single partition to make training deterministic.
    features = vectorizer.transform(
        examples.coalesce(1).sortWithinPartitions(*examples.columns)
    )
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="count",
        regParam=2e-5,
        standardization=False,
        maxIter=40,
    ).fit(features.filter(~F.col("is_held_out")))
    scale, unknown_bias = _fit_calibration(
        classifier.transform(features.filter("is_held_out"))
    )
    release(negatives, examples)

    intercepts = (scale * classifier.interceptVector.toArray()).tolist()
    intercepts[0] += unknown_bias
    coefficients = (scale * classifier.coefficientMatrix.toArray().T).round(6).tolist()
    weights = [
        {"term": term, "weights": coefs}
        for term, coefs in zip(vocabulary, coefficients)
    ]
    notice_terms = F.array_intersect(_extract_terms(_tokenize()), vocab_array)
    return LicenceModel(
        family_names,
        intercepts,
        materialize(
            create_literal_df(spark, weights, "term string, weights array<double>")
        ),
        materialize(
            notices.groupBy("label").agg(
                F.collect_list(notice_terms).alias("templates")
            )
        ),
        bigrams,
    )


def find_notices(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return paragraphs classified into a licence family with at least ``min_probability``.

    Each row has ``doc_id``, ``paragraph`` (its zero-based starting line), ``family``,
    ``probability``, ``similarity`` to the closest template and a ``confirmed`` flag. Ties go to the
    family listed first. Duplicate rows are reported once.
    """
    words = F.col("words")
    next_words = F.slice(words, 2, F.size(words)).alias("following")
    known_terms = (
        _split_paragraphs(documents, model.joints)
        .select(*_PARAGRAPH_KEYS, _tokenize().alias("words"))
        .select(*_PARAGRAPH_KEYS, F.inline(F.arrays_zip(words, next_words)))
        .selectExpr(
            *_PARAGRAPH_KEYS,
            "explode(array(words, concat(words, ' ', following))) AS term",
        )
        .join(F.broadcast(model.weights.select("term")), "term", "left_semi")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))
    )
    logits = [
        bias + F.sum(F.col("weights")[i]) for i, bias in enumerate(model.intercepts)
    ]
    scored = (
        known_terms.select(*_PARAGRAPH_KEYS, F.explode("terms").alias("term"))
        .join(F.broadcast(model.weights), "term")
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(F.array(*logits).alias("logits"), F.collect_list("term").alias("terms"))
        .withColumn(
            "label", F.array_position("logits", F.array_max("logits")).cast("int") - 1
        )
        .withColumn(
            "probability", F.exp(F.array_max("logits") - _log_sum_exp(F.col("logits")))
        )
    )

    def compute_coverage(template: Column) -> Column:
        return F.size(F.array_intersect(template, "terms")) / F.greatest(
            F.size(template), F.lit(1)
        )

    return (
        scored.filter((F.col("label") > 0) & (F.col("probability") >= min_probability))
        .join(F.broadcast(model.templates), "label")
        .select(
            "doc_id",
            "paragraph",
            F.lit(model.families)[F.col("label")].alias("family"),
            "probability",
            F.array_max(F.transform("templates", compute_coverage)).alias("similarity"),
        )
        .withColumn("confirmed", F.col("similarity") >= min_similarity)
    )


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Return the most probable confirmed ``licence`` for each ``doc_id``, or ``unknown``.

    Also returns that notice's ``paragraph``, ``probability`` and ``similarity`` (ties go to the
    earliest paragraph), all confirmed ``families`` and the count of ``unconfirmed`` predictions.
    Null or empty text is unknown. Rows with the same id, including null, form one document.
    """
    is_confirmed = F.col("confirmed")
    notice = F.struct(
        -F.col("probability"), "paragraph", "family", "probability", "similarity"
    )
    notices_by_doc = (
        find_notices(documents, model)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_confirmed, notice)).alias("best"),
            F.array_sort(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(~is_confirmed).alias("unconfirmed"),
        )
    )
    return lookup_join(
        documents.select("doc_id").distinct(), notices_by_doc, "doc_id"
    ).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
        "best.paragraph",
        "best.probability",
        "best.similarity",
        F.coalesce("families", F.array()).alias("families"),
        F.coalesce("unconfirmed", F.lit(0)).alias("unconfirmed"),
    )


def _split_paragraphs(documents: DataFrame, bigrams: list[str]) -> DataFrame:
    """Split on line breaks, except those inside one of ``bigrams`` and not after a full stop."""
    lines, starts = F.col("lines"), F.col("starts")

    def is_paragraph_start(index: Column) -> Column:
        reversed_last_word = F.regexp_extract(
            F.reverse(F.get(lines, index - 1)), _FIRST_WORD_BEFORE_STOP_PATTERN, 1
        )
        first_word = F.regexp_extract(F.get(lines, index), _FIRST_WORD_PATTERN, 1)
        bigram = _normalise_text(
            F.concat_ws(" ", F.reverse(reversed_last_word), first_word)
        )
        return ~bigram.isin(bigrams)

    def build_paragraph(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(lines))
        text = F.array_join(F.slice(lines, start + 1, end - start), " ")
        return F.struct(start.alias("paragraph"), text.alias("text"))

    return (
        documents.select("doc_id", F.split(text_or_empty(), "\n").alias("lines"))
        .withColumn(
            "starts",
            F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_paragraph_start),
        )
        .select("doc_id", F.inline(F.transform(starts, build_paragraph)))
        .withColumn("text_hash", F.xxhash64("text"))
    )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and convert "licence" to its American spelling."""
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _tokenize() -> Column:
    """Split the ``text`` column into words after applying :func:`_normalise_text`."""
    text = _normalise_text(F.col("text"))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_terms(words: Column) -> Column:
    """Return the distinct unigrams and bigrams. Bigrams never span a null word."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_compact(F.array_union(words, bigrams))


def _sample_negatives(
    paragraphs: DataFrame, notices: DataFrame, max_paragraphs: int
) -> DataFrame:
    """Sample distinct paragraphs, drop possible notices and materialize the remaining ``terms``."""
    hashes = materialize(paragraphs.select("text_hash").distinct())
    sampled_hashes = take_smallest(
        hashes, max_paragraphs, deterministic_uniform("text_hash"), "text_hash"
    )
    sampled = paragraphs.join(F.broadcast(sampled_hashes), "text_hash", "left_semi")
    sampled = materialize(sampled.select("text_hash", "text").distinct())
    candidates = sampled.filter(~F.col("text").rlike(_LEGAL_TERMS_PATTERN))
    candidates = materialize(
        candidates.select("text_hash", _extract_terms(_tokenize()).alias("terms"))
    )

    term = F.explode("terms").alias("term")
    positives = (
        notices.filter("label > 0")
        .distinct()
        .withColumn("terms", _extract_terms(_tokenize()))
    )
    matches = (
        candidates.select("text_hash", term)
        .join(
            F.broadcast(positives.select("text", F.size("terms").alias("size"), term)),
            "term",
        )
        .groupBy("text_hash", "text", "size")
        .count()
        .filter(F.col("count") / F.col("size") >= MIN_SIMILARITY)
    )
    negatives = materialize(
        candidates.join(matches, "text_hash", "left_anti").select("terms")
    )
    release(hashes, sampled, candidates)
    return negatives


def _build_vocabulary(terms: DataFrame, negatives: DataFrame) -> list[str]:
    term_counts = (
        negatives.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    common_terms = term_counts.filter(
        F.col("count") > max(_COMMON_TERM_FREQUENCY * negatives.count(), 2)
    )
    common_terms = common_terms.filter(
        F.forall(F.split("term", " "), lambda word: word.isin(_STOP_WORDS))
    )
    return sorted(
        row.term for row in terms.join(common_terms, "term", "left_anti").collect()
    )


def _build_training_examples(notices: DataFrame, negatives: DataFrame) -> DataFrame:
    """Augment notices with 10% word dropout; label random word subsets and negatives as unknown.

    The first half of each long notice is also included, so truncated notices are still detected.
    """
    variants = notices.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(_NUM_VARIANTS)))
    )

    def sample_words(keep_pct: int) -> Column:
        def mask_word(word: Column, index: Column) -> Column:
            return F.when(
                F.pmod(F.xxhash64("text", "variant", index), F.lit(100)) < keep_pct,
                word,
            )

        return F.transform(_tokenize(), mask_word)

    augmented = variants.select(
        "label", _extract_terms(sample_words(90)).alias("terms"), "variant"
    )
    num_words = F.size(_tokenize())
    prefix_terms = _extract_terms(
        F.slice(sample_words(90), 1, (num_words / 2).cast("int"))
    )
    truncated = variants.filter(num_words >= _LONG_NOTICE_WORDS).select(
        "label", prefix_terms, "variant"
    )
    hard_negatives = variants.select(
        F.lit(0), F.array_compact(sample_words(40)), "variant"
    )
    corpus_negatives = negatives.select(F.lit(0), "terms", F.hash("terms"))
    examples = augmented.union(truncated).union(hard_negatives).union(corpus_negatives)
    return examples.withColumn("is_held_out", F.col("variant") % 4 == 0)


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class bias that minimise held-out log loss."""

    def calibrate(logit: Column, label: Column) -> Column:
        return F.col("sharpness") * logit + F.when(label == 0, F.col("bias")).otherwise(
            0.0
        )

    loss = F.col("count") * (
        _log_sum_exp(F.col("logits")) - F.col("logits")[F.col("label")]
    )
    best = (
        held_out.select(
            "label", "count", vector_to_array("rawPrediction").alias("logits")
        )
        .withColumn("sharpness", F.explode(F.lit([0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0])))
        .withColumn("bias", F.explode(F.lit([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0])))
        .withColumn("logits", F.transform("logits", calibrate))
        .groupBy("sharpness", "bias")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "sharpness", "bias")
        .first()
    )
    return best.sharpness, best.bias
