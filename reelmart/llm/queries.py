"""Entry points that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.decontamination import find_leaks
from reelmart.llm.exact_dedup import find_duplicate_groups
from reelmart.llm.licences import scan_licences, train_licence_model
from reelmart.llm.packing import SEQUENCE_TOKENS, place_pieces
from reelmart.llm.perplexity import apply_perplexity_threshold, train_language_model
from reelmart.llm.rows import filter_by_ids
from reelmart.llm.simhash import find_near_duplicate_groups
from reelmart.llm.suffix_dedup import remove_duplicate_substrings
from reelmart.llm.tokens import tokenize_documents
from reelmart.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from reelmart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reelmart.llm.warc import read_archives, write_archives
from reelmart.runtime import scratch_folder
from reelmart.sources.datasets import DataFolder

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(DataFolder(spark, data_dir).path(name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split, which is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by perplexity, using a model trained on those labelled good."""
    documents = read_table(spark, data_dir, "documents")
    high_quality = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return apply_perplexity_threshold(
        documents, train_language_model(filter_by_ids(documents, high_quality))
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family each document declares, falling back to unknown."""
    documents = read_table(spark, data_dir, "documents")
    return scan_licences(documents, train_licence_model(documents))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching items."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        "leaks",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and the document to keep from each group."""
    groups = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack the given documents into training sequences; see :func:`best_fit_packing`."""
    pieces = tokenize_documents(documents, SEQUENCE_TOKENS)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a digest of the kept bytes per document."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives in a scratch directory and read their records back."""
    archive_dir = scratch_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "file",
    )
