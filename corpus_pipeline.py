"""Pipeline from raw documents to packed training sequences, materializing each stage.

Each stage takes the session, the previous stage's output, and the data directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last filter rows and preserve the
input schema. Null text is treated as empty, null ids sort last in tie-breaks, identical rows are
treated as ordinary duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.exact_dedup import drop_exact_duplicates
from reelmart.llm.queries import pack_documents, read_table, fit_toxicity_model
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.toxicity import drop_toxic
from reelmart.runtime import freeing_shuffles, materialize, release


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data. Empty texts are kept."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 2) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with freeing_shuffles(spark):
            previous, docs = docs, materialize(result)
        release(previous)
    return docs
