"""Exact deduplication with skew-safe aggregation, using only Spark SQL functions.

Each task first aggregates its own duplicates. The partial results are then aggregated by salted
digest and finally by digest, so even if one text makes up a third of the corpus, no task processes
more than a small fraction of its rows. Every stage groups by both the full content and the digest.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.rows import identity, filter_by_identity, text_or_empty
from reelmart.operators.joins import NUM_SALTS, lookup_join
from reelmart.runtime import freeing_shuffles, materialize

WHITE_SPACE = " \t\n\v\f\r"

Transform = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as a lowercase hex string."""
    return F.sha2(content, 256)


def find_duplicate_groups(
    documents: DataFrame,
    normalise: Transform = without_white_space,
    digest: Transform = sha256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and content ``digest``.

    Texts are duplicates if they are identical after ``normalise``; null counts as empty. Each group
    keeps the longest original text in code points, with ties broken by smallest id, nulls last.
    Identical rows each count towards ``group_size`` and get the same result.
    """
    keyed_df = _with_dedup_keys(documents, normalise, digest)
    groups_df = _aggregate_duplicates(keyed_df)
    # Without digest collisions, the join does not need to shuffle the texts again.
    is_collision_free = groups_df.filter(F.col("content").isNotNull()).isEmpty()
    joined_df = lookup_join(
        keyed_df, groups_df.withColumnRenamed("content", "only_for"), "digest"
    )
    if not is_collision_free:
        joined_df = joined_df.filter(
            F.coalesce("only_for", "content") == F.col("content")
        )
    return joined_df.select(
        "claim.identity.doc_id",
        F.col("winner.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim") == F.col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Transform = without_white_space
) -> DataFrame:
    """Keep one row per group from :func:`find_duplicate_groups`, even if that row is repeated."""
    groups_df = _aggregate_duplicates(_with_dedup_keys(documents, normalise, sha256))
    return filter_by_identity(documents, groups_df.select("winner.identity"))


def _with_dedup_keys(
    documents: DataFrame, normalise: Transform, digest: Transform
) -> DataFrame:
    """Return each row's ``content``, ``digest`` and sort key ``claim``; the lowest key is kept."""
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("shortness"), identity().alias("identity")
    )
    df = documents.select(
        normalise(text_or_empty()).alias("content"), sort_key.alias("claim")
    )
    return df.withColumn("digest", digest(F.col("content")))


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    """Return ``winner`` and ``group_size`` per group; ``content`` is null unless digests collide."""
    salt = F.pmod(F.spark_partition_id(), F.lit(NUM_SALTS))
    # Each task has a single salt, so its partial aggregation emits one row per content.
    salted_groups_df = (
        df.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.min("claim").alias("claim"), F.count("*").alias("copies"))
    )
    groups_df = (
        salted_groups_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("claim").alias("winner"), F.sum("copies").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    with freeing_shuffles(df.sparkSession):
        return materialize(
            groups_df.withColumn("content", F.when(has_collision, F.col("content")))
        )
