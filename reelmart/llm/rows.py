"""Column expressions and row filters shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1
_MAX_BITMAP_WORDS = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return the text as stored, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitise_utf8(column: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced, so tasks can decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def coalesce_id(column: str = "doc_id") -> Column:
    """Cast the id to long, replacing null with the maximum long value."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_MAX_ID))


def identity() -> Column:
    """Build a composite key that distinguishes texts sharing an id and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def has_unique_ids(documents: DataFrame) -> bool:
    """Return whether :func:`coalesce_id` is unique across rows. Reads only the id column."""
    return documents.groupBy(coalesce_id()).count().filter("count > 1").isEmpty()


def filter_by_identity(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each :func:`identity` in ``identities``.

    Deduplication sorts all texts twice, so it is skipped when the ids are already unique.
    """
    keyed = documents.select(identity().alias("identity"), F.struct("*").alias("row"))
    deduplicated = (
        keyed if has_unique_ids(documents) else keyed.dropDuplicates(["identity"])
    )
    # Avoid a broadcast: the keys cover nearly every document and are far larger in memory than stored.
    selected_keys = identities.toDF("identity").hint("merge")
    return deduplicated.join(selected_keys, "identity", "left_semi").select("row.*")


def filter_by_ids(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents in ``selected_ids``, which can be any size.

    A bitmap of id hashes (at most 2 ** 26 bits) filters out most other texts before the shuffle.
    """
    ids = selected_ids.select("doc_id").distinct()
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_MAX_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = ids.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(mask) != 0)
    candidates = documents.select("doc_id", "text").join(
        F.broadcast(bitmap), is_set, "left_semi"
    )
    return candidates.join(ids, "doc_id", "left_semi")


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a query plan literal, so reading it starts no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
