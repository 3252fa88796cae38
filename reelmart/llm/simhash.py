"""Near-duplicate detection using SimHash and a segment-popcount embedding.

Each fingerprint is split into 32 two-bit segments, whose popcounts are its coordinates on a grid.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower
bound on their fingerprints' Hamming distance. A range join finds candidate pairs: each side is
expanded to the cells within half the distance, with the cell as the join key. Candidates are then
verified by exact Hamming distance.

Segments are short to keep the grid sparse. Two unrelated fingerprints share a cell with a
probability of about one in 2 ** 45; with eight segments it would be one in 2 ** 19.
"""

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import sizes_to_offsets, chunk_texts
from reelmart.llm.rows import identity, filter_by_identity, text_or_empty
from reelmart.operators.components import component_labels, relabel
from reelmart.operators.joins import lookup_join
from reelmart.runtime import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_CHUNK_BYTES = 1 << 18
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
_BYTE_LOW_BIT_MASK = np.uint64(0x0101010101010101)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and
    are matched normally. A row with a null id can connect other rows, but ``component_id`` is null
    only if every id in the component is null. Rows that share an id are each matched on their own
    text.
    """
    grouped = _assign_components(documents, shingle_words, max_distance)
    min_ids = grouped.groupBy("component").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    # Avoid a broadcast: there are nearly as many components as documents, despite the small stored size.
    members = lookup_join(grouped, min_ids.hint("merge"), "component")
    return members.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, the one with the smallest id, per :func:`find_near_duplicate_groups` group."""
    grouped = _assign_components(documents, shingle_words, max_distance)
    representatives = (
        grouped.groupBy("component").agg(F.min("identity")).drop("component")
    )
    return filter_by_identity(documents, representatives)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a non-null text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def build_shingles(text: bytes) -> list[bytes]:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        return list(map(b" ".join, zip(*shifted)))

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            shingled = [build_shingles(text) for text in texts[chunk].to_pylist()]
            hashes = map(
                xxhash.xxh64_intdigest, chain.from_iterable(shingled), repeat(HASH_SEED)
            )
            counts = np.array([len(shingles) for shingles in shingled])
            fingerprints[chunk] = _majority_bits(np.fromiter(hashes, np.uint64), counts)
        return pa.array(fingerprints)

    return simhash(text.cast("binary"))


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct fingerprint pairs ``a`` < ``b`` within Hamming distance ``max_distance``."""
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cell", _segment_popcounts())
    )
    left = _explode_neighbour_cells(points, (max_distance + 1) // 2).toDF("a", "cell")
    right = _explode_neighbour_cells(points, max_distance // 2).toDF("b", "cell")
    is_similar = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # Avoid a broadcast: Spark's size estimate ignores that each point explodes to dozens of cells.
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter("a < b").filter(is_similar).select("a", "b").distinct()


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(identity().alias("identity"), simhash))
    labels = component_labels(find_similar_pairs(fingerprints, max_distance))
    grouped = materialize(relabel(fingerprints, "fingerprint", labels, "component"))
    release(fingerprints, labels)
    return grouped


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of the hashes of each group, with sizes from ``counts``."""
    offsets = sizes_to_offsets(counts)
    # One addition counts a bit position in all eight bytes at once, for up to 255 hashes.
    splits = np.union1d(offsets, np.arange(0, len(hashes), 255))
    votes = np.zeros((len(splits), 64), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            hashes >> np.uint64(bit) & _BYTE_LOW_BIT_MASK, splits[:-1]
        )
        votes[1:, bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    totals = np.diff(votes.cumsum(axis=0)[np.searchsorted(splits, offsets)], axis=0)
    return np.packbits(2 * totals > counts[:, None], bitorder="little").view("<i8")


def _segment_popcounts() -> Column:
    """Replace each two-bit segment of the fingerprint with its popcount."""
    low = F.col("fingerprint").bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _explode_neighbour_cells(points: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into one row per cell within Manhattan distance ``radius``."""
    moves = [(0, 0), *((shift, step) for shift in range(0, 64, 2) for step in (-1, 1))]
    exploded_moves = F.expr(f"inline(array({', '.join(map(str, moves))}))").alias(
        "shift", "step"
    )
    for hop in range(radius):
        points = (
            points.select("*", exploded_moves)
            .withColumn("bits", F.expr("shiftrightunsigned(cell, shift) & 3"))
            .filter("bits + step BETWEEN 0 AND 2")
            .selectExpr(
                "fingerprint", "cell ^ shiftleft(bits ^ (bits + step), shift) AS cell"
            )
        )
        points = points.distinct() if hop else points
    return points
