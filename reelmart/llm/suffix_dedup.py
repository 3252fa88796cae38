"""Exact substring deduplication across documents using a range-partitioned suffix array.

Sampled splitters partition the suffixes into buckets. Each bucket is sorted with multikey
quicksort to group equal substrings, and the substrings at either end of a bucket are compared with
those across the boundary. Hashes only filter out suffixes that cannot match before the sort;
matches are always compared byte for byte, so the result is exact.

The suffix array is sparse; see :mod:`reelmart.llm.suffixes`. Each task deduplicates locally before
the shuffle. To handle skew, suffixes with a hot anchor are expanded into individual substrings, so
that splitters can fall between them, and even between occurrences of the same substring.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    build_list_array,
    sizes_to_offsets,
    pack_block,
    chunk_by_size,
    concat_ranges,
    iter_rows,
    runs,
    chunk_texts,
    unpack_block,
    to_utf8_bytes,
)
from reelmart.llm.rows import coalesce_id, has_unique_ids, text_or_empty
from reelmart.llm.sampling import take_smallest
from reelmart.llm.suffixes import (
    ANCHOR_BYTES,
    DOCUMENT,
    SuffixCodec,
    get_anchors,
    to_byte_strings,
    is_duplicate_suffix,
    hash_keys,
    has_duplicate_hash,
)
from reelmart.operators.joins import lookup_join
from reelmart.runtime import freeing_shuffles, materialize, release

MIN_LENGTH = 50
BUCKET_BYTES = 1 << 22

_SAMPLES_PER_BUCKET = 256
_FEWEST_SAMPLES_PER_RANGE = 16
_MOST_SAMPLES = 1 << 18
_ROUTED_ROWS = 1 << 18
_PORTION_BYTES = 1 << 22
_TEXT_KEY = ["key", "version"]


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs in a
    document with a smaller id. Substrings are matched on the original input and never cross
    documents. Spans are maximal ``[start, end)`` ranges; they may split a character, so ``kept``
    is binary.

    Null text is treated as empty and a null id as the largest id. Rows that share an id are not
    deduplicated against each other. A bucket holds the suffixes of about ``bucket_bytes`` of text.
    """
    codec = SuffixCodec(min_length)
    texts = _with_document_keys(documents)
    partitioner = _draw_buckets(texts, codec, bucket_bytes)
    with freeing_shuffles(documents.sparkSession):
        candidates = materialize(
            _find_duplicate_spans(_partition_suffixes(texts, partitioner), partitioner)
        )

    at_boundary = candidates.filter(F.col("boundary").isNotNull())
    earliest = at_boundary.groupBy("boundary").agg(F.min("key").alias("earliest"))
    cross_bucket = (
        lookup_join(at_boundary, earliest, "boundary")
        .filter("key > earliest")
        .drop("earliest")
    )
    duplicates = candidates.filter(F.col("boundary").isNull()).unionByName(cross_bucket)
    spans = duplicates.groupBy(*_TEXT_KEY).agg(F.collect_set("span").alias("spans"))
    return (
        lookup_join(texts, spans, _TEXT_KEY)
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def _with_document_keys(documents: DataFrame) -> DataFrame:
    """Return the texts with a sort ``key`` and a ``version`` that disambiguates duplicate keys."""
    text = text_or_empty().cast("binary")
    version = F.lit(0).cast("long") if has_unique_ids(documents) else F.xxhash64(text)
    return documents.select(
        F.col("doc_id").cast("long"),
        coalesce_id().alias("key"),
        version.alias("version"),
        text.alias("text"),
    )


def _build_origins(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [batch["key"], batch["version"], np.zeros(len(batch), np.int64)]
    )


def _sample_suffixes(
    texts: DataFrame, codec: SuffixCodec, interval: float
) -> tuple[np.ndarray, float]:
    """Return a bounded, sorted sample of substrings and the bytes of text each one represents."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), origins = to_utf8_bytes(batch["text"]), _build_origins(
                batch
            )
            rng = np.random.default_rng(
                [len(data), *origins[:1].view(np.uint64).ravel()]
            )
            starts = rng.integers(
                0, max(len(data), 1), rng.poisson(len(data) / interval)
            )
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + codec.length <= offsets[text_idx + 1]
            starts = starts[in_bounds]
            text_idx = text_idx[in_bounds]
            origins = np.column_stack(
                [origins[text_idx, :2], starts - offsets[text_idx]]
            )
            lengths = np.full(len(starts), codec.length)
            substrings = data[concat_ranges(starts, lengths)]
            for rows in codec.of_texts(substrings, sizes_to_offsets(lengths), origins):
                serialized = pa.array([row.tobytes() for row in rows], pa.binary())
                yield pa.record_batch(
                    {"luck": rng.random(len(rows)), "row": serialized}
                )

    candidates = materialize(
        texts.drop("doc_id").mapInArrow(sample_partition, "luck double, row binary")
    )
    sample = take_smallest(candidates, _MOST_SAMPLES, F.col("luck")).toArrow()
    release(candidates)
    rows = np.frombuffer(b"".join(sample["row"].to_pylist()), np.int64).reshape(
        -1, codec.words
    )
    fraction = sample["luck"].to_numpy().max() if len(sample) == _MOST_SAMPLES else 1.0
    return rows[np.argsort(to_byte_strings(rows))], interval / fraction


@dataclass(frozen=True)
class _RangePartitioner:
    """Assigns suffixes to buckets using sorted ``splitters`` as range bounds.

    ``crowded`` holds the sorted hashes of hot anchors. The sample size limits the number of ranges.
    If that makes them too large for one bucket, each is hash-partitioned into ``slices`` buckets,
    keeping equal substrings together.
    """

    suffixes: SuffixCodec
    splitters: np.ndarray
    crowded: np.ndarray
    slices: int

    def is_crowded(self, rows: np.ndarray) -> np.ndarray:
        """Return whether each suffix has a hot anchor and must be expanded before the shuffle."""
        hashes = hash_keys(get_anchors(rows))
        return self.crowded.searchsorted(hashes) < self.crowded.searchsorted(
            hashes, "right"
        )

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket id of each suffix."""
        range_ids = np.searchsorted(
            to_byte_strings(self.splitters), to_byte_strings(rows), "right"
        )
        hashes = hash_keys(get_anchors(rows))
        is_hot = self.is_crowded(rows)
        hashes[is_hot] = hash_keys(rows[is_hot, :DOCUMENT])
        return (
            range_ids * self.slices
            + (hashes >> np.uint64(32)).view(np.int64) % self.slices
        )

    def boundaries(self, bucket: int) -> np.ndarray:
        """Return the distinct keys of a bucket's lower and upper splitters."""
        range_id = bucket // self.slices
        return np.unique(
            self.splitters[max(range_id - 1, 0) : range_id + 1, :DOCUMENT], axis=0
        )


def _draw_buckets(
    texts: DataFrame, codec: SuffixCodec, bucket_bytes: int
) -> _RangePartitioner:
    sample, interval = _sample_suffixes(
        texts, codec, bucket_bytes / _SAMPLES_PER_BUCKET
    )
    anchor_hashes, anchor_idx, counts = np.unique(
        hash_keys(get_anchors(sample)), return_inverse=True, return_counts=True
    )
    is_hot = counts >= _FEWEST_SAMPLES_PER_RANGE
    # An expanded substring takes as much space as a suffix that represents many substrings.
    weights = np.where(is_hot[anchor_idx], codec.reach // 2 + 1, 1)
    slices = int(np.ceil(_FEWEST_SAMPLES_PER_RANGE * interval / bucket_bytes))
    splitter_idx = [
        chunk.start
        for chunk in chunk_by_size(weights, int(slices * bucket_bytes / interval))[1:]
    ]
    splitters = sample[splitter_idx]
    splitters[~is_hot[anchor_idx[splitter_idx]], ANCHOR_BYTES // 8 :] = 0
    return _RangePartitioner(codec, splitters, anchor_hashes[is_hot], slices)


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate suffix batches to at least ``_ROUTED_ROWS`` rows; the last may be smaller."""
    pending, row_count = [], 0
    for rows in batches:
        pending.append(rows)
        row_count += len(rows)
        if row_count >= _ROUTED_ROWS:
            rows = np.concatenate(pending)
            pending = []
            row_count = 0
            yield rows
    if row_count:
        yield np.concatenate(pending)


def _partition_suffixes(texts: DataFrame, partitioner: _RangePartitioner) -> DataFrame:
    """Return suffix blocks per ``bucket``, plus ``settled`` blocks of map-side duplicate spans."""
    codec = partitioner.suffixes

    def build_block_batch(
        blocks: dict[int, bytes], is_resolved: bool
    ) -> pa.RecordBatch:
        columns = [list(blocks), [is_resolved] * len(blocks), list(blocks.values())]
        fields = {"bucket": pa.int64(), "settled": pa.bool_(), "block": pa.binary()}
        return pa.record_batch(columns, schema=pa.schema(fields))

    def deduplicate_locally(
        rows: np.ndarray, resolved: list[pa.RecordBatch]
    ) -> np.ndarray:
        candidates = np.flatnonzero(has_duplicate_hash(rows[:, :DOCUMENT]))
        duplicates = candidates[is_duplicate_suffix(rows[candidates])]
        if len(duplicates):
            spans = _merge_spans(codec.spans(rows[duplicates]))
            # Resolved spans are only passed through, so they can go to any bucket.
            range_id = hash(tuple(spans[0].tolist())) % (len(partitioner.splitters) + 1)
            resolved.append(
                build_block_batch(
                    {range_id * partitioner.slices: pack_block(*spans.T)}, True
                )
            )
        return np.delete(rows, duplicates, axis=0)

    def pack_by_bucket(rows: np.ndarray) -> pa.RecordBatch:
        bucket_ids = partitioner.of(rows)
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        blocks = {
            bucket_ids[run.start]: codec.packed(rows[order[run]])
            for run in runs(bucket_ids)
        }
        return build_block_batch(blocks, False)

    def route_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix_batches = (
            rows
            for batch in batches
            for rows in codec.of_texts(
                *to_utf8_bytes(batch["text"]), _build_origins(batch)
            )
        )
        for rows in _coalesce_batches(suffix_batches):
            resolved = []
            rows = deduplicate_locally(rows, resolved)
            is_hot = partitioner.is_crowded(rows)
            hot_rows, rows = rows[is_hot], rows[~is_hot]
            yield pack_by_bucket(rows)
            for substrings in codec.singled(hot_rows):
                yield pack_by_bucket(deduplicate_locally(substrings, resolved))
            yield from resolved

    return texts.drop("doc_id").mapInArrow(
        route_suffixes, "bucket long, settled boolean, block binary"
    )


def _find_duplicate_spans(
    blocks: DataFrame, partitioner: _RangePartitioner
) -> DataFrame:
    """Return duplicate spans, plus each bucket's first occurrences of its ``boundary`` substrings.

    Each ``span`` is packed into a long, with the start in the high 32 bits and the end in the low.
    """
    codec = partitioner.suffixes

    def build_span_batch(
        spans: np.ndarray, boundary: bytes | None = None
    ) -> pa.RecordBatch:
        key, version, start, end = spans.T.copy()
        boundaries = pa.repeat(pa.scalar(boundary, pa.binary()), len(spans))
        columns = [key, version, start << 32 | end, boundaries]
        return pa.record_batch(columns, [*_TEXT_KEY, "span", "boundary"])

    def search_bucket(bucket: int, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A substring that is unique in this bucket may still have duplicates across the boundary.
        for key in partitioner.boundaries(bucket):
            candidates = rows[rows[:, 0] == key[0]]
            matches = candidates[(candidates[:, :DOCUMENT] == key).all(axis=1)]
            yield build_span_batch(
                codec.spans(matches[~is_duplicate_suffix(matches)]), key.tobytes()
            )
        rows = rows[codec.may_overlap(rows)]
        is_duplicate = is_duplicate_suffix(rows)
        spans = [codec.spans(rows[is_duplicate])]
        rows = rows[~is_duplicate]
        for substrings in codec.singled(rows[codec.may_overlap(rows)]):
            substrings = substrings[has_duplicate_hash(substrings[:, :DOCUMENT])]
            spans.append(
                _merge_spans(codec.spans(substrings[is_duplicate_suffix(substrings)]))
            )
        yield build_span_batch(_merge_spans(np.concatenate(spans)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, is_resolved), group in groupby(
            iter_rows(batches), itemgetter(0, 1)
        ):
            group = map(itemgetter(2), group)
            if is_resolved:
                yield from (
                    build_span_batch(np.column_stack(unpack_block(block)))
                    for block in group
                )
            else:
                yield from search_bucket(
                    bucket, np.concatenate([*map(codec.unpacked, group)])
                )

    partitioned = blocks.repartition("bucket").sortWithinPartitions("bucket", "settled")
    return partitioned.mapInArrow(
        search_partition, "key long, version long, span long, boundary binary"
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (document, version, start, end) rows and merge overlapping or adjacent spans."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    is_new_text = np.ones(len(spans), bool)
    is_new_text[1:] = (spans[1:, :2] != spans[:-1, :2]).any(axis=1)
    # Offset each text past the previous one so that a single running maximum works for all texts.
    offsets = np.cumsum(is_new_text) << 32
    max_end = np.maximum.accumulate(offsets + spans[:, 3]) - offsets
    is_new_span = is_new_text | (spans[:, 2] > np.roll(max_end, 1))
    return np.column_stack([spans[is_new_span, :3], max_end[np.roll(is_new_span, -1)]])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _PORTION_BYTES):
            rows = batch[chunk]
            data, offsets = to_utf8_bytes(rows["text"])
            span_counts = rows["spans"].value_lengths().fill_null(0).to_numpy()
            text_idx = np.repeat(np.arange(len(rows)), span_counts)
            start, end = np.divmod(rows["spans"].flatten().to_numpy(), 1 << 32)
            text_idx, _, start, end = _merge_spans(
                np.column_stack([text_idx, text_idx, start, end])
            ).T.copy()

            kept = np.delete(
                data, concat_ranges(offsets[text_idx] + start, end - start)
            )
            n_removed = np.bincount(text_idx, end - start, len(rows)).astype(np.int64)
            buffers = [
                None,
                pa.py_buffer(offsets - sizes_to_offsets(n_removed)),
                pa.py_buffer(kept),
            ]
            kept_texts = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": build_list_array(
                        text_idx, len(rows), start=start, end=end
                    ),
                    "kept": kept_texts.cast(pa.binary()),
                }
            )
