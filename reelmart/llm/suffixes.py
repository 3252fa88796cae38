"""Suffix encoding and task-local sorting for a sparse suffix array.

Every substring of the target length has an anchor, or minimizer: its 16-byte window with the
smallest hash. Equal substrings have the same anchor at the same offset, and adjacent substrings
usually share an anchor. Only suffixes that start at an anchor are therefore sorted, about one in
18 for 50-byte substrings. Each also stores its substrings' bytes before the anchor, so no match is
lost.

A suffix is encoded as a row of 64-bit words. Its key consists of the bytes from the anchor onwards,
the bytes before the anchor, and both lengths. Three more words hold its origin: the document,
version and byte offset.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelmart.llm.arrays import (
    HASH_MULTIPLIER,
    pack_block,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
    unpack_block,
    sliding_uint64_view,
)

ANCHOR_BYTES = 16
DOCUMENT, VERSION, PLACE = -3, -2, -1

_SCANNED_BYTES = 1 << 16
_SINGLE_SUFFIX_BATCH_SIZE = 1 << 17


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Rank rows of 64-bit words in byte order, returning the number of smaller rows for each.

    Uses Bentley and Sedgewick's three-way radix quicksort: a range is partitioned on one word of a
    pivot, and the equal partition advances to the next word. All active ranges are split at once.
    """
    n_rows, n_words = keys.shape
    ranks = np.zeros(n_rows, np.int64)
    row_ids = np.random.default_rng(0).permutation(n_rows)
    values = keys[row_ids, 0].byteswap().view(np.uint64)
    range_ids = np.zeros(n_rows, np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(row_ids):
        pivots = np.empty(len(starts), np.uint64)
        pivots[range_ids] = values
        pivots = pivots[range_ids]
        is_equal = values == pivots
        part_ids = 3 * range_ids + (2 * (values > pivots).view(np.int8) + is_equal)
        sizes = np.bincount(part_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        depths = np.repeat(depths, 3)
        starts[1::3] += sizes[0::3]
        starts[2::3] = starts[1::3] + sizes[1::3]
        depths[1::3] += 1

        is_active_range = (sizes > 1) & (depths < n_words)
        is_active_row = is_active_range[part_ids]
        tied = np.flatnonzero(is_active_row & is_equal)
        done = np.flatnonzero(~is_active_row)
        values[tied] = (
            keys[row_ids[tied], depths[part_ids[tied]]].byteswap().view(np.uint64)
        )
        ranks[row_ids[done]] = starts[part_ids[done]]
        row_ids = row_ids[is_active_row]
        values = values[is_active_row]
        range_ids = (np.cumsum(is_active_range) - 1)[part_ids[is_active_row]]
        starts = starts[is_active_range]
        depths = depths[is_active_range]
    return ranks


def is_duplicate_suffix(rows: np.ndarray) -> np.ndarray:
    """Return whether each suffix has the same key as a suffix from an earlier document."""
    ranks = multikey_quicksort(rows[:, :DOCUMENT])
    doc_ids = rows[:, DOCUMENT].copy()
    min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return min_doc_ids[ranks] < doc_ids


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash each row of words. Only the high bits are well mixed."""
    return keys.view(np.uint64) @ np.cumprod(np.full(keys.shape[1], HASH_MULTIPLIER))


def has_duplicate_hash(keys: np.ndarray) -> np.ndarray:
    """Return whether each row shares its hash with another. Duplicates are never missed."""
    hashes = hash_keys(keys)
    order = np.argsort(hashes)
    match_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_shared = np.zeros(len(keys), bool)
    is_shared[order[match_idx]] = is_shared[order[match_idx + 1]] = True
    return is_shared


def to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert rows of words to byte strings that sort in key order."""
    return np.ascontiguousarray(rows).view(f"S{8 * rows.shape[1]}").ravel()


def get_anchors(rows: np.ndarray) -> np.ndarray:
    """Return the anchor words at the start of each suffix."""
    return rows[:, : ANCHOR_BYTES // 8]


class SuffixCodec:
    """Encodes and decodes suffix rows for substrings of a fixed ``length``."""

    def __init__(self, length: int) -> None:
        if not ANCHOR_BYTES <= length <= 255:
            raise ValueError(
                f"The length must be between {ANCHOR_BYTES} and 255 bytes."
            )
        self.length = length
        self.reach = length - ANCHOR_BYTES
        self.text_bytes = length + self.reach
        self.words = -(-(self.text_bytes + 2) // 8) - DOCUMENT
        byte_idx = np.arange(8 * self.words)
        n_bytes = np.arange(length + 1)[:, None]
        self._is_after = byte_idx < n_bytes
        self._is_before = (byte_idx >= self.text_bytes - n_bytes) & (
            byte_idx < self.text_bytes
        )

    def of_texts(
        self, data: np.ndarray, offsets: np.ndarray, origins: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield suffix batches from concatenated texts. ``origins`` has three words per text."""
        for base in range(0, len(data) - self.length + 1, _SCANNED_BYTES):
            block = data[base : base + _SCANNED_BYTES + self.length - 1]
            anchors = self._anchors(block)
            ends = offsets[(offsets > base) & (offsets < base + len(block))] - base
            crossing = concat_ranges(
                ends - self.length + 1, np.full(len(ends), self.length - 1)
            )
            anchors[crossing[(crossing >= 0) & (crossing < len(anchors))]] = -1

            run_starts = find_run_starts(anchors)
            run_ends = np.append(run_starts[1:], len(anchors)) - 1
            run_starts, run_ends = (
                run_starts[anchors[run_starts] >= 0],
                run_ends[anchors[run_starts] >= 0],
            )
            anchors = anchors[run_starts].astype(np.int64)
            windows = sliding_window_view(np.pad(block, self.reach), self.text_bytes)[
                anchors
            ]
            rows = np.zeros((len(anchors), self.words), np.int64)
            rows.view(np.uint8)[:, : self.text_bytes] = np.roll(
                windows, self.length, axis=1
            )
            text_idx = np.searchsorted(offsets, base + anchors, "right") - 1
            rows[:, DOCUMENT:] = origins[text_idx]
            rows[:, PLACE] += base + anchors - offsets[text_idx]
            yield self._cut(
                rows, anchors - run_starts, run_ends + self.length - anchors
            )

    def spans(self, rows: np.ndarray) -> np.ndarray:
        """Return the (document, version, start, end) span covered by each suffix's substrings."""
        before, after = self._extents(rows)
        offsets = rows[:, PLACE]
        return np.column_stack(
            [rows[:, DOCUMENT:PLACE], offsets - before, offsets + after]
        )

    def may_overlap(self, rows: np.ndarray) -> np.ndarray:
        """Return whether each suffix may share a substring with another suffix.

        Every substring extends at least ``reach // 2`` bytes to one side of its anchor.
        """
        half = self.reach // 2
        right = self._mask(0, ANCHOR_BYTES + half)
        left = self._mask(half, ANCHOR_BYTES)
        side_keys = [
            rows[:, np.flatnonzero(mask)] & mask[mask != 0] for mask in (right, left)
        ]
        return has_duplicate_hash(side_keys[0]) | has_duplicate_hash(side_keys[1])

    def singled(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one row per substring, in bounded batches that keep equal substrings together."""
        before, after = self._extents(rows)
        offsets = np.arange(self.reach + 1)
        is_covered = (offsets[:, None] <= before) & (
            self.length - offsets[:, None] <= after
        )
        for chunk in chunk_by_size(is_covered.sum(axis=1), _SINGLE_SUFFIX_BATCH_SIZE):
            anchor_offset, row_ids = np.nonzero(is_covered[chunk])
            anchor_offset = offsets[chunk][anchor_offset]
            yield self._cut(rows[row_ids], anchor_offset, self.length - anchor_offset)

    def packed(self, rows: np.ndarray) -> bytes:
        """Serialize suffixes to a compressed block, omitting their padding."""
        before, after = self._extents(rows)
        text = rows.view(np.uint8)[self._is_used(before, after)]
        id_deltas, version_deltas = np.diff(
            rows[:, DOCUMENT:PLACE], axis=0, prepend=0
        ).T
        return pack_block(
            text, before, after, id_deltas, version_deltas, rows[:, PLACE], level=3
        )

    def unpacked(self, block: bytes) -> np.ndarray:
        """Deserialize suffixes from a block produced by :meth:`packed`."""
        text, before, after, id_deltas, version_deltas, offsets = unpack_block(block)
        rows = np.zeros((len(offsets), self.words), np.int64)
        row_bytes = rows.view(np.uint8)
        row_bytes[self._is_used(before, after)] = text
        row_bytes[:, self.text_bytes], row_bytes[:, self.text_bytes + 1] = before, after
        rows[:, DOCUMENT:] = np.column_stack(
            [id_deltas.cumsum(), version_deltas.cumsum(), offsets]
        )
        return rows

    def _anchors(self, block: np.ndarray) -> np.ndarray:
        """Return each substring's anchor position in the block, taking the leftmost on a tie."""
        words = sliding_uint64_view(block)
        hashes = words[:-8] * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes += words[8:]
        hashes *= HASH_MULTIPLIER
        hashes &= np.uint64(0xFFFFFFFF << 32)
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, self.reach + 1 - window_size):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size += step
        return hashes.astype(np.int32)

    def _extents(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_bytes = rows.view(np.uint8)
        return (
            row_bytes[:, self.text_bytes].copy(),
            row_bytes[:, self.text_bytes + 1].copy(),
        )

    def _is_used(self, before: np.ndarray | int, after: np.ndarray | int) -> np.ndarray:
        return self._is_before.take(before, axis=0) | self._is_after.take(after, axis=0)

    def _mask(self, before: np.ndarray | int, after: np.ndarray | int) -> np.ndarray:
        return self._is_used(before, after).view(np.int64) * 0xFF

    def _cut(
        self, rows: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Truncate each suffix in place to the bytes in ``[anchor - before, anchor + after)``."""
        rows[:, :DOCUMENT] &= self._mask(before, after)[:, :DOCUMENT]
        row_bytes = rows.view(np.uint8)
        row_bytes[:, self.text_bytes], row_bytes[:, self.text_bytes + 1] = before, after
        return rows
