"""Find benchmark passages in documents using q-gram filtering and banded alignment.

If a passage of m characters occurs with at most k edits, at least m + 1 - q * (k + 1) of its
q-grams are preserved, and they lie within k + 1 adjacent diagonals of the alignment matrix.
Counting shared q-grams in overlapping diagonal bands therefore filters out nearly all text with no
false negatives. The remaining candidates are aligned. See Rasmussen, Stoye and Myers, "Efficient
q-gram filters for finding all epsilon-matches over a given length" (2006).

An excerpt can start anywhere, so the same bound and alignment apply to every window along a band.
To support this, each passage is indexed with margins that cover every window centred in it.

The benchmark is sent to the executors in blocks of bounded size, so no document is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    HASH_MULTIPLIER,
    casefold_characters,
    build_list_array,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
    chunk_texts,
    sliding_uint64_view,
)
from reelmart.llm.rows import sanitise_utf8
from reelmart.runtime import materialize, release

BLOCK_CHARS = 1 << 21

_LEAKS_SCHEMA = "array<struct<item_id: long, passage: int, edits: int, end: long>>"
_CHUNK_BYTES = 1 << 20
_HIT_BATCH_SIZE = 1 << 16
_BAND_BATCH_SIZE = 1 << 12

# A hit is bit-packed into one integer: passage, then diagonal, then offset from the margin start.
_OFFSET_BITS = 11
_DIAGONAL_BITS = 31
_NUM_OFFSETS = 1 << _OFFSET_BITS
_MAX_PASSAGE_LENGTH = _NUM_OFFSETS // 2


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds that define a benchmark leak.

    Texts are lowercased and word separators are collapsed to one blank. Each item is split into
    equal passages of at most ``passage_chars``. A passage leaks if a document contains all of it,
    or any window of ``window_chars`` consecutive item characters centred in it. An excerpt of that
    length is therefore found wherever it starts. A passage or window may differ by ``edit_rate``
    of its length, capped so that at least one q-gram is preserved. Items under ``min_chars``,
    such as "yes", are too short to indicate contamination and never match.
    """

    edit_rate: float = 0.1
    q: int = 7
    passage_chars: int = 128
    min_chars: int = 24
    window_chars: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.q <= min(8, self.min_chars, self.passage_chars // 2):
            raise ValueError(
                "q must be between 1 and 8, and fit into the shortest passage."
            )
        if self.passage_chars > _MAX_PASSAGE_LENGTH:
            raise ValueError(
                f"Passages can have at most {_MAX_PASSAGE_LENGTH} characters."
            )
        if not self.q <= self.window_chars <= _MAX_PASSAGE_LENGTH:
            raise ValueError(
                f"Windows must have between q and {_MAX_PASSAGE_LENGTH} characters."
            )

    def bounds(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum edits and minimum shared q-grams for matches of the given lengths."""
        num_qgrams = lengths - self.q + 1
        uncapped_edits = (lengths * self.edit_rate + 1e-9).astype(np.int64)
        max_edits = np.minimum(uncapped_edits, (num_qgrams - 1) // self.q)
        return max_edits, num_qgrams - self.q * max_edits


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``leaks`` of ``benchmark`` items (``item_id``, ``text``).

    A leak holds the ``item_id``, the zero-based ``passage`` index, the minimum number of ``edits``
    and the ``end`` character offset of the first such match. If the full passage does not match,
    the last two refer to its best window. Null and empty texts on either side match nothing.
    Ids are only passed through; a duplicate document is searched again, and a duplicate item is
    reported once. Every ``block_chars`` characters of benchmark cost one pass over the documents.
    """
    df = documents.select("doc_id", sanitise_utf8().alias("text"))
    return _with_leaks(df, benchmark, config, block_chars).drop("text")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, keeping all columns."""
    df = documents.select(F.struct("*").alias("row"), sanitise_utf8().alias("text"))
    leaks_df = _with_leaks(df, benchmark, config, BLOCK_CHARS)
    return leaks_df.filter(F.size("leaks") == 0).select("row.*")


def _with_leaks(
    df: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitise_utf8().alias("text")
    )
    items_df = materialize(items_df.distinct())
    num_blocks = -(
        -(items_df.select(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    )
    base_df = df = df.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    for block_idx in range(num_blocks):
        if block_idx:
            previous_df, base_df = base_df, materialize(df)
            release(previous_df)
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        )
        block_leaks = _build_leaks_column(block_df.toArrow(), config)
        df = base_df.withColumn("leaks", F.array_sort(F.concat("leaks", block_leaks)))
    release(items_df)
    return df


def _build_leaks_column(items: pa.Table, config: MatchConfig) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _PassageIndex(items, config)
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                yield index.search(texts[chunk].to_pylist())

    return search("text")


def _normalise_texts(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points, each text's start and end, and the original offsets."""
    codes, bounds = casefold_characters(texts)
    keep_mask = codes > 0
    keep_mask[1:] |= codes[:-1] > 0
    positions = np.flatnonzero(keep_mask)
    new_bounds = np.searchsorted(positions, bounds)
    original_offsets = positions - np.repeat(bounds[:-1], np.diff(new_bounds))
    return (
        codes[positions],
        new_bounds[:-1],
        np.maximum(new_bounds[1:] - 1, new_bounds[:-1]),
        original_offsets,
    )


def _find_candidate_bands(
    hits: np.ndarray, starts: np.ndarray, max_edits: np.ndarray, min_hits: np.ndarray
) -> np.ndarray:
    """Return (text, passage, first diagonal) for each band with enough hits for its passage."""
    diagonals = hits >> _OFFSET_BITS
    # Prefilter with the loosest bound of any passage, since that needs no lookups.
    lead_diagonals = diagonals[min_hits.min() - 1 :]
    first_hit = np.flatnonzero(
        lead_diagonals - diagonals[: len(lead_diagonals)] <= max_edits.max()
    )
    passage_idx = diagonals[first_hit] >> _DIAGONAL_BITS
    last_hit = first_hit + min_hits[passage_idx] - 1
    width = diagonals.take(last_hit, mode="clip") - diagonals[first_hit]
    first_hit = first_hit[(last_hit < len(hits)) & (width <= max_edits[passage_idx])]
    diagonal = diagonals[first_hit] % (1 << _DIAGONAL_BITS) - _NUM_OFFSETS
    text_idx = (
        np.searchsorted(starts, diagonal + hits[first_hit] % _NUM_OFFSETS, "right") - 1
    )
    bands = np.stack(
        [text_idx, diagonals[first_hit] >> _DIAGONAL_BITS, diagonal], axis=1
    )
    return bands[np.diff(bands, axis=0, prepend=-1).any(axis=1)]


def _iter_alignment_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of rows small enough to align together, transposed into columns."""
    for start in range(0, len(rows), _BAND_BATCH_SIZE):
        yield rows[start : start + _BAND_BATCH_SIZE].T


class _PassageIndex:
    """An inverted q-gram index over benchmark passages and their margins."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.q = config.q
        self.window = config.window_chars
        self.codes, starts, ends, _ = _normalise_texts(items["text"].to_pylist())
        sizes = ends - starts
        num_passages = np.where(
            sizes >= config.min_chars, -(-sizes // config.passage_chars), 0
        )
        item_idx = np.repeat(np.arange(len(num_passages)), num_passages)
        self.item_ids = items["item_id"].combine_chunks().take(item_idx)
        self.numbers = concat_ranges(0, num_passages)
        self.starts = (
            starts[item_idx] + sizes[item_idx] * self.numbers // num_passages[item_idx]
        )
        self.lengths = (
            starts[item_idx]
            + sizes[item_idx] * (self.numbers + 1) // num_passages[item_idx]
            - self.starts
        )

        self.budgets, self.needed_hits = config.bounds(self.lengths)
        self.window_budgets, self.window_hits = config.bounds(
            np.full(len(item_idx), self.window)
        )

        self.margin_starts = np.maximum(
            self.starts - self.window // 2, starts[item_idx]
        )
        margin_ends = np.minimum(
            self.starts + self.lengths + (self.window - 1) // 2, ends[item_idx]
        )
        self.extents = margin_ends - self.margin_starts
        num_qgrams = self.extents - self.q + 1

        self.slot_bits = min(int(num_qgrams.sum()).bit_length() + 4, 23)
        passage_idx = np.repeat(np.arange(len(num_qgrams)), num_qgrams)
        offset = concat_ranges(0, num_qgrams)
        slots = self._slots(self.codes)[self.margin_starts[passage_idx] + offset]
        first_diagonal = (passage_idx << _DIAGONAL_BITS) + _NUM_OFFSETS - offset
        self.entries = (first_diagonal << _OFFSET_BITS | offset)[np.argsort(slots)]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = sizes_to_offsets(self.slot_sizes).astype(np.int32)

    def search(self, texts: list[str]) -> pa.ListArray:
        """Return the leaks found in each text."""
        codes, starts, ends, original_offsets = _normalise_texts(texts)
        passage_bands, window_bands = self._promising_bands(codes, starts)
        matches = [np.empty((4, 0), np.int64)]
        matches += self._whole_matches(codes, starts, ends, passage_bands)
        text_idx, passage_idx, _, _ = np.concatenate(matches, axis=1)
        pair_keys = window_bands[:, 0] << _DIAGONAL_BITS | window_bands[:, 1]
        is_unmatched = ~np.isin(pair_keys, text_idx << _DIAGONAL_BITS | passage_idx)
        matches += self._window_matches(codes, starts, ends, window_bands[is_unmatched])
        matches = np.concatenate(matches, axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        text_idx, passage_idx, edits, end = matches[
            :, find_run_starts(matches[0] << _DIAGONAL_BITS | matches[1])
        ]
        return build_list_array(
            text_idx,
            len(texts),
            item_id=self.item_ids.take(passage_idx),
            passage=self.numbers[passage_idx].astype(np.int32),
            edits=edits.astype(np.int32),
            end=original_offsets[end - 1] + 1,
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add hits, so no match is missed."""
        code_bytes = np.concatenate(
            [(codes ^ codes >> 8).astype(np.uint8), np.zeros(7, np.uint8)]
        )
        hashes = sliding_uint64_view(code_bytes) * (
            HASH_MULTIPLIER << np.uint64(64 - 8 * self.q)
        )
        hashes >>= np.uint64(64 - self.slot_bits)
        return hashes.view(np.int64)

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted q-gram hits for chunks of text that overlap by more than a match length."""
        slots = self._slots(codes)
        sizes = self.slot_sizes[slots]
        positions = np.flatnonzero(sizes > 0)
        entry_starts = self.slot_starts[slots[positions]]
        sizes = sizes[positions]
        overlap = 2 * self.extents.max(initial=0)
        for chunk in chunk_by_size(sizes, _HIT_BATCH_SIZE):
            extended_chunk = slice(chunk.start, chunk.stop + overlap)
            hits = self.entries[
                concat_ranges(entry_starts[extended_chunk], sizes[extended_chunk])
            ]
            hits += np.repeat(
                positions[extended_chunk] << _OFFSET_BITS, sizes[extended_chunk]
            )
            hits.sort()
            yield hits

    def _promising_bands(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate bands for full-passage matches and for window matches."""
        passage_bands = [np.empty((0, 3), np.int64)]
        window_bands = [np.empty((0, 3), np.int64)]
        for hits in self._hits(codes):
            passage_bands.append(
                _find_candidate_bands(hits, starts, self.budgets, self.needed_hits)
            )
            window_bands.append(
                _find_candidate_bands(
                    hits, starts, self.window_budgets, self.window_hits
                )
            )
        return np.concatenate(passage_bands), np.concatenate(window_bands)

    def _whole_matches(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, passage, edits, end) arrays for the full-passage matches in the bands."""
        for text_idx, passage_idx, diagonal in _iter_alignment_batches(bands):
            passage_starts = self.starts[passage_idx]
            max_edits = self.budgets[passage_idx]
            diagonal = diagonal + passage_starts - self.margin_starts[passage_idx]
            pattern_args = passage_starts, self.lengths[passage_idx], max_edits.max()
            edits, end = self._align(
                codes, starts[text_idx], ends[text_idx], diagonal, *pattern_args
            )
            yield np.stack([text_idx, passage_idx, edits, end])[:, edits <= max_edits]

    def _window_matches(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, passage, edits, end) arrays for the window matches in the bands."""
        for batch in _iter_alignment_batches(
            bands[self.extents[bands[:, 1]] >= self.window]
        ):
            windows = self._promising_windows(codes, *batch)
            for (
                text_idx,
                passage_idx,
                diagonal,
                window_starts,
            ) in _iter_alignment_batches(windows):
                max_edits = self.window_budgets[0]
                pattern_args = (
                    window_starts,
                    np.full(len(window_starts), self.window),
                    max_edits,
                )
                edits, end = self._align(
                    codes, starts[text_idx], ends[text_idx], diagonal, *pattern_args
                )
                yield np.stack([text_idx, passage_idx, edits, end])[
                    :, edits <= max_edits
                ]

    def _promising_windows(
        self,
        codes: np.ndarray,
        text_idx: np.ndarray,
        passage_idx: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Return (text, passage, diagonal, start) for each window with enough hits in its band."""
        extent = self.extents[passage_idx].max()
        max_edits = self.window_budgets[0]
        offsets = np.arange(extent + max_edits)[:, None]
        text_codes = codes.take(diagonal + offsets, mode="clip")
        pattern_codes = self.codes.take(
            self.margin_starts[passage_idx] + offsets[:extent], mode="clip"
        )
        num_qgrams = extent - self.q + 1
        qgrams_per_window = self.window - self.q + 1
        is_hit = np.zeros((num_qgrams + 1, len(passage_idx)), bool)
        for shift in range(max_edits + 1):
            is_equal = text_codes[shift : shift + extent] == pattern_codes
            is_hit[1:] |= np.all(
                [is_equal[n : n + num_qgrams] for n in range(self.q)], axis=0
            )
        cum_hits = is_hit.cumsum(axis=0, dtype=np.int16)
        is_candidate = (
            cum_hits[qgrams_per_window:] - cum_hits[:-qgrams_per_window]
            >= self.window_hits[0]
        )
        is_candidate &= (
            offsets[: len(is_candidate)] + self.window <= self.extents[passage_idx]
        )
        offset, band_idx = np.nonzero(is_candidate)
        window_starts = self.margin_starts[passage_idx[band_idx]] + offset
        return np.stack(
            [
                text_idx[band_idx],
                passage_idx[band_idx],
                diagonal[band_idx] + offset,
                window_starts,
            ],
            axis=1,
        )

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        diagonal: np.ndarray,
        pattern_starts: np.ndarray,
        lengths: np.ndarray,
        band_radius: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's banded edit distance around its diagonal, and the match end."""
        band = np.arange(2 * band_radius + 1, dtype=np.int16)[:, None]
        positions = (
            diagonal - band_radius + np.arange(lengths.max() + 2 * band_radius)[:, None]
        )
        in_bounds = (positions >= starts) & (positions < ends)
        text_codes = np.where(
            in_bounds, codes.take(positions, mode="clip").astype(np.int32), -1
        )
        pattern_codes = self.codes.take(
            pattern_starts + positions - positions[0], mode="clip"
        )

        costs = np.zeros((len(band), len(pattern_starts)), np.int16)
        for row in range(lengths.max()):
            next_costs = costs + (
                text_codes[row : row + len(band)] != pattern_codes[row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            with_insertions = np.minimum.accumulate(next_costs - band) + band
            costs = np.where(row < lengths, with_insertions, costs)
        end = diagonal - band_radius + lengths + costs.argmin(axis=0)
        return costs.min(axis=0), np.minimum(end, ends)
