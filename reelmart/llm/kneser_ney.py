"""Interpolated modified Kneser-Ney smoothing over sorted arrays of n-grams.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
An n-gram is a column of ids: its context, nearest word first, and then the predicted word. Ids
below ``NUM_VOCAB_IDS`` index a vocabulary of frequent words, and all others are word hashes.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from reelmart.llm.arrays import find_run_starts

NUM_VOCAB_IDS = 1 << 20

_MAX_PENDING_NGRAMS = 1 << 21
_CONTEXT_BATCH_SIZE = 1 << 16


def discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts of counts 1 to 4.

    Falls back to half the count when the corpus is too small to give an estimate within range.
    """
    frequencies = np.array(counts_of_counts, float)
    count = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        estimate = count - (count + 1) * scale * frequencies[1:] / frequencies[:-1]
    return np.array(
        [0, *np.where((estimate > 0) & (estimate < count), estimate, count / 2)]
    )


def get_hashed_ids(ids: np.ndarray) -> np.ndarray:
    """Return the distinct hashed ids in sorted order."""
    return np.unique(ids[ids >= NUM_VOCAB_IDS])


def compact_ids(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Remap ``hashes`` to consecutive ids after the vocabulary. Unknown hashes share the last id."""
    compacted = ids.copy()
    is_hashed = ids >= NUM_VOCAB_IDS
    compacted[is_hashed] = NUM_VOCAB_IDS + lookup_indices(hashes, ids[is_hashed])
    return compacted


def restore_ids(ids: np.ndarray, hashes: np.ndarray) -> None:
    """Invert :func:`compact_ids` in place. ``hashes`` must cover every original hashed id."""
    is_hashed = ids >= NUM_VOCAB_IDS
    ids[is_hashed] = hashes[ids[is_hashed] - NUM_VOCAB_IDS]


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in sorted ``keys``, or ``len(keys)`` if it is missing."""
    indices = np.searchsorted(keys, values)
    if len(keys):
        indices[keys.take(indices, mode="clip") != values] = len(keys)
    return indices


def merge_ngram_counts(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more arrays of n-grams and counts into sorted distinct n-grams and totals."""

    def merge(
        pending: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.hstack, zip(*pending))
        pending.clear()
        keys = ngram_sort_keys(ngrams)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        del keys
        counts = np.add.reduceat(counts[order], starts)
        order = order[starts]
        return ngrams.take(order, axis=1), counts

    pending, num_unmerged = [], 0
    for batch in batches:
        pending.append(batch)
        num_unmerged += len(batch[1])
        if num_unmerged > _MAX_PENDING_NGRAMS:
            pending, num_unmerged = [merge(pending)], 0
    return merge(pending)


class UnigramModel:
    """The lowest-order model, built from counts of counts (0 to 4 and above) and the ``total``."""

    def __init__(self, counts_of_counts: np.ndarray, total: int) -> None:
        self.discount = discounts(counts_of_counts[1:5])
        self.total = max(total, 1)
        total_discount = counts_of_counts @ self.discount.take(
            np.arange(len(counts_of_counts)), mode="clip"
        )
        self.even_share = (
            total_discount / total if total else 1.0
        ) / counts_of_counts.sum()

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed probabilities of words with the given counts."""
        return (
            counts - self.discount.take(counts, mode="clip")
        ) / self.total + self.even_share


class NgramTable:
    """A table of sorted bigrams or trigrams. It must hold every n-gram of each of its contexts."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discount: np.ndarray
    ) -> None:
        self.hashes = get_hashed_ids(ngrams)
        self.base = NUM_VOCAB_IDS + len(self.hashes) + 1
        self.contexts, self.grams = self._parted(ngrams)
        starts = find_run_starts(self.contexts)
        self.contexts = self.contexts[starts]
        # Trailing sentinels: discounted probability 0 for unseen n-grams, backoff 1 for unseen contexts.
        self.own_share = np.zeros(len(counts) + 1)
        self.passed_share = np.ones(len(starts) + 1)
        for start in range(0, len(starts), _CONTEXT_BATCH_SIZE):
            end = min(start + _CONTEXT_BATCH_SIZE, len(starts))
            batch = slice(
                starts[start], starts[end] if end < len(starts) else len(counts)
            )
            offsets = starts[start:end] - batch.start
            batch_discounts = discount.take(counts[batch], mode="clip")
            sizes = np.diff(offsets, append=len(batch_discounts))
            totals = np.add.reduceat(counts[batch], offsets)
            self.grams[batch] += np.repeat(np.arange(start, end) * self.base, sizes)
            self.own_share[batch] = (counts[batch] - batch_discounts) / np.repeat(
                totals, sizes
            )
            self.passed_share[start:end] = (
                np.add.reduceat(batch_discounts, offsets) / totals
            )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return n-gram probabilities interpolated with those of the next lower order."""
        contexts, words = self._parted(ngrams)
        context_idx = lookup_indices(self.contexts, contexts)
        discounted_probs = self.own_share[
            lookup_indices(self.grams, context_idx * self.base + words)
        ]
        return discounted_probs + self.passed_share[context_idx] * lower_order_probs

    def _parted(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each n-gram into an integer context key and a compact word id."""
        context_keys = compact_ids(ngrams[0], self.hashes)
        for word_ids in ngrams[1:-1]:
            context_keys *= self.base
            context_keys += compact_ids(word_ids, self.hashes)
        return context_keys, compact_ids(ngrams[-1], self.hashes)


def ngram_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an integer key for each n-gram that preserves lexicographic order."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for ids in ngrams:
        compacted = compact_ids(ids, get_hashed_ids(ids))
        base = int(compacted.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += compacted
    return keys
