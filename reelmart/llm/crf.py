"""A linear-chain conditional random field (CRF) for binary word tagging."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import HASH_MULTIPLIER, casefold_characters, find_run_starts

FEATURE_BITS = 22

_MAX_SCORE = 30.0
_LBFGS_HISTORY_SIZE = 8


class WordBatch:
    """A batch of texts tokenised into a flat word sequence: lowercased runs of letters and digits."""

    def __init__(self, texts: list[str]) -> None:
        codes, self.text_starts = casefold_characters(texts)
        boundaries = np.flatnonzero(np.diff(codes > 0, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.is_first = np.zeros(len(self.text), bool)
        self.is_first[find_run_starts(self.text)] = True

        # Polynomial prefix sums give the hash of any substring with one subtraction.
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(codes), HASH_MULTIPLIER)) * codes, out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(codes), inverse))

    def forms(self) -> list[np.ndarray]:
        """Hash each word and its five- and four-character prefixes, which approximate its stem."""
        stems = [
            self._hash(self.starts, np.minimum(self.starts + n, self.ends), n)
            for n in (5, 4)
        ]
        return [self._hash(self.starts, self.ends, 0), *stems]

    def neighbours(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next word's value for each word, or 0 at a text boundary."""
        prev_values = np.roll(values, 1)
        next_values = np.roll(values, -1)
        prev_values[self.is_first] = next_values[np.roll(self.is_first, -1)] = 0
        return prev_values, next_values

    def features(self) -> np.ndarray:
        """Return hashed feature ids for each word's forms, suffix and adjacent words."""
        forms = self.forms()
        suffix = self._hash(np.maximum(self.ends - 4, self.starts), self.ends, 1)
        prev_word, next_word = self.neighbours(forms[0])
        hashes = np.stack(
            [
                *forms,
                suffix,
                (prev_word + 2) * HASH_MULTIPLIER,
                (next_word + 3) * HASH_MULTIPLIER,
            ]
        )
        return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)

    def spans(
        self, is_positive: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and start and end character offsets of each run of positive tags."""
        prev_positive, next_positive = self.neighbours(is_positive)
        is_start = is_positive & ~prev_positive
        is_end = is_positive & ~next_positive
        text_offsets = self.text_starts[self.text[is_start]]
        return (
            self.text[is_start],
            self.starts[is_start] - text_offsets,
            self.ends[is_end] - text_offsets,
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        hashes = (
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        ) * HASH_MULTIPLIER
        return ((hashes ^ hashes >> np.uint64(32)) + np.uint64(seed)) * HASH_MULTIPLIER


@dataclass(frozen=True)
class Tagger:
    """A trained CRF: ``weights`` for the ``features`` seen in training, and tag transition scores."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def reader(self) -> Callable[[WordBatch], np.ndarray]:
        """Return a function that predicts each word's marginal probability of a positive tag."""
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights

        def predict_marginals(words: WordBatch) -> np.ndarray:
            scores = dense_weights[words.features()].sum(axis=0, dtype=np.float64)
            return forward_backward(scores, self.transitions, words.is_first)[0][
                :, 1
            ].sum(axis=0)

        return predict_marginals


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the (previous tag, tag) marginals at every word, and the log partition function.

    ``scores`` are emission scores for the positive tag. Each sequence starts as if preceded by a
    negative tag.
    """
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(scores), axis=2)
    potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    potentials[1][:, is_first] = potentials[0][:, is_first]
    forward = _compute_messages(potentials)[:, None] * potentials
    marginals = (
        forward * _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    )
    marginals[0][:, is_first] += marginals[1][:, is_first]
    marginals[1][:, is_first] = 0
    return (
        marginals / marginals.sum(axis=(0, 1)),
        np.log(forward.sum(axis=(0, 1))).sum(),
    )


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the incoming message, a distribution over tags, at each step of a chain.

    Multiplying adjacent potentials halves the chain, so n words take O(log n) array operations.
    """
    num_steps = potentials.shape[2]
    messages = np.full((2, num_steps), 0.5)
    if num_steps > 1:
        even = potentials[:, :, 0 : num_steps - 1 : 2]
        odd = potentials[:, :, 1::2]
        products = np.ones((2, 2, (num_steps + 1) // 2))
        products[:, :, : num_steps // 2] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        messages[:, 0::2] = even_messages = _compute_messages(
            products / products.sum(axis=(0, 1))
        )
        odd_messages = (even_messages[:, None, : num_steps // 2] * even).sum(axis=0)
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


def fit_tagger(
    words: WordBatch, is_positive: np.ndarray, penalty: float, iterations: int
) -> Tagger:
    """Fit a tagger to the given tags by maximum likelihood with an L2 ``penalty``."""
    features, feature_indices, feature_counts = np.unique(
        words.features(), return_inverse=True, return_counts=True
    )
    tags = is_positive.astype(np.int64)
    transition_counts = np.bincount(2 * words.neighbours(tags)[0] + tags, minlength=4)

    def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[:4]
        scores = parameters[4:][feature_indices].sum(axis=0)
        scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        marginals, log_partition = forward_backward(
            scores, transitions.reshape(2, 2), words.is_first
        )
        residuals = marginals[:, 1].sum(axis=0) - tags
        feature_grad = sum(
            np.bincount(indices, residuals, len(features))
            for indices in feature_indices
        )
        grad = np.concatenate(
            [marginals.sum(axis=2).ravel() - transition_counts, feature_grad]
        )
        return (
            log_partition - scores[is_positive].sum() - transitions @ transition_counts,
            grad,
        )

    # A word's tag has low variance, so each feature occurrence adds only a little curvature.
    curvature = 0.01 * np.concatenate([transition_counts, feature_counts])
    parameters = minimise_lbfgs(compute_loss, curvature, penalty, iterations)
    return Tagger(features, parameters[4:], parameters[:4].reshape(2, 2))


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    curvature: np.ndarray,
    penalty: float,
    iterations: int,
) -> np.ndarray:
    """Minimise a convex loss plus an L2 ``penalty`` with L-BFGS, starting from zero.

    ``loss_fn`` returns the loss and its gradient. ``curvature`` approximates the Hessian diagonal.
    """

    def dot(a: np.ndarray, b: np.ndarray) -> float:
        return np.einsum("i,i", a, b)

    def compute_objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = loss_fn(x)
        return loss + penalty * dot(x, x) / 2, grad + penalty * x

    x, preconditioner = np.zeros(len(curvature)), 1 / (curvature + penalty)
    loss, grad = compute_objective(x)
    history: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff, step_curvature in reversed(history):
            alphas.append(dot(step, direction) / step_curvature)
            direction -= alphas[-1] * grad_diff
        direction *= preconditioner
        if history:
            _, grad_diff, step_curvature = history[-1]
            direction *= step_curvature / dot(grad_diff, preconditioner * grad_diff)
        for (step, grad_diff, step_curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - dot(grad_diff, direction) / step_curvature) * step
        direction /= max(1.0, np.abs(direction).max())
        while (expected_decrease := -dot(grad, direction)) > 1e-9:
            new_loss, new_grad = compute_objective(x + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        grad_diff = new_grad - grad
        history = [*history, (direction, grad_diff, dot(direction, grad_diff))][
            -_LBFGS_HISTORY_SIZE:
        ]
        x, loss, grad = x + direction, new_loss, new_grad
    return x
