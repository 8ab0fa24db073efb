"""Compute how many packs to build from each combination of lengths, using only the length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). The cost depends on the
sequence length, not on the number of documents. Lengths are integers from 1 to the pack capacity.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from shoalmark.llm.batches import ranges

Combination = tuple[int, ...]

# The fit has converged when no combination's summed residual exceeds TOLERANCE, relative to the largest count,
# or when a refit reduces the squared error by a fraction smaller than MIN_GAIN.
TOLERANCE = 1e-7
MIN_GAIN = 1e-3

# Each refit samples this many candidate combinations per length. Smaller active sets get more iterations.
CANDIDATES_PER_LENGTH = 2
ITERATION_BUDGET = 1 << 18


def plan_packs(histogram: np.ndarray, max_depth: int) -> dict[Combination, int]:
    """Return repeat counts per combination that pack every item exactly once.

    ``histogram[n]`` is the number of items of length n, and its last index is the capacity. Combinations of
    up to ``max_depth`` lengths that fill the capacity exactly are fitted to the histogram and their counts
    rounded. The remaining items are packed greedily. Full packs come first in the result.
    """
    capacity = len(histogram) - 1
    combinations = enumerate_combinations(
        np.flatnonzero(histogram), capacity, max_depth
    )
    repeats = fit_repeat_counts(combinations, histogram)

    remaining, plan = histogram.copy(), Counter()
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        combination = tuple(filter(None, combinations[index].tolist()))
        plan[combination] += _consume_combination(
            remaining, combination, int(repeats[index] + 0.5)
        )
    while remaining.any():
        combination = _build_greedy_combination(remaining)
        plan[combination] += _consume_combination(
            remaining, combination, int(remaining.max())
        )
    return dict(sorted((+plan).items(), key=lambda entry: sum(entry[0]) < capacity))


def enumerate_combinations(
    lengths: np.ndarray, total: int, max_depth: int
) -> np.ndarray:
    """Return all combinations of at most ``max_depth`` lengths that sum to ``total``.

    ``lengths`` must be in ascending order. Each output row is in descending order and zero-padded.
    """
    choices = np.append(0, lengths)
    combinations = np.zeros((1, 0), np.int64)
    free_space = last_length = np.array([total])
    for slots_left in range(max_depth, 0, -1):
        starts = np.searchsorted(choices, free_space / slots_left)
        counts = np.maximum(
            np.searchsorted(choices, np.minimum(free_space, last_length), "right")
            - starts,
            0,
        )
        last_length = choices[ranges(starts, counts)]
        combinations = np.column_stack(
            [np.repeat(combinations, counts, axis=0), last_length]
        )
        free_space = np.repeat(free_space, counts) - last_length
    return combinations


def fit_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts for the rows of ``enumerate_combinations`` to the histogram by non-negative least squares.

    The solution is sparse, so only an active set is fitted. Each round adds a random sample of combinations
    with a positive summed residual and refits, until no candidate is worth adding.
    """
    scale = max(histogram.max(), 1)
    rng = np.random.default_rng(0)
    repeats, residual, error = (
        np.zeros(len(combinations)),
        np.append(0, histogram[1:]) / scale,
        np.inf,
    )
    while residual @ residual < (1 - MIN_GAIN) * error:
        error = residual @ residual
        gains = sum(residual[lengths] for lengths in combinations.T)
        if not (np.where(repeats > 0, np.abs(gains), gains) > TOLERANCE).any():
            break
        # The top candidates share the same few lengths, so sample from all combinations with a positive gain.
        candidates = rng.permutation(np.flatnonzero(gains > 0))[
            : CANDIDATES_PER_LENGTH * len(histogram)
        ]
        active = np.union1d(
            np.flatnonzero(repeats), np.append(candidates, gains.argmax())
        )
        repeats[active], residual = _refit_repeat_counts(
            combinations[active].T.copy(), repeats[active], histogram / scale
        )
    return repeats * scale


def _refit_repeat_counts(
    lengths_by_slot: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated projected gradient descent and return the repeat counts and the residual per length."""

    def predict_histogram(counts: np.ndarray) -> np.ndarray:
        predicted = sum(
            np.bincount(lengths, counts, len(target)) for lengths in lengths_by_slot
        )
        predicted[0] = target[0]
        return predicted

    def sum_per_combination(values_by_length: np.ndarray) -> np.ndarray:
        return sum(values_by_length[lengths] for lengths in lengths_by_slot)

    curvature = sum_per_combination(predict_histogram(np.ones(len(repeats))))
    lookahead = repeats
    for step in range(100 + ITERATION_BUDGET // (100 + len(repeats))):
        previous = repeats
        repeats = np.maximum(
            lookahead
            + sum_per_combination(target - predict_histogram(lookahead)) / curvature,
            0,
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats, target - predict_histogram(repeats)


def _consume_combination(
    remaining: np.ndarray, combination: Combination, max_repeats: int
) -> int:
    """Subtract up to ``max_repeats`` copies of a combination from ``remaining`` in place and return the number used."""
    required = Counter(combination)
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in required.items()),
    )
    for length, count in required.items():
        remaining[length] -= repeats * count
    return repeats


def _build_greedy_combination(remaining: np.ndarray) -> Combination:
    """Repeatedly add the longest item that fits, preferring a pair that exactly fills the remaining space."""
    remaining, free_space, selected = remaining.copy(), len(remaining) - 1, []
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        pair_candidates = candidates[
            remaining[free_space - candidates] > (2 * candidates == free_space)
        ]
        length = int(
            pair_candidates[-1]
            if selected and candidates[-1] < free_space and len(pair_candidates)
            else candidates[-1]
        )
        selected.append(length)
        remaining[length] -= 1
        free_space -= length
    return tuple(selected)
