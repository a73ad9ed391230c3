"""Plan sequence packing from a histogram of lengths (Krell et al., 2021).

The cost depends on the number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, repeats)`` pairs that pack exactly ``histogram[n]`` pieces of each length ``n``.

    The window capacity is the histogram's maximum length. Every pattern of up to ``depth`` pieces that fills it exactly
    is a candidate. Non-negative least squares finds the repeat counts that best fit the histogram, which are then
    rounded and capped by the available pieces. The remaining pieces are packed greedily, with no depth limit.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    candidates = list(enumerate_exact_fills(capacity, depth, capacity))
    padded = np.array(
        [pattern + (0,) * (depth - len(pattern)) for pattern in candidates]
    )
    repeats = non_negative_least_squares(padded, histogram.astype(float))

    plan = []

    def add_pattern(pattern: Pattern, max_repeats: int) -> None:
        required = Counter(pattern)
        if n_repeats := int(
            min(
                max_repeats, *(remaining[length] // n for length, n in required.items())
            )
        ):
            remaining[list(required)] -= n_repeats * np.array(list(required.values()))
            plan.append((pattern, n_repeats))

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        add_pattern(candidates[index], round(repeats[index]))
    while remaining.any():
        add_pattern(_best_fit_with_longest(remaining), remaining.max())
    return plan


def enumerate_exact_fills(
    capacity: int, depth: int, max_length: int
) -> Iterator[Pattern]:
    """Yield every descending pattern of up to ``depth`` lengths, each at most ``max_length``, summing to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(min(capacity, max_length), -(-capacity // depth) - 1, -1):
            yield from (
                (first, *rest)
                for rest in enumerate_exact_fills(capacity - first, depth - 1, first)
            )


def non_negative_least_squares(
    patterns: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the repeat counts of the zero-padded ``patterns`` using the Lawson-Hanson active-set method.

    The solution uses no more patterns than there are lengths, which keeps the rounding error small.
    """
    active = np.empty(0, int)
    repeats = np.empty(0)
    gram = np.empty((0, 0))
    rhs = histogram[patterns].sum(axis=1)
    tolerance = 1e-3 + 1e-9 * histogram.max()
    while True:
        covered = np.bincount(
            patterns[active].ravel(),
            np.repeat(repeats, patterns.shape[1]),
            len(histogram),
        )
        gains = np.append(0, (histogram - covered)[1:])[patterns].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= tolerance:
            return np.bincount(active, repeats, len(patterns))

        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        length_counts = np.bincount(
            patterns[best][patterns[best] > 0], minlength=len(histogram)
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = length_counts[patterns[active]].sum(axis=1)
        while (unconstrained := np.linalg.solve(gram, rhs[active])).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats)).clip(0)
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        repeats = unconstrained


def _best_fit_with_longest(remaining: np.ndarray) -> Pattern:
    """Return the longest remaining piece plus the pieces that best fill its window, preferring longer ones."""
    longest = int(np.flatnonzero(remaining)[-1])
    capacity = len(remaining) - 1 - longest
    # Subset-sum bitset: bit ``n`` of ``reachable`` is set if a subset of the candidates so far sums to ``n``.
    reachable, candidates = 1, []
    for length in np.flatnonzero(remaining[: capacity + 1])[::-1].tolist():
        for _ in range(
            min(remaining[length] - (length == longest), capacity // length)
        ):
            candidates.append((length, reachable))
            reachable = (reachable | reachable << length) % (2 << capacity)
    pattern, total = [], reachable.bit_length() - 1
    for length, reachable_without in reversed(candidates):
        if not reachable_without >> total & 1:
            pattern.append(length)
            total -= length
    return (longest, *reversed(pattern))
