"""Histogram-based sequence packing: plan which piece lengths share a sequence (Krell et al., 2021).

Time and memory depend on the context window size, not on the number of pieces in the corpus.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SOLVER_PASSES = 40
_STEPS_PER_PASS = 150
_TOLERANCE = 1e-4


class PackingPattern(NamedTuple):
    """A sequence layout, as ``(length, piece count)`` runs, and the number of sequences that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length ``n``.

    The histogram's last index is the window size. Repeat counts are rounded to the nearest integer or rounded down,
    whichever needs fewer sequences in total once the remaining pieces are packed.
    """
    # Exclude full-window pieces: they need no packing, and their count would dominate the solver's tolerance.
    partial_histogram = np.concatenate([[0], histogram[1:-1], [0]])
    combinations = find_exact_fit_combinations(
        len(histogram) - 1, partial_histogram > 0
    )
    repeats = solve_repeats(combinations, partial_histogram)
    order = np.argsort(-repeats, kind="stable")
    combinations, repeats = combinations[order], repeats[order]
    plans = [
        list(_build_rounded_plan(combinations, round_fn(repeats), histogram))
        for round_fn in (np.rint, np.floor)
    ]
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _build_rounded_plan(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Iterator[PackingPattern]:
    remaining = histogram.copy()
    for combination, target_count in zip(
        combinations[repeats > 0], repeats[repeats > 0]
    ):
        lengths, counts = np.unique(combination[combination > 0], return_counts=True)
        if n_sequences := min(
            int(target_count), int((remaining[lengths] // counts).min())
        ):
            remaining[lengths] -= n_sequences * counts
            yield PackingPattern(
                tuple(zip(lengths.tolist(), counts.tolist())), n_sequences
            )
    yield from _pack_greedily(remaining)


def find_exact_fit_combinations(window: int, is_present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three available lengths that sum to ``window``; 0 marks an unused slot."""
    is_usable = np.append(True, is_present[1:])
    lengths = np.flatnonzero(is_usable)
    short, middle = np.meshgrid(
        lengths[lengths <= window // 3], lengths[lengths <= window // 2], indexing="ij"
    )
    long = window - short - middle
    return np.stack([short, middle, long], axis=-1)[
        (short <= middle) & (middle <= long) & is_usable[long]
    ]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each combination to the histogram using non-negative least squares.

    Only combinations in the working set may be positive, which keeps the solution sparse enough to round. Each pass
    adds the combination that most reduces the error for each length, then runs projected gradient descent.
    """
    repeats = np.zeros(len(combinations))
    for _ in range(_SOLVER_PASSES):
        working_set = np.flatnonzero(repeats)
        gains = _compute_residual(
            combinations[working_set], repeats[working_set], histogram
        )[combinations].sum(axis=1)
        candidates = np.flatnonzero(gains > _TOLERANCE * histogram.max())
        if not len(candidates):
            break
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        _, first_indices = np.unique(combinations[candidates], return_index=True)
        working_set = np.union1d(working_set, candidates[first_indices // 3])
        repeats[working_set] = _run_gradient_descent(
            combinations[working_set], repeats[working_set], histogram
        )
    return repeats


def _compute_residual(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        combinations.ravel(), repeats.repeat(3), len(histogram)
    )
    residual[0] = 0
    return residual


def _run_gradient_descent(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated gradient descent, dividing each combination's step by the total usage count of its lengths."""
    usage_counts = -_compute_residual(
        combinations, np.ones(len(combinations)), np.zeros(len(histogram))
    )
    step_sizes = 1 / usage_counts[combinations].sum(axis=1)
    lookahead = repeats
    for step in range(_STEPS_PER_PASS):
        gains = _compute_residual(combinations, lookahead, histogram)[
            combinations.T
        ].sum(axis=0)
        updated = np.maximum(lookahead + step_sizes * gains, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _pack_greedily(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Pack pieces using best-fit decreasing, updating groups of identical sequences in bulk."""
    window = len(histogram) - 1
    groups = [(window, PackingPattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, (runs, n_sequences) = groups.pop(bisect_left(groups, (length,)))
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_per_sequence)
            n_remaining -= n_filled * n_per_sequence
            insort(
                groups,
                (
                    free_space - length * n_per_sequence,
                    PackingPattern((*runs, (length, n_per_sequence)), n_filled),
                ),
            )
            if n_filled < n_sequences:
                insort(
                    groups, (free_space, PackingPattern(runs, n_sequences - n_filled))
                )
    return (pattern for _, pattern in groups if pattern.runs)
