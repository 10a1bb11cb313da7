"""Solve the cutting-stock problem by column generation (Gilmore and Gomory 1961).

The input is a histogram of lengths, so the cost does not depend on the number of documents.
"""

import numpy as np

_EPSILON = 1e-9
_MAX_ROUNDS = 100
_SMOOTHING = (0.99, 0.8, 0)


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.001
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, usage count) pairs that together meet ``demand`` exactly.

    A pattern holds a count for each of the ascending ``lengths``. The LP solution is rounded
    down, and the remaining demand, less than one use of each pattern, is packed longest first.
    """
    if not len(lengths):
        return []
    patterns, uses = solve_relaxation(lengths, demand, capacity, gap)
    plan, remaining = [], demand.copy()

    def apply_pattern(pattern: np.ndarray, max_count: float) -> None:
        count = int(
            min(max_count, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if count > 0:
            plan.append((pattern, count))
            remaining[:] -= count * pattern

    for pattern, count in zip(patterns, uses):
        apply_pattern(pattern, count + _EPSILON)
    while remaining.any():
        apply_pattern(_fill_longest_first(lengths, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning patterns and fractional usage counts.

    Each iteration prices new patterns by solving a knapsack problem over the dual values. The
    duals oscillate, so they are first smoothed towards those that gave the best lower bound
    (Wentges 1997). Stops once the relative optimality gap is within ``gap``.
    """
    basis = _Basis(lengths, demand, capacity)
    best_duals = lengths / capacity
    for _ in range(_MAX_ROUNDS):
        for smoothing in _SMOOTHING:
            duals = smoothing * best_duals + (1 - smoothing) * basis.duals
            candidates = _price_patterns(lengths, duals, capacity)
            duals /= (candidates @ duals).max()
            if duals @ demand > best_duals @ demand:
                best_duals = duals
            ranked = candidates[np.argsort(-(candidates @ basis.duals), kind="stable")]
            if sum(
                basis.admit(candidate, max(gap / 2, _EPSILON)) for candidate in ranked
            ):
                break
        if basis.uses.sum() <= (1 + gap + _EPSILON) * (best_duals @ demand):
            break
    return basis.patterns, basis.uses


class _Basis:
    """A simplex basis with one pattern per length, fractional usage counts and dual values."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        """Start from longest-first patterns. Each exhausts one length, so they are independent."""
        patterns, uses = [], []
        remaining = demand.astype(float)
        max_counts = capacity // lengths
        while max_counts.any():
            patterns.append(
                pattern := _fill_longest_first(lengths, max_counts, capacity)
            )
            support = pattern.nonzero()[0]
            bottleneck = support[(remaining[support] / pattern[support]).argmin()]
            uses.append(remaining[bottleneck] / pattern[bottleneck])
            remaining, max_counts[bottleneck] = (
                np.maximum(remaining - uses[-1] * pattern, 0),
                0,
            )
        self.patterns = np.array(patterns)
        self.uses = np.array(uses)
        self._inverse = np.linalg.inv(self.patterns.T)
        self.duals = self._inverse.sum(0)

    def admit(self, pattern: np.ndarray, min_gain: float) -> bool:
        """Pivot the pattern into the basis if each use saves more than ``min_gain`` sequences."""
        support = pattern.nonzero()[0]
        gain = self.duals[support] @ pattern[support] - 1
        if gain <= min_gain:
            return False
        direction = self._inverse[:, support] @ pattern[support]
        decreasing = (direction > 1e-7).nonzero()[0]
        pivot = decreasing[(self.uses[decreasing] / direction[decreasing]).argmin()]
        row = self._inverse[pivot] / direction[pivot]
        step = self.uses[pivot] / direction[pivot]
        affected = (np.abs(direction) > _EPSILON).nonzero()[0]
        self._inverse[affected] -= direction[affected, None] * row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[pivot], self._inverse[pivot], self.uses[pivot] = (
            pattern,
            row,
            step,
        )
        self.duals -= gain * row
        return True


def _price_patterns(
    lengths: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length, by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for space, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        if n_fitting:
            candidate_values = (
                best_value[space - lengths[:n_fitting]] + values[:n_fitting]
            )
            item = candidate_values.argmax()
            if candidate_values[item] > 0:
                best_value[space], last_item[space] = candidate_values[item], item
    patterns = np.eye(len(lengths), dtype=np.int64)
    space = capacity - lengths
    while len(active := (last_item[space] >= 0).nonzero()[0]):
        items = last_item[space[active]]
        patterns[active, items] += 1
        space[active] -= lengths[items]
    return patterns


def _fill_longest_first(
    lengths: np.ndarray, max_counts: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(max_counts)
    space = capacity
    while len(fitting := ((lengths <= space) & (pattern < max_counts)).nonzero()[0]):
        item = fitting[-1]
        pattern[item] = min(max_counts[item], space // lengths[item])
        space -= pattern[item] * lengths[item]
    return pattern
