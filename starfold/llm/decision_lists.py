"""Decision lists of threshold rules, learned by sequential covering.

Rules are grown by information gain on two thirds of the uncovered examples and pruned on the
other third, as in incremental reduced error pruning (Fürnkranz and Widmer 1994, Cohen 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        compare = operator.gt if self.is_above else operator.le
        return compare(features[self.feature], self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Return a boolean mask of the rows that satisfy every condition."""
        return reduce(
            operator.and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, is_positive: np.ndarray, min_fraction: float = 0.002
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples.

    Learning stops at the first rule that is wrong more often than right on its pruning set, or
    whose true positives exceed its false positives by less than ``min_fraction`` of all examples.
    """
    rules, uncovered = [], np.ones(len(is_positive), bool)
    signed_labels = np.where(is_positive, 1, -1)
    while (uncovered & is_positive).any():
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (is_positive, ~is_positive):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        conditions = _grow_rule(examples, is_positive, uncovered & ~prune_mask)
        if not conditions:
            break
        candidates = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        scores = [
            (
                signed_labels[covered & prune_mask].sum(),
                signed_labels[covered & uncovered].sum(),
            )
            for covered in (rule.holds(examples) for rule in candidates)
        ]
        prune_score, total_score = max(scores)
        if prune_score < 0 or total_score < max(1, min_fraction * len(is_positive)):
            break
        rules.append(candidates[scores.index((prune_score, total_score))])
        uncovered &= ~rules[-1].holds(examples)
    return rules


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions until only positives are covered or no split has positive gain."""
    conditions = []
    while (covered & ~is_positive).any():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(
                feature, values[covered], is_positive[covered]
            )
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[:2])[2])
        covered = covered & conditions[-1].holds(examples)
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, margin, condition) for the best split in each direction with positive gain.

    The margin breaks ties. It is the gap between the values on either side of the split, as a
    fraction of the feature's range.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    positives = np.cumsum(np.bincount(value_indices, is_positive))
    totals = np.cumsum(np.bincount(value_indices))
    counts_by_side = {
        False: (positives[:-1], totals[:-1]),
        True: (positives[-1] - positives[:-1], totals[-1] - totals[:-1]),
    }
    splits = []
    for is_above, (true_pos, covered) in counts_by_side.items():
        gains = true_pos * np.log2(
            np.maximum(true_pos, 1) * totals[-1] / (covered * positives[-1])
        )
        best_idx = gains.argmax()
        if gains[best_idx] > 0:
            low, high = unique_values[best_idx : best_idx + 2].tolist()
            condition = Condition(feature, is_above, _round_threshold(low, high))
            splits.append(
                (gains[best_idx], (high - low) / np.ptp(unique_values), condition)
            )
    return splits


def _round_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits near the midpoint of ``low`` and ``high``."""
    mid = (low + high) / 2
    rounded = (float(f"{mid:.{digits}g}") for digits in range(1, 16))
    valid = (
        value
        for value in rounded
        if abs(value - mid) < (high - low) / 8 and value < high
    )
    return next(valid, low)
