"""Learn a decision list of threshold rules by sequential covering (Cohen, 1995) and apply it as a CASE expression."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray] | Mapping[str, Column]
PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics):
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that can be evaluated on NumPy arrays or Spark columns."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Statistics):
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string column, or null if no rule matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float = 0.8,
    min_cover: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive rows, where ``target`` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the held-out third. It must cover at least
    ``min_cover`` positive rows and reach ``min_precision``. Training stops when no fold produces such a rule.
    """
    rules = []
    uncovered = np.ones(len(target), bool)
    fold = 0
    failures = 0
    while failures < PRUNING_FOLDS and (target & uncovered).sum() >= min_cover:
        held_out = np.arange(len(target)) % PRUNING_FOLDS == fold
        fold = (fold + 1) % PRUNING_FOLDS
        failures = failures + 1
        if not (conditions := _grow_rule(statistics, target, uncovered & ~held_out)):
            continue
        rule = _prune_rule(conditions, statistics, target, uncovered & held_out)
        covered = rule.holds(statistics) & uncovered
        eval_sets = target[covered], target[covered & held_out]
        if eval_sets[0].sum() >= min_cover and all(
            len(labels) and labels.mean() >= min_precision for labels in eval_sets
        ):
            rules.append(rule)
            uncovered, failures = uncovered & ~covered, 0
    return rules


def _grow_rule(
    statistics: Mapping[str, np.ndarray], target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only positive rows remain or no split has a positive gain."""
    conditions = []
    while target[mask].any() and not target[mask].all():
        splits = [
            split
            for name in statistics
            for split in _best_splits(name, statistics[name][mask], target[mask])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(statistics)
    return conditions


def _best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, Condition]]:
    levels, level_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(levels) < 2:
        return []
    rows_below = np.cumsum(counts)[:-1]
    positives_below = np.cumsum(np.bincount(level_indices, target))[:-1]
    sides = {
        False: (positives_below, rows_below),
        True: (target.sum() - positives_below, len(target) - rows_below),
    }
    splits = []
    for above, (positive_counts, row_counts) in sides.items():
        gains = positive_counts * np.log2(
            np.maximum(positive_counts, 1) / row_counts / target.mean()
        )
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(
                    name, above, _round_number_between(levels[best], levels[best + 1])
                ),
            )
        )
    return splits


def _round_number_between(low: float, high: float) -> float:
    """Pick the threshold with the fewest digits in the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            number
            for number in rounded
            if abs(number - midpoint) <= tolerance and number < high
        ),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition],
    statistics: Mapping[str, np.ndarray],
    target: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the rule prefix with the fewest errors on the held-out rows, preferring the shortest on ties."""
    candidates = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return min(
        candidates, key=lambda rule: (rule.holds(statistics) != target)[held_out].sum()
    )
