"""Learning an ordered list of threshold rules by sequential covering.

Rules are grown and pruned as in Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

PRUNE_EVERY = 3
MAX_CONDITIONS = 4
# Number of candidate rules evaluated per list position, each with a different first condition.
OPENINGS = 8
# A negative row is a near miss if a rule would cover it with each threshold relaxed by this many standard deviations.
NEAR_MISS_MARGIN = 0.5

Values = TypeVar("Values", np.ndarray, Column)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def loosened(self, margin: float) -> Condition:
        return replace(
            self,
            threshold=(
                self.threshold - margin if self.above else self.threshold + margin
            ),
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE WHEN that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_coverage: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that match the positive rows, greedily adding the highest-scoring candidate.

    Candidates are grown on two thirds of the rows not covered by earlier rules, and pruned on the remaining third.
    Learning stops when no candidate both covers ``min_coverage`` positive rows per condition and reaches
    ``min_precision`` on all uncovered rows as well as on the pruning set.
    """
    rules = []
    while candidates := list(
        _candidates(features, labels, min_coverage, min_precision)
    ):
        rules.append(
            max(candidates, key=lambda rule: _score_rule(rule, features, labels))
        )
        uncovered = ~rules[-1].holds(features)
        features, labels = _select_rows(features, uncovered), labels[uncovered]
    return DecisionList(tuple(rules))


def _candidates(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_coverage: int,
    min_precision: float,
) -> Iterator[Rule]:
    """Yield rules grown from several first conditions, since the highest-gain one often conflates distinct groups."""
    prune_mask = np.zeros(len(labels), bool)
    for class_mask in (labels, ~labels):
        prune_mask[np.flatnonzero(class_mask)[PRUNE_EVERY - 1 :: PRUNE_EVERY]] = True
    grow_set, prune_set = (
        (_select_rows(features, mask), labels[mask])
        for mask in (~prune_mask, prune_mask)
    )
    for first_condition in _rank_conditions_by_gain(*grow_set)[:OPENINGS]:
        rule = _simplify_rule(
            _prune_rule(_grow_rule(first_condition, *grow_set), *prune_set),
            features,
            labels,
            min_precision,
        )
        covered = rule.holds(features)
        is_precise = all(
            _meets_precision(labels[mask], min_precision)
            for mask in (covered, covered & prune_mask)
        )
        if is_precise and labels[covered].sum() >= min_coverage * len(rule.conditions):
            yield rule


def _score_rule(
    rule: Rule, features: Mapping[str, np.ndarray], labels: np.ndarray
) -> float:
    """Return true positives per expected error. Each false positive, near miss and fitted threshold is one error."""
    relaxed = Rule(
        tuple(
            cond.loosened(NEAR_MISS_MARGIN * features[cond.statistic][~labels].std())
            for cond in rule.conditions
        )
    )
    return labels[rule.holds(features)].sum() / (
        (relaxed.holds(features) & ~labels).sum() + len(rule.conditions)
    )


def _meets_precision(labels: np.ndarray, min_precision: float) -> bool:
    return labels.sum() >= min_precision * len(labels)


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    first_condition: Condition, features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Condition]:
    """Add the condition with the highest information gain until none has any gain or ``MAX_CONDITIONS`` is reached."""
    conditions = [first_condition]
    while len(conditions) < MAX_CONDITIONS:
        covered = conditions[-1].holds(features)
        features = _select_rows(features, covered)
        labels = labels[covered]
        if not (ranked_conditions := _rank_conditions_by_gain(features, labels)):
            break
        conditions.append(ranked_conditions[0])
    return conditions


def _rank_conditions_by_gain(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Condition]:
    """Return conditions by descending information gain. The list is empty if all rows have the same label."""
    splits = [
        split
        for name, values in features.items()
        for split in _find_best_splits(name, values, labels)
    ]
    return [
        condition
        for _, condition in sorted(splits, key=lambda split: split[0], reverse=True)
    ]


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best positive-gain split in each direction, scored by gain and then by the gap at its threshold."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not labels.any():
        return []
    rows_below = np.bincount(inverse).cumsum()[:-1]
    positives_below = np.bincount(inverse, labels).cumsum()[:-1]
    sides = {
        False: (rows_below, positives_below),
        True: (len(labels) - rows_below, labels.sum() - positives_below),
    }
    splits = []
    for above, (row_counts, positive_counts) in sides.items():
        gains = positive_counts * np.log(
            np.maximum(positive_counts, 1) / row_counts / labels.mean()
        )
        best = gains.argmax()
        low, high = unique_values[best : best + 2]
        if gains[best] > 0:
            splits.append(
                (
                    (gains[best], (high - low) / values.std()),
                    Condition(name, above, float(low + high) / 2),
                )
            )
    return splits


def _prune_rule(
    conditions: list[Condition], features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Return the shortest prefix of the conditions with the best Laplace-smoothed precision on held-out rows."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))),
        key=smoothed_precision,
    )


def _simplify_rule(
    rule: Rule,
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float,
) -> Rule:
    """Drop each condition that, given the other conditions, excludes either no rows or mostly positive ones."""
    for condition in rule.conditions:
        reduced = Rule(tuple(other for other in rule.conditions if other != condition))
        if reduced.conditions and _meets_precision(
            labels[reduced.holds(features) & ~condition.holds(features)], min_precision
        ):
            rule = reduced
    return rule
