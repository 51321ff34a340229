"""Decision lists learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, one threshold at a
time by FOIL gain, and then pruned on the other third (Cohen, "Fast Effective Rule Induction",
1995). The list is applied as a single ``CASE`` expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.feature] > self.value) == self.above


def first_match(rules: Sequence[str]) -> Column:
    """Return the text of the first SQL condition that a row matches, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(F.expr(rule), rule)
    return case_expr


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    max_thresholds: int = 3,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> list[str]:
    """Learn an ordered list of SQL conjunctions over the features to cover the positive examples.

    The examples should be in random order. Learning stops at the first rule that covers fewer
    than ``min_support`` positives or whose precision is below ``min_precision``.
    """
    rules = []
    while is_positive.any():
        grow_mask = np.ones(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            grow_mask[np.flatnonzero(class_mask)[2::3]] = False
        unpruned_rule = _grow_rule(
            _filter_examples(examples, grow_mask),
            is_positive[grow_mask],
            max_thresholds,
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(
            unpruned_rule,
            _filter_examples(examples, ~grow_mask),
            is_positive[~grow_mask],
            min_precision,
        )
        covered = _coverage_mask(rule, examples)
        if is_positive[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(" AND ".join(map(str, rule)))
        examples = _filter_examples(examples, ~covered)
        is_positive = is_positive[~covered]
    return rules


def _filter_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {feature: values[mask] for feature, values in examples.items()}


def _coverage_mask(rule: Sequence[Threshold], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce([threshold.holds(examples) for threshold in rule])


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, max_thresholds: int
) -> list[Threshold]:
    rule = []
    while len(rule) < max_thresholds and not is_positive.all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _best_thresholds(feature, values, is_positive)
        ]
        if not candidates:
            break
        *_, best = max(candidates, key=lambda candidate: candidate[:2])
        rule.append(best)
        covered = best.holds(examples)
        examples, is_positive = (
            _filter_examples(examples, covered),
            is_positive[covered],
        )
    return rule


def _best_thresholds(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return (FOIL gain, normalized margin, threshold) for the best split in each direction."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    count_below = np.cumsum(np.bincount(value_idx))[:-1]
    positives_below = np.cumsum(np.bincount(value_idx, is_positive))[:-1]
    split_counts = {
        False: (positives_below, count_below),
        True: (is_positive.sum() - positives_below, len(values) - count_below),
    }
    candidates = []
    for above, (true_positives, num_covered) in split_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / is_positive.mean()
        )
        if gains.max(initial=0) > 1e-9:
            low, high = unique_values[gains.argmax() :][:2].tolist()
            threshold = Threshold(feature, above, _short_number_between(low, high))
            candidates.append((gains.max(), (high - low) / values.std(), threshold))
    return candidates


def _short_number_between(low: float, high: float) -> float:
    """Return the number near the midpoint with the fewest digits, to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 8)


def _prune_rule(
    rule: list[Threshold],
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float,
) -> list[Threshold]:
    """Drop trailing thresholds if the held-out examples they exclude meet ``min_precision``."""

    def score_prefix(prefix: list[Threshold]) -> float:
        covered = _coverage_mask(prefix, examples)
        return is_positive[covered].sum() - min_precision * covered.sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
