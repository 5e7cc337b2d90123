"""Decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr, lit

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    name: str
    above: bool
    threshold: float

    def holds(self, features: Statistics) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (features[self.name] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"`{self.name}` {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. The first match predicts ``verdict``; no match predicts the opposite."""

    rules: tuple[tuple[Condition, ...], ...]
    verdict: bool

    @classmethod
    def learn(
        cls,
        features: Statistics,
        labels: np.ndarray,
        *,
        max_rules: int = 16,
        max_conditions: int = 4,
    ) -> "DecisionList":
        """Learn rules that cover the minority class of the boolean ``labels``. With no examples, always predict true.

        Each rule is grown on two thirds of the remaining examples and pruned on the other third. Training stops at
        the first rule whose true positives do not significantly outnumber its false positives on the pruning set.
        """
        verdict = bool(2 * labels.sum() < len(labels))
        is_target = labels == verdict
        remaining = np.ones(len(labels), bool)
        rules = []
        rng = np.random.default_rng(0)
        while len(rules) < max_rules and (is_target & remaining).any():
            prune_mask = np.zeros_like(remaining)
            for class_mask in (is_target & remaining, ~is_target & remaining):
                prune_mask[rng.permutation(np.flatnonzero(class_mask))[1::3]] = True
            rule = _prune_rule(
                _grow_rule(
                    features, is_target, remaining & ~prune_mask, max_conditions
                ),
                features,
                is_target,
                prune_mask,
            )
            covered = _coverage_mask(rule, features, remaining)
            true_positives = (covered & prune_mask & is_target).sum()
            false_positives = (covered & prune_mask & ~is_target).sum()
            if not rule or true_positives <= false_positives + 2 * np.sqrt(
                false_positives
            ):
                break
            rules.append(rule)
            remaining &= ~covered
        return cls(tuple(rules), verdict)

    def sql(self) -> str:
        """Return a Spark SQL expression for the one-based index of the first matching rule, or null if none matches."""
        cases = [
            f"  WHEN {' AND '.join(map(str, rule))} THEN {rule_number}"
            for rule_number, rule in enumerate(self.rules, 1)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS INT)"

    def decision(self) -> Column:
        """Return a boolean column with the prediction for each row."""
        return expr(self.sql()).isNotNull() == self.verdict

    def reason(self) -> Column:
        """Return a column describing the first matching rule, or null if none matches."""
        descriptions = [
            " AND ".join(str(cond).replace("`", "").removesuffix("D") for cond in rule)
            for rule in self.rules
        ]
        return element_at(lit(descriptions).cast("array<string>"), expr(self.sql()))


def _coverage_mask(
    rule: Sequence[Condition], features: Statistics, subset_mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [subset_mask, *(condition.holds(features) for condition in rule)]
    )


def _grow_rule(
    features: Statistics,
    is_target: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until the rule covers only the target class."""
    rule = []
    while len(rule) < max_conditions and (covered & ~is_target).any():
        candidates = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], is_target[covered])
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(features)
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, normalized gap, condition). The gap breaks ties."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    positives_below = np.cumsum(np.bincount(value_idx, is_target))[:-1]
    total_below = np.cumsum(np.bincount(value_idx))[:-1]
    side_counts = {
        False: (positives_below, total_below),
        True: (is_target.sum() - positives_below, len(values) - total_below),
    }
    splits = []
    for above, (positives, total) in side_counts.items():
        gains = positives * np.log2(np.maximum(positives, 1) / total / is_target.mean())
        low, high = unique_values[gains.argmax() :][:2].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, above, _pick_round_threshold(low, high)),
            )
        )
    return splits


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: tuple[Condition, ...],
    features: Statistics,
    is_target: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule that maximizes Laplace-smoothed precision on the held-out pruning set."""

    def smoothed_precision(conditions: tuple[Condition, ...]) -> float:
        covered = _coverage_mask(conditions, features, prune_mask)
        return ((covered & is_target).sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )
