"""Learn an ordered list of threshold rules by sequential covering (after Cohen's RIPPER, 1995).

One candidate rule per starting signal is grown for the minority class on two thirds of the rows
until it is pure, then pruned on the held-out third. The candidate with the highest ratio of label
bits saved to its own description length is selected. The rows it covers are removed, and the
process repeats on the remainder until no rule saves more bits than it costs.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Signals = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``signal > threshold`` if ``above``, else ``signal <= threshold``."""

    signal: str
    above: bool
    threshold: float

    def holds(self, signals: Signals) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the condition."""
        return (signals[self.signal] > self.threshold) == self.above

    def sql(self, signal_sql: Callable[[str], str] = str) -> str:
        """Render the condition as SQL, using ``signal_sql`` to map the signal to an expression."""
        return f"{signal_sql(self.signal)} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A rule that predicts ``verdict`` for rows that satisfy all ``conditions``."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def holds(self, signals: Signals) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy all conditions."""
        return np.all(
            [condition.holds(signals) for condition in self.conditions], axis=0
        )

    def sql(self, signal_sql: Callable[[str], str] = str) -> str:
        """Render the conditions as a SQL conjunction."""
        return " AND ".join(condition.sql(signal_sql) for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """A classifier that applies the first matching rule, falling back to ``default``."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict_sql(self, signal_sql: Callable[[str], str] = str) -> str:
        """Return a SQL expression for the predicted label."""
        verdicts = [*(rule.verdict for rule in self.rules), self.default]
        return self._case([str(verdict).lower() for verdict in verdicts], signal_sql)

    def reason_sql(self, signal_sql: Callable[[str], str] = str) -> str:
        """Return a SQL expression for the first matching rule's text, or null if none matches."""
        return self._case(
            [*(f"'{rule.sql()}'" for rule in self.rules), "string(NULL)"], signal_sql
        )

    def _case(self, outcomes: Sequence[str], signal_sql: Callable[[str], str]) -> str:
        pairs = zip(self.rules, outcomes, strict=False)
        branches = " ".join(
            f"WHEN {rule.sql(signal_sql)} THEN {outcome}" for rule, outcome in pairs
        )
        return f"CASE {branches} ELSE {outcomes[-1]} END" if branches else outcomes[-1]


def learn_decision_list(signals: Signals, labels: np.ndarray) -> DecisionList:
    """Fit a decision list to boolean ``labels``.

    Rows must be in random order. Empty input gives a default of true.
    """
    rules = []
    while True:
        majority_label = bool(2 * labels.sum() >= len(labels))
        if not (rule := _learn_rule(signals, labels, not majority_label)):
            return DecisionList(tuple(rules), majority_label)
        rules.append(rule)
        uncovered = ~rule.holds(signals)
        signals = _select_rows(signals, uncovered)
        labels = labels[uncovered]


def _learn_rule(
    signals: Signals, labels: np.ndarray, target_label: bool
) -> Rule | None:
    is_target = labels == target_label
    is_holdout = np.zeros(len(labels), bool)
    is_holdout[np.argsort(is_target, kind="stable")[2::3]] = True

    def score_on_holdout(rule: Rule) -> int:
        covered = is_target[is_holdout & rule.holds(signals)]
        return 2 * covered.sum() - len(covered)

    gain_ratios = {}
    for first_signal in signals:
        conditions = _grow_rule(
            _select_rows(signals, ~is_holdout), is_target[~is_holdout], first_signal
        )
        # Prune to the shortest prefix with the highest holdout accuracy.
        prefixes = (
            Rule(conditions[: end + 1], target_label) for end in range(len(conditions))
        )
        if (
            pruned := max(prefixes, key=score_on_holdout, default=None)
        ) and score_on_holdout(pruned) >= 0:
            gain_ratios[pruned] = _compression_gain_ratio(pruned, signals, is_target)
    return max(
        (rule for rule in gain_ratios if gain_ratios[rule] > 1),
        key=gain_ratios.get,
        default=None,
    )


def _grow_rule(
    signals: Signals, is_target: np.ndarray, first_signal: str
) -> tuple[Condition, ...]:
    conditions = []
    candidates = {first_signal: signals[first_signal]}
    while is_target.any() and (best := _find_best_condition(candidates, is_target)):
        conditions.append(best)
        covered = best.holds(signals)
        candidates = signals = _select_rows(signals, covered)
        is_target = is_target[covered]
    return tuple(conditions)


def _find_best_condition(signals: Signals, is_target: np.ndarray) -> Condition | None:
    """Return the split with the highest FOIL gain over all signals, or None if there is no gain."""
    best, best_gain = None, 1e-9
    for name, values in signals.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        splits = np.flatnonzero(np.diff(sorted_values)) + 1
        positives_below = np.cumsum(is_target[order])[splits - 1]
        sides = {
            False: (positives_below, splits),
            True: (is_target.sum() - positives_below, len(is_target) - splits),
        }
        for above, (positives, row_counts) in sides.items():
            gains = positives * np.log2(
                np.maximum(positives, 1) / row_counts / is_target.mean()
            )
            if gains.max(initial=0) > best_gain:
                split = splits[gains.argmax()]
                threshold = _pick_round_threshold(
                    *sorted_values[split - 1 : split + 1].tolist()
                )
                best = Condition(name, above, threshold)
                best_gain = gains.max()
    return best


def _compression_gain_ratio(
    rule: Rule, signals: Signals, is_target: np.ndarray
) -> float:
    covered = rule.holds(signals)
    bits_saved = (
        _entropy_bits(is_target)
        - _entropy_bits(is_target[covered])
        - _entropy_bits(is_target[~covered])
    )
    rule_bits = len(rule.conditions) * math.log2(2 * len(signals) * len(is_target))
    return bits_saved / rule_bits if is_target[covered].mean() > 0.5 else 0


def _entropy_bits(labels: np.ndarray) -> float:
    counts = (labels.sum(), len(labels) - labels.sum())
    return sum(count * math.log2(len(labels) / count) for count in counts if count)


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4), low
    )


def _select_rows(signals: Signals, rows: np.ndarray) -> Signals:
    return {name: values[rows] for name, values in signals.items()}
