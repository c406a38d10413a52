"""Test that text statistics are exact and sequential covering recovers known rules from noisy labels."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from chronocite.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from chronocite.llm.quality_rules import apply_rules, learn_rules
from chronocite.llm.text_statistics import with_counts
from chronocite.plans.rows import create_small_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labeled_signals(rows, seed):
    signals = dict(
        zip("abcd", np.random.default_rng(seed).random((4, rows)), strict=True)
    )
    return signals, ~(
        (signals["a"] > 0.9) | (signals["b"] <= 0.3) & (signals["c"] > 0.6)
    )


def test_counts_match_reference(spark):
    repetitive_texts = [
        generate_text(n, n, vocabulary=3).replace("wa ", "<é>\n") for n in range(120)
    ]
    docs = [
        *enumerate([*repetitive_texts, *EDGE_CASE_TEXTS]),
        (1, "a b c d e"),
        (1, "a b c d e"),
        (None, "a"),
    ]
    counts_df = with_counts(documents(spark, docs))
    assert_rows_equal(
        counts_df[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        [(doc_id, *plain.text_counts(text)) for doc_id, text in docs],
    )


def test_recovers_known_conjunction_from_noisy_labels(spark):
    signals, labels = make_labeled_signals(6000, seed=0)
    model = learn_decision_list(
        signals, labels ^ (np.random.default_rng(1).random(6000) < 0.05)
    )
    assert model.default and len(model.rules) <= 4
    holdout_signals, holdout_labels = make_labeled_signals(2000, seed=2)
    holdout_df = spark.createDataFrame(
        pd.DataFrame({**holdout_signals, "truth": holdout_labels})
    )
    assert (
        holdout_df.selectExpr(f"avg(int({model.verdict_sql()} = truth))").first()[0]
        > 0.99
    )


def holds(conditions, row):
    return all(
        (row[name] > threshold) == above for name, above, threshold in conditions
    )


def label_fraction(rows, verdict):
    return sum(row["label"] == verdict for row in rows) / len(rows)


def grow_reference_rule(rows, verdict, signal_names):
    """Grow a rule greedily, trying every threshold to find the highest-gain condition at each step."""
    gains = {}
    for name in signal_names:
        for above in (False, True):
            for threshold, _ in pairwise(sorted({row[name] for row in rows})):
                covered = [
                    row for row in rows if holds([(name, above, threshold)], row)
                ]
                if precision := label_fraction(covered, verdict):
                    gain = (
                        precision
                        * len(covered)
                        * math.log2(precision / label_fraction(rows, verdict))
                    )
                    gains[name, above, threshold] = round(gain, 8)
    if max(gains.values(), default=0) <= 0:
        return []
    best = max(gains, key=gains.get)
    return [
        best,
        *grow_reference_rule(
            [row for row in rows if holds([best], row)], verdict, "abcd"
        ),
    ]


def learn_reference_rules(rows):
    def total_entropy(subset):
        fractions = [
            label_fraction(subset, verdict) for verdict in (False, True) if subset
        ]
        return -len(subset) * sum(
            fraction * math.log2(fraction) for fraction in fractions if fraction
        )

    verdict = label_fraction(rows, True) < 0.5
    pruning_rows = sorted(rows, key=lambda row: row["label"] == verdict)[2::3]
    gain_per_cost = {}
    for name in "abcd":
        full_rule = tuple(
            grow_reference_rule(
                [row for row in rows if row not in pruning_rows], verdict, name
            )
        )
        pruning_scores = {
            rule: sum(
                1 if row["label"] == verdict else -1
                for row in pruning_rows
                if holds(rule, row)
            )
            for rule in (full_rule[: end + 1] for end in range(len(full_rule)))
        }
        if max(pruning_scores.values(), default=-1) >= 0:
            rule = max(pruning_scores, key=pruning_scores.get)
            covered, uncovered = (
                [row for row in rows if holds(rule, row) == is_covered]
                for is_covered in (1, 0)
            )
            information_gain = (
                total_entropy(rows) - total_entropy(covered) - total_entropy(uncovered)
            )
            if label_fraction(covered, verdict) > 0.5:
                gain_per_cost[rule] = (
                    information_gain / len(rule) / math.log2(8 * len(rows))
                )
    if max(gain_per_cost.values(), default=0) <= 1:
        return []
    rule = max(gain_per_cost, key=gain_per_cost.get)
    return [
        (rule, verdict),
        *learn_reference_rules([row for row in rows if not holds(rule, row)]),
    ]


@pytest.mark.parametrize("seed", range(4))
def test_decision_list_matches_exhaustive_threshold_search(seed):
    signals, labels = make_labeled_signals(600, seed)
    signals = {name: np.floor(20 * values) for name, values in signals.items()}
    labels ^= np.random.default_rng(seed + 9).random(600) < 0.04
    rows = pd.DataFrame({**signals, "label": labels}).reset_index().to_dict("records")
    learned_rules = [
        (
            tuple(
                (c.signal, c.above, math.floor(c.threshold)) for c in rule.conditions
            ),
            rule.verdict,
        )
        for rule in learn_decision_list(signals, labels).rules
    ]
    assert learned_rules == learn_reference_rules(rows) != []


def test_apply_rules_matches_python_evaluation(spark):
    texts = [
        generate_text(n, 5 + n % 60).replace("wa", "W$" * (n % 4)) for n in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text("long", 120_000).replace(" wa", ".\n")]
    signals = list(map(plain.quality_signals, texts))
    labels = [
        int(doc_signals["symbol_share"] == 0 and doc_signals["words"] > 20)
        for doc_signals in signals
    ]
    rows = zip(range(len(texts)), texts, labels, strict=True)
    docs = create_small_df(spark, rows, "doc_id bigint, text string, label int")
    model = learn_rules(docs, docs.select("doc_id", "label"))
    expected = []
    for doc_id, doc_signals in enumerate(signals):
        verdict = next(
            (r.verdict for r in model.rules if r.holds(doc_signals)), model.default
        )
        base_failed = (
            doc_signals["words"] < 10 or doc_signals["repeat_word_share"] > 0.2
        )
        expected.append((doc_id, verdict and not base_failed))
    assert model.rules
    assert_rows_equal(apply_rules(docs, model).select("doc_id", "kept"), expected)


def test_learns_no_rules_from_random_labels_or_constant_signals():
    labels = np.random.default_rng(5).random(3000) < 0.7
    assert learn_decision_list(
        make_labeled_signals(3000, seed=0)[0], labels
    ) == DecisionList((), True)
    assert learn_decision_list({"a": np.ones(3000)}, ~labels) == DecisionList((), False)


def test_first_matching_rule_applies_unless_base_rule_fails(spark):
    rules = (
        Rule((Condition("words", True, 25.0),), True),
        Rule((Condition("capital_share", True, 0.5),), False),
    )
    repeated = "a b c d e x a b c d e"
    texts = [
        generate_text(0, 30).upper(),
        generate_text(1, 20).upper(),
        generate_text(2, 10),
        generate_text(3, 9),
        None,
    ]
    texts += [
        f"{repeated} {generate_text(4, 39)}",
        f"{repeated} {generate_text(4, 38)}",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    result = apply_rules(docs, DecisionList(rules, True))
    assert [
        row[1:]
        for row in collect_sorted_rows(result["doc_id", "base_failed", "kept", "rule"])
    ] == [
        (False, True, "words > 25.0"),
        (False, False, "capital_share > 0.5"),
        (False, True, None),
        (True, False, None),
        (True, False, None),
        (False, True, "words > 25.0"),
        (True, False, None),
    ]
    assert_input_columns_preserved(result, ["n_words", "n_lines", "kept"])


def test_learns_rules_from_labeled_documents(spark):
    rows = [
        (
            n,
            generate_text(n, 40) if n % 4 else generate_text(n, 40).upper(),
            int(n % 4 > 0),
        )
        for n in range(90)
    ]
    rows += [rows[0], (None, "no id", 0), (91, None, None)]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, label int")
    model = learn_rules(docs, docs.select("doc_id", "label"))
    assert (
        model.verdict_sql() == "CASE WHEN capital_share > 0.5 THEN false ELSE true END"
    )
    assert learn_rules(docs, docs.limit(0)) == DecisionList((), True)
