"""Filter documents with interpretable rules on text statistics, learned from labelled examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.llm.decision_lists import DecisionList, learn_decision_list
from chronocite.llm.text_statistics import (
    SIGNALS,
    signal_columns,
    signal_sql,
    with_counts,
)
from chronocite.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 50_000


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules from up to ``max_rows`` documents labelled 0 or 1 in ``labels(doc_id, label)``.

    Statistics are computed on the executors, and only those ten values per document are collected.
    If there are no usable labels, the decision list keeps every document.
    """
    counts_df = with_counts(sample_labelled_docs(docs, labels, max_rows))
    sort_key = F.xxhash64("doc_id").alias("draw")
    sample = (
        counts_df.select(sort_key, "label", *signal_columns()).toArrow().sort_by("draw")
    )
    signals = {name: sample[name].to_numpy() for name in SIGNALS}
    return learn_decision_list(signals, sample["label"].to_numpy() == 1)


def apply_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the text counts, ``base_failed``, ``kept`` and the deciding ``rule`` to ``docs``.

    Text that is null, has fewer than ``min_words`` words, or has over ``max_repeat_percent`` of its
    words in repeats fails regardless of the learned rules. ``rule`` is null in that case and when
    the decision list's default applies. Each row is evaluated on its own text, regardless of its
    ID, in a single scan with no shuffle.
    """
    failed_sql = f"(n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words)"
    column_exprs = {
        "base_failed": failed_sql,
        "kept": f"NOT {failed_sql} AND {rules.verdict_sql(signal_sql)}",
        "rule": f"if({failed_sql}, NULL, {rules.reason_sql(signal_sql)})",
    }
    return with_counts(docs).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
