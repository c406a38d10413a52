"""Merge overlapping and adjacent intervals stored as DataFrame rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronocite.plans.rows import aggregate, window_clause


def merge_intervals(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals within each group and return ``(*by, start, end)``.

    Each group is sorted in a single task, so ``by`` should identify a single document.
    """
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = intervals.selectExpr("*", f"start > {prev_max_end} AS after_gap")
    numbered = flagged.selectExpr(
        "*", f"count_if(after_gap) {window_clause(by, 'start, end')} AS stretch"
    )
    return aggregate(
        numbered, [*by, "stretch"], start="min(start)", end="max(end)"
    ).drop("stretch")
