"""Metrics derived from any distance histogram with columns ``(*by, hops, pairs)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronocite.functions.coverage import (
    EFFECTIVE_DIAMETER_QUANTILE,
    StopRule,
    meets_coverage_sql,
    shortfall_sql,
)
from chronocite.plans.rows import aggregate, window_clause


def add_cumulative_coverage(
    histogram: DataFrame, by: Sequence[str], totals: DataFrame | None = None
) -> DataFrame:
    """Add ``cum_pairs``, ``total_pairs`` and ``coverage`` to a histogram.

    The total comes from ``totals`` if given, then from the histogram's own ``total_pairs`` column
    if present, and otherwise defaults to the sum of ``pairs``.
    """
    if totals is not None and by:
        histogram = histogram.join(totals, list(by), "left")
    elif totals is not None:
        histogram = histogram.withColumn(
            "total_pairs", totals.select("total_pairs").scalar()
        )
    elif "total_pairs" not in histogram.columns:
        histogram = histogram.selectExpr(
            "*", f"sum(pairs) {window_clause(by)} AS total_pairs"
        )
    cumulative = histogram.selectExpr(
        "*", f"sum(pairs) {window_clause(by, 'hops')} AS cum_pairs"
    )
    return cumulative.selectExpr(
        "*", "try_divide(double(cum_pairs), double(total_pairs)) AS coverage"
    )


def truncate_at_stop_hop(
    plot: DataFrame, by: Sequence[str], rule: StopRule
) -> DataFrame:
    """Truncate a hop plot where ``rule`` stops, and flag whether its share was ``reached``."""
    covered_at_previous_hop = meets_coverage_sql(
        "cum_pairs - pairs", "total_pairs", rule.share
    )
    truncated = plot.where(f"hops <= {rule.min_hops} OR NOT {covered_at_previous_hop}")
    if rule.max_hops is not None:
        truncated = truncated.where(f"hops <= {rule.max_hops}")
    covered = meets_coverage_sql("cum_pairs", "total_pairs", rule.share)
    return truncated.selectExpr("*", f"max({covered}) {window_clause(by)} AS reached")


def interpolate_effective_diameter(
    plot: DataFrame, by: Sequence[str], quantile: float = EFFECTIVE_DIAMETER_QUANTILE
) -> DataFrame:
    """Return ``(*by, total_pairs, stop_hop, coverage, effective_diameter, longest)`` of a hop plot.

    The effective diameter is the distance at which the linearly interpolated cumulative count
    reaches ``quantile`` of the total. If it never does, ``effective_diameter``, ``stop_hop`` and
    ``coverage`` are null.
    """
    previous_cum_pairs = "cum_pairs - pairs"
    crossing_filter = (
        f"FILTER (WHERE {meets_coverage_sql('cum_pairs', 'total_pairs', quantile)}"
        f" AND NOT {meets_coverage_sql(previous_cum_pairs, 'total_pairs', quantile)})"
    )
    hop_fraction = f"try_divide({shortfall_sql(previous_cum_pairs, 'total_pairs', quantile)}, double(pairs))"
    return aggregate(
        plot,
        by,
        total_pairs="max(total_pairs)",
        stop_hop=f"min(hops) {crossing_filter}",
        coverage=f"min(coverage) {crossing_filter}",
        effective_diameter=f"min(hops - 1 + {hop_fraction}) {crossing_filter}",
        longest="max(hops)",
    )
