"""Analyze recorded runs, each with a ``run_id``, supplied ``total_pairs`` and ``output_lines``."""

from pyspark.sql import DataFrame

from chronocite.functions.coverage import (
    EFFECTIVE_DIAMETER_QUANTILE,
    meets_coverage_sql,
)
from chronocite.functions.lines import IS_VALID, parse_histogram_lines
from chronocite.operators.fits import fit_lines
from chronocite.operators.histograms import (
    add_cumulative_coverage,
    interpolate_effective_diameter,
)
from chronocite.plans.rows import aggregate

_RUN_KEY_COLUMNS = ("run_id", "collection_id", "snapshot_year")


def run_diameters(
    runs: DataFrame, quantile: float = EFFECTIVE_DIAMETER_QUANTILE
) -> DataFrame:
    """Return each run's ``stop_hop``, ``coverage`` and ``effective_diameter``, or nulls."""
    diameters_df = interpolate_effective_diameter(
        add_cumulative_coverage(_parse_histograms(runs), _RUN_KEY_COLUMNS),
        _RUN_KEY_COLUMNS,
        quantile,
    )
    return diameters_df.select(
        *_RUN_KEY_COLUMNS, "stop_hop", "coverage", "effective_diameter"
    )


def audit_runs(runs: DataFrame) -> DataFrame:
    """Return ``(run_id, finding)`` for every data quality check that a run fails."""
    stats_df = aggregate(
        _parse_histograms(runs),
        ["run_id", "total_pairs"],
        listed_hops="count(hops)",
        last_hop="max(hops)",
        conflict="bool_or(conflict)",
        odd_count="bool_or(pairs % 2 = 1)",
        found="sum(pairs)",
    )
    is_measurable = "total_pairs > 0 AND listed_hops > 0"
    meets_coverage = meets_coverage_sql(
        "found", "total_pairs", EFFECTIVE_DIAMETER_QUANTILE
    )
    checks = {
        "no_total": "coalesce(total_pairs, 0) <= 0",
        "no_output": "listed_hops = 0",
        "conflict": "conflict",
        "missing_hop": "listed_hops < last_hop",
        "odd_count": "odd_count",
        "over_total": f"{is_measurable} AND found > total_pairs",
        "stopped_short": f"{is_measurable} AND NOT {meets_coverage}",
    }
    stack_args = ", ".join(
        f"'{finding}', {condition}" for finding, condition in checks.items()
    )
    results_df = stats_df.selectExpr(
        "run_id", f"stack({len(checks)}, {stack_args}) AS (finding, applies)"
    )
    return results_df.where("applies").drop("applies")


def diameter_trends(runs: DataFrame, base_year: int) -> DataFrame:
    """Regress diameter on years since ``base_year``: ``(collection_id, runs_used, slope, fitted)``."""
    points_df = run_diameters(runs).selectExpr(
        "collection_id",
        f"double(snapshot_year) - {base_year} AS x",
        "effective_diameter AS y",
    )
    return fit_lines(points_df, ["collection_id"]).selectExpr(
        "collection_id", "points AS runs_used", "slope", "intercept AS fitted"
    )


def _parse_histograms(runs: DataFrame) -> DataFrame:
    """Return the maximum count per run and hop. Invalid lines yield nulls, so no run is dropped.

    Runs are shuffled once, before their lines are exploded; later steps reuse that partitioning.
    """
    lines_df = runs.repartition("run_id").selectExpr(
        *_RUN_KEY_COLUMNS, "total_pairs", "explode_outer(output_lines) AS line"
    )
    counts_df = parse_histogram_lines(lines_df).selectExpr(
        *_RUN_KEY_COLUMNS,
        "total_pairs",
        f"if({IS_VALID}, hops, NULL) AS hops",
        f"if({IS_VALID}, pairs, NULL) AS given",
    )
    return aggregate(
        counts_df,
        [*_RUN_KEY_COLUMNS, "total_pairs", "hops"],
        pairs="cast(max(given) AS decimal(19, 0))",
        conflict="min(given) < max(given)",
    )
