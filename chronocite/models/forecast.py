"""Forecast how many papers will cite each paper next year.

A linear regression is trained on the most recent yearly snapshots to predict a paper's log citation
count in the following year from its citation history. It is then applied to the latest snapshot.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from chronocite.models.linear import assemble_features, linear_predictor_sql
from chronocite.operators.snapshots import DatedGraph, explode_snapshots
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate

_FEATURES = {
    "recent": "ln(1 + this_year)",
    "earlier": "ln(1 + year_before)",
    "overall": "ln(1 + so_far)",
    "pace": "ln(1 + so_far / (1 + age))",
    "momentum": "ln(1 + this_year) / (1 + age)",
    "was_cited": "double(this_year > 0)",
    "maturity": "ln(1 + age)",
    "is_new": "double(age = 0)",
}


def forecast_citers(graph: DatedGraph, training_years: int = 2) -> DataFrame:
    """Return ``(paper_id, forecast)`` for the year after ``graph`` ends, using only ``graph``."""
    last_year = graph.years.last
    is_training_row = f"snapshot_year < {last_year}"
    snapshot_features = save(
        _build_snapshot_features(
            graph, range(last_year - training_years, last_year + 1)
        ),
        outcomes=f"count_if({is_training_row} AND label > 0)",
    )
    prediction_sql = "0D"
    if snapshot_features.metrics["outcomes"]:
        training_df = assemble_features(
            snapshot_features.table.where(is_training_row), _FEATURES
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(training_df)
        prediction_sql = linear_predictor_sql(model, _FEATURES)
    latest_df = snapshot_features.table.where(f"snapshot_year = {last_year}")
    return latest_df.selectExpr(
        "paper_id", f"round(expm1(greatest({prediction_sql}, 0)), 6) AS forecast"
    )


def count_new_citers(graph: DatedGraph) -> DataFrame:
    """Return ``(paper_id, citers)``: citation counts from the final year, omitting zero counts."""
    latest_citations = graph.references().where(f"src_year = {graph.years.last}")
    return aggregate(latest_citations, ["dst AS paper_id"], citers="count(1)")


def _build_snapshot_features(graph: DatedGraph, snapshot_years: range) -> DataFrame:
    """Build each paper's features as of each snapshot, labeled with next year's log citations."""
    citations = graph.references().selectExpr(
        "dst AS paper_id", "dst_year AS year", "src_year"
    )
    events = graph.papers.table.unionByName(citations, allowMissingColumns=True)
    first_year = snapshot_years[0] - 2
    totals_sql = ", ".join(
        f"count_if(src_year <= {year})"
        for year in range(first_year, snapshot_years[-1] + 2)
    )
    papers = aggregate(events, ["paper_id", "year"], totals=f"array({totals_sql})")

    def cumulative_sql(year_offset: int) -> str:
        return f"totals[snapshot_year - {first_year} + {year_offset}]"

    counts = explode_snapshots(
        papers.selectExpr("*", "year AS published"), snapshot_years
    ).selectExpr(
        "snapshot_year",
        "paper_id",
        "snapshot_year - published AS age",
        f"{cumulative_sql(0)} AS so_far",
        f"{cumulative_sql(0)} - {cumulative_sql(-1)} AS this_year",
        f"{cumulative_sql(-1)} - {cumulative_sql(-2)} AS year_before",
        f"ln(1 + {cumulative_sql(1)} - {cumulative_sql(0)}) AS label",
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return counts.selectExpr("snapshot_year", "paper_id", "label", *feature_exprs)
