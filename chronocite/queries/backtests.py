"""Backtests that compare model predictions with ground truth on holdout data."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.models.dating import estimate_years
from chronocite.models.forecast import forecast_citers, count_new_citers
from chronocite.models.missing_links import score_pairs
from chronocite.operators.changes import get_earliest_dates
from chronocite.operators.snapshots import published_in
from chronocite.plans.lineage import save
from chronocite.queries.inputs import early_graph, whole_graph
from chronocite.sources.tables import read_table

_IS_HOLDOUT_PAPER = "paper_id % 5 = 0"
# Pairs whose ids sum to a multiple of ten. Summing the remainders avoids integer overflow.
_IS_HOLDOUT_PAIR = "(src % 10 + dst % 10) % 10 = 0"


def missing_year_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate publication years for undated papers and for a 20% holdout of dated papers."""
    graph = whole_graph(spark, tables_dir)
    training_papers = graph.papers.where(f"NOT ({_IS_HOLDOUT_PAPER})")
    estimates = estimate_years(graph.citations, training_papers, graph.years)
    with_actuals = estimates.join(graph.papers.table, "paper_id", "left")
    return with_actuals.selectExpr("paper_id", "year AS true_year", "estimated_year")


def next_year_citation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each paper's actual citer count for 2003 with the forecast from data through 2002."""
    graph = whole_graph(spark, tables_dir)
    forecasts = forecast_citers(graph.through(graph.years.last - 1))
    with_actuals = forecasts.join(count_new_citers(graph), "paper_id", "left")
    return with_actuals.selectExpr(
        "paper_id", "coalesce(citers, 0) AS actual", "forecast"
    )


def missing_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a 10% holdout of the pairs two hops apart in 1997, with their links masked."""
    graph = early_graph(spark, tables_dir)
    links = save(graph.links()).table
    dates = read_table(spark, tables_dir, "paper_dates").where(
        published_in(graph.years)
    )
    scores = score_pairs(links, get_earliest_dates(dates), _IS_HOLDOUT_PAIR)
    with_labels = scores.join(
        links.selectExpr("*", "true AS is_link"), ["src", "dst"], "left"
    )
    return with_labels.selectExpr(
        "src", "dst", "coalesce(is_link, false) AS is_link", "score"
    )
