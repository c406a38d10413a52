"""Queries that backfill the streaming jobs from a collection's tables in several batches."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.lineage import scratch_folder
from chronocite.queries.inputs import early_graph, whole_graph
from chronocite.sources.tables import read_table
from chronocite.streaming import citations, feeds
from chronocite.streaming.deliveries import run_backfill


def stream_citation_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all citation lines and return the typed edge table."""
    job = citations.CitationIngest(spark, scratch_folder(spark, "stream"))
    return run_backfill(job, read_table(spark, tables_dir, "citation_lines"))


def stream_densification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all citations and return the node and edge counts for each year."""
    graph = whole_graph(spark, tables_dir)
    job = citations.LiveDensification(
        spark, scratch_folder(spark, "stream"), _without_citations(graph)
    )
    return run_backfill(job, graph.citations)


def stream_two_hop_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all citations and return the pairs at most two hops apart in the 1997 snapshot."""
    graph = early_graph(spark, tables_dir)
    job = citations.LiveTwoHopPairs(
        spark, scratch_folder(spark, "stream"), _without_citations(graph)
    )
    return run_backfill(job, graph.citations)


def stream_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the connected components after streaming all reports into the loaded citations."""
    citations_df = read_table(spark, tables_dir, "citations")
    job = citations.LiveComponents(spark, scratch_folder(spark, "stream"), citations_df)
    return run_backfill(job, read_table(spark, tables_dir, "citation_feed"))


def stream_first_seen_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reported link with its report count and first-seen timestamp."""
    job = feeds.FirstSeenLinks(spark, scratch_folder(spark, "stream"))
    return run_backfill(job, read_table(spark, tables_dir, "citation_feed"))


def stream_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total and late-arriving report counts for each day."""
    job = feeds.DailyReports(spark, scratch_folder(spark, "stream"))
    return run_backfill(job, read_table(spark, tables_dir, "citation_feed"))


def stream_reports_with_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each report to its citing paper's date changes within a week of the report."""
    job = feeds.ReportsWithDates(spark, scratch_folder(spark, "stream"))
    reports_df = read_table(spark, tables_dir, "citation_feed")
    return run_backfill(
        job, reports_df, read_table(spark, tables_dir, "paper_date_feed")
    )


def stream_papers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all date changes and return the paper count for each year."""
    paper_dates_df = read_table(spark, tables_dir, "paper_dates")
    job = feeds.LivePapersPerYear(
        spark, scratch_folder(spark, "stream"), paper_dates_df
    )
    return run_backfill(job, read_table(spark, tables_dir, "paper_date_feed"))


def _without_citations(graph: DatedGraph) -> DatedGraph:
    return graph.with_citations(graph.citations.where("false"))
