"""Queries on the growth and densification of the citation graph."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators import changes, growth
from chronocite.plans.lineage import scratch_folder
from chronocite.queries.inputs import whole_graph
from chronocite.sources.outputs import OutputFolder
from chronocite.sources.tables import read_table
from chronocite.years import ALL_YEARS


def papers_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Count date rows and distinct papers for every calendar year in the data."""
    return growth.papers_per_year(read_table(spark, tables, "paper_dates"))


def papers_in_year_set(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date rows for 1999 to 2002."""
    paper_dates = read_table(spark, tables, "paper_dates")
    return growth.filter_papers_by_year(paper_dates, [1999, 2000, 2001, 2002])


def snapshot_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the undirected edges of the 2000 snapshot in both directions, keeping duplicates."""
    return whole_graph(spark, tables, ALL_YEARS.through(2000)).raw_edges()


def densification_series(spark: SparkSession, tables: str) -> DataFrame:
    """Count cumulative nodes and edges per year from raw rows, matching the growth report."""
    return growth.densification(whole_graph(spark, tables))


def densification_simple_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Compute papers, links and mean degree per year, excluding duplicates and self-citations."""
    return growth.simple_densification(whole_graph(spark, tables))


def densification_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Count cumulative papers and links at the end of each of the dataset's 144 months."""
    citations = read_table(spark, tables, "citations")
    paper_dates = read_table(spark, tables, "paper_dates")
    return growth.monthly_densification(citations, paper_dates, ALL_YEARS)


def densification_power_law(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the densification exponent: the log-log slope of edge count against node count."""
    return growth.fit_power_law(densification_series(spark, tables))


def densification_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Count papers and links per year before and after applying the date and citation feeds."""
    dates_before = changes.get_earliest_dates(read_table(spark, tables, "paper_dates"))
    dates_after = changes.apply_changes(
        dates_before, read_table(spark, tables, "paper_date_feed")
    )
    citations = read_table(spark, tables, "citations")
    feed = read_table(spark, tables, "citation_feed")
    return growth.restated_densification(
        citations, feed, dates_before, dates_after, ALL_YEARS
    )


def citation_flow_between_years(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of references over cited years for each citing year."""
    return growth.citation_flow(whole_graph(spark, tables))


def approx_distinct_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each snapshot's distinct links and linked papers from stored yearly sketches."""
    sketches = growth.build_growth_sketches(whole_graph(spark, tables))
    folder = OutputFolder(spark, scratch_folder(spark, "output"))
    return growth.estimate_growth(folder.write_table("summaries", sketches), ALL_YEARS)
