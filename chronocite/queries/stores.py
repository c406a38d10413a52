"""Queries that build a store in a scratch directory and update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.changes import (
    apply_changes,
    get_earliest_dates,
    get_latest_changes,
)
from chronocite.operators.edges import subtract
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.bloom import bloom_filter_rows
from chronocite.plans.lineage import save, scratch_folder
from chronocite.queries.inputs import early_graph, whole_graph
from chronocite.sources.tables import read_table
from chronocite.stores.citations import CitationStore
from chronocite.stores.distances import DistanceStore
from chronocite.stores.increments import IncrementStore
from chronocite.stores.papers import PaperStore
from chronocite.stores.paths import PathStore
from chronocite.years import EARLY_YEARS


def edge_increment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dated citations by edge year, refresh the still-open last year, and return them all."""
    graph = whole_graph(spark, tables_dir)
    store = IncrementStore(spark, scratch_folder(spark, "store"))
    store.write(graph)
    store.write(graph, years=[graph.years.last])
    return store.read()


def feed_minus_known_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feed citations that are not loaded yet, keeping duplicates."""
    feed_df = read_table(spark, tables_dir, "citation_feed")
    return subtract(feed_df, read_table(spark, tables_dir, "citations"))


def citation_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the citation feed into the store and return the resulting edge table."""
    store = CitationStore(spark, scratch_folder(spark, "store"))
    store.load(read_table(spark, tables_dir, "citations"))
    store.merge(read_table(spark, tables_dir, "citation_feed"))
    return store.edges()


def paper_dates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored paper table after applying the feed's upserts and withdrawals."""
    store = PaperStore(spark, scratch_folder(spark, "store"))
    store.load(read_table(spark, tables_dir, "paper_dates"))
    store.apply(read_table(spark, tables_dir, "paper_date_feed"))
    return store.papers()


def path_store_yearly_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the 1992-1997 links one year at a time and return the paths of up to two hops."""
    graph = early_graph(spark, tables_dir)
    links_df = save(graph.dated_links()).table
    store = PathStore(spark, scratch_folder(spark, "store"))
    for year in graph.years:
        store.add_links(links_df.where(f"year = {year}"))
    return store.paths()


def path_store_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored 1997 paths after applying the feed's withdrawals and date corrections."""
    table_names = "citations", "paper_dates", "paper_date_feed"
    citations_df, paper_dates_df, feed_df = (
        read_table(spark, tables_dir, name) for name in table_names
    )
    dates_df = save(get_earliest_dates(paper_dates_df)).table
    store = PathStore(spark, scratch_folder(spark, "store"))
    store.add_links(
        DatedGraph.from_dates(citations_df, dates_df, EARLY_YEARS).dated_links()
    )
    changed_ids = save(feed_df.select("paper_id").distinct())
    candidates_df = save(
        bloom_filter_rows(citations_df, ["src", "dst"], changed_ids)
    ).table
    corrected_graph = DatedGraph.from_dates(
        candidates_df, apply_changes(dates_df, feed_df), EARLY_YEARS
    )
    store.revise(changed_ids.table, corrected_graph.dated_links())
    return store.paths()


def distance_store_yearly_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the distance store from 1996 to 1997 and return the new or shorter distances."""
    graph = early_graph(spark, tables_dir)
    store = DistanceStore(spark, scratch_folder(spark, "store"))
    store.update(graph.through(graph.years.last - 1))
    return store.update(graph)


def distance_store_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete withdrawn papers and return the 1997 pairs that are removed or now farther apart."""
    store = DistanceStore(spark, scratch_folder(spark, "store"))
    store.update(early_graph(spark, tables_dir))
    latest_changes_df = get_latest_changes(
        read_table(spark, tables_dir, "paper_date_feed")
    )
    return store.withdraw(latest_changes_df.where("withdrawn"))
