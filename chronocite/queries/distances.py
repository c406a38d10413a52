"""Exact distance queries: hop plots, diameters and shortest paths."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.functions.coverage import StopRule
from chronocite.operators import centrality, hop_plots, landmarks, periphery, shrinkage
from chronocite.operators.components import find_components, snapshot_components
from chronocite.operators.distances import DistanceSearch
from chronocite.operators.snapshots import BY_SNAPSHOT, explode_snapshots
from chronocite.queries.inputs import early_graph, whole_graph
from chronocite.years import EARLY_YEARS


def hop_plot_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full distance distribution of each snapshot through 1997."""
    components = snapshot_components(early_graph(spark, tables))
    return hop_plots.hop_plot(components).drop("total_pairs")


def giant_hop_plot(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact hop plot to 90% coverage in 1998, the first year with a giant component."""
    links = whole_graph(
        spark, tables, EARLY_YEARS.through(EARLY_YEARS.last + 1)
    ).links()
    plot = DistanceSearch(find_components(links), fold=True).plot(
        StopRule(max_hops=None)
    )
    return plot.select("hops", "pairs", "cum_pairs", "coverage")


def effective_diameter_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the interpolated distance covering 90% of connected pairs, for 1992 to 1997."""
    links = early_graph(spark, tables).snapshot_links()
    return hop_plots.effective_diameters(links, "snapshot_year", EARLY_YEARS)


def longest_distance_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the diameter and mean distance of each snapshot through 1997."""
    return hop_plots.longest_distances(snapshot_components(early_graph(spark, tables)))


def longest_distance_all_years(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact diameter of all twelve snapshots and the pairs at that distance."""
    return periphery.bounded_diameters(snapshot_components(whole_graph(spark, tables)))


def effective_diameter_without_past(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 1997 effective diameter for each dataset start year from 1992 to 1995."""
    start_years = EARLY_YEARS.through(1995)
    links = early_graph(spark, tables).links_by_start(start_years)
    return hop_plots.effective_diameters(links, "start_year", start_years).drop(
        "stop_hop"
    )


def directed_hop_plot(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 1997 hop plot, following edges only from citing to cited paper."""
    references = explode_snapshots(
        early_graph(spark, tables).references(), [EARLY_YEARS.last]
    )
    plot = hop_plots.hop_plot(find_components(references, BY_SNAPSHOT), directed=True)
    return plot.select("hops", "pairs", "cum_pairs")


def distance_shrinkage(spark: SparkSession, tables: str) -> DataFrame:
    """Track how distances shrink through 1997 for the cohort of pairs connected in 1993."""
    return shrinkage.cohort_distances(early_graph(spark, tables), first_year=1993)


def shrinkage_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute yearly hop plots of the pairs connected in 1995, until the giant component forms."""
    graph = whole_graph(spark, tables, EARLY_YEARS.through(EARLY_YEARS.last + 1))
    return shrinkage.cohort_hop_plots(graph, first_year=1995)


def component_diameters(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size, diameter and effective diameter of each connected component in 1997."""
    return hop_plots.component_diameters(
        find_components(early_graph(spark, tables).links())
    )


def largest_component_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size and diameters of the largest component in each snapshot through 1997."""
    return hop_plots.largest_component_diameters(
        snapshot_components(early_graph(spark, tables))
    )


def all_pairs_shortest_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Return one shortest path for every connected pair in 1997."""
    components = find_components(early_graph(spark, tables).links())
    return DistanceSearch(components).pairs(with_paths=True)


def paper_closeness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each paper's reachable paper count and closeness centrality in 1997."""
    return centrality.closeness(find_components(early_graph(spark, tables).links()))


def paper_betweenness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each paper's betweenness centrality in 1997."""
    return centrality.betweenness(find_components(early_graph(spark, tables).links()))


def distances_from_best_linked_paper(spark: SparkSession, tables: str) -> DataFrame:
    """Return the shortest-path tree (distance and parent) from the highest-degree paper in 2003."""
    return landmarks.shortest_path_tree_from_max_degree(
        whole_graph(spark, tables).links()
    )


def sampled_source_hop_plot(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact distance histograms for a deterministic sample of 32 source papers in 2003."""
    return landmarks.sampled_histograms(whole_graph(spark, tables).links(), sources=32)
