"""Queries on staged paths, processed independently per snapshot year."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators import paths
from chronocite.operators.neighbors import neighbor_lists_to_arcs
from chronocite.operators.snapshots import BY_SNAPSHOT
from chronocite.queries.inputs import good_lines
from chronocite.sources import text


def shortest_path_per_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the staged paths to one shortest path per pair, with the lower id first."""
    return paths.deduplicate_paths(
        good_lines(spark, tables, text.PATH_FORMAT), BY_SNAPSHOT
    )


def extend_paths_one_hop(spark: SparkSession, tables: str) -> DataFrame:
    """Extend the staged paths by up to one hop and keep the shortest per ordered pair."""
    arcs = neighbor_lists_to_arcs(
        good_lines(spark, tables, text.NEIGHBOR_FORMAT), BY_SNAPSHOT
    )
    return paths.extend_paths(
        good_lines(spark, tables, text.PATH_FORMAT), arcs, BY_SNAPSHOT
    )


def paths_sorted_by_length(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each staged path a sequence number within its year, shortest first."""
    staged = good_lines(spark, tables, text.PATH_FORMAT).drop("src", "dst")
    numbered = paths.sort_by_length(staged, BY_SNAPSHOT, ["file_name", "line_no"])
    return numbered.select(
        "file_name", "line_no", "snapshot_year", "seq_no", "hops", "path"
    )


def staged_hop_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count ordered pairs by shortest staged path length, before any path is extended."""
    return paths.length_histogram(
        good_lines(spark, tables, text.PATH_FORMAT), BY_SNAPSHOT
    )
