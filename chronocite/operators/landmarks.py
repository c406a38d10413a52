"""Exact breadth-first searches from a few landmark papers, which scale to giant components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.functions.bitsets import Bitsets
from chronocite.operators import frontier
from chronocite.operators.edges import to_arcs
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.lineage import read_saved_tables
from chronocite.plans.rows import aggregate, union_all


def shortest_path_tree_from_max_degree(links: DataFrame) -> DataFrame:
    """Return the shortest-path tree ``(paper_id, hops, parent_id)`` of the highest-degree paper."""
    with Adjacency(to_arcs(links)) as adjacency:
        degrees = aggregate(adjacency.arcs, ["paper_id"], degree="count(1)")
        root = degrees.orderBy(F.desc("degree"), "paper_id").limit(1)
        initial_frontier = root.selectExpr(
            "paper_id", "paper_id AS source", "bigint(NULL) AS parent_id"
        )
        levels = frontier.walk_levels(
            initial_frontier, adjacency, parent_id="min(paper_id)"
        )
    return read_saved_tables(levels).select("paper_id", "hops", "parent_id")


def sampled_histograms(links: DataFrame, sources: int) -> DataFrame:
    """Return distance histograms ``(source_id, hops, papers)`` for a sample of source papers.

    The sample is the ``sources`` linked papers whose ids have the lowest MD5 digests.
    """
    bitsets = Bitsets.for_sources(sources)
    with Adjacency(to_arcs(links)) as adjacency:
        linked_papers = adjacency.arcs.select("paper_id").distinct()
        digests = linked_papers.selectExpr(
            "paper_id", "md5(string(paper_id)) AS digest"
        )
        lanes = frontier.assign_lanes(
            digests.orderBy("digest").limit(sources), []
        ).table
        levels = list(
            frontier.bit_levels(frontier.init_search_state(lanes, bitsets), adjacency)
        )
    offsets_expr = f"explode(sequence(0, {bitsets.block_lanes - 1})) AS offset"
    visited = union_all(level.table for level in levels)
    first_visits = visited.selectExpr("*", offsets_expr).where(
        bitsets.has("fresh", "offset")
    )
    lane_expr = f"{bitsets.block_lanes} * block + offset AS lane"
    counts = aggregate(first_visits, ["hops", lane_expr], papers="count(1)")
    return counts.join(lanes, "lane").selectExpr(
        "paper_id AS source_id", "hops", "papers"
    )
