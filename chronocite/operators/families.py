"""Contract a dated graph once while preserving the connected components of every snapshot.

A paper linked to an older paper is connected to it from its own year onward. Each paper takes its
oldest neighbor as its parent, forming a tree whose root (the ``founder`` column) has no older
neighbor. Each tree is a *cluster*, and the members present in any snapshot are connected in that
snapshot. Ties within a year are broken by hash, which keeps the trees shallow even on a path graph.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.joins import lookup, lookup_in_sized_partitions
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate


class Clusters(NamedTuple):
    """The clusters of a graph, each identified by the paper id of its root."""

    arrivals: (
        DataFrame  # (paper_id, year, papers, lowest_id): one row per cluster and year
    )
    links: DataFrame  # (src, dst, year): the earliest link between two clusters


def find_clusters(graph: DatedGraph) -> Clusters:
    """Group all papers of ``graph`` into clusters. An isolated paper forms a singleton cluster."""
    papers = _resolve_roots(graph)
    yearly_counts = aggregate(
        papers.table.withColumnRenamed("paper_id", "member"),
        ["founder AS paper_id", "year"],
        papers="count(1)",
        lowest_id="min(member)",
    )
    cross_edges = lookup_in_sized_partitions(graph.citations, papers).where(
        "src_founder <> dst_founder"
    )
    endpoints = (
        "least(src_founder, dst_founder) AS src",
        "greatest(src_founder, dst_founder) AS dst",
    )
    return Clusters(
        yearly_counts,
        aggregate(cross_edges, endpoints, year="min(greatest(src_year, dst_year))"),
    )


def _resolve_roots(graph: DatedGraph) -> Saved:
    """Return ``(paper_id, year, founder)``, finding each paper's root by pointer jumping."""
    sort_keys = (
        f"struct({end}_year AS y, hash({end}) AS draw, {end} AS id)"
        for end in ("src", "dst")
    )
    dated_edges = lookup_in_sized_partitions(
        graph.citations.where("src <> dst"), graph.papers
    )
    oriented_edges = dated_edges.selectExpr(
        "bigint(src)", "bigint(dst)", "src_year", "dst_year"
    ).selectExpr("*", f"{' > '.join(sort_keys)} AS is_younger")
    older_neighbors = oriented_edges.selectExpr(
        "if(is_younger, src, dst) AS paper_id",
        "if(is_younger, dst, src) AS elder",
        "least(src_year, dst_year) AS year",
    )
    oldest_neighbor_sql = "min_by(elder, shiftleft(bigint(year), 32) + hash(elder))"
    parents = aggregate(
        older_neighbors, ["paper_id"], founder=oldest_neighbor_sql, is_open="true"
    )
    pointers = save(parents, open="count(1)")
    while pointers.metrics["open"]:
        next_pointers = pointers.select(
            "paper_id AS founder", "founder AS next", "is_open AS goes_on"
        )
        advanced = lookup(
            pointers.reread().where("is_open"), next_pointers, ["founder"], "left"
        ).selectExpr(
            "paper_id",
            "coalesce(next, founder) AS founder",
            "coalesce(goes_on, false) AS is_open",
        )
        updated = advanced.union(pointers.table.where("NOT is_open"))
        previous = pointers
        pointers = save(updated, open="count_if(is_open)")
        previous.discard()
    all_papers = graph.papers.table.join(pointers.table, "paper_id", "left")
    root_sql = "coalesce(founder, paper_id) AS founder"
    papers = save(all_papers.selectExpr("bigint(paper_id)", "year", root_sql))
    pointers.discard()
    return papers
