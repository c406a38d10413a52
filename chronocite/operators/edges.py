"""Conversions between the three edge table representations.

*Citations* ``(src, dst)`` are raw directed edges with no constraints. *Links* ``(src, dst)`` are
deduplicated undirected edges with ``src < dst``. *Arcs* ``(paper_id, neighbor)`` are adjacency
entries. Where a function takes ``by``, those columns identify separate graphs stored in one table,
such as snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronocite.plans.joins import lookup
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate

ORDERED_ENDPOINTS = ("least(src, dst) AS src", "greatest(src, dst) AS dst")


def to_links(citations: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Convert ``citations`` to distinct links. ``keep_cols`` must not depend on edge direction."""
    return (
        citations.where("src <> dst")
        .selectExpr(*keep_cols, *ORDERED_ENDPOINTS)
        .distinct()
    )


def to_arcs(links: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Expand each link into two arcs, one per direction."""
    return links.selectExpr(
        *keep_cols, "stack(2, src, dst, dst, src) AS (paper_id, neighbor)"
    )


def symmetrize(citations: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return every edge and its reverse in a single scan, preserving duplicates."""
    return citations.selectExpr(
        *keep_cols, "stack(2, src, dst, dst, src) AS (src, dst)"
    )


def degrees(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, paper_id, degree)`` for every paper with at least one link."""
    return aggregate(to_arcs(links, by), [*by, "paper_id"], degree="count(1)")


def subtract(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` rows of ``incoming`` not in ``existing``, preserving duplicates.

    This is a null-safe anti join, so one existing row removes every matching copy. ``existing`` is
    first filtered to the distinct incoming pairs, so a small batch never shuffles a large table.
    """
    incoming_pairs = incoming.selectExpr("struct(src, dst) AS pair")
    distinct_pairs = save(incoming_pairs.distinct())
    matches = lookup(
        existing.selectExpr("struct(src, dst) AS pair"),
        distinct_pairs,
        ["pair"],
        "semi",
    )
    return lookup(incoming_pairs, save(matches.distinct()), ["pair"], "anti").select(
        "pair.*"
    )
