"""K-core decomposition by iteratively lowering upper bounds until they converge.

A paper's bound starts at its degree and decreases to the largest *h* such that *h* of its neighbors
have bounds of at least *h*; the fixed point is the core number (Montresor, De Pellegrini and
Miorandi 2013). A bound can decrease only after a neighbor's bound drops below it, so each pass
sends only the links of papers activated in this way, which are flagged in the ``shaken`` column.

Updates cascade mainly among papers with the same bound. These papers are therefore partitioned into
the same task, which runs the cascade to convergence without a shuffle per step.

In a large graph they span many tasks, and a cascade takes many passes. In that case each paper
keeps counts of its neighbors' bounds, and a pass sends only the updates, using
:mod:`chronocite.plans.relay`.
"""

import math
from functools import partial

from pyspark.sql import DataFrame

from chronocite.kernels.cores import (
    BOUNDS_SCHEMA,
    make_core_number_program,
    last_bounds,
    settle_cells,
)
from chronocite.operators.edges import to_arcs
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans import limits
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup, summarize
from chronocite.plans.lineage import Saved, save, save_and_clean_up
from chronocite.plans.relay import MessagePassingGraph, should_use_message_passing
from chronocite.plans.rows import aggregate

# Message-passing limit. Longer cascades, e.g. along a chain, fall back to in-task refinement.
RELAYED_PASSES = 1000


def core_numbers(graph: DatedGraph) -> DataFrame:
    """Return ``(paper_id, degree, core_number)`` in the last snapshot, isolated papers included."""
    spark = graph.citations.sparkSession
    links = save(graph.links())
    bounds = save_and_clean_up(
        spark, partial(_initial_bounds, links), shaken="count_if(shaken)"
    )
    if bounds.metrics["shaken"]:
        with Adjacency(to_arcs(links.table)) as adjacency:
            while bounds.metrics["shaken"]:
                refine = partial(_refine_bounds, bounds, adjacency)
                previous, bounds = bounds, save_and_clean_up(
                    spark, refine, shaken="count_if(shaken)"
                )
                previous.discard()
    links.discard()
    return graph.papers.table.join(bounds.table, "paper_id", "left").selectExpr(
        "paper_id",
        "coalesce(degree, 0) AS degree",
        "int(coalesce(bound, 0)) AS core_number",
    )


def _initial_bounds(links: Saved) -> DataFrame:
    """Return the initial ``(paper_id, degree, bound, shaken)`` rows.

    Bounds start at the degree. In a large graph they are then lowered by message passing.
    """
    arcs = to_arcs(links.table)
    num_arcs = 2 * links.rows
    if not should_use_message_passing(links):
        degrees = aggregate(arcs, ["paper_id"], degree="count(1)")
        return degrees.selectExpr("*", "degree AS bound", "true AS shaken")
    message_graph = MessagePassingGraph(arcs, num_arcs)
    # A k-core has more than k papers with at least k arcs each, so k <= sqrt(num_arcs).
    result = message_graph.run(
        make_core_number_program(math.isqrt(num_arcs)), RELAYED_PASSES
    )
    bounds = message_graph.report(result, last_bounds, BOUNDS_SCHEMA)
    return bounds.selectExpr("* EXCEPT (layer)", f"{not result.is_finished} AS shaken")


def _refine_bounds(bounds: Saved, adjacency: Adjacency) -> DataFrame:
    """Run one pass: lower the active papers' bounds and activate neighbors they dropped below."""
    lowered = save(
        _update_active_bounds(_place(bounds), adjacency).where("bound < before")
    ).table
    messages = adjacency.send(lowered).selectExpr(
        "neighbor AS paper_id", "bound AS down_to", "before AS down_from"
    )
    all_bounds = bounds.table.unionByName(
        lowered.drop("before"), allowMissingColumns=True
    )
    return aggregate(
        all_bounds.unionByName(messages, allowMissingColumns=True),
        ["paper_id"],
        degree="max(degree)",
        shaken="coalesce(min(down_to) < min(bound) AND min(bound) <= max(down_from), false)",
        bound="min(bound)",
    )


def _place(bounds: Saved) -> Saved:
    """Assign a hash bucket (``cell``) to each paper in this pass and count their ``arcs``.

    Active papers with the same bound are split into enough buckets for each to fit in a task. If
    all papers with that bound fit in one task, the inactive ones are included too, since the
    cascade may reach them.
    """
    rows_per_task = limits.task_rows(bounds.table.sparkSession)
    num_cells_expr = f"int(ceil(sum(if(shaken, degree, 0)) / {rows_per_task}))"
    bound_stats = summarize(
        bounds, ["bound"], cells=num_cells_expr, all_arcs="sum(degree)"
    )
    is_included = f"shaken OR cells = 1 AND all_arcs <= {rows_per_task}"
    cell_expr = f"if({is_included}, pmod(hash(paper_id), cells), NULL) AS cell"
    bucketed = lookup(bounds.table, bound_stats, ["bound"]).selectExpr(
        "paper_id", "degree", "bound", cell_expr
    )
    return save(bucketed, arcs="sum(if(cell IS NULL, 0, degree))")


def _update_active_bounds(bucketed: Saved, adjacency: Adjacency) -> DataFrame:
    spark = bucketed.table.sparkSession
    arcs = adjacency.send(bucketed.table.where("cell IS NOT NULL"))
    neighbor_bounds = bucketed.select(
        "paper_id AS neighbor", "bound AS offer", "cell AS other_cell"
    )
    peer_expr = "if(offer = bound AND other_cell = cell, neighbor, paper_id) AS peer"
    # Neighbors in other buckets matter only by bound, so pre-aggregate them to limit hub skew.
    neighbor_counts = aggregate(
        lookup(arcs, neighbor_bounds, ["neighbor"]),
        ["bound", "cell", "paper_id", peer_expr, "least(offer, bound) AS offer"],
        weight="count(1)",
    )
    partitioned = neighbor_counts.repartition(
        limits.task_count(spark, bucketed.metrics["arcs"]), "bound", "cell"
    )
    schema = "paper_id bigint, degree bigint, bound bigint, before bigint"
    kernel = partial(settle_cells, rows=limits.task_rows(spark))
    return partitioned.sortWithinPartitions("bound", "cell").mapInArrow(kernel, schema)
