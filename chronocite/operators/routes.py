"""Exact shortest paths for requested pairs, in a graph too large to store all pairs.

The highest-degree papers are *landmarks*, whose shortest-path trees are stored (following Farhan
et al., 2019). The trees give each pair its shortest path through a landmark. Any shorter path
avoids all landmarks, so a bidirectional BFS looks for one in the graph without them, using the
landmark distance as an upper bound.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.kernels import trees
from chronocite.operators.components import find_components
from chronocite.operators.edges import ORDERED_ENDPOINTS
from chronocite.plans import limits
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.bloom import bloom_filter_rows
from chronocite.plans.joins import fits_broadcast, lookup, lookup_ends
from chronocite.plans.lineage import Saved, measure_table, read_saved_tables, save
from chronocite.plans.mesh import Mesh
from chronocite.plans.rows import aggregate, union_all

LANDMARKS = 8

_PAIR = ["src", "dst"]
# SQL that concatenates ``path`` with the reverse of ``rest``. Both end at the same paper.
_WHOLE_PATH = "concat(path, slice(reverse(rest), 2, size(rest)))"


@dataclass(frozen=True)
class RouteIndex:
    """Index for shortest-path queries. Its size scales with the links, not with the pairs."""

    # (paper_id, label, degree, depths, parents): component label and position in each landmark tree
    papers: DataFrame
    arcs: DataFrame  # (paper_id, neighbors, degrees): short adjacency lists, excluding landmarks

    @classmethod
    def build(
        cls, papers: DataFrame, links: DataFrame, landmarks: int = LANDMARKS
    ) -> "RouteIndex":
        """Build the index from a snapshot's distinct ``paper_id`` values and its ``links``."""
        saved_links = save(links.select(*_PAIR))
        mesh = Mesh(saved_links, with_neighbors=True)
        saved_links.discard()
        top_papers = (
            mesh.papers().orderBy(F.desc("strength"), "paper_id").take(landmarks)
        )
        landmark_ids = np.array([paper.paper_id for paper in top_papers], np.int64)
        state = mesh.settle(None, partial(trees.start, landmark_ids))
        depth = 0
        while state.metrics["active"]:
            send = partial(trees.send_lanes, depth)
            depth = depth + 1
            state = mesh.advance(state, send, partial(trees.receive_lanes, depth))
        state = mesh.advance(state, trees.introduce, trees.choose_parents)

        reached_df = mesh.report(
            state, partial(trees.list_reached, landmark_ids), trees.VISITED_SCHEMA
        )
        unreached_labels = find_components(
            mesh.report(state, trees.list_unreached, trees.EDGES_SCHEMA)
        ).members
        unreached_df = papers.select("paper_id").join(reached_df, "paper_id", "anti")
        unreached_df = unreached_df.join(unreached_labels.table, "paper_id", "left")
        arcs = mesh.report(
            state, partial(trees.list_neighbors, landmark_ids), trees.ADJACENCY_SCHEMA
        )
        return cls(reached_df.unionByName(unreached_df, allowMissingColumns=True), arcs)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``(src, dst, outcome, hops, path)`` for each distinct request with non-null ids.

        The outcome is ``unknown`` if either paper is missing from the index, and otherwise
        ``found`` or ``unconnected``. A paper is found at 0 hops from itself.
        """
        queries = save(requests.select(*_PAIR).dropna().distinct())
        indexed_papers = self._papers_among(
            queries.select("explode(array(src, dst)) AS paper_id")
        )
        pairs = lookup_ends(
            queries.table.selectExpr(*ORDERED_ENDPOINTS).distinct(), indexed_papers
        )
        landmark_distances = "zip_with(src_depths, dst_depths, (a, b) -> a + b)"
        pairs = save(
            pairs.selectExpr(
                *_PAIR,
                *("src_degree", "dst_degree", "src_depths", "dst_depths"),
                "src <> dst AND src_label = dst_label AS connected",
                f"array_min({landmark_distances}) + 1 AS to_beat",
            )
        ).table
        bfs_paths_df = self._search(
            pairs.where("connected AND coalesce(to_beat > 2, true)")
        )
        remaining_df = pairs.where("connected").join(bfs_paths_df, _PAIR, "anti")
        paths_df = bfs_paths_df.union(self._through_landmarks(remaining_df))
        shortest_df = pairs.join(paths_df, _PAIR, "left").selectExpr(
            "src AS low",
            "dst AS high",
            "true AS known",
            "if(src = dst, array(src), path) AS path",
        )
        keyed_df = queries.table.selectExpr(
            "*", "least(src, dst) AS low", "greatest(src, dst) AS high"
        )
        return keyed_df.join(shortest_df, ["low", "high"], "left").selectExpr(
            *_PAIR,
            "if(known, if(path IS NULL, 'unconnected', 'found'), 'unknown') AS outcome",
            "array_size(path) - 1 AS hops",
            "if(src = low, path, reverse(path)) AS path",
        )

    def _papers_among(self, paper_ids: Saved) -> Saved:
        """Filter the index to ``paper_ids`` without a full shuffle; may keep false positives."""
        if fits_broadcast(paper_ids):
            return save(lookup(self.papers, paper_ids, ["paper_id"], "semi"))
        return save(bloom_filter_rows(self.papers, ["paper_id"], paper_ids))

    def _through_landmarks(self, pairs: DataFrame) -> DataFrame:
        """Return ``(src, dst, path)`` by tracing both endpoints up each optimal landmark tree."""
        lanes_df = pairs.selectExpr("*", "posexplode(src_depths) AS (lane, depth)")
        stack_args = "true, bigint(src), depth, false, bigint(dst), dst_depths[lane]"
        start_df = lanes_df.where("depth + dst_depths[lane] + 1 = to_beat").selectExpr(
            *_PAIR, "lane", f"stack(2, {stack_args}) AS (ahead, paper_id, depth)"
        )
        levels = [
            save(
                start_df.selectExpr("*", "array(paper_id) AS path"),
                deepest="max(depth)",
            )
        ]
        for _ in range(levels[0].metrics["deepest"] or 0):
            active = levels[-1].where("depth > 0")
            tree_nodes = self._papers_among(active.select("paper_id"))
            with_parents_df = lookup(
                active.table, tree_nodes.select("paper_id", "parents"), ["paper_id"]
            )
            parent_exprs = "parents[lane] AS paper_id", "depth - 1 AS depth"
            path_expr = "array_append(path, parents[lane]) AS path"
            levels.append(
                save(
                    with_parents_df.selectExpr(
                        *_PAIR, "lane", "ahead", *parent_exprs, path_expr
                    )
                )
            )
            tree_nodes.discard()
        half_paths_df = aggregate(
            read_saved_tables(levels).where("depth = 0"),
            [*_PAIR, "lane"],
            path="min(path) FILTER (WHERE ahead)",
            rest="min(path) FILTER (WHERE NOT ahead)",
        )
        return aggregate(half_paths_df, _PAIR, path=f"min({_WHOLE_PATH})")

    def _search(self, pairs: DataFrame) -> DataFrame:
        """Return ``(src, dst, path)`` where a landmark-free path is shorter than the upper bound.

        Each step of the bidirectional BFS expands the frontier with fewer links to follow. Each
        side retains only its last two levels, since no step can reach an earlier one.
        """
        stack_args = "true, bigint(src), src_degree, false, bigint(dst), dst_degree"
        sides_expr = f"stack(2, {stack_args}) AS (ahead, paper_id, degree)"
        start_df = pairs.selectExpr(*_PAIR, "to_beat", sides_expr)
        state = save(
            start_df.selectExpr(
                "*", "array(paper_id) AS path", "0 AS age", "false AS met"
            )
        )
        spark, path_dfs = pairs.sparkSession, []
        with Adjacency(measure_table(self.arcs)) as adjacency:
            while True:
                is_active = "widens_ahead IS NOT NULL"
                status = save(
                    _get_search_status(state.table),
                    links=f"sum(if({is_active}, links, 0))",
                )
                path_dfs.append(
                    status.table.where("path IS NOT NULL").select(*_PAIR, "path")
                )
                if not status.metrics["links"]:
                    return union_all(path_dfs)
                is_wide = f"links > {limits.task_rows(spark)} AS is_wide"
                active_pairs = status.where(is_active).select(
                    *_PAIR, "widens_ahead", "is_last", is_wide
                )
                num_partitions = limits.uncapped_task_count(
                    spark, status.metrics["links"] + state.rows
                )
                expanded_df = _expand_frontier(
                    lookup(state.table, active_pairs, _PAIR), adjacency, num_partitions
                )
                previous, state = state, save(expanded_df)
                previous.discard()


def _get_search_status(state: DataFrame) -> DataFrame:
    """Return each pair's ``path`` if its frontiers met, or else the side to expand next, if any.

    ``links`` counts that side's links to follow. ``is_last`` is true if no later step could improve
    on the upper bound.
    """

    def frontier_agg(agg_expr: str, side: str) -> str:
        return f"{agg_expr} FILTER (WHERE age = 0 AND {side})"

    sides = "ahead", "NOT ahead"
    next_size = " + ".join(frontier_agg("max(size(path))", side) for side in sides)
    forward_links, backward_links = (
        frontier_agg("sum(degree)", side) for side in sides
    )
    direction_expr = f"if(bool_or(met) OR {next_size} >= max(to_beat), NULL, {forward_links} <= {backward_links})"
    directions_df = aggregate(
        state,
        _PAIR,
        widens_ahead=direction_expr,
        links=f"least({forward_links}, {backward_links})",
        is_last=f"coalesce({next_size} + 1 >= max(to_beat), false)",
    )
    paths_df = aggregate(state.where("met"), _PAIR, path="min(path)")
    return directions_df.unionByName(paths_df, allowMissingColumns=True)


def _expand_frontier(
    state: DataFrame, adjacency: Adjacency, num_partitions: int
) -> DataFrame:
    """Expand the selected side of each pair by one BFS level and return the new state.

    Neighbors are shuffled to their pair as whole lists, unless the pair has too many for one task.
    A final step keeps only the papers where the two frontiers meet.
    """
    aged_df = state.withColumn("age", F.expr("age + int(ahead = widens_ahead)"))
    messages_df = adjacency.send(state.where("ahead = widens_ahead AND age = 0"))
    chunks_df = messages_df.selectExpr(
        "*", "explode(sequence(1, if(is_wide, size(neighbors), 1))) AS first"
    )
    chunk_size = "if(is_wide, 1, size(neighbors))"
    neighbor_lists_df = chunks_df.selectExpr(
        *(*_PAIR, "to_beat", "ahead", "is_last", "path"),
        "if(is_wide, neighbors[first - 1], 0) AS part",
        f"slice(neighbors, first, {chunk_size}) AS neighbor",
        f"slice(degrees, first, if(is_last, 0, {chunk_size})) AS degree",
    )
    visited_df = state.selectExpr(
        *_PAIR,
        "if(is_wide, paper_id, 0) AS part",
        "array(paper_id) AS neighbor",
        "cast(array() AS array<int>) AS degree",
        "ahead AS held_ahead",
        "path AS rest",
    )
    partitioned_df = neighbor_lists_df.unionByName(
        visited_df, allowMissingColumns=True
    ).repartition(num_partitions, *_PAIR, "part")
    exploded_df = partitioned_df.selectExpr(
        "* EXCEPT (neighbor, degree)", "inline(arrays_zip(neighbor, degree))"
    )
    passthrough_cols = ("to_beat", "ahead", "is_last", "degree", "held_ahead", "rest")
    reached_df = aggregate(
        exploded_df,
        [*_PAIR, "part", "neighbor"],
        path="array_append(min_by(path, element_at(path, -1)), neighbor)",
        **{column: f"max({column})" for column in passthrough_cols},
    )
    frontier_df = reached_df.where(
        "ahead <> held_ahead OR (rest IS NULL AND NOT is_last)"
    ).selectExpr(
        *_PAIR,
        "to_beat",
        "ahead",
        "neighbor AS paper_id",
        "degree",
        f"if(rest IS NULL, path, if(ahead, {_WHOLE_PATH}, reverse({_WHOLE_PATH}))) AS path",
        "0 AS age",
        "rest IS NOT NULL AS met",
    )
    return frontier_df.union(
        aged_df.where("age < 2 AND NOT is_last").select(*frontier_df.columns)
    )
