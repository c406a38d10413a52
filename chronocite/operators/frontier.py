"""Join-based breadth-first search (BFS) for graphs of any size.

Each hop expands only the current frontier, and is materialized before the next hop begins.

Searches that count pairs store their sources in bitsets. In a row ``(block, paper_id, fresh, seen)``,
``fresh`` marks the block's sources that reached the paper in the last hop and ``seen`` marks those
known to have visited it, so one row tracks up to 512 pairs (multi-source BFS, Then et al., 2014).
"""

import itertools
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from chronocite.functions.bitsets import Bitsets
from chronocite.functions.coverage import StopRule
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import Saved, read_saved_tables, save
from chronocite.plans.rows import (
    aggregate,
    build_schema_ddl,
    create_small_df,
    union_all,
)

_LEVELS_HELD = 6

# Maps a level's frontier rows, including their ``hops`` column, to ``(*by, label, hops, pairs)``.
WeightFn = Callable[[DataFrame], DataFrame]


class SourceBatch(NamedTuple):
    """Sources searched together. Each bit counts as one pair unless ``weigh`` is provided."""

    state: DataFrame
    weigh: WeightFn | None = None


def assign_lanes(sources: DataFrame, group_cols: Sequence[str]) -> Saved:
    """Assign each ``paper_id`` a bit index, ``lane``, packing blocks by ``group_cols``."""
    ordered = sources.select(*group_cols, "paper_id").orderBy(*group_cols, "paper_id")
    return save(ordered.selectExpr("*", "monotonically_increasing_id() AS lane"))


def init_search_state(
    lanes: DataFrame, bits: Bitsets, moving: bool = True
) -> DataFrame:
    """Build the hop 0 state, with each source visited and, if ``moving``, on the frontier."""
    fresh = bits.only("fresh", "lane") if moving else bits.empty("fresh")
    columns = {"block": bits.block_of("lane"), **fresh, **bits.only("seen", "lane")}
    select_exprs = (f"{sql} AS {name}" for name, sql in columns.items())
    return lanes.selectExpr("* EXCEPT (lane)", *select_exprs)


def new_pair_count_sql(state: DataFrame) -> str:
    """Return SQL for the number of pairs a ``state`` row discovered in the last hop."""
    return _infer_bitsets(state).size("fresh")


def advance(
    state: DataFrame,
    adjacency: Adjacency,
    directed: bool = False,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Advance the state by one hop. ``seeds`` injects extra ``arriving`` bitsets at this hop.

    In an undirected graph a hop can only revisit the last two levels, so older levels are dropped
    and the state shrinks as the search finishes.
    """
    bits = _infer_bitsets(state)
    fresh_cols = bits.columns("fresh")
    seen_cols = bits.columns("seen")
    block_key = [
        column
        for column in state.columns
        if column not in ("paper_id", *fresh_cols, *seen_cols)
    ]
    # Do not alias the bitset columns: Spark would infer a copy of the filter per subset of aliases.
    expanded = adjacency.send(state.where(bits.has_any("fresh")))
    messages = expanded.selectExpr(*block_key, "neighbor AS paper_id", *fresh_cols)
    if seeds is not None:
        messages = messages.union(
            seeds.select(*block_key, "paper_id", *bits.columns("arriving"))
        )

    # Only a paper's own state row has seen bits, and they include that row's fresh bits.
    word_pairs = list(zip(fresh_cols, seen_cols, strict=True))
    fresh_exprs = [
        f"{_bit_or_sql(fresh)} & ~{_bit_or_sql(seen)}" for fresh, seen in word_pairs
    ]
    retained_exprs = (
        seen if directed else f"{fresh} & {seen}" for fresh, seen in word_pairs
    )
    seen_exprs = [
        f"({new}) | {_bit_or_sql(old)}"
        for new, old in zip(fresh_exprs, retained_exprs, strict=True)
    ]
    merged = aggregate(
        state.unionByName(messages, allowMissingColumns=True),
        [*block_key, "paper_id"],
        **dict(
            zip([*fresh_cols, *seen_cols], [*fresh_exprs, *seen_exprs], strict=True)
        ),
    )
    return merged.where(bits.has_any("seen"))


def bit_levels(
    state: DataFrame,
    adjacency: Adjacency,
    directed: bool = False,
    max_hops: int | None = None,
) -> Iterator[Saved]:
    """Yield each hop's frontier rows with a ``hops`` column, until ``max_hops`` or an empty frontier.

    A level is yielded only after the next one is saved, so the caller can safely discard it.
    """
    is_fresh = _infer_bitsets(state).has_any("fresh")
    level = None
    for hops in itertools.count(1):
        # Add the hop number on read so that every iteration can reuse the same generated code.
        next_state = advance(state, adjacency, directed)
        previous = level
        level = save(next_state, fresh=f"count_if({is_fresh})")
        state = level.table
        level = level.where(is_fresh).select("*", f"{hops} AS hops")
        if previous is not None:
            yield previous
        if not level.metrics["fresh"] or hops == max_hops:
            yield level
            return


def count_new_pairs(
    levels: Iterator[Saved], owner: Sequence[str], weight_fn: WeightFn | None = None
) -> DataFrame:
    """Aggregate :func:`bit_levels` into ``(*owner, hops, pairs)``, discarding levels in chunks."""
    counts = []
    while chunk := list(itertools.islice(levels, _LEVELS_HELD)):
        df = union_all(level.table for level in chunk)
        df = (
            weight_fn(df)
            if weight_fn
            else df.selectExpr("*", f"{new_pair_count_sql(df)} AS pairs")
        )
        counts.append(save(aggregate(df, [*owner, "hops"], pairs="sum(pairs)")))
        for level in chunk:
            level.discard()
    return read_saved_tables(counts)


def count_pairs_by_hop(
    batches: Sequence[SourceBatch],
    adjacency: Adjacency,
    rule: StopRule,
    totals: DataFrame,
    *,
    directed: bool = False,
    seeds: Saved | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return ``(*by, hops, pairs)``, searching each graph only until ``rule`` stops it.

    ``batches`` advance in lockstep, running sequentially within each hop. Only one batch is shuffled
    at a time, and none runs past the hop at which their combined counts reach the coverage target.

    ``totals`` holds ``(*by, total_pairs)``. ``seeds`` are injected at the hop in their ``hops``
    column, whose maximum is their ``last_hop`` metric. ``counted`` is a histogram of additional
    pairs that count towards coverage. If the state has a ``weight`` column, pairs are weighted by
    it. A few values per graph, batch and hop are collected to the driver to control the loop.
    Counts beyond a graph's stop hop are incomplete.
    """
    by = list(adjacency.by)
    sources = union_all(batch.state for batch in batches)
    total_pairs = _collect_as_dict(totals.select(*by, "total_pairs"))
    extra_pairs = (
        {}
        if counted is None
        else _collect_as_dict(counted.select(*by, "hops", "pairs"))
    )
    last_seed_hop = 0 if seeds is None else seeds.metrics["last_hop"] or 0
    active_graphs = list(_collect_as_dict(aggregate(sources, by, rows="count(1)")))
    frontiers = [_Frontier(batch, adjacency, directed) for batch in batches]
    hops = 0
    cumulative_pairs = Counter()
    histogram = Counter()
    while active_graphs:
        hops += 1
        hop_seeds = (
            seeds.table.where(f"hops = {hops}") if hops <= last_seed_hop else None
        )
        for frontier in frontiers:
            if hops <= max(last_seed_hop, 1) or frontier.moving.intersection(
                active_graphs
            ):
                histogram.update(frontier.step(hops, active_graphs, hop_seeds))
        expanding_graphs = set().union(*(frontier.moving for frontier in frontiers))
        for graph in list(active_graphs):
            cumulative_pairs[graph] += round(histogram[*graph, hops]) + extra_pairs.get(
                (*graph, hops), 0
            )
            exhausted = graph not in expanding_graphs and hops >= last_seed_hop
            if exhausted or rule.stops(
                hops, cumulative_pairs[graph], total_pairs.get(graph)
            ):
                active_graphs.remove(graph)
    for frontier in frontiers:
        frontier.discard()
    rows = ((*key, round(pairs)) for key, pairs in histogram.items())
    schema = build_schema_ddl(sources, by, "hops int, pairs bigint")
    return create_small_df(sources.sparkSession, rows, schema).where("pairs > 0")


def walk_levels(
    start: DataFrame, adjacency: Adjacency, **agg_exprs: str
) -> list[Saved]:
    """Run BFS with one row per ``source`` and ``paper_id``, for values that bitsets cannot store.

    ``start`` is level 0. Each of ``agg_exprs`` is a SQL aggregate that computes a paper's value from
    its predecessor rows in the previous level, where the paper appears as ``neighbor``. The graph
    must be undirected. Every level stores its distance in ``hops``.
    """
    key = [*adjacency.by, "source", "paper_id"]
    levels = [save(start.selectExpr(*key, *agg_exprs, "0 AS hops"))]
    while True:
        messages = adjacency.send(levels[-1].table)
        reached = aggregate(
            messages, [*key[:-1], "neighbor"], **agg_exprs, hops=str(len(levels))
        )
        reached = reached.withColumnRenamed("neighbor", "paper_id")
        level = save(reached.join(read_saved_tables(levels[-2:]), key, "anti"))
        if not level.rows:
            return levels
        levels.append(level)


def reconstruct_paths(levels: Sequence[Saved], by: Sequence[str] = ()) -> list[Saved]:
    """Replace ``parent`` in each :func:`walk_levels` row with the full ``path`` from its source.

    Tracking paths during the search would copy each one along every arc; this moves it only once.
    """
    key = [*by, "source", "paper_id"]
    path_levels = [
        save(levels[0].table.selectExpr(*key, "hops", "array(paper_id) AS path"))
    ]
    for level in levels[1:]:
        parent_paths = path_levels[-1].select(
            *by, "source", "paper_id AS parent", "path"
        )
        joined = lookup(level.table, parent_paths, [*by, "source", "parent"])
        extended_paths = joined.selectExpr(
            *key, "hops", "array_append(path, paper_id) AS path"
        )
        path_levels.append(save(extended_paths))
        level.discard()
    return path_levels


class _Frontier:
    """Saved BFS state of one batch. ``moving`` holds the graphs with new pairs in the last hop."""

    def __init__(
        self, batch: SourceBatch, adjacency: Adjacency, directed: bool
    ) -> None:
        self._wave = batch
        self._adjacency = adjacency
        self._directed = directed
        self._saved: Saved | None = None
        self.moving: set[tuple] = set()

    def step(
        self, hops: int, graphs: list[tuple], seeds: DataFrame | None
    ) -> dict[tuple, float]:
        """Advance ``graphs`` to hop ``hops`` and return new pair counts keyed by ``(*graph, hops)``."""
        by, (state, weight_fn) = self._adjacency.by, self._wave
        state = self._saved.table if self._saved else state
        new_pairs_sql = f"({new_pair_count_sql(state)}) * {'weight' if 'weight' in state.columns else 1}"
        predicates = [_graph_filter_sql(by, graph) for graph in graphs]
        counts_sql = ", ".join(
            f"coalesce(sum(if({predicate}, {new_pairs_sql}, 0)), 0)"
            for predicate in predicates
        )
        next_state = advance(state, self._adjacency, self._directed, seeds).where(
            " OR ".join(predicates)
        )
        level = save(next_state, pairs=f"array({counts_sql})")
        self.discard()
        pairs_by_graph = dict(zip(graphs, level.metrics["pairs"], strict=True))
        self._saved, self.moving = level, {
            graph for graph, pairs in pairs_by_graph.items() if pairs
        }
        if not (weight_fn and self.moving):
            return {(*graph, hops): pairs for graph, pairs in pairs_by_graph.items()}
        fresh_rows = level.where(_infer_bitsets(state).has_any("fresh")).select(
            "*", f"{hops} AS hops"
        )
        return _collect_as_dict(
            aggregate(weight_fn(fresh_rows.table), [*by, "hops"], pairs="sum(pairs)")
        )

    def discard(self) -> None:
        """Remove the saved state."""
        if self._saved:
            self._saved.discard()


def _infer_bitsets(state: DataFrame) -> Bitsets:
    return Bitsets(sum(column.startswith("fresh_") for column in state.columns))


def _bit_or_sql(column: str) -> str:
    return f"coalesce(bit_or({column}), 0L)"


def _collect_as_dict(table: DataFrame) -> dict[tuple, int]:
    return {tuple(row[:-1]): row[-1] for row in table.collect()}


def _graph_filter_sql(by: Sequence[str], graph: tuple) -> str:
    predicates = (
        f"{column} = {value!r}" for column, value in zip(by, graph, strict=True)
    )
    return " AND ".join(["true", *predicates])
