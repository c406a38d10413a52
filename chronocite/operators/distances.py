"""Exact multi-source shortest paths, with the search strategy chosen by component size.

Paths never cross components, so each component is searched independently. A component whose links
fit in one task is split into *tiles*, each holding all of its links and a slice of its sources.
Tiles are shuffled once and searched in memory. Larger components use
:mod:`chronocite.operators.frontier`, which runs one join per hop and batches sources to bound the
state size. When counting would be expensive, :mod:`chronocite.operators.folding` reduces the graph
first. All strategies return the same results.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.functions.bitsets import Bitsets
from chronocite.functions.coverage import StopRule
from chronocite.kernels import search as kernel
from chronocite.operators import folding, frontier
from chronocite.operators.components import Components
from chronocite.operators.edges import to_arcs
from chronocite.operators.histograms import (
    add_cumulative_coverage,
    truncate_at_stop_hop,
)
from chronocite.plans import limits
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import Saved, read_saved_tables, save, save_and_clean_up
from chronocite.plans.rows import aggregate, build_schema_ddl, union_all

# Minimum number of sources that justifies replicating a component's links to another tile.
SOURCES_PER_TILE = 512
# Maximum state size of a source batch, as a multiple of the rows all cores hold in memory at once.
STATE_LOADS = 32
# Work (links * sources) per core and per row above which preprocessing pays off for a tiled search.
COSTLY_WORK_PER_CORE = 2**33
COSTLY_WORK_PER_ROW = 2**12
# Sampling rate (1 in N sources) and coverage safety margin used to estimate the stop hop.
FORECAST_SHARE, FORECAST_MARGIN = 64, 0.02


class DistanceSearch:
    """Compute shortest paths within ``components``.

    ``sources`` is a subset of the component members and defaults to all of them. With ``directed``,
    links are only traversed from ``src`` to ``dst``; this mode is supported for histograms. ``fold``
    controls whether undirected, all-source histograms are computed on the reduced graph, which by
    default happens only for expensive searches. Searches that need more than one bit of state per
    source benefit from a lower ``sources_per_tile``.
    """

    _sum_dependencies = staticmethod(kernel.sum_dependencies)

    def __init__(
        self,
        components: Components,
        sources: DataFrame | None = None,
        directed: bool = False,
        fold: bool | None = None,
        sources_per_tile: int = SOURCES_PER_TILE,
    ) -> None:
        self._components = components
        self._directed = directed
        self._by = list(components.by)
        self._component = [*components.by, "label"]
        self._spark = components.links.sparkSession
        self._sources, sizes = self._count_sources(sources)
        weights = sizes.select(*self._component, "papers / sources AS weight")
        self._weights = None if sources is None else weights
        self._task_rows = limits.task_rows(self._spark)

        fits_in_task = f"links <= {self._task_rows}"
        work_sql = "double(links) * sources"
        self._sizes = aggregate(
            sizes.table,
            [],
            rows=f"coalesce(sum(links + sources) FILTER (WHERE {fits_in_task}), 0)",
            work=f"coalesce(sum({work_sql}) FILTER (WHERE {fits_in_task}), 1)",
            large=f"count_if(NOT {fits_in_task})",
            large_sources=f"sum(sources) FILTER (WHERE NOT {fits_in_task})",
            large_pairs=f"sum(double(sources) * papers) FILTER (WHERE NOT {fits_in_task})",
        ).first()
        # Slice each component in proportion to its work, so link replicas never outnumber tasks.
        self._tasks = limits.task_count(self._spark, self._sizes.rows)
        task_share_sql = f"{self._tasks} * ({work_sql} / {self._sizes.work}D)"
        slices_sql = f"int(ceil(least(sources / {sources_per_tile}, {task_share_sql})))"
        self._small = sizes.where(fits_in_task).select(
            *self._component, f"{slices_sql} AS slices"
        )
        self._large = sizes.where(f"NOT {fits_in_task}").select(*self._component)

        self._has_costly_tiles = sources is None and self._sizes.work > max(
            COSTLY_WORK_PER_CORE * limits.core_count(self._spark),
            COSTLY_WORK_PER_ROW * self._sizes.rows,
        )
        if fold is None:
            fold = self._sizes.large > 0 or self._has_costly_tiles
        self._folds = fold and sources is None and not directed

    @cached_property
    def reduced(self) -> "DistanceSearch":
        """The search used for histograms: the reduced-graph search if folding, else ``self``."""
        return (
            _ReducedGraphSearch(folding.fold(self._components)) if self._folds else self
        )

    def histogram(
        self, rule: StopRule | None = None, totals: DataFrame | None = None
    ) -> DataFrame:
        """Return the number of ordered pairs at each distance as ``(*by, hops, pairs)``.

        Sampled sources are weighted by their component's ratio of papers to sources.
        ``rule`` truncates each graph's histogram at its stop hop, based on ``totals`` (by default
        the exact pair totals). No search exceeds the rule's hop limit, and a join-based search
        stops once a graph reaches its coverage target. Expensive tiled searches stop at a hop
        estimated from a sample of sources, and search further only if the estimate was too low.
        """
        if rule is None:
            return self._sum_graphs(self.reduced._count(per_paper=False))
        return self.plot(rule, totals).select(*self._by, "hops", "pairs")

    def plot(
        self, rule: StopRule | None = None, totals: DataFrame | None = None
    ) -> DataFrame:
        """Return the hop plot: :meth:`histogram` with cumulative coverage."""
        if rule is None:
            return add_cumulative_coverage(self.histogram(), self._by, totals)
        if totals is None:
            if self._directed:
                raise ValueError("a directed hop plot needs given totals to stop early")
            totals = self._components.pair_totals()
        should_estimate = self._has_costly_tiles and not self._sizes.large
        if (
            should_estimate
            and (stop_hop := self._forecast(rule, totals)) != rule.max_hops
        ):
            plot = self.reduced._plot(replace(rule, max_hops=stop_hop), totals)
            plot = save(plot, unfinished=f"count_if(hops = {stop_hop} AND NOT reached)")
            if not plot.metrics["unfinished"]:
                return plot.table
        return self.reduced._plot(rule, totals)

    def component_histograms(self) -> DataFrame:
        """Return the distance histogram of each component as ``(*by, label, hops, pairs)``."""
        return self._sum_pairs(self.reduced._count(per_paper=False), self._component)

    def profiles(self) -> DataFrame:
        """Return source counts per paper and distance as ``(*by, paper_id, hops, pairs)``.

        Counts are partial sums: a paper and distance may have several rows for the caller to sum.
        """
        return self._count(per_paper=True).drop("label")

    def pairs(self, with_paths: bool = False, upward: bool = True) -> DataFrame:
        """Return ``(*by, src, dst, hops)`` from each source to each reachable paper with a higher id.

        If ``upward`` is false, papers with a lower id are included too. ``with_paths`` adds a
        shortest ``path``, breaking ties by the lowest predecessor id when backtracking.
        """
        columns = "src bigint, dst bigint, hops int" + (
            ", path array<bigint>" * with_paths
        )
        search = partial(kernel.list_pairs, with_paths=with_paths, upward=upward)
        pair_dfs = [self._in_tiles(search, columns).drop("label")]
        for sources, adjacency in self._with_arcs(self._waves(sources_per_row=1)):
            compute_pairs = partial(
                self._joined_pairs, sources, adjacency, with_paths, upward
            )
            pair_dfs.append(save_and_clean_up(self._spark, compute_pairs).table)
        return union_all(pair_dfs)

    def dependencies(self) -> DataFrame:
        """Return Brandes dependencies, summed over sources, as ``(*by, paper_id, dependency)``."""
        paper_key = [*self._by, "paper_id"]
        scores = self._in_tiles(
            self._sum_dependencies, "paper_id bigint, dependency double"
        )
        scores = aggregate(scores, paper_key, dependency="sum(dependency)")
        for sources, adjacency in self._with_arcs(self._waves(sources_per_row=1)):
            combined = scores.unionByName(self._joined_dependencies(sources, adjacency))
            scores = save(
                aggregate(combined, paper_key, dependency="sum(dependency)")
            ).table
        return scores

    def tiles(self) -> DataFrame:
        """Return the link and source rows to shuffle to tasks as ``(*by, label, slice, src, dst)``.

        Any extra link columns are appended, and are null in source rows.
        """
        sources = self._sources.selectExpr(
            *self._component, "paper_id AS src", "paper_id AS dst"
        )
        rows = self._components.labelled_links().unionByName(
            sources, allowMissingColumns=True
        )
        extra_cols = [name for name in rows.columns if name not in sources.columns]
        slices_sql = (
            "if(src = dst, array(pmod(hash(src), slices)), sequence(0, slices - 1))"
        )
        return lookup(rows, self._small, self._component).selectExpr(
            *self._component,
            f"explode({slices_sql}) AS slice",
            "src",
            "dst",
            *extra_cols,
        )

    def _count_sources(self, sources: DataFrame | None) -> tuple[DataFrame, Saved]:
        summary = self._components.summary
        if sources is None:
            sizes = summary.select(
                *self._component, "links", "papers", "papers AS sources"
            )
            return self._components.members.table, sizes
        sources = save(sources.select(*self._component, "paper_id")).table
        counts = aggregate(sources, self._component, sources="count(1)")
        return sources, save(counts.join(summary.table, self._component))

    def _sum_pairs(self, counts: DataFrame, by: list[str]) -> DataFrame:
        return aggregate(counts, [*by, "hops"], pairs="sum(pairs)")

    def _weighted(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._weights is None
            else lookup(rows, self._weights, self._component)
        )

    def _sum_graphs(self, counts: DataFrame) -> DataFrame:
        if self._weights is None:
            return self._sum_pairs(counts, self._by)
        sampled = self._weighted(save(self._sum_pairs(counts, self._component)).table)
        return aggregate(
            sampled, [*self._by, "hops"], pairs="bigint(round(sum(pairs * weight)))"
        )

    def _plot(self, rule: StopRule, totals: DataFrame) -> DataFrame:
        counts = self._sum_graphs(
            self._count_in_tiles(per_paper=False, max_hops=rule.max_hops)
        )
        if self._sizes.large:
            counts = save(counts).table
            batches = [
                frontier.SourceBatch(self._weighted(state).drop("label"), weight_fn)
                for state, weight_fn in self._waves_of_bits()
            ]
            with self._adjacency() as adjacency:
                large_counts = frontier.count_pairs_by_hop(
                    batches,
                    adjacency,
                    rule,
                    totals,
                    directed=self._directed,
                    counted=counts,
                )
            counts = self._sum_pairs(counts.unionByName(large_counts), self._by)
        return truncate_at_stop_hop(
            add_cumulative_coverage(counts, self._by, totals), self._by, rule
        )

    def _count(self, per_paper: bool) -> DataFrame:
        group_cols = [*self._component, "paper_id"] if per_paper else self._component
        counts = [self._count_in_tiles(per_paper)]
        for batch, adjacency in self._with_arcs(self._waves_of_bits()):
            levels = frontier.bit_levels(batch.state, adjacency, self._directed)
            counts.append(frontier.count_new_pairs(levels, group_cols, batch.weigh))
        return union_all(counts)

    def _count_in_tiles(
        self, per_paper: bool, max_hops: int | None = None
    ) -> DataFrame:
        columns = ("paper_id bigint, " if per_paper else "") + "hops int, pairs bigint"
        search = partial(kernel.count_pairs, per_paper=per_paper, max_hops=max_hops)
        return self._in_tiles(search, columns)

    def _in_tiles(self, search: kernel.SearchKernel, columns: str) -> DataFrame:
        component_key = self._component
        tiles = self.tiles()
        num_tasks = self._tasks
        # Assign a component's slices to consecutive partitions; hashing would spread them unevenly.
        partition_id = F.expr(
            f"int(pmod(bigint(hash({', '.join(component_key)})) + slice, {num_tasks}))"
        )
        partitioned = tiles.repartitionById(
            num_tasks, partition_id
        ).sortWithinPartitions(*component_key, "slice")
        run_kernel = partial(
            kernel.run,
            search=search,
            keys=component_key,
            directed=self._directed,
            rows=self._task_rows,
        )
        return partitioned.mapInArrow(
            run_kernel, build_schema_ddl(tiles, component_key, columns)
        )

    def _waves(self, sources_per_row: int) -> list[DataFrame]:
        """Split the sources of the large components into disjoint batches."""
        if not self._sizes.large:
            return []
        unpacked_batches = self._sizes.large_pairs / (
            STATE_LOADS * limits.concurrent_row_capacity(self._spark)
        )
        num_batches = math.ceil(
            min(unpacked_batches, self._sizes.large_sources) / sources_per_row
        )
        sources = lookup(self._sources, self._large, self._component, "semi")
        return [
            sources.where(f"pmod(xxhash64(paper_id), {num_batches}) = {i}")
            for i in range(num_batches)
        ]

    def _waves_of_bits(self) -> list[frontier.SourceBatch]:
        bits = Bitsets.for_sources(
            (self._sizes.large_sources or 0) / max(self._sizes.large, 1)
        )
        batches = self._waves(bits.block_lanes)
        lane_dfs = [
            frontier.assign_lanes(sources, self._component).table for sources in batches
        ]
        return [
            frontier.SourceBatch(
                frontier.init_search_state(df, bits), self._weigher(df, bits)
            )
            for df in lane_dfs
        ]

    def _with_arcs(self, batches: list) -> Iterator[tuple]:
        """Yield each batch with the adjacency table, which is built once and shared."""
        if batches:
            with self._adjacency() as adjacency:
                yield from ((batch, adjacency) for batch in batches)

    def _large_links(self) -> DataFrame:
        return lookup(
            self._components.labelled_links(), self._large, self._component, "semi"
        )

    def _adjacency(self) -> Adjacency:
        links = self._large_links()
        if not self._directed:
            return Adjacency(to_arcs(links, self._by), self._by)
        # Reverse the links so that a source's bit propagates to the papers that can reach it.
        arcs = links.selectExpr(*self._by, "dst AS paper_id", "src AS neighbor")
        return Adjacency(arcs, self._by)

    def _weigher(self, lanes: DataFrame, bits: Bitsets) -> frontier.WeightFn | None:
        return None

    def _joined_pairs(
        self, sources: DataFrame, adjacency: Adjacency, with_paths: bool, upward: bool
    ) -> DataFrame:
        start = sources.selectExpr("*", "paper_id AS source", "paper_id AS parent")
        if with_paths:
            levels = frontier.walk_levels(start, adjacency, parent="min(paper_id)")
            levels = frontier.reconstruct_paths(levels, self._by)
        else:
            levels = frontier.walk_levels(start, adjacency)
        return read_saved_tables(levels).where(
            f"source {'<' if upward else '<>'} paper_id"
        )

    def _joined_dependencies(
        self, sources: DataFrame, adjacency: Adjacency
    ) -> DataFrame:
        """Run Brandes' algorithm: count shortest paths, then back-propagate dependencies by level."""
        key = [*self._by, "source", "paper_id"]

        def accumulate_dependencies() -> DataFrame:
            start = sources.selectExpr("*", "paper_id AS source", "1D AS routes")
            levels = frontier.walk_levels(start, adjacency, routes="sum(routes)")
            scored_levels = [
                save(levels[-1].table.selectExpr(*key, "routes", "0D AS dependency"))
            ]
            for level in reversed(levels[1:-1]):
                contributions = aggregate(
                    adjacency.send(scored_levels[-1].table),
                    [*key[:-1], "neighbor"],
                    credit="sum((1 + dependency) / routes)",
                ).withColumnRenamed("neighbor", "paper_id")
                scored = level.table.join(contributions, key, "left").selectExpr(
                    *key, "routes", "routes * coalesce(credit, 0) AS dependency"
                )
                scored_levels.append(save(scored))
                level.discard()
            paper_key = [*self._by, "paper_id"]
            return aggregate(
                read_saved_tables(scored_levels),
                paper_key,
                dependency="sum(dependency)",
            )

        return save_and_clean_up(self._spark, accumulate_dependencies).table

    def _forecast(self, rule: StopRule, totals: DataFrame) -> int:
        """Estimate the hop at which ``rule`` stops by searching from a sample of the sources."""
        sample_filter = (
            f"paper_id = label OR pmod(xxhash64(paper_id), {FORECAST_SHARE}) = 0"
        )
        sample_search = DistanceSearch(
            self._components, self._sources.where(sample_filter), self._directed
        )
        plot = sample_search.plot(
            replace(rule, share=min(rule.share + FORECAST_MARGIN, 1)), totals
        )
        stop_hop = max(plot.selectExpr("max(hops)").first()[0] or 1, rule.min_hops)
        return min(stop_hop, rule.max_hops or stop_hop)


class _ReducedGraphSearch(DistanceSearch):
    """Count the pairs of the original graph by searching only its reduced graph."""

    def __init__(self, folded: folding.ReducedGraph) -> None:
        super().__init__(folded.core, fold=False)
        self._folded = folded

    def tiles(self) -> DataFrame:
        merged_counts = self._folded.weights.withColumn(
            "papers", F.expr("papers - int(depth = 0)")
        )
        with_slices = lookup(
            merged_counts.where("papers > 0"), self._small, self._component
        )
        replicated = with_slices.selectExpr(
            "* EXCEPT (paper_id, slices)",
            "explode(sequence(0, slices - 1)) AS slice",
            "paper_id AS src",
            "paper_id AS dst",
        )
        return super().tiles().unionByName(replicated, allowMissingColumns=True)

    def _count_in_tiles(
        self, per_paper: bool, max_hops: int | None = None
    ) -> DataFrame:
        search = partial(kernel.count_folded_pairs, max_hops=max_hops)
        return self._in_tiles(search, "hops int, pairs bigint").unionByName(
            self._folded.settled
        )

    def _weigher(self, lanes: DataFrame, bits: Bitsets) -> frontier.WeightFn:
        return self._folded.weigher(lanes, bits)
