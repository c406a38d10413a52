"""Track the connected pairs of a baseline snapshot through later ones without materializing them.

Snapshots only grow, so a pair's distance never increases. It is unchanged exactly when a BFS of the
later snapshot reaches the pair at the same hop as a BFS of the baseline. The searches therefore run
in lockstep, with each source at the same bit position, so comparing their bitsets compares up to
512 pairs at once. No search goes deeper than the baseline's, and links carry their year instead of
being copied per snapshot.

A later snapshot's giant component is not fully searched from every source. Each baseline component
gets its own region of it, extracted by :mod:`chronocite.operators.vicinities`.
"""

import itertools
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from chronocite.functions.bitsets import Bitsets
from chronocite.kernels import search as kernel
from chronocite.operators import frontier
from chronocite.operators.components import (
    Components,
    find_components,
    components_from_members,
)
from chronocite.operators.distances import SOURCES_PER_TILE, DistanceSearch
from chronocite.operators.edges import degrees, to_arcs
from chronocite.operators.snapshots import BY_SNAPSHOT, DatedGraph
from chronocite.operators.vicinities import TooWide, Vicinities
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import Saved, save, save_and_clean_up
from chronocite.plans.rows import aggregate, window_clause, union_all
from chronocite.years import Years

_COUNTS = "snapshot_year int, closer boolean, hops int, pairs bigint"


def cohort_hop_plots(graph: DatedGraph, first_year: int) -> DataFrame:
    """Return ``(snapshot_year, hops, pairs, closer_pairs)`` for pairs connected in ``first_year``.

    Pairs are unordered. ``closer_pairs`` counts those whose distance has decreased since then.
    """
    links = save(graph.dated_links())
    years = Years(first_year, graph.years.last)
    return aggregate(
        _compare_to_baseline(links, _BaselineSnapshot(links, first_year), years),
        [*BY_SNAPSHOT, "hops"],
        pairs="sum(pairs) DIV 2",
        closer_pairs="sum(if(closer, pairs, 0)) DIV 2",
    )


def cohort_distances(graph: DatedGraph, first_year: int) -> DataFrame:
    """Aggregate the cohort hop plots to ``(snapshot_year, pairs, closer_pairs, mean_distance)``."""
    return aggregate(
        cohort_hop_plots(graph, first_year),
        BY_SNAPSHOT,
        pairs="sum(pairs)",
        closer_pairs="sum(closer_pairs)",
        mean_distance="sum(double(pairs) * hops) / sum(pairs)",
    )


class _DatedAdjacency(Adjacency):
    """Adjacency whose arcs propagate values only for snapshots in or after their ``year``."""

    def send(self, values: DataFrame) -> DataFrame:
        return super().send(values).where("year <= snapshot_year")


class _BaselineSnapshot:
    """The snapshot whose connected pairs define the cohort."""

    def __init__(self, dated_links: Saved, year: int) -> None:
        self.year = year
        self._links = dated_links.where(f"year <= {year}")
        self.papers = save(to_arcs(self._links.table).select("paper_id").distinct())

    @cached_property
    def origins(self) -> Saved:
        """``(paper_id, origin)``: each paper's connected component in the baseline."""
        return find_components(self._links).members.select(
            "paper_id", "label AS origin"
        )


def _compare_to_baseline(
    dated_links: Saved, first: _BaselineSnapshot, years: Years
) -> DataFrame:
    """Return partial counts of ordered pairs for each of ``years``, with schema ``_COUNTS``."""
    components = replace(find_components(dated_links), links=dated_links.table)
    sources = lookup(components.members.table, first.papers, ["paper_id"], "semi")
    search = _CohortSearch(components, sources, first, years)
    if len(years) == 1 or not search.repays_regions():
        return search.compare()
    try:
        last_year_df = search.compare_last_in_regions()
    except TooWide:
        return search.compare()
    earlier_links = dated_links.where(f"year < {years.last}")
    return last_year_df.union(
        _compare_to_baseline(earlier_links, first, years.through(years.last - 1))
    )


class _CohortSearch(DistanceSearch):
    """BFS over the last snapshot's components, from the papers that have links in the baseline."""

    def __init__(
        self,
        components: Components,
        sources: DataFrame,
        first: _BaselineSnapshot,
        years: Years,
    ) -> None:
        self._first, self._years = first, years
        super().__init__(components, sources)

    def repays_regions(self) -> bool:
        """Return whether the large components have many sources and mostly non-cohort pairs."""
        if (self._sizes.large_sources or 0) <= SOURCES_PER_TILE:
            return False
        sizes_df = aggregate(self._first.origins.table, ["origin"], papers="count(1)")
        return (
            2 * sizes_df.selectExpr("sum(pow(papers, 2))").first()[0]
            < self._sizes.large_pairs
        )

    def compare(self) -> DataFrame:
        """Return partial counts of ordered pairs, with schema ``_COUNTS``."""
        count_dfs = [self._compare_in_tiles(list(self._years))]
        for batch, adjacency in self._with_arcs(self._waves_of_bits()):
            count_dfs.append(
                save_and_clean_up(
                    self._spark, partial(self._joined, batch, adjacency)
                ).table
            )
        return union_all(count_dfs)

    def compare_last_in_regions(self) -> DataFrame:
        """Run :meth:`compare` for the last year only, searching large components by region."""
        last_year = self._years.last
        origins = self._first.origins
        large_components_df = self._components.summary.table.join(
            self._large.table, "label", "semi"
        )
        vicinities = Vicinities(self._components, large_components_df)
        region_labels = origins.select("paper_id", "origin AS region")
        groups_df = save(
            lookup(vicinities.papers.table, region_labels, ["paper_id"])
        ).table
        links_df = vicinities.regions(groups_df).table
        members = save(degrees(links_df, ["region"]).selectExpr("*", "region AS label"))
        regions = components_from_members(links_df, members, ("region",))
        sources = groups_df.selectExpr("region", "region AS label", "paper_id")
        search = _CohortSearch(
            regions, sources, self._first, Years(last_year, last_year)
        )
        return search.compare().union(self._compare_in_tiles([last_year]))

    def _compare_in_tiles(self, years: list[int]) -> DataFrame:
        search_fn = partial(
            kernel.count_closer_pairs, years=years, since=self._first.year
        )
        return self._in_tiles(search_fn, _COUNTS).drop(*self._component)

    def _joined(self, batch: frontier.SourceBatch, adjacency: Adjacency) -> DataFrame:
        baseline_year = self._first.year
        years_sql = ", ".join(map(str, sorted({baseline_year, *self._years})))
        state = batch.state.selectExpr(
            f"explode(array({years_sql})) AS snapshot_year", "*"
        )
        levels = itertools.takewhile(
            lambda level: not level.table.where(
                f"snapshot_year = {baseline_year}"
            ).isEmpty(),
            frontier.bit_levels(state, adjacency),
        )
        counts_df = frontier.count_new_pairs(
            levels, [*BY_SNAPSHOT, "closer"], batch.weigh
        )
        return counts_df.where(f"snapshot_year >= {self._years.first}")

    def _adjacency(self) -> Adjacency:
        return _DatedAdjacency(
            to_arcs(self._large_links(), [*self._by, "year"]), self._by
        )

    def _weigher(self, lanes: DataFrame, bits: Bitsets) -> frontier.WeightFn:
        source_bits = bits.only("mask", "lane")
        origins = self._first.origins
        origin_masks_df = aggregate(
            lookup(lanes, origins, ["paper_id"]),
            ["origin", f"{bits.block_of('lane')} AS block"],
            **{word: f"bit_or({bit})" for word, bit in source_bits.items()},
        )
        masks = save(origin_masks_df)
        frontier_cols = bits.columns("fresh")
        is_baseline = f"snapshot_year = {self._first.year}"
        partition_cols = [*self._by, "block", "paper_id", "hops"]
        baseline_words = [
            f"bit_or(if({is_baseline}, {word}, 0L)) {window_clause(partition_cols)}"
            for word in frontier_cols
        ]

        def count_frontier_bits(mask_words: list[str]) -> str:
            return " + ".join(
                f"bit_count({a} & {b})"
                for a, b in zip(frontier_cols, mask_words, strict=True)
            )

        def count_cohort_pairs(level: DataFrame) -> DataFrame:
            masked_df = lookup(
                lookup(level, origins, ["paper_id"]), masks, ["origin", "block"]
            )
            count_exprs = (
                f"{count_frontier_bits(list(source_bits))} AS found",
                f"{count_frontier_bits(baseline_words)} AS same",
            )
            stack_expr = "stack(2, false, same, true, found - same) AS (closer, pairs)"
            counts_df = masked_df.selectExpr(*BY_SNAPSHOT, "hops", *count_exprs)
            return counts_df.selectExpr(*BY_SNAPSHOT, "hops", stack_expr).where(
                "pairs > 0"
            )

        return count_cohort_pairs
