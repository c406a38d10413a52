"""Persistent all-pairs shortest distances, updated as papers are added and withdrawn.

The stored distances identify the sources a change can affect, and only those are recomputed
(following Ramalingam and Reps, 1996). Each pair is stored in both directions, so a paper's
distances are co-located and can be read without scanning those of other papers.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.components import Components, find_components
from chronocite.operators.distances import DistanceSearch
from chronocite.operators.edges import ORDERED_ENDPOINTS, symmetrize, to_arcs
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans import limits
from chronocite.plans.joins import grid_join, lookup, lookup_ends
from chronocite.plans.lineage import Saved, save, save_and_clean_up, scratch_scope
from chronocite.plans.parcels import partition_pairs, sample_range_boundaries
from chronocite.plans.rows import aggregate
from chronocite.sources.sorted_files import MOST_FILES, RangePartitionedTable
from chronocite.stores.keyed import KeyedStore, TableSpec

_PAIR = ["src", "dst"]
# A deleted pair or link keeps a tombstone row with null hops, which supersedes its older rows.
_TABLES = {
    "distances": TableSpec(
        "src bigint, dst bigint, hops int, old_hops int", key=("src", "dst")
    ),
    "links": TableSpec("src bigint, dst bigint, hops int", key=("src", "dst")),
}
# For the shuffle, a pair's values are packed into one bigint: hops, old hops, and two bits marking
# which endpoint was reached from a paper already in the store.
_HOPS_BITS = "shiftleft(bigint(coalesce(hops, 0)), 32)"
_OLD_HOPS_BITS = "shiftleft(bigint(coalesce(old_hops, 0)), 2)"
_FROM_BITS = (
    "nullif(int(shiftright(bits, 32)), 0) AS hops",
    f"nullif(int(shiftright(bits, 2) & {2**30 - 1}), 0) AS old_hops",
)


class DistanceStore:
    """Shortest distances between all connected pairs in the latest stored snapshot."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = KeyedStore(spark, root, _TABLES)

    def update(self, graph: DatedGraph) -> DataFrame:
        """Idempotently add the links of the last snapshot of ``graph``.

        Returns the changed distances as ``(src, dst, old_hops, new_hops)`` with ``src < dst``.
        """
        label = f"snapshot-{graph.years.last}"
        if not self.store.has(label):
            with scratch_scope(self.store.spark):
                self._commit(label, self._gains(graph.links()))
        changes = self.store.written_by(label, "distances").where("src < dst")
        return changes.selectExpr(*_PAIR, "old_hops", "hops AS new_hops")

    def withdraw(self, papers: DataFrame) -> DataFrame:
        """Delete each ``paper_id`` and its links, and return the affected pairs.

        The result is ``(src, dst, old_hops, new_hops, outcome)``, where ``outcome`` is
        ``withdrawn`` (an endpoint was deleted), ``disconnected`` or ``longer``. Unknown or already
        withdrawn papers are ignored.
        """
        changes = save_and_clean_up(self.store.spark, lambda: self._losses(papers))
        if changes.rows:
            self._commit(f"withdrawals-{self.store.version()}", changes)
        return changes.table.selectExpr(
            *_PAIR, "old_hops", "hops AS new_hops", "outcome"
        )

    def distances(self) -> DataFrame:
        """Return ``(src, dst, hops)`` with ``src < dst``, as of the latest commit."""
        return self._read("distances").where("src < dst")

    def distances_from(self, papers: Saved) -> DataFrame:
        """Return ``(src, dst, hops)`` from each distinct ``paper_id`` to every reachable paper."""
        return self._read("distances", papers)

    def _read(self, table: str, papers: Saved | None = None) -> DataFrame:
        keys = papers and papers.select("paper_id AS src")
        return (
            self.store.read(table, keys)
            .where("hops IS NOT NULL")
            .select(*_PAIR, "hops")
        )

    def _commit(self, label: str, changes: Saved) -> None:
        links = changes.table.where("hops = 1 OR old_hops = 1")
        distances = symmetrize(changes.table, ["hops", "old_hops"])
        num_rows = 2 * changes.rows
        if num_rows > limits.task_rows(self.store.spark):
            num_tasks = min(
                limits.uncapped_task_count(self.store.spark, num_rows), MOST_FILES
            )
            packed = distances.selectExpr(
                *_PAIR, f"{_HOPS_BITS} | {_OLD_HOPS_BITS} AS bits"
            )
            partitioned = partition_pairs(
                packed, num_tasks, sample_range_boundaries(packed, num_rows, num_tasks)
            )
            distances = RangePartitionedTable(
                partitioned.selectExpr(*_PAIR, *_FROM_BITS), num_rows
            )
        self.store.upsert(label, distances=distances, links=links)

    def _search_again(self, graph: Components, papers: Saved) -> DataFrame:
        """Recompute distances from ``papers`` to higher ids.

        Returns ``(src, dst, hops, old_hops)`` for the pairs that differ from the stored distances.
        """
        sources = lookup(graph.members.table, papers, ["paper_id"], "semi")
        computed = (
            DistanceSearch(graph, sources)
            .pairs()
            .selectExpr(*_PAIR, f"{_HOPS_BITS} AS bits")
        )
        stored = self.distances_from(papers).where("src < dst")
        return _find_changed_pairs(graph, sources, computed, stored).drop("reached")

    def _search_ends(
        self, graph: Components, ends: Saved, existing_papers: Saved
    ) -> DataFrame:
        """Recompute distances from ``ends`` to all papers and return the changed pairs.

        ``reached`` marks the endpoint reached from an existing paper: 1 for ``src``, 2 for ``dst``.
        """
        sources = save(lookup(graph.members.table, ends, ["paper_id"], "semi")).table
        old, new = (
            save(lookup(sources, existing_papers, ["paper_id"], how))
            for how in ("semi", "anti")
        )
        from_old, from_new = (
            DistanceSearch(graph, subset.table)
            .pairs(upward=False)
            .selectExpr(*ORDERED_ENDPOINTS, f"{_HOPS_BITS} | {reached_expr} AS bits")
            for subset, reached_expr in ((old, "if(dst < src, 1, 2)"), (new, "0"))
        )
        stored = self.distances_from(old.select("paper_id"))
        return _find_changed_pairs(graph, sources, from_old.union(from_new), stored)

    def _gains(self, links: DataFrame) -> Saved:
        """Return ``(src, dst, hops, old_hops)`` for pairs that ``links`` connect or bring closer.

        A shortened path exits its last new link at an existing paper, and its prefix up to that
        paper is shortened too. So after searching from the endpoints of the new links, only papers
        whose distance to an existing endpoint decreased need to be searched.
        """
        if not self.store.version():
            all_pairs = DistanceSearch(find_components(links)).pairs()
            return save(all_pairs.selectExpr("*", "int(NULL) AS old_hops"))
        old_links = save(self._read("links").select(*_PAIR)).table
        new_links = save(links.join(old_links, _PAIR, "anti")).table
        graph = find_components(old_links.union(new_links))
        endpoints = save(_get_paper_ids(new_links))
        endpoint_changes = save(
            self._search_ends(graph, endpoints, save(_get_paper_ids(old_links)))
        )
        affected = endpoint_changes.where("reached > 0").select(
            "if(reached = 1, src, dst) AS paper_id"
        )
        other_sources = save(
            lookup(affected.table.distinct(), endpoints, ["paper_id"], "anti")
        )
        endpoint_changes = endpoint_changes.select("* EXCEPT (reached)")
        if not other_sources.rows:
            return endpoint_changes
        recomputed = save(self._search_again(graph, other_sources)).table
        other_changes = save(
            lookup(recomputed, endpoints.select("paper_id AS dst"), ["dst"], "anti")
        )
        combined = endpoint_changes.table.unionByName(other_changes.table)
        return replace(
            endpoint_changes,
            table=combined,
            rows=endpoint_changes.rows + other_changes.rows,
        )

    def _losses(self, papers: DataFrame) -> DataFrame:
        """Return ``(src, dst, hops, old_hops, outcome)`` for pairs affected by the withdrawals."""
        withdrawn = save(papers.select("paper_id").distinct())
        withdrawn_pairs = save(self.distances_from(withdrawn))
        changes = _normalize_pairs(withdrawn_pairs.table, "withdrawn")
        if not withdrawn_pairs.rows:
            return changes
        # Every paper is paired with all papers withdrawn from its component, so the smallest
        # withdrawn id identifies the original component.
        affected = aggregate(
            withdrawn_pairs.table, ["dst AS paper_id"], origin="min(src)"
        )
        remaining = save(lookup(affected, withdrawn, ["paper_id"], "anti"))
        links = lookup_ends(
            save(self._read("links", remaining)).table, withdrawn, how="anti"
        )
        graph = find_components(links)
        labeled = remaining.table.join(graph.members.table, "paper_id", "left")
        pieces = save(
            labeled.selectExpr(
                "paper_id", "origin", "coalesce(label, paper_id) AS piece"
            )
        )
        changes = changes.union(_normalize_pairs(self._parted(pieces), "disconnected"))
        stale_sources = save(self._detoured(withdrawn_pairs.table, pieces, graph.links))
        if not stale_sources.rows:
            return changes
        return changes.union(
            self._search_again(graph, stale_sources).selectExpr("*", "'longer'")
        )

    def _parted(self, pieces: Saved) -> DataFrame:
        """Return the stored pairs whose endpoints are now in different subcomponents (``pieces``).

        Distances from the largest subcomponent of each original component are not read.
        """
        sizes = aggregate(pieces.table, ["origin", "piece"], papers="count(1)")
        largest = save(
            aggregate(sizes, ["origin"], piece="max_by(piece, papers)").drop("origin")
        )
        smaller_pieces = save(lookup(pieces.table, largest, ["piece"], "anti"))
        pairs = lookup_ends(save(self.distances_from(smaller_pieces)).table, pieces)
        return pairs.where("src_piece <> dst_piece")

    def _detoured(
        self, withdrawn_pairs: DataFrame, pieces: Saved, links: DataFrame
    ) -> DataFrame:
        """Return ``(paper_id)`` of sources whose distance to a still-connected paper increased.

        The nearest such paper had a withdrawn predecessor on all of its shortest paths, so it is
        enough to look for neighbors of withdrawn papers that have no equally short alternative.
        """
        cut_links = withdrawn_pairs.where("hops = 1").selectExpr(
            "src", "dst AS paper_id"
        )
        via_withdrawn = grid_join(cut_links, withdrawn_pairs, ["src"]).selectExpr(
            "paper_id src", "dst", "hops + 1 hops"
        )
        stored = self.distances_from(save(cut_links.select("paper_id").distinct()))
        candidates = save(_filter_by_join(save(stored), via_withdrawn, "semi")).table
        candidates = save(
            lookup_ends(candidates, pieces).where("src_piece = dst_piece")
        )

        arcs = to_arcs(links).withColumnRenamed("paper_id", "src")
        candidate_arcs = save(
            grid_join(candidates.table.select(*_PAIR, "hops"), arcs, ["src"])
        )
        neighbors = save(
            candidate_arcs.table.selectExpr("neighbor AS paper_id").distinct()
        )
        neighbor_distances = self.distances_from(neighbors)
        via_neighbor = neighbor_distances.selectExpr(
            "src AS neighbor", "dst", "hops + 1 AS hops"
        )
        unaffected = _filter_by_join(candidate_arcs, via_neighbor, "semi").select(
            *_PAIR
        )
        return (
            _filter_by_join(candidates, unaffected, "anti")
            .selectExpr("dst AS paper_id")
            .distinct()
        )


def _find_changed_pairs(
    graph: Components, sources: DataFrame, found: DataFrame, stored: DataFrame
) -> DataFrame:
    """Deduplicate the pairs ``found`` from ``sources``, keeping those that are new or changed."""
    sizes = lookup(sources, graph.summary, ["label"])
    num_pairs = sizes.selectExpr("coalesce(sum(papers), 0)").first()[0]
    old_pairs = stored.withColumnRenamed("hops", "old_hops").selectExpr(
        *ORDERED_ENDPOINTS, _OLD_HOPS_BITS
    )
    partitioned = partition_pairs(
        found.union(old_pairs),
        limits.uncapped_task_count(found.sparkSession, 2 * num_pairs),
    )
    unpacked = partitioned.selectExpr(*_PAIR, *_FROM_BITS, "int(bits & 3) AS reached")
    return unpacked.where("hops IS NOT NULL AND NOT hops <=> old_hops")


def _filter_by_join(pairs: Saved, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``others``, sizing partitions by rows rather than bytes.

    Forces a sort-merge join: pairs that are small on disk can build a very large broadcast table.
    """
    saved_others = save(others)
    join_keys = others.columns
    num_tasks = limits.uncapped_task_count(
        others.sparkSession, pairs.rows + saved_others.rows
    )
    left, right = (
        side.table.repartition(num_tasks, *join_keys) for side in (pairs, saved_others)
    )
    return left.join(right.hint("merge"), join_keys, how)


def _get_paper_ids(links: DataFrame) -> DataFrame:
    return to_arcs(links).select("paper_id").distinct()


def _normalize_pairs(pairs: DataFrame, outcome: str) -> DataFrame:
    columns = "int(NULL) AS hops", "hops AS old_hops", f"'{outcome}' AS outcome"
    return pairs.selectExpr(*ORDERED_ENDPOINTS, *columns).distinct()
