"""Persistent shortest paths of up to two hops, updated as links are added, removed or redated."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.edges import ORDERED_ENDPOINTS, to_arcs, to_links
from chronocite.operators.paths import find_two_hop_paths, two_hop_paths
from chronocite.plans.joins import lookup_ends
from chronocite.plans.lineage import Saved, save, scratch_scope
from chronocite.plans.rows import aggregate
from chronocite.stores.keyed import KeyedStore, TableSpec

_PAIR_KEY = ["src", "dst"]
# Arcs are append-only: a ``removed`` row retracts an earlier one. A deleted pair keeps a tombstone
# row with a null path.
_TABLES = {
    "arcs": TableSpec(
        "year int, paper_id bigint, neighbor bigint, removed boolean",
        found_by=("paper_id",),
    ),
    "paths": TableSpec(
        "src bigint, dst bigint, hops int, first_year int, path array<bigint>",
        key=("src", "dst"),
    ),
}


class PathStore:
    """One shortest path per pair at most two hops apart, plus the underlying links."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = KeyedStore(spark, root, _TABLES)

    def add_links(self, dated_links: DataFrame) -> None:
        """Merge links ``(year, src, dst)``, which may arrive in any order. Ignores existing links.

        Reads only the stored links of papers in the batch, builds only paths that use a new link,
        and writes only those that improve on the stored path.
        """
        with scratch_scope(self.store.spark):
            incoming = save(dated_links).table
            existing = save(self._links_of(_ends(incoming))).table
            new_links = save(incoming.join(existing, _PAIR_KEY, "anti"))
            if not new_links.rows:
                return
            candidates = save(
                two_hop_paths(new_links, existing.unionByName(new_links.table))
            )
            stored_paths = self.store.read(
                "paths", candidates.select(*_PAIR_KEY)
            ).selectExpr(*_PAIR_KEY, "struct(hops, first_year, path) AS stored")
            improved_paths = candidates.table.join(
                stored_paths, _PAIR_KEY, "left"
            ).where("stored.hops IS NULL OR struct(hops, first_year, path) < stored")
            self._commit(to_arcs(new_links.table, ["year"]), improved_paths)

    def remove_links(self, links: DataFrame) -> None:
        """Delete links ``(src, dst)``, given in either direction. Ignores unknown links.

        Only pairs whose stored path uses a deleted link are rewritten, with the best remaining path
        or a tombstone. The search for a replacement is skipped if an endpoint has no links left.
        """
        with scratch_scope(self.store.spark):
            to_remove = save(to_links(links)).table
            existing = save(self._links_of(_ends(to_remove))).table
            removed = save(existing.join(to_remove, _PAIR_KEY, "semi"))
            if not removed.rows:
                return
            # A pair's best path uses a removed link only if it is the best of the paths that do.
            candidates = save(two_hop_paths(removed, existing))
            stored_paths = self.store.read("paths", candidates.select(*_PAIR_KEY))
            stale_pairs = save(
                stored_paths.join(
                    candidates.table, [*_PAIR_KEY, "path"], "semi"
                ).select(*_PAIR_KEY)
            ).table
            isolated = save(
                _ends(removed.table).subtract(
                    _ends(existing.join(to_remove, _PAIR_KEY, "anti"))
                )
            )
            to_recompute = save(lookup_ends(stale_pairs, isolated, how="anti")).table
            remaining = save(
                self._links_of(_ends(to_recompute)).join(to_remove, _PAIR_KEY, "anti")
            )
            updated_paths = stale_pairs.join(
                find_two_hop_paths(to_recompute, remaining), _PAIR_KEY, "left"
            )
            self._commit(
                to_arcs(removed.table, ["year", "true AS removed"]), updated_paths
            )

    def revise(self, papers: DataFrame, dated_links: DataFrame) -> None:
        """Replace all links of ``papers`` ``(paper_id)`` with ``dated_links``.

        A paper with no links in ``dated_links`` is withdrawn, and a corrected paper's links move to
        their new year. Links of other papers may be included and are added. Removal and addition
        are separate commits; after a crash between them, retrying the call completes the update.
        """
        with scratch_scope(self.store.spark):
            current_links = save(dated_links).table
            stored_links = self._links_of(papers.select("paper_id").distinct())
            self.remove_links(
                stored_links.join(current_links, ["year", *_PAIR_KEY], "anti")
            )
            self.add_links(current_links)

    def paths(self) -> DataFrame:
        """Return ``(src, dst, hops, first_year, path)`` with ``src < dst``."""
        return self.store.read("paths").where("hops IS NOT NULL")

    def _links_of(self, papers: DataFrame) -> DataFrame:
        """Return the stored links ``(year, src, dst)`` of ``papers``, which must be distinct."""
        arcs = self.store.read("arcs", save(papers))
        edges = arcs.withColumnsRenamed({"paper_id": "src", "neighbor": "dst"})
        links = aggregate(
            edges, ["year", *ORDERED_ENDPOINTS], balance="sum(if(removed, -1, 1))"
        )
        return links.where("balance > 0").drop("balance")

    def _commit(self, arcs: DataFrame, paths: DataFrame) -> None:
        self.store.upsert(f"links-{self.store.version()}", arcs=arcs, paths=paths)


def _ends(pairs: DataFrame) -> DataFrame:
    return to_arcs(pairs).select("paper_id").distinct()
