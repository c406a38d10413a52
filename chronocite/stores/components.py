"""Persistent connected components, updated incrementally as links are added."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.components import find_components
from chronocite.operators.edges import to_links
from chronocite.plans.joins import lookup, lookup_ends
from chronocite.plans.lineage import save, scratch_scope
from chronocite.plans.rows import aggregate
from chronocite.stores.keyed import KeyedStore, TableSpec

_TABLES = {
    "members": TableSpec("paper_id bigint, component_id bigint", key=("paper_id",)),
    # Append-only index of members by component. Stale rows are harmless: the id of a component
    # that was merged into another is never looked up again.
    "rosters": TableSpec(
        "paper_id bigint, component_id bigint", found_by=("component_id",)
    ),
    # A component that was merged into another keeps a tombstone row with ``papers = 0``.
    "sizes": TableSpec("component_id bigint, papers bigint", key=("component_id",)),
}


class ComponentStore:
    """Component memberships and sizes. A component's id is its smallest paper id."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = KeyedStore(spark, root, _TABLES)

    def load(self, citations: DataFrame) -> None:
        """Run the initial load from ``citations``. No-op if the store already has commits."""
        if self.store.version():
            return
        with scratch_scope(self.store.spark):
            components = find_components(to_links(citations))
            members = save(components.papers().select("paper_id", "component_id")).table
            self.store.upsert(
                "load", members=members, rosters=members, sizes=components.summary.table
            )

    def add_citations(self, citations: DataFrame) -> None:
        """Merge the components connected by ``citations``, ignoring links within a component.

        Each stored component is contracted to a single node, so the graph to process is no larger
        than the batch, and only members whose component id changes are read and rewritten.
        """
        with scratch_scope(self.store.spark):
            links = save(to_links(citations)).table
            endpoints = save(
                links.selectExpr("explode(array(src, dst)) AS paper_id").distinct()
            )
            labeled_links = lookup_ends(
                links, save(self.store.read("members", endpoints)), how="left"
            )
            contracted_edges = labeled_links.selectExpr(
                "coalesce(src_component_id, src) AS src",
                "coalesce(dst_component_id, dst) AS dst",
            )
            cross_links = save(to_links(contracted_edges))
            if not cross_links.rows:
                return
            assignments = find_components(cross_links, contracted=True).papers()
            id_map = save(
                assignments.selectExpr(
                    "component_id AS joined", "paper_id AS component_id"
                )
            )
            stored_sizes = self.store.read("sizes", id_map.select("component_id"))
            # A node with no stored size is a paper that had no links before this batch.
            nodes = save(id_map.table.join(stored_sizes, "component_id", "left"))
            relabeled = nodes.where("joined <> component_id AND papers IS NOT NULL")
            old_members = self.store.read("rosters", relabeled.select("component_id"))
            reassigned = lookup(old_members, relabeled, ["component_id"])
            new_members = nodes.table.where("papers IS NULL").select(
                "component_id", "joined"
            )
            members = reassigned.selectExpr("paper_id", "joined AS component_id").union(
                new_members
            )
            members = save(members).table
            partial_sizes = nodes.table.selectExpr(
                "stack(2, joined, coalesce(papers, 1), component_id, 0L) AS (component_id, papers)"
            )
            sizes = aggregate(partial_sizes, ["component_id"], papers="sum(papers)")
            label = f"links-{self.store.version()}"
            self.store.upsert(label, members=members, rosters=members, sizes=sizes)

    def members(self) -> DataFrame:
        """Return ``(paper_id, component_id)`` for every paper with at least one link."""
        return self.store.read("members")

    def components(self) -> DataFrame:
        """Return ``(component_id, papers, pairs)``; ``pairs`` counts connected ordered pairs."""
        sizes = self.store.read("sizes").where("papers > 0")
        return sizes.selectExpr(
            "component_id", "papers", "papers * (papers - 1) AS pairs"
        )
