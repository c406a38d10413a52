"""Persistent edge table, updated by merging in citation reports."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.plans.lineage import save, scratch_scope
from chronocite.plans.rows import aggregate
from chronocite.sources.tables import SCHEMAS
from chronocite.stores.keyed import KeyedStore, TableSpec

_IDS_NOT_NULL = "src IS NOT NULL AND dst IS NOT NULL"
_TABLES = {
    "edges": TableSpec(
        "src bigint, dst bigint, mentions bigint, last_reported_at timestamp_ntz, is_new boolean",
        key=("src", "dst"),
    ),
    "merged_reports": TableSpec("report_id bigint", found_by=("report_id",)),
    "rejected": TableSpec(SCHEMAS["citation_feed"]),
}


class CitationStore:
    """Edges keyed by ``(src, dst)``. Merged report ids are tracked to make merges idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = KeyedStore(spark, root, _TABLES)

    def load(self, citations: DataFrame) -> None:
        """Run the initial load from ``citations``. No-op if it has already run."""
        edges = aggregate(
            citations.where(_IDS_NOT_NULL),
            ["src", "dst"],
            mentions="count(1)",
            last_reported_at="cast(NULL AS timestamp_ntz)",
            is_new="false",
        )
        self.store.upsert(
            "load", edges=edges, rejected=citations.where(f"NOT ({_IDS_NOT_NULL})")
        )

    def merge(self, feed: DataFrame) -> None:
        """Merge previously unseen reports into the edge table. No-op if there are none."""
        with scratch_scope(self.store.spark):
            reports = save(feed.distinct())
            merged_ids = self.store.read("merged_reports", reports.select("report_id"))
            new_reports = save(reports.table.join(merged_ids, "report_id", "anti"))
            if not new_reports.rows:
                return
            reported_edges = save(
                aggregate(
                    new_reports.table.where(_IDS_NOT_NULL),
                    ["src", "dst"],
                    mentions="count(1)",
                    last_reported_at="max(reported_at)",
                    is_new="true",
                )
            )
            existing_edges = self.store.read(
                "edges", reported_edges.select("src", "dst")
            )
            edges = aggregate(
                existing_edges.unionByName(reported_edges.table),
                ["src", "dst"],
                mentions="sum(mentions)",
                last_reported_at="max(last_reported_at)",
                is_new="bool_and(is_new)",
            )
            self.store.upsert(
                f"merge-{self.store.version()}",
                edges=edges,
                merged_reports=new_reports.table.select("report_id"),
                rejected=new_reports.table.where(f"NOT ({_IDS_NOT_NULL})"),
            )

    def edges(self) -> DataFrame:
        """Return ``(src, dst, mentions, last_reported_at, is_new)`` as of the latest commit."""
        return self.store.read("edges")

    def rejected(self) -> DataFrame:
        """Return the citations and reports rejected for a null ``src`` or ``dst``."""
        return self.store.read("rejected")
