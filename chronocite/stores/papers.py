"""Persistent paper table and yearly counts, updated from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.changes import get_earliest_dates, get_latest_changes
from chronocite.plans.lineage import save, scratch_scope
from chronocite.plans.rows import aggregate
from chronocite.stores.keyed import KeyedStore, TableSpec

_ACTIVE_YEAR_EXPR = "if(withdrawn, NULL, year(pub_date))"
_TABLES = {
    "papers": TableSpec(
        "paper_id bigint, pub_date date, withdrawn boolean, "
        "changed_at timestamp_ntz, change_id bigint",
        key=("paper_id",),
    ),
    "years": TableSpec("pub_year int, papers bigint", key=("pub_year",)),
}


class PaperStore:
    """One row per paper. Withdrawals are soft deletes, so an older change cannot undo them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = KeyedStore(spark, root, _TABLES)

    def load(self, paper_dates: DataFrame) -> None:
        """Run the initial load from ``paper_dates``. No-op if it has already run."""
        papers = get_earliest_dates(paper_dates).selectExpr("*", "false AS withdrawn")
        dated_papers = papers.where("pub_date IS NOT NULL")
        year_counts = aggregate(
            dated_papers, ["year(pub_date) AS pub_year"], papers="count(1)"
        )
        self.store.upsert("load", papers=papers, years=year_counts)

    def apply(self, feed: DataFrame) -> None:
        """Upsert each paper's latest change if newer than its stored row. No-op if none are."""
        with scratch_scope(self.store.spark):
            latest_changes = save(get_latest_changes(feed))
            stored = self.store.read(
                "papers", latest_changes.select("paper_id")
            ).selectExpr(
                "paper_id",
                "struct(changed_at, change_id) AS stored",
                f"{_ACTIVE_YEAR_EXPR} AS old_year",
            )
            is_newer = (
                "stored.change_id IS NULL OR struct(changed_at, change_id) > stored"
            )
            changes = save(
                latest_changes.table.join(stored, "paper_id", "left").where(is_newer)
            )
            if not changes.rows:
                return
            deltas = changes.table.selectExpr(
                f"stack(2, old_year, -1L, {_ACTIVE_YEAR_EXPR}, 1L) AS (pub_year, papers)"
            )
            counts = self.store.read("years").unionByName(
                deltas.where("pub_year IS NOT NULL")
            )
            totals = aggregate(counts, ["pub_year"], papers="sum(papers)")
            self.store.upsert(
                f"apply-{self.store.version()}", papers=changes.table, years=totals
            )

    def papers(self) -> DataFrame:
        """Return ``(paper_id, pub_date, change_id)`` for papers that are not withdrawn."""
        active_papers = self.store.read("papers").where("NOT withdrawn")
        return active_papers.select("paper_id", "pub_date", "change_id")

    def papers_per_year(self) -> DataFrame:
        """Return ``(pub_year, papers)`` for each year with at least one active paper."""
        return self.store.read("years").where("papers > 0")
