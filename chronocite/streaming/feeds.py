"""Streaming jobs for citation reports and date changes, which may be late, unordered or duplicated."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.edges import ORDERED_ENDPOINTS
from chronocite.plans.joins import grid_join
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate
from chronocite.stores.keyed import KeyedStore, TableSpec
from chronocite.stores.papers import PaperStore
from chronocite.streaming.base import StreamJob


class _ReportAggregationJob(StreamJob):
    """Base class for incremental aggregations that deduplicate reports across micro-batches.

    Duplicates can arrive arbitrarily late, so processed report IDs are retained indefinitely. They
    are kept in a table on shared storage rather than as state in executor memory, and each batch
    reads only the pages it needs.
    """

    table: TableSpec
    # Aggregate expressions that merge a group's stored metrics with those of its new reports.
    merged: Mapping[str, str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        processed_ids_spec = TableSpec("report_id bigint", found_by=("report_id",))
        table_specs = {"summary": self.table, "counted": processed_ids_spec}
        self._store = KeyedStore(spark, self.store_root, table_specs)

    @abstractmethod
    def summarize(self, reports_df: DataFrame) -> DataFrame:
        """Aggregate deduplicated reports into rows of :attr:`table`."""

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deduplicated = save(batch_df.distinct())
        processed_ids_df = self._store.read("counted", deduplicated.select("report_id"))
        new_reports = save(
            deduplicated.table.join(processed_ids_df, "report_id", "anti")
        )
        if new_reports.rows:
            batch_summary = save(self.summarize(new_reports.table))
            existing_df = self._store.read(
                "summary", batch_summary.select(*self.table.key)
            )
            summary_df = aggregate(
                existing_df.unionByName(batch_summary.table),
                self.table.key,
                **self.merged,
            )
            self._store.upsert(
                label, summary=summary_df, counted=new_reports.table.select("report_id")
            )

    def result(self) -> DataFrame:
        return self._store.read("summary")


class FirstSeenLinks(_ReportAggregationJob):
    """Track the distinct report count and earliest report time of each reported edge."""

    table = TableSpec(
        "src bigint, dst bigint, reports bigint, first_reported_at timestamp_ntz",
        key=("src", "dst"),
    )
    merged = {"reports": "sum(reports)", "first_reported_at": "min(first_reported_at)"}

    def summarize(self, reports_df: DataFrame) -> DataFrame:
        agg_exprs = {"reports": "count(1)", "first_reported_at": "min(reported_at)"}
        return aggregate(reports_df.where("src <> dst"), ORDERED_ENDPOINTS, **agg_exprs)


class DailyReports(_ReportAggregationJob):
    """Count reports per event-time day, and how many of them arrived over 24 hours late."""

    table = TableSpec(
        "report_day date, reports bigint, late_reports bigint", key=("report_day",)
    )
    merged = {"reports": "sum(reports)", "late_reports": "sum(late_reports)"}

    def summarize(self, reports_df: DataFrame) -> DataFrame:
        return aggregate(
            reports_df.dropna(subset=["src", "dst", "reported_at"]),
            ["date(reported_at) AS report_day"],
            reports="count(1)",
            late_reports="count_if(received_at > reported_at + INTERVAL 24 HOURS)",
        )


class LivePapersPerYear(StreamJob):
    """Maintain paper counts per year as change events insert, update and withdraw papers."""

    def __init__(
        self, spark: SparkSession, folder: str, paper_dates: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._papers = PaperStore(spark, self.store_root)
        self._papers.load(paper_dates)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._papers.apply(batch_df)

    def result(self) -> DataFrame:
        return self._papers.papers_per_year()


class ReportsWithDates(StreamJob):
    """Join each report to its citing paper's date changes made within ``days`` of the report.

    Late events are never dropped, so a built-in stream-stream join would hold both feeds in state
    indefinitely, with all of a hot key's state in one task. Events are stored in a table instead,
    and each batch reads only the date range around its own events.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7) -> None:
        super().__init__(spark, folder)
        table_specs = {
            "events": TableSpec(
                "is_report boolean, id bigint, src bigint, dst bigint, pub_date date, "
                "time timestamp_ntz, day int"
            ),
            "matches": TableSpec(
                "report_id bigint, change_id bigint, src bigint, dst bigint, pub_date date"
            ),
        }
        self._store = KeyedStore(spark, self.store_root, table_specs)
        self._days = days

    def prepare(self, *streams: DataFrame) -> DataFrame:
        reports_df, changes_df = streams
        reports_df = reports_df.dropna(subset=["src", "dst", "reported_at"]).selectExpr(
            "true AS is_report", "report_id AS id", "src", "dst", "reported_at AS time"
        )
        changes_df = changes_df.where(
            "NOT withdrawn AND pub_date IS NOT NULL"
        ).selectExpr(
            "false AS is_report",
            "change_id id",
            "paper_id src",
            "pub_date",
            "changed_at AS time",
        )
        events_df = reports_df.unionByName(changes_df, allowMissingColumns=True)
        return events_df.selectExpr("*", "unix_date(date(time)) AS day")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deduplicated = save(batch_df.distinct(), first="min(day)", last="max(day)")
        if not deduplicated.rows:
            return
        start_day = deduplicated.metrics["first"] - self._days
        end_day = deduplicated.metrics["last"] + self._days
        existing_df = self._store.read("events").where(
            f"day BETWEEN {start_day} AND {end_day}"
        )
        new_df = save(
            deduplicated.table.join(existing_df, ["is_report", "id"], "anti")
        ).table
        matches_df = self._match(new_df, existing_df.unionByName(new_df)).union(
            self._match(existing_df, new_df)
        )
        self._store.upsert(
            label, events=new_df.sortWithinPartitions("day"), matches=matches_df
        )

    def result(self) -> DataFrame:
        return self._store.read("matches")

    def _match(
        self, report_events_df: DataFrame, change_events_df: DataFrame
    ) -> DataFrame:
        """Join on paper and time bucket. A change's window is one bucket wide, so it overlaps two."""
        bucket_expr = f"floor(({{}}) / {2 * self._days})".format
        reports_df = report_events_df.where("is_report").selectExpr(
            "id AS report_id",
            "src",
            "dst",
            "time AS reported_at",
            f"{bucket_expr('day')} AS period",
        )
        overlapping_buckets = f"sequence({bucket_expr(f'day - {self._days}')}, {bucket_expr(f'day + {self._days}')})"
        changes_df = change_events_df.where("NOT is_report").selectExpr(
            "id AS change_id",
            "src",
            "pub_date",
            "time",
            f"explode({overlapping_buckets}) AS period",
        )
        interval = f"INTERVAL {24 * self._days} HOURS"
        return (
            grid_join(reports_df, changes_df, ["src", "period"])
            .where(
                f"time BETWEEN reported_at - {interval} AND reported_at + {interval}"
            )
            .select("report_id", "change_id", "src", "dst", "pub_date")
        )
