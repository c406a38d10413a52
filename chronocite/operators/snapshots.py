"""Assign a year to each citation of a collection, which defines all its yearly snapshots at once.

Snapshot *t* contains the papers dated up to *t* and the citations among them. A citation therefore
first appears in the later of its two papers' years. One pair of joins computes that year, after
which a snapshot is the filter ``year <= t`` and a yearly increment is the filter ``year = t``.
"""

import copy
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.operators.edges import ORDERED_ENDPOINTS, symmetrize
from chronocite.plans.bloom import bloom_filter_rows
from chronocite.plans.joins import (
    fits_broadcast,
    lookup_ends,
    lookup_in_sized_partitions,
)
from chronocite.plans.lineage import Saved, save, save_to, scratch_folder
from chronocite.plans.rows import aggregate, repeat_rows
from chronocite.years import Years

BY_SNAPSHOT = ("snapshot_year",)

_ENDS = ("src", "dst")
_YEAR = "greatest(src_year, dst_year) AS year"


def published_in(years: Years) -> str:
    """Return a SQL filter for ``pub_date`` in ``years``, as a date range for Parquet pushdown."""
    return f"pub_date BETWEEN DATE '{years.first:04d}-01-01' AND DATE '{years.last:04d}-12-31'"


def create_years_df(
    spark: SparkSession, years: Years, name: str = "snapshot_year"
) -> DataFrame:
    """Return one row per year, so that a time series can keep the years that have no data."""
    return spark.range(years.first, years.last + 1, numPartitions=1).selectExpr(
        f"int(id) {name}"
    )


def explode_snapshots(
    rows: DataFrame, snapshots: Iterable[int], since: str = "year"
) -> DataFrame:
    """Repeat each row for every one of ``snapshots`` in or after the year in column ``since``."""
    years_sql = ", ".join(map(str, snapshots))
    exploded_df = rows.selectExpr(f"explode(array({years_sql})) AS snapshot_year", "*")
    return exploded_df.where(f"snapshot_year >= {since}").drop(since)


class DatedGraph:
    """Citations ``(src, dst)`` with date rows ``(paper_id, pub_year)``, over a range of years.

    Date rows outside the range are ignored. A paper's year is the earliest of its remaining rows.
    """

    def __init__(self, citations: DataFrame, dates: DataFrame, years: Years) -> None:
        self.years = years
        self.citations = citations.select("src", "dst")
        self.dates = dates.where(f"pub_year BETWEEN {years.first} AND {years.last}")
        self._paper_tables: dict[tuple[str, ...], Saved] = {}
        # Tie the paper tables' lifetime to the graph's scope, not to the scope of their first use.
        self._scratch = scratch_folder(citations.sparkSession, "graph")

    @classmethod
    def from_dates(
        cls, citations: DataFrame, paper_dates: DataFrame, years: Years
    ) -> "DatedGraph":
        """Build the graph from a ``(paper_id, pub_date)`` table of calendar dates."""
        in_range_df = paper_dates.where(published_in(years))
        return cls(
            citations,
            in_range_df.selectExpr("paper_id", "year(pub_date) AS pub_year"),
            years,
        )

    def through(self, year: int) -> "DatedGraph":
        """Return the graph as of the end of ``year``."""
        return DatedGraph(self.citations, self.dates, self.years.through(year))

    def with_citations(self, citations: DataFrame) -> "DatedGraph":
        """Return a copy with different citations that shares the cached paper tables."""
        graph = copy.copy(self)
        graph.citations = citations.select("src", "dst")
        return graph

    @property
    def papers(self) -> Saved:
        """One ``(paper_id, year)`` row per paper."""
        return self._paper_table()

    def dated_citations(self) -> DataFrame:
        """Return all citation rows between dated papers, with ``src_year``, ``dst_year``, ``year``."""
        dated_df = lookup_ends(self.citations, self.papers)
        return dated_df.selectExpr(*_ENDS, "src_year", "dst_year", _YEAR)

    def references(self) -> DataFrame:
        """Return deduplicated dated citations, excluding self-citations."""
        return self._distinct(_ENDS, *_ENDS, "src_year", "dst_year", _YEAR)

    def links(self) -> DataFrame:
        """Return the links ``(src, dst)`` of the last snapshot."""
        return self._distinct(ORDERED_ENDPOINTS, *_ENDS)

    def dated_links(self) -> DataFrame:
        """Return ``(year, src, dst)``: each link with the first snapshot that contains it."""
        return self._distinct(ORDERED_ENDPOINTS, _YEAR, *_ENDS)

    def snapshot_links(self, snapshots: Iterable[int] | None = None) -> DataFrame:
        """Return ``(snapshot_year, src, dst)`` links for the given snapshots (default: all)."""
        return explode_snapshots(
            self.dated_links(), self.years if snapshots is None else snapshots
        )

    def links_by_start(self, start_years: Years) -> DataFrame:
        """Return ``(start_year, src, dst)``: the last snapshot without papers before each start."""
        links_df = self._distinct(
            ORDERED_ENDPOINTS, "least(src_year, dst_year) AS oldest", *_ENDS
        )
        start_years_expr = (
            f"sequence({start_years.first}, least(oldest, {start_years.last}))"
        )
        recent_df = links_df.where(f"oldest >= {start_years.first}")
        return recent_df.selectExpr(
            f"explode({start_years_expr}) AS start_year", "src", "dst"
        )

    def weighted_citations(self, edge_years: Iterable[int] | None = None) -> DataFrame:
        """Return ``(edge_year, src, dst, weight)`` for every citation row between dated papers.

        The weight is the number of rows that a join with the raw date rows up to and including
        ``edge_year`` would produce. Pre-aggregating them avoids join fan-out from duplicate dates.

        ``edge_years`` restricts the values of ``edge_year``. A matching citation has a paper from
        one of these years, so the others are filtered out before a join would shuffle them.
        """
        count_exprs = ", ".join(f"count_if(pub_year <= {year})" for year in self.years)
        papers = self._paper_table(
            repeats=f"if(count(1) > 1, array({count_exprs}), NULL)"
        )
        edge_year = "greatest(src_year, dst_year)"
        year_index = f"{edge_year} - {self.years.first}"
        weight = f"coalesce(src_repeats[{year_index}], 1) * coalesce(dst_repeats[{year_index}], 1)"
        citations = self.citations
        selected_years = set(self.years if edge_years is None else edge_years)
        if not selected_years.issuperset(self.years) and not fits_broadcast(papers):
            new_paper_ids = save(
                papers.table.where(F.col("year").isin(selected_years)).select(
                    "paper_id"
                )
            )
            citations = save(
                bloom_filter_rows(citations, ["src", "dst"], new_paper_ids)
            ).table
            endpoint_ids = save(
                citations.selectExpr("explode(array(src, dst)) AS paper_id").distinct()
            )
            papers = save(bloom_filter_rows(papers.table, ["paper_id"], endpoint_ids))
        weighted_df = lookup_ends(citations, papers).selectExpr(
            f"{edge_year} AS edge_year", "src", "dst", f"{weight} AS weight"
        )
        return (
            weighted_df
            if edge_years is None
            else weighted_df.where(F.col("edge_year").isin(selected_years))
        )

    def raw_edges(self) -> DataFrame:
        """Return the last snapshot's symmetrized ``(src, dst)`` rows, once per pair of date rows."""
        papers = save(
            aggregate(self.dates, ["paper_id"], dates="count(1)"), most="max(dates)"
        )
        dated_df = lookup_ends(self.citations, papers)
        edges_df = symmetrize(dated_df, ["src_dates * dst_dates AS copies"])
        return repeat_rows(edges_df, "copies", most=(papers.metrics["most"] or 1) ** 2)

    def _distinct(self, ends: Sequence[str], *columns: str) -> DataFrame:
        """Deduplicate citations between two different papers on ``ends`` and select ``columns``."""
        pairs_df = self.citations.where("src <> dst").selectExpr(*ends)
        return lookup_in_sized_partitions(pairs_df, self.papers, columns, distinct=True)

    def _paper_table(self, **agg_exprs: str) -> Saved:
        """Return each paper's year and extra aggregates of its date rows, saved on first use."""
        cache_key = tuple(agg_exprs)
        if cache_key not in self._paper_tables:
            papers_df = aggregate(
                self.dates, ["paper_id"], year="min(pub_year)", **agg_exprs
            )
            self._paper_tables[cache_key] = save_to(
                papers_df, f"{self._scratch}/{uuid.uuid4().hex}"
            )
        return self._paper_tables[cache_key]
