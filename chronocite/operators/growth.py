"""Paper and citation counts over time, and the densification power law that relates them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chronocite.operators.edges import ORDERED_ENDPOINTS, to_links
from chronocite.operators.fits import fit_lines
from chronocite.operators.snapshots import DatedGraph, explode_snapshots, published_in
from chronocite.plans.joins import lookup_ends
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate, window_clause, running_totals
from chronocite.years import Years

# Line templates for the growth report. The separator after each year has a trailing space.
_HEADER_SEPARATOR = "---------------------------------------"
_NODES_LINE = "t(%d) Nodes: %d"
_EDGES_LINE = "t(%d) Edges: %d"
_YEAR_SEPARATOR = "--------------------------------------- "

# Each sketch retains 2^14 hashes, for a standard error of 0.8%.
_SUMMARY_PRECISION = 14


def papers_per_year(paper_dates: DataFrame) -> DataFrame:
    """Return ``(pub_year, date_rows, papers)`` for each calendar year in the data."""
    dated_papers = paper_dates.where("pub_date IS NOT NULL")
    return aggregate(
        dated_papers,
        ["year(pub_date) AS pub_year"],
        date_rows="count(1)",
        papers="count(DISTINCT paper_id)",
    )


def filter_papers_by_year(paper_dates: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return ``(paper_id, pub_year)`` for each date row that falls in one of ``years``."""
    predicate = (
        " OR ".join(published_in(Years(year, year)) for year in years) or "false"
    )
    return paper_dates.where(predicate).selectExpr(
        "paper_id", "year(pub_date) AS pub_year"
    )


def raw_increments(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, nodes, edges)`` increments for each date row and citation row."""
    nodes = graph.dates.selectExpr(
        "pub_year AS snapshot_year", "1L AS nodes", "0L AS edges"
    )
    return nodes.union(
        graph.weighted_citations().selectExpr("edge_year", "0L", "weight")
    )


def densification(graph: DatedGraph) -> DataFrame:
    """Return cumulative raw counts ``(snapshot_year, nodes, edges)``, including duplicates."""
    return yearly_totals(raw_increments(graph), graph.years)


def yearly_totals(increments: DataFrame, years: Years) -> DataFrame:
    """Return running totals of the other columns for each ``snapshot_year`` in ``years``."""
    return running_totals(increments, "snapshot_year", years.first, years.last)


def format_report_lines(series: DataFrame, years: Years) -> DataFrame:
    """Format a :func:`densification` series as text report rows ``(line_no, line)``."""
    year_lines = f"""array(
        format_string('{_NODES_LINE}', snapshot_year, nodes),
        format_string('{_EDGES_LINE}', snapshot_year, edges),
        '{_YEAR_SEPARATOR}')"""
    body = series.selectExpr(
        "snapshot_year", f"posexplode({year_lines}) AS (position, line)"
    )
    header = series.sparkSession.sql(
        f"SELECT 1 AS line_no, '{_HEADER_SEPARATOR}' AS line"
    )
    return header.union(
        body.selectExpr(f"2 + 3 * (snapshot_year - {years.first}) + position", "line")
    )


def fit_power_law(series: DataFrame) -> DataFrame:
    """Fit ``ln(edges) = intercept + exponent * ln(nodes)`` to a series and return one row."""
    points = series.where("edges > 0").selectExpr("ln(nodes) AS x", "ln(edges) AS y")
    return fit_lines(points).selectExpr(
        "int(points) AS years_used", "slope AS exponent", "intercept", "r_squared"
    )


def simple_densification(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, papers, links, new_links, mean_degree)`` for the cleaned graph."""
    years = graph.years
    papers = graph.papers.table.selectExpr("year", "1L AS papers", "0L AS links")
    links = graph.dated_links().selectExpr("year", "0L", "1L")
    seed_row = papers.sparkSession.sql(f"SELECT {years.first}, 0L, 0L")
    increments = aggregate(
        papers.union(links).union(seed_row),
        ["year"],
        papers="sum(papers)",
        links="sum(links)",
    )
    return aggregate(
        explode_snapshots(increments.selectExpr("*", "year AS added_in"), years),
        ["snapshot_year"],
        papers="sum(papers)",
        links="sum(links)",
        new_links="sum(if(added_in = snapshot_year, links, 0))",
    ).selectExpr("*", "try_divide(2 * links, papers) AS mean_degree")


def monthly_densification(
    citations: DataFrame, paper_dates: DataFrame, years: Years
) -> DataFrame:
    """Return ``(month_start, papers, links)`` for the cleaned graph at the end of each month."""
    month_index = (
        f"12 * (year(min(pub_date)) - {years.first}) + month(min(pub_date)) - 1"
    )
    papers = save(
        aggregate(
            paper_dates.where(published_in(years)), ["paper_id"], month=month_index
        )
    )
    links = to_links(
        lookup_ends(citations, papers), ["greatest(src_month, dst_month) AS month"]
    )
    increments = papers.table.selectExpr("month", "1L AS papers", "0L AS links").union(
        links.selectExpr("month", "0L", "1L")
    )
    return running_totals(increments, "month", 0, 12 * len(years) - 1).selectExpr(
        f"add_months(make_date({years.first}, 1, 1), month) AS month_start",
        "papers",
        "links",
    )


def restated_densification(
    citations: DataFrame,
    added_citations: DataFrame,
    dates_before: DataFrame,
    dates_after: DataFrame,
    years: Years,
) -> DataFrame:
    """Count each snapshot's papers and links before and after a refresh, in one pass over links.

    Both date tables must contain ``(paper_id, pub_date)`` with one row per paper.
    """
    years_before = dates_before.where(published_in(years)).selectExpr(
        "paper_id", "year(pub_date) AS before"
    )
    years_after = dates_after.where(published_in(years)).selectExpr(
        "paper_id", "year(pub_date) AS after"
    )
    papers = save(years_before.join(years_after, "paper_id", "full"))
    all_citations = citations.selectExpr("src", "dst", "true AS loaded").union(
        added_citations.selectExpr("src", "dst", "false")
    )
    dated_citations = lookup_ends(all_citations.where("src <> dst"), papers)
    links = aggregate(
        dated_citations,
        ORDERED_ENDPOINTS,
        before=f"min(if(loaded, {_link_year_sql('before')}, NULL))",
        after=f"min({_link_year_sql('after')})",
    )
    output_cols = (
        "(snapshot_year, papers_before, links_before, papers_after, links_after)"
    )
    increments = papers.table.selectExpr(
        f"stack(2, before, 1L, 0L, 0L, 0L, after, 0L, 0L, 1L, 0L) AS {output_cols}"
    ).union(links.selectExpr("stack(2, before, 0L, 1L, 0L, 0L, after, 0L, 0L, 0L, 1L)"))
    return yearly_totals(increments.where("snapshot_year IS NOT NULL"), years)


def citation_flow(graph: DatedGraph) -> DataFrame:
    """Break down each year's references as ``(citing_year, cited_year, citation_count, share)``."""
    flow = aggregate(
        graph.references(),
        ["src_year AS citing_year", "dst_year AS cited_year"],
        citation_count="count(1)",
    )
    total_expr = f"sum(citation_count) {window_clause(['citing_year'])}"
    return flow.selectExpr("*", f"citation_count / {total_expr} AS share")


def build_growth_sketches(graph: DatedGraph) -> DataFrame:
    """Return ``(year, links, papers)``: sketches of each year's new links and their endpoints.

    Theta sketches have a bounded size, can be merged with those of later batches, and are
    unaffected by input order or duplicates. The citations do not need to be shuffled.
    """

    def sketch_sql(expr: str) -> str:
        return f"theta_sketch_agg({expr}, {_SUMMARY_PRECISION})"

    return aggregate(
        graph.dated_citations().where("src <> dst"),
        ["year"],
        links=sketch_sql("xxhash64(least(src, dst), greatest(src, dst))"),
        papers=f"theta_union({sketch_sql('src')}, {sketch_sql('dst')}, {_SUMMARY_PRECISION})",
    )


def estimate_growth(sketches: DataFrame, years: Years) -> DataFrame:
    """Estimate ``(snapshot_year, links, linked_papers)`` by merging sketches.

    ``sketches`` may be the union of any number of :func:`build_growth_sketches` results.
    """

    def estimate_sql(sketch_col: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({sketch_col}, {_SUMMARY_PRECISION}))"

    seed_row = sketches.sparkSession.sql(f"SELECT {years.first} AS year")
    return aggregate(
        explode_snapshots(
            sketches.unionByName(seed_row, allowMissingColumns=True), years
        ),
        ["snapshot_year"],
        links=estimate_sql("links"),
        linked_papers=estimate_sql("papers"),
    )


def _link_year_sql(suffix: str) -> str:
    """Return SQL for the later of ``src_<suffix>`` and ``dst_<suffix>``, null if either is null."""
    src, dst = f"src_{suffix}", f"dst_{suffix}"
    return f"if({src} IS NULL OR {dst} IS NULL, NULL, greatest({src}, {dst}))"
