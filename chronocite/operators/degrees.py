"""Degrees and citation counts for every snapshot, computed in one aggregation over dated links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronocite.operators.edges import symmetrize
from chronocite.operators.fits import fit_lines
from chronocite.operators.snapshots import (
    BY_SNAPSHOT,
    DatedGraph,
    create_years_df,
    explode_snapshots,
)
from chronocite.plans import limits
from chronocite.plans.joins import HotKeys, lookup, lookup_ends
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate, window_clause, top_n_per_group
from chronocite.years import Years

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def yearly_degrees(dated_links: DataFrame, years: Years) -> DataFrame:
    """Compute each paper's degree in every snapshot from the year of its first link onward.

    Returns ``(snapshot_year, paper_id, degree, degree_before)``.
    """
    return _yearly_counts(_explode_endpoints(dated_links), years, "degree")


def degree_distribution(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, degree, papers, papers_at_least)``, including isolated papers."""
    paper_events = graph.papers.table.selectExpr("year", "paper_id", "0 AS amount")
    degrees = _yearly_counts(
        _explode_endpoints(graph.dated_links()).union(paper_events),
        graph.years,
        "degree",
    )
    counts = aggregate(degrees, ["snapshot_year", "degree"], papers="count(1)")
    cumulative_expr = f"sum(papers) {window_clause(BY_SNAPSHOT, 'degree DESC')}"
    return counts.selectExpr("*", f"{cumulative_expr} AS papers_at_least")


def degree_quantiles(graph: DatedGraph, percentiles: Sequence[int]) -> DataFrame:
    """Return ``(snapshot_year, pct, degree)``: approximate degree percentiles of linked papers."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = aggregate(
        yearly_degrees(graph.dated_links(), graph.years),
        BY_SNAPSHOT,
        degree=f"percentile_approx(degree, array({fractions_sql}), {_QUANTILE_ACCURACY})",
        pct=f"array({', '.join(map(str, percentiles))})",
    )
    return quantiles.selectExpr("snapshot_year", "inline(arrays_zip(pct, degree))")


def tail_exponents(graph: DatedGraph, min_degree: int) -> DataFrame:
    """Fit a power law to the degrees of at least ``min_degree`` in each snapshot.

    Returns ``(snapshot_year, tail_papers, exponent, std_error)``, using the discrete
    maximum-likelihood estimator of Clauset, Shalizi and Newman 2009.
    """
    tail = yearly_degrees(graph.dated_links(), graph.years).where(
        f"degree >= {min_degree}"
    )
    fitted = aggregate(
        tail.unionByName(
            create_years_df(tail.sparkSession, graph.years), allowMissingColumns=True
        ),
        BY_SNAPSHOT,
        tail_papers="count(degree)",
        exponent=f"1 + count(degree) / sum(ln(degree / {min_degree - 0.5}D))",
    )
    return fitted.selectExpr(
        "*", "try_divide(exponent - 1, sqrt(tail_papers)) AS std_error"
    )


def attachment_exponents(graph: DatedGraph) -> DataFrame:
    """Estimate preferential attachment with a log-log fit of mean degree gain on prior degree.

    Returns ``(snapshot_year, degrees_used, exponent, intercept)``.
    """
    previously_linked = yearly_degrees(graph.dated_links(), graph.years).where(
        "degree_before > 0"
    )
    mean_gains = aggregate(
        previously_linked,
        [*BY_SNAPSHOT, "degree_before"],
        rise="avg(degree - degree_before)",
    )
    points = mean_gains.where("rise > 0").selectExpr(
        "snapshot_year", "ln(degree_before) AS x", "ln(rise) AS y"
    )
    years_df = create_years_df(points.sparkSession, graph.years)
    fits = fit_lines(
        points.unionByName(years_df, allowMissingColumns=True), BY_SNAPSHOT
    )
    return fits.where(f"snapshot_year > {graph.years.first}").selectExpr(
        "snapshot_year", "int(points) AS degrees_used", "slope AS exponent", "intercept"
    )


def assortativity(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, links, assortativity)``: the degree correlation of link endpoints.

    It is negative when hubs link mostly to low-degree papers, and null if all degrees are equal.
    Each link is joined with the degrees for all years at once, then exploded into its snapshots.
    """
    links = save(graph.dated_links()).table
    degree_histories = save(
        _cumulative_totals_by_paper(_explode_endpoints(links), graph.years).drop(
            "since"
        )
    )
    index_expr = f"snapshot_year - {graph.years.first} + 1"
    endpoint_degrees = explode_snapshots(
        lookup_ends(links, degree_histories), graph.years
    ).selectExpr(
        "snapshot_year",
        f"src_totals[{index_expr}] AS src",
        f"dst_totals[{index_expr}] AS dst",
    )
    return aggregate(
        symmetrize(endpoint_degrees, BY_SNAPSHOT),
        BY_SNAPSHOT,
        links="count(1) DIV 2",
        assortativity="if(min(src) < max(src), regr_slope(dst, src), NULL)",
    )


def most_cited(graph: DatedGraph, count: int) -> DataFrame:
    """Return each snapshot's most cited papers as ``(snapshot_year, place, paper_id, citers)``."""
    citation_events = graph.references().selectExpr(
        "year", "dst AS paper_id", "1 AS amount"
    )
    citer_counts = _yearly_counts(citation_events, graph.years, "citers")
    top_papers = top_n_per_group(
        citer_counts, BY_SNAPSHOT, "citers DESC, paper_id", count
    )
    return top_papers.select("snapshot_year", "place", "paper_id", "citers")


def _explode_endpoints(dated_links: DataFrame) -> DataFrame:
    return dated_links.selectExpr(
        "year", "explode(array(src, dst)) AS paper_id", "1 AS amount"
    )


def _cumulative_totals_by_paper(events: DataFrame, years: Years) -> DataFrame:
    """Return each paper's ``totals`` array: 0, then the cumulative ``amount`` through each year."""
    sums_sql = ", ".join(f"sum(if(year <= {year}, amount, 0))" for year in years)
    partitioned = _repartition_by_paper(events)
    return aggregate(
        partitioned, ["paper_id"], since="min(year)", totals=f"array(0L, {sums_sql})"
    )


def _repartition_by_paper(events: DataFrame) -> DataFrame:
    """Repartition ``events`` by ``paper_id`` into enough partitions to bound the rows per task.

    Map-side aggregation would make each task hold a total per year for most papers it reads. Only
    hot keys are aggregated before the shuffle, which prevents partition skew.
    """
    saved_events = save(events)
    df = saved_events.table
    hot_keys = HotKeys.find(saved_events.table, ["paper_id"]).parts.select("paper_id")
    if hot_keys.rows:
        hot_events = lookup(df, hot_keys, ["paper_id"], "semi")
        hot_totals = aggregate(hot_events, ["paper_id", "year"], amount="sum(amount)")
        df = lookup(df, hot_keys, ["paper_id"], "anti").unionByName(hot_totals)
    return df.repartition(
        limits.uncapped_task_count(df.sparkSession, saved_events.rows), "paper_id"
    )


def _yearly_counts(events: DataFrame, years: Years, name: str) -> DataFrame:
    totals = _cumulative_totals_by_paper(events, years)
    yearly_totals = totals.selectExpr(
        "*", f"explode(sequence(since, {years.last})) AS snapshot_year"
    )
    return yearly_totals.selectExpr(
        "snapshot_year",
        "paper_id",
        f"totals[snapshot_year - {years.first} + 1] AS {name}",
        f"totals[snapshot_year - {years.first}] AS {name}_before",
    )
