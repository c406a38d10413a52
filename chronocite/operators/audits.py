"""Data quality checks to run on the inputs before starting a long job."""

from pyspark.sql import DataFrame

from chronocite.functions.lines import (
    IS_VALID,
    IS_MALFORMED,
    parse_citation_lines,
    parse_date_lines,
    parse_neighbor_lines,
    parse_path_lines,
)
from chronocite.operators.edges import ORDERED_ENDPOINTS
from chronocite.operators.snapshots import BY_SNAPSHOT, published_in
from chronocite.plans.joins import lookup, lookup_ends
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate, union_all, repartition_if_underparallelized
from chronocite.years import Years


def audit_input_files(citation_lines: DataFrame, date_lines: DataFrame) -> DataFrame:
    """Count lines by kind and find the first malformed line per ``source`` and ``file_name``."""
    line_cols = ("file_name", "line_no", "kind")
    citations = parse_citation_lines(citation_lines).selectExpr(
        "'citations' AS source", *line_cols
    )
    dates = parse_date_lines(date_lines).selectExpr("'dates' AS source", *line_cols)
    kinds = ("comment", "blank", "good", "bad")
    return aggregate(
        citations.union(dates),
        ["source", "file_name"],
        **{f"{kind}_lines": f"count_if(kind = '{kind}')" for kind in kinds},
        first_failure=f"min(line_no) FILTER (WHERE {IS_MALFORMED})",
    )


def audit_citations(citations: DataFrame, paper_dates: DataFrame) -> DataFrame:
    """Return ``(finding, row_count)`` for each type of citation issue that distorts counts.

    Both directions of a pair share a grouping key, so mutual citations are found without a join.
    """
    earliest_dates = aggregate(paper_dates, ["paper_id"], date="min(pub_date)")
    dated = lookup_ends(
        citations.dropna(subset=["src", "dst"]), save(earliest_dates), how="left"
    )
    null_id_rows = citations.where("src IS NULL OR dst IS NULL").selectExpr(
        "bigint(NULL) AS src"
    )
    pair_stats = aggregate(
        dated.unionByName(null_id_rows, allowMissingColumns=True),
        ORDERED_ENDPOINTS,
        copies="count(1)",
        is_mutual="min(src) < max(src)",
        undated="count_if(src_date IS NULL OR dst_date IS NULL)",
        forward="count_if(src_date < dst_date)",
    )
    findings = {
        "total": "copies",
        "null_id": "if(src IS NULL, copies, 0)",
        "repeated": "if(src IS NULL, 0, copies - if(is_mutual, 2, 1))",
        "self": "if(src = dst, copies, 0)",
        "mutual": "if(is_mutual, copies, 0)",
        "undated": "if(src IS NULL, 0, undated)",
        "forward": "forward",
    }
    sum_exprs = {
        finding: f"coalesce(sum({expr}), 0)" for finding, expr in findings.items()
    }
    return aggregate(pair_stats, [], **sum_exprs).unpivot(
        [], list(findings), "finding", "row_count"
    )


def find_date_conflicts(paper_dates: DataFrame) -> DataFrame:
    """Return papers with multiple date rows, with row count, distinct count and date range."""
    date_stats = aggregate(
        paper_dates,
        ["paper_id"],
        date_rows="count(1)",
        distinct_dates="count(DISTINCT pub_date)",
        first_date="min(pub_date)",
        last_date="max(pub_date)",
        years_differ="coalesce(year(min(pub_date)) < year(max(pub_date)), false)",
    )
    return date_stats.where("date_rows > 1")


def find_undated_papers(
    citations: DataFrame, paper_dates: DataFrame, years: Years
) -> DataFrame:
    """Find citing or cited papers that do not appear in any snapshot.

    Returns ``(paper_id, reason, citing_rows, cited_rows)``.
    """
    endpoints = citations.selectExpr(
        "stack(2, src, true, dst, false) AS (paper_id, cites)"
    )
    citation_counts = aggregate(
        endpoints.where("paper_id IS NOT NULL"),
        ["paper_id"],
        citing_rows="count_if(cites)",
        cited_rows="count_if(NOT cites)",
    )
    usable_expr = f"count_if({published_in(years)})"
    date_counts = aggregate(
        paper_dates, ["paper_id"], dates="count(pub_date)", usable=usable_expr
    )
    reason_expr = """
        CASE WHEN dates IS NULL THEN 'no_row'
             WHEN dates = 0 THEN 'null_date'
             ELSE 'outside_years'
        END"""
    return (
        citation_counts.join(date_counts, "paper_id", "left")
        .where("coalesce(usable, 0) = 0")
        .selectExpr("paper_id", f"{reason_expr} AS reason", "citing_rows", "cited_rows")
    )


def audit_staged_files(path_lines: DataFrame, neighbor_lines: DataFrame) -> DataFrame:
    """Count malformed lines and path/adjacency list inconsistencies per ``snapshot_year``."""
    link_key = ["snapshot_year", "src", "dst"]
    parsed_paths = save(
        parse_path_lines(repartition_if_underparallelized(path_lines)).drop("line")
    ).table
    parsed_neighbors = parse_neighbor_lines(neighbor_lines)
    valid_paths = parsed_paths.where(IS_VALID)

    arcs = parsed_neighbors.where(IS_VALID).selectExpr(
        "snapshot_year", "paper_id AS src", "explode(neighbors) AS dst"
    )
    links = save(
        aggregate(
            arcs, [*BY_SNAPSHOT, *ORDERED_ENDPOINTS], one_way="min(src) = max(src)"
        )
    )
    non_self_links = links.table.where("src <> dst")
    direct_paths = (
        valid_paths.where("hops = 1")
        .selectExpr("snapshot_year", *ORDERED_ENDPOINTS)
        .distinct()
    )

    line_key = ["snapshot_year", "file_name", "line_no"]
    path_links = (
        valid_paths.selectExpr(*line_key, "path", "explode(sequence(1, hops)) AS step")
        .selectExpr(*line_key, "path[step - 1] AS src", "path[step] AS dst")
        .selectExpr(*line_key, *ORDERED_ENDPOINTS)
    )
    lines = union_all(
        df.select("snapshot_year", "kind") for df in (parsed_paths, parsed_neighbors)
    )

    findings = {
        "one_way_entries": non_self_links.where("one_way"),
        "self_paths": valid_paths.where("src = dst"),
        "broken_paths": lookup(path_links, links.select(*link_key), link_key, "anti")
        .select(*line_key)
        .distinct(),
        "missing_links": non_self_links.join(direct_paths, link_key, "anti"),
    }
    # Keep valid lines with a null finding so that a year with no issues still gets an output row.
    line_findings = lines.selectExpr(
        "snapshot_year", f"if({IS_VALID}, NULL, 'malformed_lines') finding"
    )
    finding_dfs = (
        df.selectExpr("snapshot_year", f"'{name}'") for name, df in findings.items()
    )
    count_exprs = {
        name: f"count_if(finding = '{name}')" for name in ("malformed_lines", *findings)
    }
    return aggregate(
        union_all([line_findings, *finding_dfs]), BY_SNAPSHOT, **count_exprs
    )
