"""Operations on path tables ``(*by, src, dst, hops, path)``, where ``path`` lists ids in order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.operators.edges import ORDERED_ENDPOINTS, degrees, to_arcs
from chronocite.operators.neighbors import wedges
from chronocite.plans.joins import grid_join, lookup, lookup_ends
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate, number_rows


def two_hop_paths(
    dated_links: Saved, second_links: DataFrame | None = None
) -> DataFrame:
    """Return a shortest path ``(src, dst, hops, first_year, path)`` per pair within two hops.

    The earliest shortest path is chosen. It is valid in every snapshot from ``first_year`` onward,
    so one table serves all snapshots. If ``second_links`` is given, the second hop comes from it.
    """
    direct = dated_links.table.selectExpr(
        "src", "dst", "1 AS hops", "year", "src AS via"
    )
    indirect = wedges(dated_links, second_links).selectExpr(
        *ORDERED_ENDPOINTS, "2 AS hops", "greatest(src_year, dst_year) AS year", "via"
    )
    return _select_earliest_shortest_path(direct.union(indirect))


def find_two_hop_paths(pairs: DataFrame, dated_links: Saved) -> DataFrame:
    """Return the earliest two-hop path for each ``(src, dst)`` in ``pairs`` that has one.

    Only the lower-degree endpoint's neighbors are probed, so pairs involving a hub stay cheap.
    """
    with_degrees = lookup_ends(pairs, save(degrees(dated_links.table)))
    near_expr, far_expr = (
        f"if(src_degree <= dst_degree, {endpoints})"
        for endpoints in ("src, dst", "dst, src")
    )
    oriented_pairs = save(
        with_degrees.selectExpr(
            "src", "dst", f"{near_expr} AS paper_id", f"{far_expr} AS far"
        )
    ).table
    first_hops = grid_join(
        oriented_pairs, to_arcs(dated_links.table, ["year"]), ["paper_id"]
    )
    link_key_exprs = "least(neighbor, far) AS low", "greatest(neighbor, far) AS high"
    probes = save(
        first_hops.selectExpr("src", "dst", "year", "neighbor AS via", *link_key_exprs)
    ).table
    second_hops = dated_links.select("src AS low", "dst AS high", "year AS second_year")
    matches = lookup(probes, second_hops, ["low", "high"])
    year_expr = "greatest(year, second_year) AS year"
    return _select_earliest_shortest_path(
        matches.selectExpr("src", "dst", "2 AS hops", year_expr, "via")
    )


def normalize_direction(paths: DataFrame) -> DataFrame:
    """Reverse the paths whose ``src`` is greater than their ``dst``."""
    return paths.withColumns(
        {
            "src": F.least("src", "dst"),
            "dst": F.greatest("src", "dst"),
            "path": F.expr("if(src > dst, reverse(path), path)"),
        }
    )


def add_reversed_paths(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every path together with its reverse."""
    both_directions = "stack(2, src, dst, hops, path, dst, src, hops, reverse(path))"
    return paths.selectExpr(*by, f"{both_directions} AS (src, dst, hops, path)")


def keep_shortest(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the shortest of each ordered pair's ``candidates``, breaking ties by the lowest ids."""
    # This is a sort-based aggregation, which is fastest when the first key has high cardinality.
    group_keys = ["src", "dst", *by]
    shortest = aggregate(
        paths, group_keys, candidates="count(1)", best="min(struct(hops, path))"
    )
    return shortest.select(*by, "src", "dst", "best.hops", "candidates", "best.path")


def deduplicate_paths(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep one shortest path per unordered pair of distinct endpoints, with ``src < dst``."""
    return keep_shortest(normalize_direction(paths.where("src <> dst")), by)


def extend_paths(
    paths: DataFrame, arcs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Extend each path and its reverse by one hop, keeping the shortest path per ordered pair.

    A path is never extended to a paper it already contains. Paths with ``src = dst`` are dropped.
    """
    bidirectional = add_reversed_paths(save(paths.where("src <> dst")).table, by)
    next_hops = save(arcs).table.withColumnRenamed("paper_id", "dst")
    extended = (
        grid_join(bidirectional, next_hops, [*by, "dst"])
        .where("NOT array_contains(path, neighbor)")
        .selectExpr(*by, "src", "neighbor", "hops + 1", "array_append(path, neighbor)")
    )
    return keep_shortest(bidirectional.union(extended), by).drop("candidates")


def sort_by_length(
    paths: DataFrame, by: Sequence[str], unique_keys: Sequence[str]
) -> DataFrame:
    """Number each group's paths in ``seq_no``, ordered by length and then by ``unique_keys``."""
    return number_rows(paths, by, ["hops", *unique_keys], "seq_no")


def length_histogram(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ordered pairs by shortest path length, as ``(*by, hops, pairs)``.

    Each path counts in both directions.
    """
    shortest = aggregate(
        paths.where("src <> dst"), [*by, *ORDERED_ENDPOINTS], hops="min(hops)"
    )
    return aggregate(shortest, [*by, "hops"], pairs="2 * count(1)")


def _select_earliest_shortest_path(candidates: DataFrame) -> DataFrame:
    shortest = aggregate(
        candidates, ["src", "dst"], best="min(struct(hops, year, via))"
    )
    return shortest.selectExpr(
        "src",
        "dst",
        "best.hops",
        "best.year AS first_year",
        "if(best.hops = 1, array(src, dst), array(src, best.via, dst)) AS path",
    )
