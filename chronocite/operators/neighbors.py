"""Adjacency lists and metrics based on common neighbors."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from chronocite.operators.components import find_components
from chronocite.operators.degrees import yearly_degrees
from chronocite.operators.edges import degrees, symmetrize, to_arcs
from chronocite.operators.growth import yearly_totals
from chronocite.operators.snapshots import BY_SNAPSHOT, DatedGraph, explode_snapshots
from chronocite.plans import limits
from chronocite.plans.joins import grid_join, lookup, lookup_ends, triangle_join
from chronocite.plans.lineage import Saved, prompt_shuffle_cleanup, save
from chronocite.plans.rows import aggregate, number_rows, top_n_per_group, union_all

BLOCK_SIZE = 1000
# Lists longer than LONG_LIST are scanned in growing prefixes, only as far as the ranking requires.
LONG_LIST, FIRST_READ, READ_GROWTH = 256, 16, 8
# A paper in at most this many partially scanned lists carries their ids into its candidate pairs.
CARRIED_LISTS = 16

_CANDIDATE = ("common_neighbors", "paper_id", "related_id")
_CLOSEST_FIRST = "common_neighbors DESC, related_id"
_SORTED_NEIGHBORS = "sort_array(collect_list(neighbor))"


def neighbor_lists(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return adjacency lists as ``(*by, paper_id, degree, neighbors)``.

    Use :func:`neighbor_blocks` instead if a hub's list may be too large for a single row.
    """
    arcs = to_arcs(links, by)
    return aggregate(
        arcs, [*by, "paper_id"], degree="count(1)", neighbors=_SORTED_NEIGHBORS
    )


def neighbor_blocks(
    links: DataFrame, by: Sequence[str] = (), size: int = BLOCK_SIZE
) -> DataFrame:
    """Split sorted lists into blocks of ``size``, as ``(*by, paper_id, block_no, neighbors)``.

    Lists that fit in one block are collected directly. Longer lists are first numbered across
    tasks. ``links`` is read several times, so it should be a saved table.
    """
    paper_keys = [*by, "paper_id"]
    arcs = to_arcs(links, by)
    hubs = save(degrees(links, by).where(f"degree > {size}").drop("degree"))
    numbered_arcs = arcs.selectExpr("*", "1L AS position")
    if hubs.rows:
        hub_arcs = number_rows(
            lookup(arcs, hubs, paper_keys, "semi"), paper_keys, ["neighbor"], "position"
        )
        numbered_arcs = lookup(numbered_arcs, hubs, paper_keys, "anti").unionByName(
            hub_arcs
        )
    return _split_into_blocks(numbered_arcs, paper_keys, size)


def snapshot_blocks(
    dated_links: Saved, snapshots: Iterable[int], size: int = BLOCK_SIZE
) -> DataFrame:
    """Build :func:`neighbor_blocks` for several snapshots from links with their first ``year``.

    A list that always fits in one block is collected once and then filtered for each year, so only
    hub arcs are replicated across snapshots before a shuffle.
    """
    snapshots = list(snapshots)
    arcs = to_arcs(dated_links.table, ["year"])
    hubs = save(degrees(dated_links.table).where(f"degree > {size}").drop("degree"))
    lists = aggregate(
        lookup(arcs, hubs, ["paper_id"], "anti") if hubs.rows else arcs,
        ["paper_id"],
        year="min(year)",
        arcs="sort_array(collect_list(struct(neighbor, year)))",
    )
    paper_keys = [*BY_SNAPSHOT, "paper_id"]
    neighbors_expr = (
        "filter(arcs, arc -> arc.year <= snapshot_year).neighbor AS neighbors"
    )
    blocks = explode_snapshots(lists, snapshots).selectExpr(
        *paper_keys, "0 AS block_no", neighbors_expr
    )
    if not hubs.rows:
        return blocks
    hub_arcs = explode_snapshots(lookup(arcs, hubs, ["paper_id"], "semi"), snapshots)
    numbered_arcs = number_rows(hub_arcs, paper_keys, ["neighbor"], "position")
    return blocks.unionByName(_split_into_blocks(numbered_arcs, paper_keys, size))


def neighbor_lists_to_arcs(lists: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode neighbor lists or blocks into distinct arcs, merging multiple lists per paper."""
    return lists.selectExpr(
        *by, "paper_id", "explode(neighbors) AS neighbor"
    ).distinct()


def wedges(links: Saved, others: DataFrame | None = None) -> DataFrame:
    """Return each two-link path once as ``(src, via, dst)``, with ``src < dst``.

    If ``others`` is given, the second link comes from it and the endpoints may be in either order.
    Any additional link column ``x`` is returned as ``src_x`` and ``dst_x``.
    """

    def to_endpoint_arcs(df: DataFrame, endpoint: str) -> DataFrame:
        value_cols = [
            f"{name} AS {endpoint}_{name}"
            for name in df.columns
            if name not in ("src", "dst")
        ]
        return to_arcs(df, value_cols).withColumnsRenamed(
            {"paper_id": "via", "neighbor": endpoint}
        )

    if others is not None:
        return grid_join(
            to_endpoint_arcs(links.table, "src"),
            to_endpoint_arcs(others, "dst"),
            ["via"],
        ).where("src <> dst")
    value_cols = [name for name in links.table.columns if name not in ("src", "dst")]
    return triangle_join(
        to_arcs(links.table, value_cols), "paper_id", "neighbor"
    ).selectExpr(
        "low.neighbor AS src",
        "paper_id AS via",
        "high.neighbor AS dst",
        *(f"low.{name} AS src_{name}" for name in value_cols),
        *(f"high.{name} AS dst_{name}" for name in value_cols),
    )


def related_papers(links: Saved, count: int) -> DataFrame:
    """Return each paper's top ``count`` unlinked papers, ranked by common neighbors.

    The columns are ``(paper_id, place, related_id, common_neighbors)``. Ties go to the smaller id.
    To avoid enumerating all pairs through a hub, its neighbors are scanned in id order, stopping
    once no unscanned neighbor could enter the top results (based on Fagin et al., 2003).
    """
    arcs = to_arcs(links.table).toDF("via", "related_id")
    hubs = save(
        degrees(links.table).where(f"degree > {LONG_LIST}").toDF("via", "degree")
    )
    if not hubs.rows:
        pair_counts = aggregate(
            wedges(links), ["src", "dst"], common_neighbors="count(1)"
        )
        unlinked = pair_counts.join(links.table, ["src", "dst"], "anti")
        return _top_candidates(
            symmetrize(unlinked, ["common_neighbors"]).toDF(*_CANDIDATE), count
        )

    hub_arcs = save(
        number_rows(lookup(arcs, hubs, ["via"]), ["via"], ["related_id"], "position")
    )
    non_hub_arcs = save(lookup(arcs, hubs, ["via"], "anti")).table
    query_arcs = arcs.toDF("via", "paper_id")
    scan_depth = FIRST_READ
    results = []
    while True:
        # Find the partially scanned lists of each paper's neighbors, with their last scanned ids.
        last_scanned = hub_arcs.where(
            f"position = {scan_depth} AND degree > {scan_depth}"
        ).select("via", "related_id last")
        partial_lists = save(lookup(query_arcs, last_scanned, ["via"])).table
        with prompt_shuffle_cleanup(links.table.sparkSession):
            candidates = _generate_candidates(
                query_arcs, non_hub_arcs, hub_arcs, hubs, scan_depth, count
            )
            top_k = save(
                _top_candidates(
                    _count_common_neighbors(candidates, hub_arcs, scan_depth), count
                )
            ).table
        # An unseen candidate can only be in partially scanned lists. If it is in all of them, its
        # id is greater than every list's last scanned id.
        bounds = aggregate(
            partial_lists, ["paper_id"], most="count(1)", last="max(last)"
        )
        stop_condition = (
            "common_neighbors > most OR common_neighbors = most AND related_id <= last"
        )
        kth_with_bounds = bounds.join(
            top_k.where(f"place = {count}"), "paper_id", "left"
        )
        pending = save(
            kth_with_bounds.where(f"NOT coalesce({stop_condition}, false)").select(
                "paper_id"
            )
        )
        results.append(lookup(top_k, pending, ["paper_id"], "anti"))
        if not pending.rows:
            return union_all(results)
        query_arcs = save(lookup(query_arcs, pending, ["paper_id"], "semi")).table
        scan_depth *= READ_GROWTH


def wedge_closure(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, wedges, triangles, closure)`` without enumerating wedges."""
    links = save(graph.dated_links())
    new_wedges = yearly_degrees(links.table, graph.years).selectExpr(
        "snapshot_year",
        "(degree * (degree - 1) - degree_before * (degree_before - 1)) DIV 2 AS wedges",
        "0L AS triangles",
    )
    new_triangles = _triangles_by_year(links, graph.papers).selectExpr(
        "year", "0L", "triangles"
    )
    totals = yearly_totals(new_wedges.union(new_triangles), graph.years)
    return totals.selectExpr("*", "try_divide(3 * triangles, wedges) AS closure")


def classify_pair_distances(pairs: DataFrame, graph: DatedGraph) -> DataFrame:
    """Classify pairs as linked, two hops apart, farther or unconnected, in ``(src, dst, gap)``.

    The search for a common neighbor starts at the lower-degree endpoint, which avoids scanning a
    hub's list once for each of its many pairs.
    """
    links = save(graph.links())
    members = find_components(links).members.table
    papers = graph.papers.table.select("paper_id").join(members, "paper_id", "left")
    distinct_pairs = pairs.select("src", "dst").where("src <> dst").distinct()
    labeled_pairs = save(lookup_ends(distinct_pairs, save(papers))).table
    connected_pairs = labeled_pairs.where("src_label = dst_label").selectExpr(
        "src",
        "dst",
        "if(src_degree <= dst_degree, src, dst) AS paper_id",
        "if(src_degree <= dst_degree, dst, src) AS far",
    )
    first_hops = grid_join(connected_pairs, to_arcs(links.table), ["paper_id"])
    # Probe for a link from the neighbor to the target, or the direct link if they are the same.
    near_expr = "if(neighbor = far, paper_id, neighbor)"
    link_key_exprs = (
        f"least({near_expr}, far) AS low",
        f"greatest({near_expr}, far) AS high",
    )
    probes = save(
        first_hops.selectExpr("src", "dst", "neighbor = far AS direct", *link_key_exprs)
    ).table
    matches = lookup(
        probes, links.select("src AS low", "dst AS high"), ["low", "high"], "semi"
    )
    within_two_hops = aggregate(matches, ["src", "dst"], direct="bool_or(direct)")
    gap_expr = """
        CASE WHEN direct THEN 'linked'
             WHEN NOT direct THEN 'two_hops'
             WHEN src_label = dst_label THEN 'farther'
             ELSE 'unconnected'
        END"""
    return labeled_pairs.join(within_two_hops, ["src", "dst"], "left").selectExpr(
        "src", "dst", f"{gap_expr} AS gap"
    )


def _top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_group(candidates, ["paper_id"], _CLOSEST_FIRST, count)
    return ranked.select("paper_id", "place", "related_id", "common_neighbors")


def _generate_candidates(
    query_arcs: DataFrame,
    non_hub_arcs: DataFrame,
    hub_arcs: Saved,
    hubs: Saved,
    scan_depth: int,
    count: int,
) -> DataFrame:
    """Return pairs from non-hub lists and hub list prefixes that may rank in the top ``count``.

    Usually both papers carry the ids of their partially scanned lists, so the pair is counted and
    ranked in one shuffle. Otherwise its count excludes those lists, and ``lighter`` identifies the
    endpoint that appears in fewer of them.
    """
    partial_lists = hub_arcs.table.where(f"degree > {scan_depth}")
    list_ids_expr = f"if(count(1) <= {CARRIED_LISTS}, collect_list(via), NULL)"
    memberships = save(
        aggregate(partial_lists, ["related_id"], lists="count(1)", vias=list_ids_expr)
    )
    prefixes = hub_arcs.table.where(f"position <= {scan_depth}")
    entries = non_hub_arcs.selectExpr("*", "1L AS counts").union(
        prefixes.selectExpr("via", "related_id", f"bigint(degree <= {scan_depth})")
    )
    entries = save(lookup(entries, memberships, ["related_id"], "left")).table
    query_memberships = memberships.select(
        "related_id AS paper_id", "lists AS own_lists", "vias AS own_vias"
    )
    # Salt each hub's candidates so they are ranked in groups about as large as a non-hub paper's.
    salt_counts = hubs.select("via AS paper_id", f"ceil(degree / {LONG_LIST}) AS parts")
    query_arcs = lookup(
        lookup(query_arcs, salt_counts, ["paper_id"], "left"),
        query_memberships,
        ["paper_id"],
        "left",
    )
    query_arcs = save(query_arcs).table
    either_has_no_lists = "lists IS NULL OR own_lists IS NULL"
    paths = grid_join(query_arcs, entries, ["via"]).where("paper_id <> related_id")
    paths = paths.selectExpr(
        "paper_id",
        "related_id",
        "parts",
        "counts",
        f"if({either_has_no_lists}, 0, array_size(array_intersect(vias, own_vias))) AS shared",
        "if(shared IS NULL, if(own_lists <= lists, paper_id, related_id), NULL) AS lighter",
    )
    linked_pairs = query_arcs.selectExpr("paper_id", "via AS related_id", "parts")
    salt_expr = "coalesce(pmod(hash(related_id), parts), 0) AS part"
    salted = paths.unionByName(linked_pairs, allowMissingColumns=True).selectExpr(
        "* EXCEPT (parts)", salt_expr
    )
    pair_counts = aggregate(
        salted.repartition(
            _estimate_join_tasks(query_arcs, entries), "paper_id", "part"
        ),
        ["paper_id", "part", "related_id"],
        common_neighbors="sum(counts) + coalesce(max(shared), 0)",
        lighter="max(lighter)",
        is_linked="bool_or(counts IS NULL)",
    )
    partition_keys = ["paper_id", "part", "if(lighter IS NULL, NULL, related_id)"]
    ranked = top_n_per_group(
        pair_counts.where("NOT is_linked"), partition_keys, _CLOSEST_FIRST, count
    )
    return save(ranked.select(*_CANDIDATE, "lighter")).table


def _estimate_join_tasks(query_arcs: DataFrame, entries: DataFrame) -> int:
    """Estimate tasks from the join's row count, as its rows compress too well to size by bytes."""
    join_keys = query_arcs.selectExpr("via", "true AS asks").union(
        entries.selectExpr("via", "false")
    )
    rows_per_key = aggregate(
        join_keys, ["via"], steps="count_if(asks) * (1 + count_if(NOT asks))"
    )
    return limits.uncapped_task_count(
        query_arcs.sparkSession, rows_per_key.selectExpr("sum(steps)").first()[0] or 0
    )


def _count_common_neighbors(
    candidates: DataFrame, hub_arcs: Saved, scan_depth: int
) -> DataFrame:
    """Return exact ``_CANDIDATE`` rows, probing uncounted lists from the ``lighter`` endpoint."""
    pair_keys = ["paper_id", "related_id"]
    partial_lists = hub_arcs.where(f"degree > {scan_depth}").select(
        "via", "related_id AS member"
    )
    other_endpoint_expr = "if(lighter = paper_id, related_id, paper_id) AS member"
    incomplete_pairs = candidates.where("lighter IS NOT NULL").selectExpr(
        *pair_keys, "lighter", other_endpoint_expr
    )
    probes = save(
        grid_join(
            incomplete_pairs, partial_lists.table.toDF("via", "lighter"), ["lighter"]
        )
    ).table
    matches = lookup(probes, partial_lists, ["via", "member"], "semi").selectExpr(
        "1L", *pair_keys
    )
    partial_counts = candidates.select(*_CANDIDATE).union(matches)
    return aggregate(
        partial_counts, pair_keys, common_neighbors="sum(common_neighbors)"
    )


def _triangles_by_year(links: Saved, papers: Saved) -> DataFrame:
    """Return partial sums ``(year, triangles)``, dating each triangle by its latest paper.

    Each link is oriented toward its higher-degree endpoint. This bounds every out-degree by
    ``sqrt(2 * links)``, so the adjacency lists stay short even for high-degree papers.
    """
    with_degrees = lookup_ends(links.table, save(degrees(links.table)))
    oriented_links = with_degrees.selectExpr(
        "year",
        "if(src_degree <= dst_degree, src, dst) AS src",
        "if(src_degree <= dst_degree, dst, src) AS dst",
    )
    oriented_links = save(oriented_links).table
    out_neighbors = save(
        aggregate(oriented_links, ["src AS paper_id"], above="collect_list(dst)")
    )
    third_vertices = lookup_ends(oriented_links, out_neighbors).selectExpr(
        "year AS link_year",
        "explode(array_intersect(src_above, dst_above)) AS paper_id",
    )
    counts = aggregate(third_vertices, ["paper_id", "link_year"], triangles="count(1)")
    dated_counts = counts.join(papers.table, "paper_id")
    return dated_counts.selectExpr("greatest(year, link_year) AS year", "triangles")


def _split_into_blocks(
    numbered_arcs: DataFrame, paper_keys: Sequence[str], size: int
) -> DataFrame:
    block_expr = f"int((position - 1) DIV {size}) AS block_no"
    return aggregate(
        numbered_arcs, [*paper_keys, block_expr], neighbors=_SORTED_NEIGHBORS
    )
