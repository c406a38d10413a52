"""Articulation points and bridges (based on Tarjan and Vishkin 1985).

Each component gets a BFS spanning tree, in which a tree link is identified by its child paper. Two
tree links belong to the same *block* (biconnected component) if a cycle contains both, so blocks
are the connected components of an auxiliary graph. Removing a paper disconnects each of its child
blocks along with their descendants. A link that is on no cycle is a *bridge*, and removing it
disconnects the subtree below it.

Subtree aggregates and lowest common ancestors are computed by binary lifting, so the number of
passes is logarithmic in the tree height.
"""

from pyspark.sql import DataFrame

from chronocite.operators import frontier
from chronocite.operators.components import Components, find_components
from chronocite.operators.edges import to_arcs
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup, lookup_ends
from chronocite.plans.lineage import Saved, read_saved_tables, save, save_and_clean_up
from chronocite.plans.rows import aggregate


def find_articulation_points(links: DataFrame) -> DataFrame:
    """Find the papers whose removal disconnects their component.

    Returns ``(paper_id, pieces, largest_piece, lost_pairs)``, where ``lost_pairs`` counts the
    ordered pairs of other papers that become disconnected.
    """
    components = find_components(links)
    papers, non_tree_links = _build_forest_and_non_tree_links(components)

    # A cycle that leaves the parent's subtree contains the tree links above both child and parent.
    same_block_links = papers.where("highest < hops - 1").selectExpr(
        "paper_id AS src", "parent AS dst"
    )
    block_members = find_components(
        non_tree_links.select("src", "dst").union(same_block_links)
    ).members.table
    labelled = papers.join(
        block_members.selectExpr("paper_id", "label AS block"), "paper_id", "left"
    )
    papers = save(
        labelled.selectExpr("* EXCEPT (block)", "coalesce(block, paper_id) AS block")
    )

    child_blocks = aggregate(
        papers.table, ["parent AS paper_id", "block"], piece="sum(size)"
    )
    own_blocks = papers.select("paper_id", "label", "block AS own_block")
    piece_stats = aggregate(
        lookup(save(child_blocks).table, own_blocks, ["paper_id"]).where(
            "block <> own_block"
        ),
        ["paper_id", "label"],
        pieces="count(1)",
        largest="max(piece)",
        total="sum(piece)",
        squares="sum(piece * piece)",
    )
    with_sizes = lookup(
        save(piece_stats).table, components.summary.select("label", "papers"), ["label"]
    )
    candidates = with_sizes.selectExpr("*", "papers - 1 - total AS rest").selectExpr(
        "paper_id",
        "pieces + int(rest > 0) AS pieces",
        "greatest(largest, rest) AS largest_piece",
        "total * (total + 2 * rest) - squares AS lost_pairs",
    )
    return candidates.where("pieces > 1")


def find_bridges(links: DataFrame) -> DataFrame:
    """Find the links whose removal disconnects their endpoints.

    Returns ``(src, dst, smaller_side, lost_pairs)``, where ``src`` is the lower id,
    ``smaller_side`` is the size of the smaller resulting component, and ``lost_pairs`` counts the
    ordered pairs with one paper on each side.
    """
    components = find_components(links)
    papers, _ = _build_forest_and_non_tree_links(components)
    bridges = save(papers.where("hops > 0 AND highest = hops")).table
    return lookup(
        bridges, components.summary.select("label", "papers"), ["label"]
    ).selectExpr(
        "least(paper_id, parent) AS src",
        "greatest(paper_id, parent) AS dst",
        "least(size, papers - size) AS smaller_side",
        "2 * size * (papers - size) AS lost_pairs",
    )


def _build_forest_and_non_tree_links(
    components: Components,
) -> tuple[DataFrame, DataFrame]:
    """Return the spanning forest joined with its subtree aggregates, and the non-tree links."""
    forest = save_and_clean_up(
        components.links.sparkSession, lambda: _build_spanning_trees(components)
    )
    ancestor_tables = _build_ancestor_tables(forest)
    non_tree_links = _find_non_tree_links(components.links, forest, ancestor_tables)
    return (
        forest.table.join(
            _aggregate_subtrees(forest, non_tree_links, ancestor_tables), "paper_id"
        ),
        non_tree_links,
    )


def _build_spanning_trees(components: Components) -> DataFrame:
    """Return one BFS tree per component as ``(label, paper_id, parent, hops)``.

    Each tree is rooted at its highest-degree paper to keep it shallow.
    """
    roots = aggregate(
        components.members.table, ["label"], paper_id="max_by(paper_id, degree)"
    )
    initial_frontier = roots.selectExpr(
        "label AS source", "paper_id", "bigint(NULL) AS parent"
    )
    with Adjacency(to_arcs(components.links)) as adjacency:
        levels = frontier.walk_levels(
            initial_frontier, adjacency, parent="min(paper_id)"
        )
    return read_saved_tables(levels).withColumnRenamed("source", "label")


def _build_ancestor_tables(forest: Saved) -> list[Saved]:
    """Return ``(paper_id, above)`` tables of the ancestors 1, 2, 4, ... levels up, if any."""
    tables = [
        save(forest.table.where("hops > 0").selectExpr("paper_id", "parent AS above"))
    ]
    while tables[-1].rows:
        midpoints = tables[-1].reread().toDF("paper_id", "middle")
        next_ancestors = lookup(
            midpoints, tables[-1].select("paper_id AS middle", "above"), ["middle"]
        )
        tables.append(save(next_ancestors.drop("middle")))
    return tables[:-1]


def _find_non_tree_links(
    links: DataFrame, forest: Saved, ancestor_tables: list[Saved]
) -> DataFrame:
    """Return the non-tree links as ``(src, dst, highest)``.

    ``highest`` is the depth of the endpoints' lowest common ancestor.
    """
    endpoints = lookup_ends(links, forest.select("paper_id", "parent", "hops"))
    # Endpoint depths differ by at most one. Align them, then lift both while ancestors differ.
    aligned = endpoints.where(
        "NOT (src_parent <=> dst OR dst_parent <=> src)"
    ).selectExpr(
        "struct(src, dst) AS link",
        "if(src_hops > dst_hops, src_parent, src) AS src",
        "if(dst_hops > src_hops, dst_parent, dst) AS dst",
        "least(src_hops, dst_hops) AS hops",
    )
    initial = save(aligned).table
    # A jump to or past the root is a no-op, so a link enters at the first jump below its depth.
    current = None
    for power, ancestors in reversed(list(enumerate(ancestor_tables))):
        active = initial.where(f"hops > {2**power} AND hops <= {2 ** (power + 1)}")
        active = active.union(current.table) if current else active
        lifted = lookup_ends(active, ancestors, how="left").selectExpr(
            "link",
            "if(src_above <> dst_above, src_above, src) AS src",
            "if(src_above <> dst_above, dst_above, dst) AS dst",
            f"if(src_above <> dst_above, hops - {2**power}, hops) AS hops",
        )
        previous, current = current, save(lifted)
        if previous:
            previous.discard()
    resolved = initial.where("hops <= 1").union(current.table) if current else initial
    return resolved.selectExpr("link.*", "hops - 1 AS highest")


def _aggregate_subtrees(
    forest: Saved, non_tree_links: DataFrame, ancestor_tables: list[Saved]
) -> DataFrame:
    """Return ``(paper_id, size, highest)``: subtree size and the minimum depth its cycles reach."""
    agg_exprs = {"size": "sum(size)", "highest": "min(highest)"}
    paper_rows = forest.table.selectExpr("paper_id", "1L AS size", "hops AS highest")
    cycle_rows = non_tree_links.selectExpr("explode(array(src, dst))", "0L", "highest")
    stats = save(aggregate(paper_rows.union(cycle_rows), ["paper_id"], **agg_exprs))
    for ancestors in ancestor_tables:
        propagated = stats.table.join(ancestors.table, "paper_id").select(
            "above", *agg_exprs
        )
        previous = stats
        stats = save(
            aggregate(stats.table.union(propagated), ["paper_id"], **agg_exprs)
        )
        previous.discard()
    return stats.table
