"""Compute hop plots from staged paths and neighbor lists, which may be mutually inconsistent."""

from pyspark.sql import DataFrame

from chronocite.functions.bitsets import Bitsets
from chronocite.functions.coverage import (
    EFFECTIVE_DIAMETER_QUANTILE,
    YEARLY_STOP_RULE,
    StopRule,
    meets_coverage_sql,
)
from chronocite.operators import frontier
from chronocite.operators.components import find_components
from chronocite.operators.edges import ORDERED_ENDPOINTS, to_arcs, to_links
from chronocite.operators.histograms import (
    add_cumulative_coverage,
    truncate_at_stop_hop,
)
from chronocite.operators.neighbors import neighbor_lists_to_arcs
from chronocite.operators.snapshots import BY_SNAPSHOT
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate


def staged_hop_plot(
    paths: DataFrame,
    neighbor_lists: DataFrame,
    totals: DataFrame,
    rule: StopRule = YEARLY_STOP_RULE,
) -> DataFrame:
    """Return the hop plot of each ``snapshot_year``, relative to its supplied ``total_pairs``.

    A route is one complete staged path, in either direction, followed by steps from a paper to one
    of its listed neighbors. A path of *h* hops therefore sets its source's bit on its other
    endpoint at hop *h*, and the neighbor lists propagate the bit from there. The lists may be
    asymmetric, so the search is directed.
    """
    group_cols = list(BY_SNAPSHOT)
    shortest_paths = save(
        aggregate(
            paths.where("src <> dst"),
            [*group_cols, *ORDERED_ENDPOINTS],
            hops="min(hops)",
        )
    )
    # Sources in one component reach the same papers, so packing them together keeps blocks dense.
    components = find_components(shortest_paths, group_cols)
    bits = Bitsets.for_sources(components.typical_size)
    lanes = frontier.assign_lanes(components.members.table, [*group_cols, "label"])
    routes_df = lookup(
        to_arcs(shortest_paths.table, [*group_cols, "hops"]),
        lanes,
        [*group_cols, "paper_id"],
    )
    seeds_df = aggregate(
        routes_df,
        [*group_cols, "hops", f"{bits.block_of('lane')} AS block", "neighbor"],
        **{
            column: f"bit_or({bit})"
            for column, bit in bits.only("arriving", "lane").items()
        },
    ).withColumnRenamed("neighbor", "paper_id")
    batches = [
        frontier.SourceBatch(
            frontier.init_search_state(lanes.table.drop("label"), bits, moving=False)
        )
    ]
    with Adjacency(
        neighbor_lists_to_arcs(neighbor_lists, group_cols), group_cols
    ) as adjacency:
        histogram = frontier.count_pairs_by_hop(
            batches,
            adjacency,
            rule,
            totals,
            directed=True,
            seeds=save(seeds_df, last_hop="max(hops)"),
        )
    return truncate_at_stop_hop(
        add_cumulative_coverage(histogram, group_cols, totals), group_cols, rule
    )


def paths_per_paper(neighbor_lists: DataFrame, paths: DataFrame) -> DataFrame:
    """Return ``(paper_id, neighbors, one_hop_paths, two_hop_paths)`` for one staged year."""
    neighbors_expr = "sort_array(collect_list(neighbor))"
    counts_df = aggregate(
        to_arcs(paths, ["hops"]),
        ["paper_id"],
        one_hop_paths="count_if(hops = 1)",
        two_hop_paths="count_if(hops = 2)",
    )
    neighbors_df = aggregate(
        neighbor_lists_to_arcs(neighbor_lists), ["paper_id"], neighbors=neighbors_expr
    )
    return neighbors_df.join(counts_df, "paper_id", "left").fillna(
        0, counts_df.columns[1:]
    )


def sum_pair_estimates(estimates: DataFrame) -> DataFrame:
    """Sum each year's manual estimates into ``(snapshot_year, total_pairs)``."""
    return aggregate(
        estimates, BY_SNAPSHOT, total_pairs="sum(cast(total_pairs AS decimal(20, 0)))"
    )


def audit_totals(neighbor_lists: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``(snapshot_year, connected_pairs, given_ratio, coverable)`` for each staged year.

    ``given_ratio`` is the supplied total divided by the number of pairs that the neighbor lists
    actually connect. Below 1, a hop plot stops too early and its coverage can exceed 1. If
    ``coverable`` is false, coverage can never reach 90%.
    """
    edges_df = neighbor_lists.selectExpr(
        *BY_SNAPSHOT, "paper_id AS src", "explode(neighbors) AS dst"
    )
    pair_counts_df = find_components(
        to_links(edges_df, BY_SNAPSHOT), BY_SNAPSHOT
    ).pair_totals()
    joined_df = pair_counts_df.toDF("snapshot_year", "connected_pairs").join(
        totals, "snapshot_year", "left"
    )
    return joined_df.selectExpr(
        "snapshot_year",
        "connected_pairs",
        "double(total_pairs) / connected_pairs AS given_ratio",
        f"{meets_coverage_sql('connected_pairs', 'total_pairs', EFFECTIVE_DIAMETER_QUANTILE)} AS coverable",
    )
