"""Distance-preserving graph reduction, applied before counting pairs by distance.

Two kinds of paper do not need their own search (Sariyuce et al., 2013). A *leaf* reaches all other
papers through its only neighbor. *Twins* have the same neighbors, and therefore the same distance
to all other papers. Both are merged into a representative paper, the *host*, which tracks how many
papers it represents at each depth. Pairs within a host are counted during the merge. Each round can
expose new leaves and twins, so whole trees collapse level by level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chronocite.functions.bitsets import Bitsets
from chronocite.operators.components import Components, components_from_members
from chronocite.operators.edges import to_arcs
from chronocite.operators.frontier import WeightFn
from chronocite.plans.joins import lookup, lookup_ends
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate, union_all

MAX_ROUNDS = 8
# Stop once a round merges no more than this fraction of the papers; another would not pay off.
MIN_REDUCTION_RATIO = 0.02


@dataclass(frozen=True)
class ReducedGraph:
    """The core graph left to search, with its host weights and precomputed pair counts.

    The distance between papers in different hosts is the hosts' distance plus both papers' depths.
    """

    core: Components
    weights: (
        DataFrame  # (*by, label, paper_id, depth, papers), including the host itself
    )
    settled: DataFrame  # (*by, label, hops, pairs): ordered pairs within the same host

    def weigher(self, lanes: DataFrame, bits: Bitsets) -> WeightFn:
        """Build a function that converts a BFS level from ``lanes`` to original-graph pair counts."""
        by = list(self.core.by)
        lane_masks = bits.only("mask", "lane")
        paper_key = [*by, "paper_id"]
        # Lanes in a block with the same paper count at a depth share a mask and are counted together.
        masks = aggregate(
            lanes.join(self.weights, paper_key),
            [f"{bits.block_of('lane')} AS block", "depth", "papers"],
            **{word: f"bit_or({bit})" for word, bit in lane_masks.items()},
        )
        collect_masks_sql = (
            f"collect_list(struct(depth, papers, {', '.join(lane_masks)}))"
        )
        masks_by_block = save(aggregate(masks, ["block"], masks=collect_masks_sql))
        word_pairs = zip(bits.columns("fresh"), lane_masks, strict=True)
        popcount_sql = " + ".join(
            f"bit_count({fresh} & {mask})" for fresh, mask in word_pairs
        )

        def count_weighted_pairs(level: DataFrame) -> DataFrame:
            masked = lookup(level, masks_by_block, ["block"]).selectExpr(
                "*", "inline(masks)"
            )
            source_counts = aggregate(
                masked,
                [*paper_key, "hops + depth AS hops"],
                sources=f"sum(papers * ({popcount_sql}))",
            )
            weighted = source_counts.where("sources > 0").join(self.weights, paper_key)
            pair_exprs = "hops + depth AS hops", "sources * papers AS pairs"
            return weighted.selectExpr(*by, "label", *pair_exprs)

        return count_weighted_pairs


def fold(components: Components) -> ReducedGraph:
    """Merge the leaves and twins of undirected ``components`` into their hosts.

    A hub's leaves and twins are aggregated as counts and never collected into a list.
    """
    component_key = [*components.by, "label"]
    paper_key = [*component_key, "paper_id"]
    selected_components = components.summary.select(*component_key)
    links = save(
        lookup(components.labelled_links(), selected_components, component_key, "semi")
    )
    papers = save(_summarize_neighborhoods(links.table, component_key))
    weights = papers.table.selectExpr(*paper_key, "0 AS depth", "1L AS papers")
    internal_counts = []
    for _ in range(MAX_ROUNDS):
        merges = _find_leaves(papers.table, component_key).unionByName(
            _find_twins(papers.table, component_key)
        )
        merges = save(merges, folded="count_if(paper_id <> host)")
        parts = weights.join(merges.table, paper_key).selectExpr(
            *paper_key, "gap", "depth + lift AS depth", "papers", "host"
        )
        host_group_cols = [*component_key, "host AS paper_id", "gap", "depth"]
        hosts = aggregate(parts, host_group_cols, papers="sum(papers)")
        internal_counts.append(
            _count_cross_part_pairs(hosts, parts.drop("host"), component_key)
        )
        unchanged = weights.join(merges.table, paper_key, "anti")
        weights = save(unchanged.unionByName(hosts.drop("gap"))).table
        removed = merges.where("paper_id <> host").select(*paper_key)
        previous = links
        links = save(lookup_ends(links.table, removed, component_key, how="anti"))
        previous.discard()
        papers = save(_summarize_neighborhoods(links.table, component_key))
        if (
            not papers.rows
            or merges.metrics["folded"] <= MIN_REDUCTION_RATIO * papers.rows
        ):
            break
    core = components_from_members(
        links.table.drop("label"), papers.select(*paper_key, "degree"), components.by
    )
    return ReducedGraph(core, weights, save(union_all(internal_counts)).table)


def _summarize_neighborhoods(
    links: DataFrame, component_key: Sequence[str]
) -> DataFrame:
    """Return each paper's degree, lowest neighbor id and a 128-bit hash of its neighbor set."""
    return aggregate(
        to_arcs(links, component_key),
        [*component_key, "paper_id"],
        degree="count(1)",
        neighbor="min(neighbor)",
        upper="bit_xor(xxhash64(0, neighbor))",
        lower="bit_xor(xxhash64(1, neighbor))",
    )


def _find_leaves(papers: DataFrame, component_key: Sequence[str]) -> DataFrame:
    """Return ``(*component_key, paper_id, host, lift, gap)`` for each leaf and each leaf's host."""
    endpoints = (
        "least(paper_id, neighbor) AS low",
        "greatest(paper_id, neighbor) AS high",
    )
    # If both endpoints of a link are leaves, the lower id becomes the host.
    leaves = aggregate(
        papers.where("degree = 1"),
        [*component_key, *endpoints],
        leaf="max(paper_id)",
        host="min(neighbor)",
    )
    unpivot_sql = "stack(2, leaf, 1, host, 0) AS (paper_id, lift)"
    return leaves.selectExpr(*component_key, "host", "0 AS gap", unpivot_sql).distinct()


def _find_twins(papers: DataFrame, component_key: Sequence[str]) -> DataFrame:
    """Return twins in the schema of :func:`_find_leaves`; ``gap`` is 1 if adjacent, else 2."""
    closed_hash_sql = "upper ^ xxhash64(0, paper_id), lower ^ xxhash64(1, paper_id)"
    signatures_sql = (
        f"stack(2, 2, upper, lower, 1, {closed_hash_sql}) AS (gap, upper, lower)"
    )
    signatures = papers.where("degree > 1").selectExpr(
        *component_key, "paper_id", signatures_sql
    )
    signature_key = [*component_key, "gap", "upper", "lower"]
    twin_groups = aggregate(
        signatures, signature_key, host="min(paper_id)", size="count(1)"
    ).where("size > 1")
    members = lookup(signatures, save(twin_groups), signature_key)
    return members.selectExpr(*component_key, "paper_id", "host", "0 AS lift", "gap")


def _count_cross_part_pairs(
    hosts: DataFrame, parts: DataFrame, component_key: Sequence[str]
) -> DataFrame:
    """Count the pairs in each new host, subtracting those within a single merged part."""
    signed = hosts.selectExpr("*", "1 AS sign").unionByName(
        parts.selectExpr("*", "-1 AS sign")
    )
    levels_sql = "collect_list(struct(depth, papers))"
    profiles = aggregate(
        signed, [*component_key, "paper_id", "gap", "sign"], levels=levels_sql
    )
    level_pairs = profiles.selectExpr(
        "*", "explode(levels) AS a", "explode(levels) AS b"
    )
    hops_sql = "gap + a.depth + b.depth AS hops"
    counts = aggregate(
        level_pairs, [*component_key, hops_sql], pairs="sum(sign * a.papers * b.papers)"
    )
    return counts.where("pairs > 0")
