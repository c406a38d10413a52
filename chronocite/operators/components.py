"""Connected components by randomized contraction (based on Bögeholz, Brand and Todor 2020).

Each pass partitions the links arbitrarily across tasks, so high-degree papers do not cause skew.
Every paper gets a random priority and is merged with the lowest-priority paper that some task can
connect it to; links within the resulting group are dropped. In expectation a pass removes at least
a quarter of the papers, and usually far more, so even a long chain needs only a logarithmic number
of passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from chronocite.kernels.components import nominate_leaders
from chronocite.operators.edges import to_arcs, to_links
from chronocite.operators.families import find_clusters
from chronocite.operators.snapshots import BY_SNAPSHOT, DatedGraph, explode_snapshots
from chronocite.plans import limits
from chronocite.plans.joins import lookup, lookup_ends
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate, running_totals, build_schema_ddl, union_all
from chronocite.years import Years


@dataclass(frozen=True)
class Components:
    """The connected components of one or more graphs, excluding isolated papers.

    ``label`` is the id of an arbitrary member and serves as the component's join key.
    ``component_id`` is the smallest paper id in the component.
    """

    by: tuple[str, ...]
    links: DataFrame  # (*by, src, dst)
    members: Saved  # (*by, paper_id, label, degree)
    summary: Saved  # (*by, label, component_id, papers, links)
    typical_size: float  # Mean component size, weighted by member count

    def papers(self) -> DataFrame:
        """Return the members joined with their component's summary."""
        return lookup(self.members.table, self.summary, [*self.by, "label"])

    def pair_totals(self) -> DataFrame:
        """Count connected ordered pairs as ``(*by, total_pairs)`` without enumerating them."""
        return aggregate(
            self.summary.table, self.by, total_pairs="sum(papers * (papers - 1))"
        )

    def labelled_links(self) -> DataFrame:
        """Return every link with the ``label`` of its component."""
        src_labels = self.members.select(*self.by, "paper_id AS src", "label")
        return lookup(self.links, src_labels, [*self.by, "src"])

    def where(self, condition: str) -> "Components":
        """Return a copy with ``summary`` filtered by ``condition`` and other fields unchanged."""
        return replace(self, summary=self.summary.where(condition))


def find_components(
    links: DataFrame | Saved, by: Sequence[str] = (), contracted: bool = False
) -> Components:
    """Find the connected components of distinct ``(*by, src, dst)`` rows with no self-loops.

    Set ``contracted`` if the links are the output of an earlier contraction.
    """
    by = tuple(by)
    columns = (*by, "src", "dst")
    saved_links = (
        links.select(*columns)
        if isinstance(links, Saved)
        else save(links.select(*columns))
    )
    members = _label_components(
        saved_links.table, saved_links.rows, by, passes=int(contracted)
    )
    return components_from_members(saved_links.table, members, by)


def snapshot_components(graph: DatedGraph) -> Components:
    """Find the connected components of every snapshot of ``graph``, keyed by ``snapshot_year``.

    If all snapshots fit in one wave of tasks, they are processed in parallel, which takes the
    fewest steps. Otherwise each year is computed incrementally from the previous one, so that a
    link is processed once instead of once per snapshot.
    """
    return components_from_members(
        *_label_snapshots(graph.dated_links(), graph.years), BY_SNAPSHOT
    )


def paper_components(graph: DatedGraph) -> DataFrame:
    """Assign each paper in the last snapshot to its component, including isolated papers.

    Returns ``(paper_id, component_id, component_size)``.
    """
    linked_papers = find_components(graph.links()).papers()
    return graph.papers.table.join(linked_papers, "paper_id", "left").selectExpr(
        "paper_id",
        "coalesce(component_id, paper_id) AS component_id",
        "coalesce(papers, 1) AS component_size",
    )


def connectivity_by_year(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, components, largest_component, isolated_papers, total_pairs)``."""
    new_papers = graph.papers.table.selectExpr(
        "year AS snapshot_year", "1L AS all_papers"
    )
    snapshot_sizes = running_totals(
        new_papers, "snapshot_year", graph.years.first, graph.years.last
    )
    components, _ = _yearly_component_sizes(graph)
    return aggregate(
        components.unionByName(snapshot_sizes, allowMissingColumns=True),
        BY_SNAPSHOT,
        components="count(label)",
        largest_component="coalesce(max(papers), 0)",
        isolated_papers="sum(all_papers) - coalesce(sum(papers), 0)",
        total_pairs="coalesce(sum(papers * (papers - 1)), 0)",
    )


def merges_by_year(graph: DatedGraph) -> DataFrame:
    """Return ``(snapshot_year, component_id, papers, merged, largest_before)`` for each merge.

    Components only grow, so one member is enough to track a component into the next year.
    """
    components, root_labels = _yearly_component_sizes(graph)
    previous_components = components.selectExpr(
        "snapshot_year + 1 AS snapshot_year", "label AS paper_id", "papers AS size"
    )
    merges = aggregate(
        previous_components.join(root_labels, ["snapshot_year", "paper_id"]),
        ["snapshot_year", "label"],
        merged="count(1)",
        largest_before="max(size)",
    )
    return (
        merges.where("merged > 1")
        .join(components, ["snapshot_year", "label"])
        .select("snapshot_year", "component_id", "papers", "merged", "largest_before")
    )


def components_from_members(
    links: DataFrame, members: Saved, by: tuple[str, ...]
) -> Components:
    """Build ``Components`` from ``links`` and their already labelled ``members``."""
    summary = aggregate(
        members.table,
        [*by, "label"],
        component_id="min(paper_id)",
        papers="count(1)",
        links="sum(degree) DIV 2",
    )
    saved_summary = save(
        summary, typical_size="coalesce(sum(pow(papers, 2)) / sum(papers), 0)"
    )
    return Components(
        by, links, members, saved_summary, saved_summary.metrics["typical_size"]
    )


def _yearly_component_sizes(graph: DatedGraph) -> tuple[DataFrame, DataFrame]:
    """Return ``(snapshot_year, label, component_id, papers)`` and the linked cluster roots' labels.

    Only links between clusters are processed, and only cluster roots are expanded per snapshot.
    """
    clusters = find_clusters(graph)
    _, linked_roots = _label_snapshots(clusters.links, graph.years)
    root_labels = linked_roots.table.select(*BY_SNAPSHOT, "paper_id", "label")
    snapshot_arrivals = explode_snapshots(clusters.arrivals, graph.years)
    sizes = aggregate(
        snapshot_arrivals.join(root_labels, [*BY_SNAPSHOT, "paper_id"], "left"),
        [*BY_SNAPSHOT, "coalesce(label, paper_id) AS label"],
        component_id="min(lowest_id)",
        papers="sum(papers)",
    )
    return save(sizes.where("papers > 1")).table, root_labels


def _label_snapshots(dated_links: DataFrame, years: Years) -> tuple[DataFrame, Saved]:
    """Return the links and the labelled members of all snapshots."""
    saved_links = save(dated_links, copies=f"coalesce(sum({years.last + 1} - year), 0)")
    links = explode_snapshots(saved_links.table, years)
    row_count = saved_links.metrics["copies"]
    if row_count <= limits.concurrent_row_capacity(links.sparkSession):
        return links, _label_components(links, row_count, BY_SNAPSHOT)
    return links, _label_incrementally(saved_links, years)


def _label_incrementally(dated_links: Saved, years: Years) -> Saved:
    """Label the members of each snapshot, using the previous year's labels as the first pass."""
    snapshots: dict[int, Saved] = {}
    for year in years:
        new_links = dated_links.table.where(f"year = {year}")
        endpoints = to_arcs(new_links).selectExpr(
            "paper_id", "bigint(NULL) AS label", "1L AS degree"
        )
        if snapshots:
            endpoints = endpoints.union(snapshots[year - 1].table)
        label_expr = "coalesce(max(label), paper_id)"
        papers = save(
            aggregate(endpoints, ["paper_id"], label=label_expr, degree="sum(degree)")
        )
        snapshots[year] = _merge_groups(
            papers, new_links, dated_links.rows, (), passes=1
        )
    yearly_dfs = (
        m.table.selectExpr(f"{year} AS snapshot_year", "*")
        for year, m in snapshots.items()
    )
    members = save(union_all(yearly_dfs))
    for snapshot in snapshots.values():
        snapshot.discard()
    return members


def _label_components(
    links: DataFrame, rows: int, by: tuple[str, ...], passes: int = 0
) -> Saved:
    """Label each paper with its component.

    ``rows`` is an upper bound on the link count, and ``passes`` is the number of contraction
    passes already applied.
    """
    spark = links.sparkSession
    if passes and rows <= limits.task_rows(spark):
        # The contracted graph fits in one task, so a final single-partition pass is enough.
        return save(_choose_leaders(links.repartition(1), by, passes))
    partitioned_links = links
    if rows <= limits.concurrent_row_capacity(spark):
        # Larger tables already have file splits for every core and need no shuffle.
        partitioned_links = links.repartition(
            limits.task_count(spark, rows), *by, "src", "dst"
        )
    groups = save(_choose_leaders(partitioned_links, by, passes))
    return _merge_groups(groups, links, rows, by, passes + 1)


def _merge_groups(
    groups: Saved, links: DataFrame, rows: int, by: tuple[str, ...], passes: int
) -> Saved:
    """Assign a common label to ``groups`` of papers that are connected by ``links``."""
    join_key = [*by, "label"]
    mapping_cols = (*by, "paper_id AS label", "label AS outcome")
    labelled = lookup_ends(links, groups.select(*by, "paper_id", "label"), by)
    group_links = to_links(
        labelled.selectExpr(*by, "src_label AS src", "dst_label AS dst"), by
    )
    intermediates = [groups]
    if max(rows, groups.rows) <= limits.task_rows(links.sparkSession):
        # The remaining links are known to fit in one task, so there is no need to count them.
        final_labels = _choose_leaders(group_links.repartition(1), by, passes)
        joined = groups.table.join(
            final_labels.selectExpr(*mapping_cols), join_key, "left"
        )
    else:
        remaining_links = save(group_links)
        merged_labels = _label_components(
            remaining_links.table, remaining_links.rows, by, passes
        )
        joined = lookup(
            groups.table, merged_labels.select(*mapping_cols), join_key, "left"
        )
        intermediates += [remaining_links, merged_labels]
    label_expr = "coalesce(outcome, label) AS label"
    members = save(joined.selectExpr(*by, "paper_id", label_expr, "degree"))
    for table in intermediates:
        table.discard()
    return members


def _choose_leaders(links: DataFrame, by: tuple[str, ...], seed: int) -> DataFrame:
    priority_exprs = (
        f"xxhash64({seed}, bigint({col})) AS {col}_draw" for col in ("src", "dst")
    )
    with_priorities = links.selectExpr("*", *priority_exprs)
    schema = build_schema_ddl(links, by, "paper_id bigint, label bigint, degree bigint")
    kernel = partial(nominate_leaders, by=by, rows=limits.task_rows(links.sparkSession))
    # Each chunk emits a paper only once, so map-side aggregation would only widen the rows.
    candidates = with_priorities.mapInArrow(kernel, schema).repartition(*by, "paper_id")
    label_expr = f"min_by(label, xxhash64({seed}, label))"
    return aggregate(
        candidates, [*by, "paper_id"], label=label_expr, degree="sum(degree)"
    )
