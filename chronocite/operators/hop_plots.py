"""Exact hop plots and diameters of graphs and their connected components."""

from dataclasses import replace

from pyspark.sql import DataFrame

from chronocite.functions.coverage import StopRule
from chronocite.operators.components import Components, find_components
from chronocite.operators.distances import DistanceSearch
from chronocite.operators.histograms import (
    add_cumulative_coverage,
    interpolate_effective_diameter,
)
from chronocite.operators.snapshots import create_years_df
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate, top_n_per_group
from chronocite.years import Years


def hop_plot(
    components: Components,
    rule: StopRule | None = None,
    totals: DataFrame | None = None,
    directed: bool = False,
) -> DataFrame:
    """Return each graph's cumulative distance histogram, truncated by ``rule`` if given.

    ``totals`` ``(*by, total_pairs)`` overrides the actual connected pair counts. It is required for
    a directed plot with a rule, because component sizes do not determine directed reachability.
    """
    return DistanceSearch(components, directed=directed).plot(rule, totals)


def effective_diameters(
    links: DataFrame, year_col: str, years: Years, rule: StopRule = StopRule()
) -> DataFrame:
    """Return ``(year_col, total_pairs, stop_hop, effective_diameter)`` for each year's graph."""
    plot = hop_plot(find_components(links, [year_col]), rule)
    diameters = interpolate_effective_diameter(plot, [year_col], rule.share)
    return (
        create_years_df(links.sparkSession, years, year_col)
        .join(diameters, year_col, "left")
        .selectExpr(
            year_col,
            "coalesce(total_pairs, 0) AS total_pairs",
            "stop_hop",
            "effective_diameter",
        )
    )


def longest_distances(components: Components) -> DataFrame:
    """Return ``(*by, diameter, pairs_at_diameter, mean_distance)`` for each graph."""
    return aggregate(
        DistanceSearch(components).histogram(),
        components.by,
        diameter="max(hops)",
        pairs_at_diameter="max_by(pairs, hops)",
        mean_distance="sum(double(pairs) * hops) / sum(pairs)",
    )


def component_diameters(components: Components) -> DataFrame:
    """Return ``(*by, component_id, papers, links, diameter, effective_diameter)`` per component."""
    component_keys = [*components.by, "label"]
    plots = add_cumulative_coverage(
        DistanceSearch(components).component_histograms(), component_keys
    )
    diameters = interpolate_effective_diameter(plots, component_keys).join(
        components.summary.table, component_keys
    )
    return diameters.withColumnRenamed("longest", "diameter").select(
        *components.by,
        "component_id",
        "papers",
        "links",
        "diameter",
        "effective_diameter"
    )


def largest_component_diameters(components: Components) -> DataFrame:
    """Compute :func:`component_diameters`, searching only the largest component of each graph."""
    largest = top_n_per_group(
        components.summary.table, components.by, "papers DESC, component_id", 1
    )
    return component_diameters(replace(components, summary=save(largest.drop("place"))))
