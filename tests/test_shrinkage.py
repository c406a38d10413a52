"""Cohort distances tracked with bitsets match distances computed pair by pair."""

from collections import Counter

import pytest

from chronocite.operators import frontier, shrinkage
from chronocite.plans import limits
from tests import brute_force
from tests.builders import (
    make_chain,
    make_dated_graph,
    make_random_links,
    settings,
    make_star,
    watching,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


def expected_distance_changes(links, years, first_year):
    def compute_distances(year):
        snapshot_links = (link for link in links if max(map(years.get, link)) <= year)
        return brute_force.distances(brute_force.neighbors(snapshot_links))

    pair_counts = Counter()
    closer_counts = Counter()
    initial_distances = compute_distances(first_year)
    for year in range(first_year, max(years.values()) + 1):
        for (src, dst), hops in compute_distances(year).items():
            if src < dst and (src, dst) in initial_distances:
                pair_counts[year, hops] += 1
                closer_counts[year, hops] += hops < initial_distances[src, dst]
    return [(*key, count, closer_counts[key]) for key, count in pair_counts.items()]


@pytest.mark.parametrize("task_rows", [100, 10**6], ids=["by joins", "in tiles"])
def test_cohort_hop_plots_match_brute_force(spark, task_rows):
    links = [
        *make_random_links(range(300), 900),
        *make_chain([*range(400, 409), 400]),
        (500, 501),
    ]
    years = {paper: 1992 + paper % 4 for paper in range(502)} | dict.fromkeys(
        range(400, 407), 1992
    )
    expected = expected_distance_changes(links, years, 1993)
    assert any(closer_count for *_, closer_count in expected)
    with settings(spark, {limits.TASK_ROWS: task_rows}):
        assert_rows_equal(
            shrinkage.cohort_hop_plots(make_dated_graph(spark, links, years), 1993),
            expected,
        )


def test_hub_pairs_are_not_materialized_and_first_snapshot_bounds_search_depth(spark):
    links = [*make_star(0, range(1, 2001)), *make_chain([0, *range(3000, 3040)])]
    years = {paper: 1992 + (paper >= 3000) for link in links for paper in link}
    with settings(spark, {limits.TASK_ROWS: 1000}), watching(
        frontier, "save"
    ) as saved_tables:
        result_df = shrinkage.cohort_hop_plots(
            make_dated_graph(spark, links, years), 1992
        )
    expected_counts = [(1, 2000, 0), (2, 2000 * 1999 // 2, 0)]
    assert_rows_equal(
        result_df, [(year, *row) for year in (1992, 1993) for row in expected_counts]
    )
    level_sizes = [table.rows for table in saved_tables if "fresh" in table.metrics]
    assert len(level_sizes) <= 4 and max(level_sizes) < 2000**2 / 100


def test_cohort_distances_are_empty_when_first_snapshot_has_no_links(spark):
    graph = make_dated_graph(spark, make_chain([1, 2, 3]), {1: 1992, 2: 1993, 3: 1992})
    assert collect_sorted_rows(shrinkage.cohort_distances(graph, 1992)) == []
