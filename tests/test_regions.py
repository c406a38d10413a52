"""Cohort distances are computed exactly by searching small regions of the giant component."""

from collections import Counter

from chronocite.operators import frontier, shrinkage
from chronocite.plans import limits
from tests import brute_force
from tests.builders import make_chain, make_dated_graph, settings, make_star, watching
from tests.compare import assert_rows_equal


def expected_distance_changes(links, years, first_year):
    distances_by_year = {
        year: brute_force.distances(
            brute_force.neighbors(
                link for link in links if max(map(years.get, link)) <= year
            )
        )
        for year in set(years.values())
    }
    pair_counts, closer_counts = Counter(), Counter()
    for (a, b), initial_hops in distances_by_year[first_year].items():
        for year in distances_by_year if a < b else ():
            pair_counts[year, distances_by_year[year][a, b]] += 1
            closer_counts[year, distances_by_year[year][a, b]] += (
                distances_by_year[year][a, b] < initial_hops
            )
    return [(*key, count, closer_counts[key]) for key, count in pair_counts.items()]


def make_hub_linked_chains(num_chains):
    """Build chains whose endpoints later get a shorter path, either via the hub or bypassing it."""
    links = [(9000, 9001)]
    years = {0: 1993, 9000: 1992, 9001: 1992}
    for start in range(10, 10 * num_chains + 1, 10):
        years |= dict.fromkeys(range(start, start + 6), 1992) | {
            start + 6: 1993,
            start + 7: 1993,
        }
        links += [
            *make_chain(range(start, start + 6)),
            *make_chain([start, start + 6, start + 7, start + 5]),
        ]
        links += make_star(0, [start + 2] if start % 20 else [start, start + 4])
    return links, years


def test_cohort_hop_plots_avoids_full_search_of_giant_component(spark):
    links, years = make_hub_linked_chains(90)
    with settings(spark, {limits.TASK_ROWS: 800}), watching(
        frontier, "bit_levels"
    ) as searches:
        result_df = shrinkage.cohort_hop_plots(
            make_dated_graph(spark, links, years), 1992
        )
        assert_rows_equal(result_df, expected_distance_changes(links, years, 1992))
    assert searches == []


def test_regions_exceeding_task_limit_fall_back_to_joins(spark, monkeypatch):
    links, years = make_hub_linked_chains(2)
    monkeypatch.setattr(shrinkage, "SOURCES_PER_TILE", 4)
    with settings(spark, {limits.TASK_ROWS: 8}):
        result_df = shrinkage.cohort_hop_plots(
            make_dated_graph(spark, links, years), 1992
        )
        assert_rows_equal(result_df, expected_distance_changes(links, years, 1992))
