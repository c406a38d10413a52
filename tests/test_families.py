"""Yearly component sizes derived from links between paper groups match a per-year search."""

import random

import pytest

from chronocite.operators import components
from chronocite.plans import lineage
from tests import brute_force
from tests.builders import (
    make_chain,
    make_dated_graph,
    make_random_links,
    make_star,
    watching,
)
from tests.compare import assert_rows_equal


def expected_components(year, links, years):
    adjacency = brute_force.neighbors(
        link for link in links if max(map(years.get, link)) <= year
    )
    return {
        frozenset({paper, *brute_force.distances_from(adjacency, paper)})
        for paper in adjacency
    }


def test_yearly_connectivity_and_merges_match_brute_force(spark, either_size):
    rng = random.Random(0)
    years = {paper: 1992 + rng.randrange(3) for paper in range(90)}
    links = sorted({*make_random_links(range(70), 70), *make_chain(range(70, 86))})
    components_by_year = {
        year: expected_components(year, links, years) for year in range(1991, 1995)
    }
    expected_totals, expected_merges = [], []
    for year in range(1992, 1995):
        sizes = [len(component) for component in components_by_year[year]]
        isolated_count = sum(pub_year <= year for pub_year in years.values()) - sum(
            sizes
        )
        expected_totals.append(
            (
                year,
                len(sizes),
                max(sizes),
                isolated_count,
                sum(n * (n - 1) for n in sizes),
            )
        )
        for component in components_by_year[year]:
            if (
                len(
                    prev_sizes := [
                        len(prev)
                        for prev in components_by_year[year - 1]
                        if prev <= component
                    ]
                )
                > 1
            ):
                expected_merges.append(
                    (
                        year,
                        min(component),
                        len(component),
                        len(prev_sizes),
                        max(prev_sizes),
                    )
                )
    graph = make_dated_graph(
        spark, [*links, *(link[::-1] for link in links), (88, 88), (1, 99)], years
    )
    assert expected_merges
    assert_rows_equal(components.connectivity_by_year(graph), expected_totals)
    assert_rows_equal(components.merges_by_year(graph), expected_merges)


@pytest.mark.parametrize(
    "series", [components.connectivity_by_year, components.merges_by_year]
)
def test_papers_are_not_materialized_per_snapshot(spark, series):
    graph = make_dated_graph(
        spark, make_star(0, range(1, 120)), {p: 1992 + p % 12 for p in range(120)}
    )
    with watching(lineage, "save_to") as saved_tables:
        series(graph).collect()
    assert max(saved.rows for saved in saved_tables) <= 120
