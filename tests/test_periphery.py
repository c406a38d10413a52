"""The diameter computed from eccentricity bounds matches an all-pairs search."""

import pytest
from chronocite.queries import distances
from chronocite.queries.shared_sql import build_snapshot_ctes, build_statement
from chronocite.years import ALL_YEARS
from tests import brute_force
from tests.builders import make_chain
from tests.compare import assert_rows_equal, run_sql


def longest(links):
    return max(brute_force.histogram(brute_force.neighbors(links)).items())


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_diameter_matches_brute_force_for_every_snapshot(spark, request, name):
    tables = request.getfixturevalue(name)
    links = run_sql(
        tables,
        build_statement(build_snapshot_ctes(2003, 2003), "SELECT a, b, y FROM links"),
    )
    links_by_year = {
        year: [(a, b) for a, b, y in links if y <= year] for year in ALL_YEARS
    }
    expected = [
        (year, *longest(snapshot_links))
        for year, snapshot_links in links_by_year.items()
        if snapshot_links
    ]
    assert_rows_equal(distances.longest_distance_all_years(spark, tables), expected)
