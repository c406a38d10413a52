"""Folding leaves and twin vertices reduces the source count without changing the histograms."""

import pytest

from chronocite.functions.coverage import StopRule
from chronocite.operators import frontier
from chronocite.operators.components import find_components
from chronocite.operators.distances import DistanceSearch
from chronocite.operators.folding import fold
from chronocite.operators.snapshots import BY_SNAPSHOT
from chronocite.plans import limits
from tests import brute_force
from tests.builders import (
    make_chain,
    make_clique,
    make_dated_graph,
    make_links_df,
    make_random_links,
    settings,
    make_star,
    watching,
    attach_random_trees,
)
from tests.compare import assert_rows_equal

TWIN_LINKS = [
    *make_star(1, range(100, 105)),
    *make_star(2, range(100, 105)),
    *make_clique([3, 110, 111, 112]),
]
LINKS = [
    *attach_random_trees(
        [*make_random_links(range(80), 170), *TWIN_LINKS], range(200, 290)
    ),
    *attach_random_trees(make_chain([*range(300, 307), 300]), range(310, 325)),
    *make_chain(range(400, 406)),
    *make_clique(range(500, 504)),
]
YEARS = {paper: 1992 + (paper % 7 == 6) for link in LINKS for paper in link}


def expected_histogram(year):
    links = (link for link in LINKS if max(map(YEARS.get, link)) <= year)
    return sorted(brute_force.histogram(brute_force.neighbors(links)).items())


@pytest.mark.parametrize("task_rows", [60, 10**6], ids=["by joins", "in tiles"])
def test_folded_histograms_match_brute_force(spark, task_rows):
    components = find_components(
        make_dated_graph(spark, LINKS, YEARS).snapshot_links(), BY_SNAPSHOT
    )
    expected_full, expected_half_coverage = [], []
    for year in (1992, 1993):
        counts, cumulative_pairs = expected_histogram(year), 0
        for hops, pairs in counts:
            expected_full.append((year, hops, pairs))
            expected_half_coverage += expected_full[-1:] * (
                2 * cumulative_pairs < sum(pairs for _, pairs in counts)
            )
            cumulative_pairs += pairs
    with settings(spark, {limits.TASK_ROWS: task_rows}), watching(
        frontier, "advance"
    ) as steps:
        search = DistanceSearch(components, fold=True)
        assert_rows_equal(search.histogram(StopRule(share=0.5)), expected_half_coverage)
        assert len(steps) == (
            max(hops for _, hops, _ in expected_half_coverage) if task_rows == 60 else 0
        )
        assert_rows_equal(search.histogram(), expected_full)


def test_large_star_attached_to_cycle_reduces_to_five_sources(spark):
    links = [*make_star(0, range(10, 3010)), *make_chain([0, 1, 2, 3, 4, 0])]
    components = find_components(make_links_df(spark, links))
    with settings(spark, {limits.TASK_ROWS: 1000}):
        search = DistanceSearch(components)
        assert search.reduced.tiles().where("src = dst AND depth IS NULL").count() == 5
        assert_rows_equal(
            search.histogram(), [(1, 6010), (2, 3000 * 2999 + 12_010), (3, 12_000)]
        )


def test_hubs_with_identical_neighbors_need_no_search(spark, either_size):
    links = [*make_star(0, range(2, 62)), *make_star(1, range(2, 62))]
    folded = fold(find_components(make_links_df(spark, links)))
    assert folded.core.members.rows == 0
    assert_rows_equal(
        folded.settled.groupBy("hops").sum("pairs"), [(1, 240), (2, 60 * 59 + 2)]
    )
