"""Exact distances when one component uses join-based search and the others use tiled search."""

import random
from collections import Counter
from unittest import mock

import pytest

from chronocite.functions.coverage import StopRule
from chronocite.operators import centrality, distances, frontier, histograms, hop_plots
from chronocite.operators.components import find_components, snapshot_components
from chronocite.operators.distances import SOURCES_PER_TILE, DistanceSearch
from chronocite.operators.snapshots import BY_SNAPSHOT
from chronocite.plans import limits
from chronocite.plans.rows import create_small_df
from tests import brute_force
from tests.builders import (
    ARROW_BATCH_ROWS,
    TOY_CITATIONS,
    TOY_YEARS,
    make_chain,
    make_clique,
    make_dated_graph,
    make_links_df,
    make_random_links,
    settings,
    make_star,
    watching,
)
from tests.compare import assert_rows_equal

LARGE_COMPONENT_LINKS = sorted(
    {
        *make_random_links(range(1, 70), 90),
        *make_star(0, range(1, 70)),
        *make_chain([69, 70, 71]),
    }
)
MIXED_COMPONENT_LINKS = [
    *LARGE_COMPONENT_LINKS,
    *make_chain(range(100, 109)),
    *make_clique([-3, 200, 2**62]),
    (300, 301),
]
ADJACENCY = brute_force.neighbors(MIXED_COMPONENT_LINKS)


@pytest.fixture(scope="module")
def components(spark):
    return find_components(
        make_dated_graph(spark, MIXED_COMPONENT_LINKS).snapshot_links(), BY_SNAPSHOT
    )


@pytest.fixture
def mixed(spark, components):
    with settings(spark, {limits.TASK_ROWS: len(LARGE_COMPONENT_LINKS) - 1}):
        yield components


@pytest.mark.parametrize("fold", [False, True])
def test_histogram(mixed, fold):
    expected = [(1992, *count) for count in brute_force.histogram(ADJACENCY).items()]
    assert_rows_equal(DistanceSearch(mixed, fold=fold).histogram(), expected)


def test_directed_histogram(mixed):
    counts = brute_force.histogram(
        brute_force.neighbors(MIXED_COMPONENT_LINKS, directed=True)
    )
    histogram_df = DistanceSearch(mixed, directed=True).histogram()
    assert_rows_equal(histogram_df.drop("snapshot_year"), counts.items())


def test_large_component_search_stops_when_graph_coverage_is_reached(mixed):
    full_histogram = brute_force.histogram(ADJACENCY)
    with watching(frontier, "advance") as steps:
        actual_df = DistanceSearch(mixed, fold=False).histogram(StopRule())
    assert_rows_equal(
        actual_df, [(1992, 1, full_histogram[1]), (1992, 2, full_histogram[2])]
    )
    assert len(steps) == 2


@pytest.mark.parametrize("task_rows", [7, 8])
@pytest.mark.parametrize("by", [(), BY_SNAPSHOT])
def test_stop_rule_gives_same_rows_for_tiled_and_join_based_search(
    spark, by, task_rows
):
    chain_components = find_components(
        make_dated_graph(spark, make_chain(range(9))).snapshot_links(), by
    )
    with settings(spark, {limits.TASK_ROWS: task_rows}), watching(
        frontier, "advance"
    ) as steps:
        hop_limited_df = DistanceSearch(chain_components, fold=False).histogram(
            StopRule(max_hops=2)
        )
        coverage_limited_df = DistanceSearch(chain_components, fold=False).histogram(
            StopRule(share=0.5)
        )
    assert_rows_equal(hop_limited_df.select("hops", "pairs"), [(1, 16), (2, 14)])
    assert_rows_equal(
        coverage_limited_df.select("hops", "pairs"), [(1, 16), (2, 14), (3, 12)]
    )
    assert len(steps) == (5 if task_rows < 8 else 0)


def test_link_replication_is_capped_at_task_count(spark):
    size = 40 * SOURCES_PER_TILE
    star_components = find_components(
        spark.range(1, size + 1).selectExpr("0L AS src", "id AS dst")
    )
    replication_factor = (
        DistanceSearch(star_components).tiles().where("src <> dst").count() / size
    )
    assert replication_factor == limits.task_count(spark, size) < 40


def test_batched_search_covers_all_sources(spark, mixed, monkeypatch):
    monkeypatch.setattr(distances, "STATE_LOADS", 4)
    with watching(frontier, "walk_levels") as batches:
        pairs_df = DistanceSearch(mixed).pairs()
    expected = [
        (1992, a, b, hops) for (a, b), hops in brute_force.distances(ADJACENCY).items()
    ]
    assert len(batches) == 3
    assert_rows_equal(pairs_df, [row for row in expected if row[1] < row[2]])

    star_components = find_components(
        make_links_df(spark, make_star(0, range(1, 1501)))
    )
    with watching(frontier, "assign_lanes") as batches:
        histogram_df = DistanceSearch(star_components, fold=False).histogram(StopRule())
    assert len(batches) == 3
    assert_rows_equal(histogram_df, [(1, 3000), (2, 1500 * 1499)])


def test_batches_stop_at_coverage_threshold_without_hop_limit(
    spark, mixed, monkeypatch
):
    monkeypatch.setattr(distances, "STATE_LOADS", 4)
    links = [*make_star(0, range(1, 1401)), *make_chain([0, *range(2000, 2040)])]
    full_histogram = brute_force.histogram(brute_force.neighbors(links))
    search = DistanceSearch(find_components(make_links_df(spark, links)), fold=False)
    with watching(frontier, "assign_lanes") as batches, watching(
        frontier, "advance"
    ) as steps:
        histogram_df = search.histogram(StopRule(max_hops=None))
    assert_rows_equal(histogram_df, [(1, full_histogram[1]), (2, full_histogram[2])])
    assert (
        max(full_histogram) == 41
        and len(batches) == 3
        and len(steps) == 2 * len(batches)
    )


@pytest.mark.parametrize(("foreseen", "limits_tried"), [(None, [2]), (1, [1, None])])
def test_expensive_tiled_search_uses_hop_limit_estimated_from_sample(
    components, monkeypatch, foreseen, limits_tried
):
    for name in ("COSTLY_WORK_PER_CORE", "COSTLY_WORK_PER_ROW", "FORECAST_SHARE"):
        monkeypatch.setattr(distances, name, 2)
    if foreseen:
        monkeypatch.setattr(DistanceSearch, "_forecast", lambda *_: foreseen)
    search = DistanceSearch(components, fold=False)
    full_histogram = brute_force.histogram(ADJACENCY)
    with mock.patch.object(
        search, "_count_in_tiles", wraps=search._count_in_tiles
    ) as count_spy:
        actual_df = search.histogram(StopRule(share=0.8, max_hops=None))
    assert_rows_equal(
        actual_df, [(1992, 1, full_histogram[1]), (1992, 2, full_histogram[2])]
    )
    assert [
        call.kwargs["max_hops"] for call in count_spy.call_args_list
    ] == limits_tried


def test_sampled_sources_are_weighted_by_component_size(mixed):
    sample_df = mixed.members.table.where("paper_id IN (0, 1, 2, 3, 100, 101, 102)")
    expected = Counter()
    for sources, weight in (([0, 1, 2, 3], 72 // 4), ([100, 101, 102], 9 // 3)):
        for source in sources:
            for hops in brute_force.distances_from(ADJACENCY, source).values():
                expected[hops] += weight
    histogram_df = DistanceSearch(mixed, sample_df).histogram(StopRule(share=1))
    assert_rows_equal(histogram_df.drop("snapshot_year"), expected.items())


@pytest.mark.parametrize("with_paths", [False, True])
def test_pairs(mixed, with_paths):
    pair_distances = brute_force.distances(ADJACENCY) | {
        (paper, paper): 0 for paper in ADJACENCY
    }

    def build_shortest_path(src, dst):
        predecessors = [
            paper
            for paper in ADJACENCY[dst]
            if pair_distances[src, paper] < pair_distances[src, dst]
        ]
        return (
            [*build_shortest_path(src, min(predecessors)), dst]
            if predecessors
            else [src]
        )

    expected = [
        (1992, a, b, hops, build_shortest_path(a, b))
        for (a, b), hops in pair_distances.items()
        if a < b
    ]
    assert_rows_equal(
        DistanceSearch(mixed).pairs(with_paths), [r[: 4 + with_paths] for r in expected]
    )


def test_closeness(mixed):
    distances_by_paper = {
        paper: list(brute_force.distances_from(ADJACENCY, paper).values())
        for paper in ADJACENCY
    }
    expected = [
        (1992, p, len(d), max(d), sum(d), len(d) / sum(d))
        for p, d in distances_by_paper.items()
    ]
    assert_rows_equal(centrality.closeness(mixed), expected)


def test_betweenness(mixed):
    actual_df = centrality.betweenness(mixed).drop("snapshot_year")
    assert_rows_equal(actual_df, brute_force.betweenness(ADJACENCY).items())


def test_long_chain_is_searched_in_multiple_tiles(spark):
    size = 2 * SOURCES_PER_TILE + 1
    histogram_df = DistanceSearch(
        find_components(make_links_df(spark, make_chain(range(size))))
    ).histogram()
    assert_rows_equal(
        histogram_df, [(hops, 2 * (size - hops)) for hops in range(1, size)]
    )


def test_components_converge_regardless_of_id_order(spark):
    shuffled_ids = random.Random(0).sample(range(5000, 8000), 3000)
    links = [
        *make_chain(range(3000)),
        *make_chain(shuffled_ids),
        *make_star(9999, range(9000, 9999)),
    ]
    random.Random(1).shuffle(links)
    with settings(spark, {limits.TASK_ROWS: 800, ARROW_BATCH_ROWS: 100}):
        summary_df = find_components(make_links_df(spark, links)).summary.table
    assert_rows_equal(
        summary_df.drop("label"),
        [(0, 3000, 2999), (5000, 3000, 2999), (9000, 1000, 999)],
    )


def test_large_snapshot_components_are_computed_incrementally(spark):
    years = {paper: (1992, 1993, 1995)[paper % 3] for paper in range(90)}
    links = make_random_links(range(90), 80)
    expected = []
    for year in range(1992, 1996):
        adjacency = brute_force.neighbors(
            link for link in links if max(map(years.get, link)) <= year
        )
        component_ids = brute_force.component_ids(adjacency)
        expected += [
            (year, paper, component_ids[paper], len(adjacency[paper]))
            for paper in adjacency
        ]
    with settings(spark, {limits.TASK_ROWS: 40}):
        actual_df = snapshot_components(make_dated_graph(spark, links, years)).papers()
    assert_rows_equal(
        actual_df.select("snapshot_year", "paper_id", "component_id", "degree"),
        expected,
    )


def test_effective_diameters_of_toy_graph(spark):
    graph = make_dated_graph(spark, TOY_CITATIONS, TOY_YEARS | {1: 1991})
    diameters_df = hop_plots.effective_diameters(
        graph.snapshot_links(), "snapshot_year", graph.years
    )
    expected = [
        (1991, 0, None, None),
        (1992, 12, 2, 1.7),
        (1993, 20, 2, 1.75),
        (1994, 30, 3, 2.25),
    ]
    assert_rows_equal(diameters_df, expected)


def test_effective_diameter_is_null_beyond_hop_limit(spark):
    graph = make_dated_graph(spark, make_chain(range(40)))
    diameters_df = hop_plots.effective_diameters(
        graph.snapshot_links(), "snapshot_year", graph.years
    )
    assert_rows_equal(diameters_df, [(1992, 40 * 39, None, None)])


def test_effective_diameters_match_reference_values(spark):
    # Snapshots of a physics citation graph: (pairs per hop, supplied total, effective diameter).
    reference_values = {
        1992: ([304, 434], 727, 1.807142857),
        1993: (
            [5716, 26410, 59364, 118742, 179788, 228422, 241828],
            869493,
            6.678588501,
        ),
        1994: (
            [22742, 169364, 594588, 1581460, 2558778, 2921358],
            6685253,
            5.373044214,
        ),
        1995: ([59589, 623004, 2983812, 8470914, 12594354], 22234693, 4.625193218),
        1996: ([117804, 1583592, 9152056, 25529050, 32176472], 50406009, 4.279176229),
        1997: ([196530, 3166731, 20612408, 57042072], 76823404, 3.791790919),
    }
    rows = [
        (year, hops, pairs, total)
        for year, (counts, total, _) in reference_values.items()
        for hops, pairs in enumerate(counts, start=1)
    ]
    histogram_df = create_small_df(
        spark, rows, "snapshot_year int, hops int, pairs long, total_pairs long"
    )
    actual = histograms.interpolate_effective_diameter(
        histograms.add_cumulative_coverage(histogram_df, BY_SNAPSHOT), BY_SNAPSHOT
    ).collect()
    assert {row.snapshot_year: round(row.effective_diameter, 9) for row in actual} == {
        year: diameter for year, (_, _, diameter) in reference_values.items()
    }


@pytest.mark.parametrize(
    ("hops", "pairs", "total", "stops"),
    [
        (3, 9 * 10**17, 10**18, True),
        (3, 9 * 10**17 - 1, 10**18, False),
        (2, 10, 10, False),
        (5, 10, None, False),
        (5, 10, 0, False),
        (19, 0, None, True),
    ],
)
def test_stop_rule(hops, pairs, total, stops):
    assert StopRule(min_hops=3).stops(hops, pairs, total) == stops
