"""Tests for snapshot, path, k-core and community operators on graphs with known results."""

import itertools
import math

import pytest

from chronocite import DatedGraph, Years
from chronocite.operators import cores, edges, growth, neighbors, paths
from chronocite.plans import limits
from chronocite.plans.lineage import save
from chronocite.plans.rows import create_small_df
from tests import brute_force
from tests.builders import (
    TOY_CITATIONS,
    TOY_YEARS,
    make_clique,
    make_dated_graph,
    make_links_df,
    make_random_links,
    settings,
    make_star,
    watching,
)
from tests.compare import assert_rows_equal, collect_sorted_rows

PATHS_SCHEMA = "src bigint, dst bigint, hops int, path array<bigint>"


def test_raw_counts_include_duplicates(spark, either_size):
    dates = [(1, 1992), (1, 1992), (2, 1993), (2, 1994), (3, 1991), (4, 1994)]
    citations = [(2, 1), (1, 2), (1, 1), (3, 1), (None, 1), (9, 1)] * 4
    graph = DatedGraph(
        make_links_df(spark, citations),
        create_small_df(spark, dates, "paper_id bigint, pub_year int"),
        Years(1992, 1994),
    )
    assert_rows_equal(
        growth.densification(graph), [(1992, 2, 16), (1993, 3, 32), (1994, 5, 32)]
    )


def test_subtract_preserves_duplicates_and_is_null_safe(spark, either_size):
    incoming_links = [*[(1, 2)] * 9, *[(2, 1)] * 9, (None, 2), (1, None), (None, None)]
    existing_df = make_links_df(spark, [(1, 2), (None, 2), (None, None)])
    assert_rows_equal(
        edges.subtract(make_links_df(spark, incoming_links), existing_df),
        [*[(2, 1)] * 9, (1, None)],
    )


def test_snapshot_blocks_contain_neighbors_as_of_snapshot_year(spark, either_size):
    links = sorted({*make_star(0, range(1, 26)), *make_random_links(range(1, 30), 30)})
    dated_links = [(1992 + index % 4, *link) for index, link in enumerate(links)]
    arcs = sorted(
        (*endpoints, year)
        for year, *link in dated_links
        for endpoints in itertools.permutations(link)
    )
    expected = []
    for snapshot_year, paper in itertools.product((1992, 1994), range(30)):
        neighbor_ids = [
            dst for src, dst, year in arcs if src == paper and year <= snapshot_year
        ]
        blocks = (
            neighbor_ids[start : start + 10]
            for start in range(0, len(neighbor_ids), 10)
        )
        expected += [(snapshot_year, paper, *block) for block in enumerate(blocks)]
    saved_links = save(
        create_small_df(spark, dated_links, "year int, src bigint, dst bigint")
    )
    assert_rows_equal(
        neighbors.snapshot_blocks(saved_links, (1992, 1994), size=10), expected
    )


def test_two_hop_paths_of_toy_graph(spark):
    actual_df = paths.two_hop_paths(
        save(make_dated_graph(spark, TOY_CITATIONS, TOY_YEARS).dated_links())
    )
    indirect_paths = [
        [112, 111, 113],
        [113, 111, 114],
        [113, 111, 222],
        [114, 111, 222],
    ]
    indirect_paths += [[111, 222, 333], [112, 222, 333]]
    assert sorted(row.path for row in actual_df.collect()) == sorted(
        [*map(sorted, TOY_CITATIONS), *indirect_paths]
    )


def test_extend_paths_compares_full_ids_not_substrings(spark):
    staged_df = create_small_df(spark, [(1122, 112, 1, [1122, 112])], PATHS_SCHEMA)
    arcs_df = create_small_df(
        spark, [(112, 12), (112, 1122)], "paper_id bigint, neighbor bigint"
    )
    actual_df = paths.extend_paths(staged_df, arcs_df).select("path")
    assert_rows_equal(actual_df, [([112, 1122],), ([1122, 112],), ([1122, 112, 12],)])


def test_hub_wedges_are_listed_exactly_once(spark, either_size):
    actual_df = neighbors.wedges(
        save(make_links_df(spark, make_star(20, [*range(20), *range(21, 40)])))
    )
    expected = [(a, 20, b) for a, b in make_clique(range(40)) if 20 not in (a, b)]
    assert_rows_equal(actual_df.select("src", "via", "dst"), expected)


def test_wedges_keep_link_attributes_aligned_with_endpoints(spark, as_if_large):
    links_df = make_links_df(spark, make_star(0, range(1, 30))).selectExpr(
        "*", "10 * dst AS year"
    )
    actual_df = neighbors.wedges(save(links_df)).select(
        "src", "dst", "src_year", "dst_year"
    )
    assert_rows_equal(
        actual_df, [(a, b, 10 * a, 10 * b) for a, b in make_clique(range(1, 30))]
    )


@pytest.mark.parametrize("count", [1, 5])
def test_related_papers_match_brute_force_with_incremental_adjacency_scans(
    spark, monkeypatch, count
):
    monkeypatch.setattr(neighbors, "LONG_LIST", 6)
    monkeypatch.setattr(neighbors, "FIRST_READ", 3)
    hub_links = [
        *make_star(50, range(100, 220)),
        *make_star(51, range(215, 300)),
        *make_star(400, range(0, 300, 3)),
    ]
    links = sorted(
        {*make_random_links(range(300), 350), *hub_links, *make_clique(range(100, 108))}
    )
    actual_df = neighbors.related_papers(save(make_links_df(spark, links)), count)
    assert_rows_equal(
        actual_df, brute_force.related_papers(brute_force.neighbors(links), count)
    )


def test_top_k_related_papers_avoids_enumerating_all_hub_neighbor_pairs(spark):
    links = [*make_star(0, range(10, 3010)), *make_star(1, range(10, 3010))]
    with watching(neighbors, "grid_join") as joined_dfs:
        actual_df = neighbors.related_papers(save(make_links_df(spark, links)), 5)
    assert sum(df.count() for df in joined_dfs) < 3000**2 / 25
    assert_rows_equal(
        actual_df.where("paper_id = 2000"), [(2000, n + 1, 10 + n, 2) for n in range(5)]
    )
    assert_rows_equal(
        actual_df.where("paper_id < 10"), [(0, 1, 1, 3000), (1, 1, 0, 3000)]
    )
    assert actual_df.count() == 5 * 3000 + 2


def test_hub_adjacency_list_is_split_into_sorted_blocks(spark):
    leaves = list(range(1, 26))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        blocks = collect_sorted_rows(
            neighbors.neighbor_blocks(
                make_links_df(spark, make_star(0, leaves)), size=10
            )
        )
    assert blocks[:3] == [
        (0, 0, leaves[:10]),
        (0, 1, leaves[10:20]),
        (0, 2, leaves[20:]),
    ]
    assert blocks[3:] == [(leaf, 0, [0]) for leaf in leaves]


def test_core_numbers_when_equal_bounds_span_multiple_partitions(spark):
    links = sorted(
        {
            *make_random_links(range(40), 80),
            *make_clique(range(6)),
            *make_star(99, range(0, 40, 2)),
        }
    )
    links += make_clique(range(200, 220))
    adjacency = brute_force.neighbors(links)
    with settings(spark, {limits.TASK_ROWS: 60}), watching(
        cores, "_place"
    ) as iterations:
        actual_df = cores.core_numbers(make_dated_graph(spark, [*links, (500, 500)]))
    expected = [
        (p, len(adjacency[p]), core)
        for p, core in brute_force.core_numbers(adjacency).items()
    ]
    assert_rows_equal(actual_df, [*expected, (500, 0, 0)])
    arc_counts = [iteration.metrics["arcs"] for iteration in iterations]
    assert arc_counts[0] == 2 * len(links) and arc_counts[-1] < arc_counts[0] / 3
