"""Returned paths exist in the graph and match the brute-force shortest path length."""

import itertools

import pytest
from chronocite.operators.routes import RouteIndex
from chronocite.queries import jobs
from chronocite.queries.shared_sql import build_snapshot_ctes, build_statement
from tests import brute_force
from tests.builders import (
    make_chain,
    make_dated_graph,
    make_links_df,
    make_random_links,
    make_star,
)
from tests.compare import run_sql


def assert_shortest_paths(result_df, requests, papers, links):
    neighbors = {paper: set() for paper in papers} | brute_force.neighbors(links)
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {pair for pair in requests if None not in pair}
    )
    for src, dst, outcome, hops, path in rows:
        if src not in neighbors or dst not in neighbors:
            assert (outcome, hops, path) == ("unknown", None, None)
        elif dst not in (
            distances := {src: 0, **brute_force.distances_from(neighbors, src)}
        ):
            assert (outcome, hops, path) == ("unconnected", None, None)
        else:
            assert (outcome, hops, path[0], path[-1]) == (
                "found",
                distances[dst],
                src,
                dst,
            )
            assert len(path) == hops + 1
            assert all(b in neighbors[a] for a, b in itertools.pairwise(path))


def load_snapshot(tables):
    ctes = build_snapshot_ctes(2003, 2003)
    papers = [
        paper
        for (paper,) in run_sql(tables, build_statement(ctes, "SELECT id FROM papers"))
    ]
    requests = run_sql(tables, "SELECT src, dst FROM citation_feed")
    return (
        requests,
        papers,
        run_sql(tables, build_statement(ctes, "SELECT a, b FROM links")),
    )


@pytest.mark.parametrize("landmarks", [0, 3])
def test_all_pairs_shortest_paths_with_and_without_landmarks(spark, landmarks):
    links = sorted(
        {
            *make_random_links(range(60), 85),
            *make_star(0, range(1, 60, 4)),
            *make_chain(range(70, 77)),
        }
    )
    graph = make_dated_graph(spark, links, dict.fromkeys(range(80), 1992))
    requests = [*itertools.product([*range(82), None], repeat=2), (1, 2)]
    index = RouteIndex.build(graph.papers.table, graph.links(), landmarks)
    assert_shortest_paths(
        index.answer(make_links_df(spark, requests)), requests, range(80), links
    )


def test_shortest_paths_through_hub_with_broadcast_disabled(spark, as_if_large):
    links = [
        *make_star(0, range(1, 20)),
        *make_star(1, range(20, 32)),
        *make_chain([2, 20, 21]),
    ]
    graph = make_dated_graph(spark, links)
    requests = list(itertools.product(range(32), repeat=2))
    index = RouteIndex.build(graph.papers.table, graph.links(), landmarks=1)
    assert_shortest_paths(
        index.answer(make_links_df(spark, requests)), requests, range(32), links
    )


@pytest.mark.parametrize("name", ["sample", "empty"])
def test_shortest_paths_for_citation_feed_pairs(spark, request, name):
    tables = request.getfixturevalue(name)
    result_df = jobs.shortest_paths_on_request(spark, tables)
    assert result_df.dtypes[2:] == [
        ("outcome", "string"),
        ("hops", "int"),
        ("path", "array<bigint>"),
    ]
    assert_shortest_paths(result_df, *load_snapshot(tables))
