"""RouteIndex stores trees and adjacency lists, and prunes candidates that cannot be shortest."""

import itertools

from chronocite.kernels.trees import ADJACENCY_LIST_LENGTH
from chronocite.operators import routes
from chronocite.operators.routes import RouteIndex
from chronocite.plans import limits
from tests.builders import (
    make_chain,
    make_dated_graph,
    make_links_df,
    settings,
    make_star,
    watching,
)
from tests.compare import collect_sorted_rows
from tests.test_routes import assert_shortest_paths


def build(spark, links):
    graph = make_dated_graph(spark, links)
    return RouteIndex.build(graph.papers.table, graph.links(), landmarks=1)


def test_index_stores_parent_pointers_and_search_prunes_last_hop(spark):
    side_hub_links = [
        *make_star(1, range(1000, 1300)),
        *make_star(2, range(2000, 2300)),
    ]
    index = build(spark, [*make_star(0, range(1, 400)), *side_hub_links])
    with watching(routes, "save") as saved_tables:
        results = index.answer(make_links_df(spark, [(1000, 2000)])).collect()
    assert results == [(1000, 2000, "found", 4, [1000, 1, 0, 2, 2000])]
    assert max(table.rows for table in saved_tables) < 10
    tree_node_df = index.papers.where("paper_id = 1000").select("depths", "parents")
    assert tree_node_df.collect() == [([2], [1])]
    assert collect_sorted_rows(index.arcs.selectExpr("max(size(neighbors))")) == [
        (ADJACENCY_LIST_LENGTH,)
    ]


def test_non_landmark_hubs_are_searched_across_multiple_tasks(spark):
    connected_links = [
        *make_star(1, range(30, 45)),
        *make_star(2, range(44, 60)),
        (0, 30),
        (0, 59),
    ]
    disconnected_links = [*make_star(70, range(71, 85)), *make_chain([84, 85, 86])]
    links = [*make_star(0, range(3, 25)), *connected_links, *disconnected_links]
    requests = list(itertools.product([0, 1, 2, 3, 31, 58, 70, 71, 86], repeat=2))
    with settings(spark, {limits.TASK_ROWS: 12, limits.HOT_KEY_ROWS: 5}):
        result_df = build(spark, links).answer(make_links_df(spark, requests))
        assert_shortest_paths(result_df, requests, [], links)
