"""Articulation points and bridges match a brute-force search that removes each paper or link."""

import pytest

from chronocite.operators import cuts
from chronocite.operators.cuts import find_bridges, find_articulation_points
from tests import brute_force
from tests.builders import (
    make_chain,
    make_clique,
    make_links_df,
    make_random_links,
    make_star,
    watching,
    attach_random_trees,
)
from tests.compare import assert_rows_equal


def test_articulation_points_in_cycles_trees_and_biconnected_components(spark):
    cycles = [
        *make_chain([*range(200, 215), 200]),
        *make_chain([207, *range(220, 226), 207]),
    ]
    sparse_links = attach_random_trees(
        make_random_links(range(120), 150), range(120, 160)
    )
    links = [
        *sparse_links,
        *cycles,
        *make_star(300, range(301, 306)),
        *make_clique(range(400, 404)),
        (500, 501),
    ]
    expected = brute_force.articulation_points(brute_force.neighbors(links))
    assert (207, 2, 14, 168) in expected and (300, 5, 1, 20) in expected
    assert_rows_equal(find_articulation_points(make_links_df(spark, links)), expected)


def test_articulation_points_with_hub_and_broadcast_disabled(spark, as_if_large):
    links = [
        *make_star(0, range(1, 30)),
        *make_chain(range(1, 9)),
        *make_clique([8, 40, 41]),
        (41, 42),
    ]
    expected = brute_force.articulation_points(brute_force.neighbors(links))
    assert_rows_equal(find_articulation_points(make_links_df(spark, links)), expected)


def test_bridges_between_cycles_and_adjacent_to_hub(spark, either_size):
    cycles = [*make_chain([1, 20, 21, 22, 1]), (21, 30), *make_clique([30, 31, 32])]
    links = [*make_star(0, range(1, 20)), *make_chain(range(2, 9)), *cycles, (50, 51)]
    expected = brute_force.bridges(brute_force.neighbors(links))
    assert {(0, 1, 7, 266), (21, 30, 3, 138), (50, 51, 1, 2)} <= set(expected)
    assert_rows_equal(find_bridges(make_links_df(spark, links)), expected)


def test_links_near_root_do_not_traverse_full_tree_height(spark):
    links = [*make_clique(range(20)), *make_chain([0, *range(100, 119), 0]), (109, 200)]
    with watching(cuts, "save") as saved_tables:
        assert_rows_equal(
            find_bridges(make_links_df(spark, links)), [(109, 200, 1, 78)]
        )
    assert sum(
        saved.rows for saved in saved_tables if "link" in saved.table.columns
    ) < len(links)
