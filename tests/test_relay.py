"""Core numbers computed by array-based message passing on large graphs match brute force."""

import numpy as np
import pytest

from chronocite.kernels.cores import make_core_number_program
from chronocite.kernels.packing import pack, unpack
from chronocite.operators import cores
from chronocite.operators.edges import to_arcs
from chronocite.plans import relay
from chronocite.plans.adjacency import Adjacency
from tests import brute_force
from tests.builders import (
    make_chain,
    make_clique,
    make_dated_graph,
    make_links_df,
    make_random_links,
    get_shuffle_columns,
    make_star,
    watching,
)
from tests.compare import assert_rows_equal


def expected_core_numbers(links):
    neighbors = brute_force.neighbors(links)
    return [
        (p, len(neighbors[p]), core)
        for p, core in brute_force.core_numbers(neighbors).items()
    ]


@pytest.mark.parametrize("ascending", [0, 1])
@pytest.mark.parametrize("rows", [[], [7], [[2**63 - 1, 1], [-(2**63), -2], [0, 3]]])
def test_pack_unpack_round_trip(rows, ascending):
    assert unpack(pack(np.array(rows, np.int64), ascending)).tolist() == rows


def test_core_numbers_on_large_graph_avoid_adjacency_joins(spark, as_if_large):
    extreme_id_links = make_star(2**63 - 1, [-(2**63), *range(60)])
    links = sorted(
        {*make_random_links(range(40), 70), *make_clique(range(7)), *extreme_id_links}
    )
    with watching(Adjacency, "send") as joins:
        result_df = cores.core_numbers(make_dated_graph(spark, [*links, (500, 500)]))
    assert_rows_equal(result_df, [*expected_core_numbers(links), (500, 0, 0)])
    assert not joins


def test_core_numbers_converge_after_superstep_limit_is_reached(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(cores, "RELAYED_PASSES", 1)
    links = [*make_clique(range(6)), *make_chain(range(5, 12))]
    assert_rows_equal(
        cores.core_numbers(make_dated_graph(spark, links)), expected_core_numbers(links)
    )


def test_discarding_old_states_does_not_change_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(relay, "_PASSES_HELD", 2)
    links = [*make_clique(range(6)), *make_chain(range(5, 11))]
    assert_rows_equal(
        cores.core_numbers(make_dated_graph(spark, links)), expected_core_numbers(links)
    )


def test_hub_is_split_into_arc_blocks_that_supersteps_do_not_shuffle(
    spark, as_if_large
):
    with watching(relay, "save_bucketed") as saved_tables:
        graph = relay.MessagePassingGraph(
            to_arcs(make_links_df(spark, make_star(0, range(1, 201)))), 400
        )
        graph.run(make_core_number_program(20), most_passes=0)
    *arc_block_dfs, state_df = (saved.table for saved in saved_tables)
    block_sizes = [
        len(unpack(row.senders)) for df in arc_block_dfs for row in df.collect()
    ]
    assert sum(block_sizes) == 400 and max(block_sizes) < 40
    shuffle_columns = get_shuffle_columns(
        graph.after_pass(make_core_number_program(20), state_df)
    )
    assert sorted(shuffle_columns) == [
        ["cell", "targets", "values"],
        ["sheaf", "active", "values"],
    ]
