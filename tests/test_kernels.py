"""Executor-side array kernels match brute-force implementations on arbitrary small graphs."""

import subprocess
import sys
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from chronocite.kernels import search
from chronocite.kernels.components import nominate_leaders
from chronocite.kernels.cores import settle_bounds
from chronocite.kernels.numbering import rebatch_by_group
from tests import brute_force
from tests.builders import make_chain, make_random_links, watching

papers = st.sampled_from([-(2**63), -1, *range(10), 2**63 - 1])
links = st.sets(papers, min_size=2, max_size=2).map(sorted).map(tuple)
graph_strategy = st.lists(links, min_size=1, max_size=30, unique=True)
deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def make_record_batch(rows, *column_names):
    return pa.record_batch(
        list(map(pa.array, zip(*rows, strict=True))), names=column_names
    )


def batches_to_tuples(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def run_tile_search(graph, kernel, directed=False, load=10):
    component_ids = brute_force.component_ids(brute_force.neighbors(graph))
    rows = [
        (component_ids[src], 0, src, dst)
        for src, dst in [*graph, *zip(component_ids, component_ids, strict=True)]
    ]
    tiles = make_record_batch(sorted(rows), "label", "slice", "src", "dst")
    batches = [tiles[start : start + 2] for start in range(0, len(tiles), 2)]
    return [
        row[1:]
        for row in batches_to_tuples(
            search.run(batches, kernel, ["label"], directed, load)
        )
    ]


@deterministic_settings
@given(graph_strategy, st.booleans())
def test_pairs_are_counted_per_paper(graph, directed):
    pair_counts = Counter()
    count_per_paper = partial(search.count_pairs, per_paper=True)
    for paper, hops, pairs in run_tile_search(graph, count_per_paper, directed):
        pair_counts[paper, hops] += pairs
    pair_distances = brute_force.distances(brute_force.neighbors(graph, directed))
    assert pair_counts == Counter(
        (src, hops) for (src, _), hops in pair_distances.items()
    )


def test_long_chain_search_stops_at_hop_limit():
    count_with_hop_limit = partial(search.count_pairs, per_paper=False, max_hops=3)
    with watching(search.Tiles, "spread") as steps:
        assert run_tile_search(
            make_chain(range(50)), count_with_hop_limit, load=999
        ) == [(1, 98), (2, 96), (3, 94)]
    assert len(steps) == 3


def test_tiles_with_more_sources_than_bits_per_word():
    graph = (
        make_random_links(range(20), 25)
        + make_random_links(range(100, 300), 400)
        + [(500, 501)]
    )
    pair_counts = Counter()
    for hops, pairs in run_tile_search(
        graph, partial(search.count_pairs, per_paper=False), load=999
    ):
        pair_counts[hops] += pairs
    assert pair_counts == brute_force.histogram(brute_force.neighbors(graph))


@deterministic_settings
@given(graph_strategy)
def test_returns_one_shortest_path_per_pair(graph):
    adjacency = brute_force.neighbors(graph)
    actual = run_tile_search(graph, partial(search.list_pairs, with_paths=True))
    expected = [
        (a, b, hops)
        for (a, b), hops in brute_force.distances(adjacency).items()
        if a < b
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for src, dst, hops, path in actual:
        assert (path[0], path[-1], len(path)) == (src, dst, hops + 1)
        assert all(path[step + 1] in adjacency[path[step]] for step in range(hops))


@deterministic_settings
@given(graph_strategy)
def test_dependencies_sum_to_twice_the_betweenness(graph):
    betweenness = {
        paper: total / 2
        for paper, total in run_tile_search(graph, search.sum_dependencies)
    }
    assert betweenness == pytest.approx(
        brute_force.betweenness(brute_force.neighbors(graph))
    )


@deterministic_settings
@given(graph_strategy)
def test_component_leader_has_lowest_priority_value(graph):
    batch = make_record_batch(
        [(*link, *link) for link in graph], "src", "dst", "src_draw", "dst_draw"
    )
    leaders = {
        row[0]: row[1]
        for row in batches_to_tuples(nominate_leaders([batch], (), rows=99))
    }
    assert leaders == brute_force.component_ids(brute_force.neighbors(graph))


@deterministic_settings
@given(graph_strategy)
def test_bounds_converge_to_core_numbers(graph):
    adjacency = brute_force.neighbors(graph)
    rows = [
        (a, b, len(adjacency[a]), len(adjacency[b]), 1)
        for a in adjacency
        for b in adjacency[a]
    ]
    converged_batches = [
        settle_bounds(
            make_record_batch(rows, "paper_id", "peer", "bound", "offer", "weight")
        )
    ]
    assert {
        row[0]: row[2] for row in batches_to_tuples(converged_batches)
    } == brute_force.core_numbers(adjacency)


def test_rebatching_bounds_batch_size_without_splitting_groups():
    batches = [
        make_record_batch([(key,) for key in keys], "key")
        for keys in ([1, 1], [1, 2], [2, 2], [3, 4])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], rows=2)
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2, 2], [3, 4]]


def test_kernels_unpickle_without_package_installed(tmp_path):
    pickled_kernels = cloudpickle.dumps(
        [search.run, search.count_pairs, nominate_leaders, settle_bounds]
    )
    unpickle_script = "import pickle, sys; sys.modules['chronocite'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_kernels,
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize("loads", [1, 4])
def test_leader_selection_peak_memory_is_bounded_by_batch_size(loads):
    rows = 200_000
    src, dst = np.arange(2 * rows).reshape(2, -1)
    batch = pa.record_batch({"src": src, "dst": dst, "src_draw": src, "dst_draw": dst})
    list(nominate_leaders([batch[:1]], (), rows))
    tracemalloc.start()
    try:
        assert (
            sum(map(len, nominate_leaders([batch] * loads, (), rows)))
            == 2 * rows * loads
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 120 * rows
