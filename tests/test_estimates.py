"""Approximate results stay within their documented error bounds."""

import itertools
import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest

from chronocite import DatedGraph
from chronocite.operators import growth
from chronocite.queries import degrees
from chronocite.queries import growth as growth_queries
from chronocite.queries.shared_sql import build_snapshot_ctes, build_statement
from chronocite.years import ALL_YEARS, Years
from tests import brute_force
from tests.builders import (
    make_chain,
)
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def graphs(sample):
    links = run_sql(
        sample,
        build_statement(build_snapshot_ctes(2003, 2003), "SELECT a, b, y FROM links"),
    )
    return {
        year: brute_force.neighbors((a, b) for a, b, y in links if y <= year)
        for year in ALL_YEARS
    }


@pytest.fixture(scope="module")
def profiles(graphs):
    return brute_force.profiles(graphs[2003])


def count_within_hops(profile, max_hops):
    return sum(count for distance, count in profile.items() if distance <= max_hops)


def fraction_within_tolerance(pairs, rel_tol, abs_tol=0):
    within_tolerance = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return sum(within_tolerance) / len(within_tolerance)


def expected_sketch_histogram(adjacency, coupon_by_paper, cardinality_by_coupon_count):
    """Return one snapshot's expected sketch histogram, using each paper's exact reachable coupons."""
    histogram = Counter()
    for paper in adjacency:
        distances = brute_force.distances_from(adjacency, paper)
        coupons = {coupon_by_paper[paper]}
        reachable_count = 0
        for hops, level in itertools.groupby(distances, distances.get):
            prev_coupon_count = len(coupons)
            prev_reachable_count = reachable_count
            coupons.update(map(coupon_by_paper.get, level))
            if hops == 1:
                reachable_count = len(adjacency[paper])
            elif len(coupons) > prev_coupon_count:
                reachable_count = max(
                    reachable_count, cardinality_by_coupon_count[len(coupons)] - 1
                )
            histogram[hops] += reachable_count - prev_reachable_count
    return +histogram


def test_degree_quantiles(spark, sample, graphs):
    actual = collect_sorted_rows(degrees.approx_degree_quantiles(spark, sample))
    assert [row[:2] for row in actual] == [
        (year, p) for year in graphs for p in (50, 90, 99)
    ]
    for year, percentile, degree in actual:
        sorted_degrees = sorted(map(len, graphs[year].values()))
        target_rank = len(sorted_degrees) * percentile / 100
        rank_errors = [
            abs(rank - target_rank)
            for rank, d in enumerate(sorted_degrees, start=1)
            if d == degree
        ]
        assert min(rank_errors) <= 0.005 * len(sorted_degrees) + 1


def test_distinct_growth(spark, sample, graphs):
    expected = [
        (year, sum(map(len, adjacency.values())) // 2, len(adjacency))
        for year, adjacency in graphs.items()
    ]
    assert (
        collect_sorted_rows(growth_queries.approx_distinct_growth(spark, sample))
        == expected
    )


def test_merged_sketches_of_overlapping_batches_match_full_dataset(spark):
    years = Years(1992, 1992)
    citations_df = spark.range(80_000).selectExpr("id AS src", "id + 1 AS dst")
    dates_df = spark.range(80_001).selectExpr("id AS paper_id", "1992 AS pub_year")
    graph = DatedGraph(citations_df, dates_df, years)
    first_sketches_df, second_sketches_df = (
        growth.build_growth_sketches(
            graph.with_citations(citations_df.where(predicate))
        )
        for predicate in ("src < 60000", "src >= 30000")
    )
    full_estimate = collect_sorted_rows(
        growth.estimate_growth(growth.build_growth_sketches(graph), years)
    )
    assert (
        collect_sorted_rows(
            growth.estimate_growth(first_sketches_df.union(second_sketches_df), years)
        )
        == full_estimate
    )
    assert full_estimate[0][1:] == pytest.approx((80_000, 80_001), rel=0.05)
