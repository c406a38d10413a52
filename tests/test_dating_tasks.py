"""Citations are joined to publication years and deduplicated in partitions of bounded size."""

import math

from pyspark.sql import functions as F

from chronocite.operators import degrees
from chronocite.plans import limits
from tests.builders import (
    make_chain,
    make_dated_graph,
    settings,
    get_shuffle_columns,
    make_star,
    watching,
)
from tests.compare import assert_rows_equal


def test_dated_links_partitions_respect_task_row_limit(spark):
    links = [*make_star(0, range(1, 601)), *make_chain(range(1, 601))]
    years = {paper: 1992 + paper % 3 for paper in range(601)}
    citations = [
        *links,
        *links,
        *(link[::-1] for link in links),
        (5, 5),
        (None, 1),
        (999, 1),
    ]
    size_limits = {limits.TASK_ROWS: 200, limits.HOT_KEY_ROWS: 50}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **size_limits}):
        actual_df = make_dated_graph(spark, citations, years).dated_links()
        assert_rows_equal(
            actual_df, [(max(years[a], years[b]), a, b) for a, b in links]
        )
        partition_counts_df = actual_df.groupBy(F.spark_partition_id()).count()
        assert max(row_count for _, row_count in partition_counts_df.collect()) <= 200
        assert (
            sum(
                {"src", "dst"} <= set(columns)
                for columns in get_shuffle_columns(actual_df)
            )
            == 2
        )


def fit_in_small_tasks(spark, fit_fn):
    graph = make_dated_graph(
        spark, make_star(0, range(1, 301)), {p: 1992 + p % 2 for p in range(301)}
    )
    size_limits = {limits.TASK_ROWS: 100, limits.HOT_KEY_ROWS: 20}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **size_limits}):
        with watching(degrees, "save") as saved_tables:
            fitted_df = fit_fn(graph)
        file_counts_df = saved_tables[0].table.groupBy("_metadata.file_name").count()
    assert max(row_count for _, row_count in file_counts_df.collect()) < 300
    return fitted_df


def test_tail_exponents_use_bounded_partitions(spark):
    actual_df = fit_in_small_tasks(
        spark, lambda graph: degrees.tail_exponents(graph, 10)
    )
    expected = [
        (year, 1, 1 + 1 / math.log(hub_degree / 9.5))
        for year, hub_degree in ((1992, 150), (1993, 300))
    ]
    assert_rows_equal(actual_df.drop("std_error"), expected)


def test_attachment_exponents_use_bounded_partitions(spark):
    assert_rows_equal(
        fit_in_small_tasks(spark, degrees.attachment_exponents), [(1993, 1, None, None)]
    )
