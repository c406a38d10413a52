"""Yearly degrees are aggregated in partitions of bounded size, regardless of paper count."""

from pyspark.sql import functions as F

from chronocite import Years
from chronocite.operators.degrees import yearly_degrees
from chronocite.plans import limits
from tests.builders import make_chain, make_links_df, settings, make_star
from tests.compare import assert_rows_equal


def test_yearly_degrees_partitions_respect_task_row_limit(spark):
    early_df = make_links_df(spark, make_chain(range(1, 1001))).selectExpr(
        "1992 AS year", "*"
    )
    late_df = make_links_df(spark, make_star(0, range(1, 1001))).selectExpr(
        "1993 AS year", "*"
    )
    initial_degrees = {
        paper: 1 if paper in (1, 1000) else 2 for paper in range(1, 1001)
    }
    expected = [(1993, 0, 1000, 0)]
    for paper, degree in initial_degrees.items():
        expected += [(1992, paper, degree, 0), (1993, paper, degree + 1, degree)]
    with settings(spark, {limits.TASK_ROWS: 200, limits.HOT_KEY_ROWS: 50}):
        actual_df = yearly_degrees(early_df.union(late_df), Years(1992, 1993))
        assert_rows_equal(actual_df, expected)
        partition_counts_df = (
            actual_df.where("snapshot_year = 1993")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            max(paper_count for _, paper_count in partition_counts_df.collect()) <= 200
        )
