"""The models beat simple baselines on held-out data, with no data leakage."""

import math
import statistics
from pathlib import Path

import duckdb
import pytest

from chronocite.queries import backtests
from chronocite.queries.catalog import get_queries
from chronocite.queries.neighbors_sql import WEDGES
from chronocite.queries.shared_sql import build_snapshot_ctes, build_statement
from tests.builders import LOW_LIMITS, settings
from tests.compare import collect_sorted_rows, run_sql


def write_modified_sample(
    sample_dir, output_dir, citations="FROM citations", paper_dates="FROM paper_dates"
):
    """Write a copy of the sample graph transformed by DuckDB queries and return its directory."""
    connection = duckdb.connect()
    queries_by_table = {"citations": citations, "paper_dates": paper_dates}
    for name in queries_by_table:
        connection.sql(f"CREATE VIEW {name} AS FROM '{Path(sample_dir, name)}.parquet'")
    for name, query in queries_by_table.items():
        connection.sql(f"COPY ({query}) TO '{output_dir / name}.parquet'")
    return str(output_dir)


def test_year_estimates(spark, sample, tmp_path):
    predictions = collect_sorted_rows(backtests.missing_year_estimates(spark, sample))
    years = dict(
        run_sql(sample, build_statement(build_snapshot_ctes(2003, 2003), "FROM papers"))
    )
    train_years = {paper: year for paper, year in years.items() if paper % 5}
    symmetric_links = run_sql(
        sample, "SELECT src, dst FROM citations UNION SELECT dst, src FROM citations"
    )
    target_papers = {
        a
        for a, b in symmetric_links
        if b in train_years and a is not None and a not in train_years
    }
    assert [row[:2] for row in predictions] == [
        (paper, years.get(paper)) for paper in sorted(target_papers)
    ]
    assert all(1992 <= estimate <= 2003 for *_, estimate in predictions)

    held_out = [
        (true_year, estimate) for _, true_year, estimate in predictions if true_year
    ]
    median = statistics.median_low(train_years.values())
    assert len(held_out) >= 100
    assert (
        sum(abs(t - e) for t, e in held_out)
        <= sum(abs(t - median) for t, _ in held_out) / 2
    )

    train_only_dir = write_modified_sample(
        sample, tmp_path, paper_dates="FROM paper_dates WHERE paper_id % 5 <> 0"
    )
    train_only_predictions = collect_sorted_rows(
        backtests.missing_year_estimates(spark, train_only_dir)
    )
    assert [row[2] for row in train_only_predictions] == [row[2] for row in predictions]


def test_citation_forecast(spark, sample, tmp_path):
    predictions = collect_sorted_rows(
        backtests.next_year_citation_forecast(spark, sample)
    )
    counts_sql = """
        SELECT id, count(src) FROM papers LEFT JOIN refs ON dst = id AND src_y = 2003
        WHERE y <= 2002 GROUP BY id ORDER BY id"""
    assert [row[:2] for row in predictions] == run_sql(
        sample, build_statement(build_snapshot_ctes(2003, 2003), counts_sql)
    )
    assert all(0 <= forecast < math.inf for *_, forecast in predictions)

    squared_log_errors = [
        (math.log1p(forecast) - math.log1p(actual)) ** 2
        for _, actual, forecast in predictions
    ]
    variance = statistics.pvariance(math.log1p(actual) for _, actual, _ in predictions)
    assert statistics.fmean(squared_log_errors) <= 0.85 * variance

    train_only_dir = write_modified_sample(
        sample, tmp_path, paper_dates="FROM paper_dates WHERE year(pub_date) < 2003"
    )
    train_only_predictions = collect_sorted_rows(
        backtests.next_year_citation_forecast(spark, train_only_dir)
    )
    assert [row[2] for row in train_only_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=2e-6
    )


def test_link_scores(spark, sample, tmp_path):
    data_dir = str(Path(sample).with_name("sf0.01"))
    predictions = collect_sorted_rows(backtests.missing_link_scores(spark, data_dir))
    pairs_sql = """
        SELECT DISTINCT src, dst, a IS NOT NULL FROM wedges LEFT JOIN links ON a = src AND b = dst
        WHERE (src + dst) % 10 = 0 AND (src + via) % 10 <> 0 AND (dst + via) % 10 <> 0
        ORDER BY ALL"""
    expected = run_sql(
        data_dir, build_statement(build_snapshot_ctes(1997, 1997), WEDGES, pairs_sql)
    )
    assert [row[:3] for row in predictions] == expected
    assert all(0 <= score <= 1 for *_, score in predictions)

    positive_scores, negative_scores = (
        [row[3] for row in predictions if row[2] is label] for label in (True, False)
    )
    assert (
        statistics.fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.65
    )

    train_only_dir = write_modified_sample(
        data_dir, tmp_path, citations="FROM citations WHERE (src + dst) % 10 <> 0"
    )
    train_only_predictions = collect_sorted_rows(
        backtests.missing_link_scores(spark, train_only_dir)
    )
    assert [row[3] for row in train_only_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=2e-6
    )


@pytest.mark.parametrize("name", get_queries("backtests"))
def test_handles_edge_case_and_empty_tables(spark, awkward, empty, name):
    query = get_queries("backtests")[name]
    predictions = [row[-1] for row in collect_sorted_rows(query(spark, awkward))]
    assert predictions and all(
        math.isfinite(prediction) and prediction >= 0 for prediction in predictions
    )
    assert collect_sorted_rows(query(spark, empty)) == []


@pytest.mark.parametrize("name", get_queries("backtests"))
def test_predictions_do_not_depend_on_size_limits(spark, awkward, name):
    query = get_queries("backtests")[name]
    default_predictions = [
        row[-1] for row in collect_sorted_rows(query(spark, awkward))
    ]
    with settings(spark, LOW_LIMITS):
        low_limit_predictions = [
            row[-1] for row in collect_sorted_rows(query(spark, awkward))
        ]
    assert low_limit_predictions == pytest.approx(default_predictions, abs=1e-4)
