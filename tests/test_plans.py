"""Tests for materialized tables, skew joins, row numbering, and the query plans that use them."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chronocite.plans import bloom, limits
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.joins import (
    skew_join_by_counts,
    fits_broadcast,
    grid_join,
    lookup,
    save_with_key_counts,
)
from chronocite.plans.lineage import (
    save,
    save_bucketed,
    save_to,
    scratch_scope,
    shared_folder,
)
from chronocite.plans.rows import number_rows, repeat_rows
from chronocite.queries import degrees, growth, runs
from chronocite.queries.inputs import whole_graph
from tests.builders import make_dated_graph, settings, get_shuffle_columns
from tests.compare import assert_rows_equal


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def exists_on_disk(saved):
    return Path(urlparse(saved.folder).path).exists()


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def measure_partition_skew(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return sum(partition_sizes), max(partition_sizes) / sum(partition_sizes)


def test_save_writes_to_shared_folder_and_collects_metrics(spark):
    saved = save(spark.range(10), total="sum(id)")
    assert (saved.rows, saved.metrics) == (10, {"total": 45})
    assert saved.folder.startswith(shared_folder(spark)) and exists_on_disk(saved)
    saved.discard()
    assert not exists_on_disk(saved)


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went down")

    saved = save(
        spark.range(100_000).mapInArrow(fail_first_attempt, "id bigint"),
        total="sum(id)",
    )
    assert saved.rows == saved.table.count() == 100_000
    assert saved.metrics["total"] == sum(range(100_000))


def test_only_scratch_tables_can_be_discarded(spark, tmp_path):
    saved = save_to(spark.range(1), str(tmp_path / "kept"))
    with pytest.raises(ValueError, match="not a scratch table"):
        saved.discard()
    assert exists_on_disk(saved)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer = save(spark.range(1))
    with scratch_scope(spark):
        inner = save(outer.table)
    assert exists_on_disk(outer) and not exists_on_disk(inner)


def test_graph_first_used_in_scratch_scope_is_usable_after_exit(spark):
    graph = make_dated_graph(spark, [(1, 2)])
    with scratch_scope(spark):
        graph.links()
    assert_rows_equal(graph.links(), [(1, 2)])


def test_shared_folder_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///warehouse"
    )


def test_shared_folder_rejects_local_warehouse_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf=conf))


def test_bucketed_table_is_not_shuffled_in_join(spark, uncoalesced):
    saved = save_bucketed(
        spark.range(100).selectExpr("id", "'wide' AS payload"), ["id"], 4
    )
    joined_df = saved.table.join(spark.range(0, 200, 2), "id")
    assert get_shuffle_columns(joined_df) == [["id"]] and (
        saved.rows,
        joined_df.count(),
    ) == (100, 50)


def test_skew_join_splits_hot_key_using_exact_counts(spark, uncoalesced):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    key_counts = save_with_key_counts(
        df.groupBy("key").count().selectExpr("*", "count AS uses")
    )
    total, largest_share = measure_partition_skew(
        skew_join_by_counts(df, key_counts, "key")
    )
    assert total == 3000 and largest_share < 0.2


@pytest.mark.parametrize(("most_words", "most_rows"), [(1, 5000), (2**21, 205)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    df = spark.range(5000).selectExpr(
        "int(nullif(id, 4999)) AS a", "4999 - nullif(id, 0) AS b"
    )
    filtered_df = bloom.bloom_filter_rows(df, ["a", "b"], save(spark.range(100)))
    assert (
        filtered_df.where("a < 100 OR b < 100").count()
        == 200
        <= filtered_df.count()
        <= most_rows
    )


def test_fits_broadcast_accounts_for_array_contents(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert limits.broadcast_threshold_bytes(spark) == 2**20
        assert fits_broadcast(save(spark.range(3)))
        assert not fits_broadcast(
            save(spark.range(3).selectExpr("array_repeat(id, 100000) ids"))
        )


@pytest.mark.parametrize(
    ("how", "expected"), [("inner", 5000), ("left", 6000), ("semi", 5000)]
)
def test_lookup_spreads_hot_key_across_partitions(spark, uncoalesced, how, expected):
    df = spark.range(6000).selectExpr("if(id < 3000, 0, id) AS key", "id")
    joined_df = lookup(df, save(spark.range(5000).toDF("key")), ["key"], how)
    count, largest_share = measure_partition_skew(joined_df)
    assert count == expected and largest_share < 0.25


def test_grid_join_spreads_single_key_across_partitions(spark, uncoalesced):
    left_df = spark.range(90).selectExpr("0 AS key", "id AS a")
    joined_df = grid_join(
        left_df, spark.range(70).selectExpr("0 AS key", "id AS b"), ["key"]
    )
    assert measure_partition_skew(joined_df)[1] < 0.25
    assert_rows_equal(joined_df, [(0, a, b) for a in range(90) for b in range(70)])


def test_adjacency_spreads_hub_across_partitions(spark, uncoalesced):
    with Adjacency(
        spark.range(200).selectExpr("0L AS paper_id", "id AS neighbor")
    ) as adjacency:
        count, largest_share = measure_partition_skew(
            adjacency.send(spark.range(2).toDF("paper_id"))
        )
    assert count == 200 and largest_share < 0.3


def test_number_rows_numbers_skewed_key_across_partitions(spark, uncoalesced):
    df = spark.range(900).selectExpr(
        "if(id < 800, 0, id DIV 10) AS key", "-id AS value"
    )
    expected = [
        (0, -n, 800 - n) if n < 800 else (n // 10, -n, 10 - n % 10) for n in range(900)
    ]
    numbered_df = number_rows(df, ["key"], ["value"], "number")
    assert_rows_equal(numbered_df, expected)
    assert measure_partition_skew(numbered_df.where("number > 0"))[1] < 0.5


def test_repeat_rows_spreads_large_repeat_count_across_partitions(spark, uncoalesced):
    df = spark.range(2).selectExpr("id", "1 + 2000 * id AS times")
    count, largest_share = measure_partition_skew(repeat_rows(df, "times", most=2001))
    assert count == 2002 and largest_share < 0.25


def test_year_range_filter_is_pushed_down_to_parquet_scan(spark, sample, capsys):
    plan = get_explain_output(growth.densification_series(spark, sample), capsys)
    assert "GreaterThanOrEqual(pub_date,1992-01-01)" in plan
    for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert node not in plan


def test_invalid_citations_are_filtered_at_scan_before_salting(
    spark, awkward, as_if_large, capsys
):
    plan = get_explain_output(whole_graph(spark, awkward).links(), capsys)
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert plan.index("NOT (src#") < plan.index("SPARK_PARTITION_ID")


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, sample, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" not in get_explain_output(
            growth.densification_series(spark, sample), capsys
        )


def test_most_cited_applies_partial_limit_before_shuffle(spark, sample, capsys):
    assert "row_number(), 10, Partial" in get_explain_output(
        degrees.most_cited_by_year(spark, sample), capsys
    )


def test_effective_diameters_from_runs_shuffles_once(spark, sample, capsys):
    plan = get_explain_output(runs.effective_diameters_from_runs(spark, sample), capsys)
    assert plan.count(") Exchange") == 1


@pytest.mark.parametrize(
    "value",
    [
        "array(repeat('x', 8000), NULL)",
        "array(sequence(1L, 1000L), NULL)",
        "array(named_struct('words', array(repeat('x', 8000))), NULL)",
        "array_repeat(named_struct('start', id, 'end', id), 250)",
        "map('key', repeat('x', 8000), 'other', NULL)",
    ],
)
def test_size_bytes_includes_nested_values(spark, value):
    df = spark.range(2).selectExpr(f"if(id = 0, {value}, NULL) AS item")
    assert 8000 <= save(df).size_bytes < 8400
