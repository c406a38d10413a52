"""Stores apply changes atomically and idempotently."""

import random
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from chronocite import DatedGraph, Years
from chronocite.operators import snapshots
from chronocite.plans import limits
from chronocite.plans.lineage import save
from chronocite.plans.rows import create_small_df
from chronocite.queries import stores_sql
from chronocite.sources import files, sorted_files
from chronocite.sources.commits import CommitLog
from chronocite.sources.tables import SCHEMAS, read_table
from chronocite.stores import distances, keyed
from chronocite.stores.citations import CitationStore
from chronocite.stores.components import ComponentStore
from chronocite.stores.distances import DistanceStore
from chronocite.stores.increments import IncrementStore
from chronocite.stores.papers import PaperStore
from chronocite.stores.paths import PathStore
from tests import brute_force
from tests.builders import (
    TOY_CITATIONS,
    TOY_YEARS,
    make_chain,
    make_dated_graph,
    failing,
    get_file_mtimes,
    make_links_df,
    make_random_links,
    count_scanned_rows,
    settings,
    watching,
    attach_random_trees,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows


def test_commit_log_rejects_concurrent_writer(spark, tmp_path):
    first_log = CommitLog(spark, str(tmp_path))
    second_log = CommitLog(spark, str(tmp_path))
    first_log.commit("a", first_log.new_folder(), {})
    with pytest.raises(FileExistsError):
        second_log.commit("b", second_log.new_folder(), {})
    assert [commit.label for commit in second_log.commits()] == ["a"]


def test_compaction_merges_small_commits_without_rewriting_large_one(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    spec = keyed.TableSpec("id bigint, value bigint", key=("id",))
    store = keyed.KeyedStore(spark, str(tmp_path), {"rows": spec})
    store.upsert("load", rows=spark.range(50).selectExpr("id", "0L AS value"))
    initial_files = set(store.read("rows").inputFiles())
    for value in (1, 2, 3):
        changes_df = create_small_df(
            spark, [(0, value), (49 + value, value)], spec.schema
        )
        store.upsert(str(value), rows=changes_df)
    store.upsert("1", rows=create_small_df(spark, [(0, -1)], spec.schema))

    current_df = keyed.KeyedStore(spark, str(tmp_path), {"rows": spec}).read("rows")
    assert_rows_equal(
        current_df, [(0, 3), *((n, 0) for n in range(1, 50)), (50, 1), (51, 2), (52, 3)]
    )
    assert initial_files < set(current_df.inputFiles())
    assert len({path.rpartition("/")[0] for path in current_df.inputFiles()}) == 2


def deliver_to_papers(spark, root, loaded):
    store = PaperStore(spark, root)
    store.load(loaded.selectExpr("src AS paper_id", "DATE '1992-01-01' AS pub_date"))

    def withdraw_papers(links):
        changes = [
            (src, src, None, True, *[datetime(2003, 11, 1)] * 2) for src, _ in links
        ]
        store.apply(create_small_df(spark, changes, SCHEMAS["paper_date_feed"]))

    return withdraw_papers


def deliver_to_components(spark, root, loaded):
    store = ComponentStore(spark, root)
    store.load(loaded)
    return lambda links: store.add_citations(make_links_df(spark, links))


def deliver_to_paths(spark, root, loaded):
    store = PathStore(spark, root)
    store.add_links(loaded.selectExpr("1992 AS year", "*"))
    return lambda links: store.add_links(
        make_links_df(spark, links).selectExpr("1993 AS year", "*")
    )


parametrize_stores = pytest.mark.parametrize(
    "prepare", [deliver_to_papers, deliver_to_components, deliver_to_paths]
)


@parametrize_stores
def test_small_batch_scans_few_files(spark, tmp_path, prepare):
    initial_df = spark.range(0, 9000, 3).selectExpr("id AS src", "id + 1 AS dst")
    with settings(spark, {limits.TASK_ROWS: 200}):
        apply_batch = prepare(spark, str(tmp_path), initial_df)
        stored_files = set(tmp_path.rglob("*.parquet"))
        with watching(keyed.KeyedStore, "_scan") as scans:
            apply_batch([(3, 6)])
    scanned_files = {path for scan in scans for path in scan.inputFiles()}
    assert 0 < len(scanned_files) < len(stored_files) / 5 and stored_files < set(
        tmp_path.rglob("*.parquet")
    )


@parametrize_stores
def test_batch_of_scattered_new_ids_scans_few_rows(spark, tmp_path, prepare):
    initial_df = spark.range(0, 90_000, 3).selectExpr("id AS src", "id + 1 AS dst")
    apply_batch = prepare(spark, str(tmp_path), initial_df)
    with watching(keyed.KeyedStore, "_scans") as reads:
        apply_batch([(paper, paper + 3) for paper in range(2, 90_000, 300)])
    assert (
        sum(count_scanned_rows(scan) for scans in reads for scan in scans) < 30_000 / 5
    )


def test_merging_new_reports_scans_few_rows(spark, tmp_path):
    def make_reports_df(ids_df):
        columns = "id AS report_id", "id AS src", "xxhash64(id) AS dst"
        return ids_df.selectExpr(*columns).to(
            StructType.fromDDL(SCHEMAS["citation_feed"])
        )

    store = CitationStore(spark, str(tmp_path))
    with settings(spark, {limits.TASK_ROWS: 2000}):
        store.merge(make_reports_df(spark.range(0, 60_000, 2)))
        with watching(keyed.KeyedStore, "_scans") as reads:
            store.merge(make_reports_df(spark.range(1, 60_000, 120)))
    assert (
        len(reads) == 2
        and sum(count_scanned_rows(scan) for (scan,) in reads) < 60_000 / 20
    )
    assert store.edges().count() == 30_500


@pytest.fixture(scope="module")
def million_rows(spark, tmp_path_factory):
    spec = keyed.TableSpec("id bigint, value bigint", key=("id",))
    store = keyed.KeyedStore(
        spark, str(tmp_path_factory.mktemp("store")), {"rows": spec}
    )
    store.upsert(
        "load", rows=spark.range(-(10**6), 10**6, 2).selectExpr("id", "-id AS value")
    )
    store.upsert("change", rows=create_small_df(spark, [(0, 7)], spec.schema))
    return store


@pytest.mark.parametrize(
    ("keys", "most_keys"),
    [
        pytest.param(range(-(10**6), 10**6, 4000), 2**20, id="500 stored keys"),
        pytest.param(range(-(10**6) + 1, 10**6, 1954), 2**20, id="1024 new keys"),
        pytest.param(
            [n + n // 300 * 10**5 for n in range(-2700, 3600)], 2**20, id="clusters"
        ),
        pytest.param(range(-3000, 3000), 100, id="too many to fetch"),
        pytest.param([None], 2**20, id="null"),
    ],
)
def test_key_lookup_scans_under_a_fifth_of_rows(
    spark, million_rows, monkeypatch, keys, most_keys
):
    monkeypatch.setattr(sorted_files, "MOST_KEYS", most_keys)
    result_df = million_rows.read(
        "rows", save(create_small_df(spark, zip(keys), "id bigint"))
    )
    assert count_scanned_rows(result_df) < 10**6 / 5
    stored_keys = [
        key for key in keys if key is not None and key % 2 == 0 and key < 10**6
    ]
    assert_rows_equal(result_df, [(key, -key or 7) for key in stored_keys])


def test_hub_lookup_prunes_on_second_key_column(spark, tmp_path):
    spec = keyed.TableSpec("src bigint, dst bigint", key=("src", "dst"))
    store = keyed.KeyedStore(spark, str(tmp_path), {"rows": spec})
    store.upsert(
        "load", rows=spark.range(300_000).selectExpr("id % 2 * id AS src", "id AS dst")
    )
    lookup_keys = [(7, 7), *((0, dst) for dst in range(0, 300_000, 6000))]
    result_df = store.read(
        "rows", save(make_links_df(spark, [*lookup_keys, (7, 0), (0, None)]))
    )
    assert count_scanned_rows(result_df) < 300_000 / 20
    assert_rows_equal(result_df, lookup_keys)


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    spec = keyed.TableSpec("label bigint, id bigint", found_by=("label",))
    store = keyed.KeyedStore(spark, str(tmp_path), {"rows": spec})
    with settings(spark, {limits.TASK_ROWS: 500}):
        store.upsert(
            "load", rows=spark.range(4000).selectExpr("int(id >= 3000) AS label", "id")
        )
    result_df = store.read("rows", save(spark.range(1).toDF("label")))
    rows_per_file_df = store.read("rows").groupBy("_metadata.file_name").count()
    assert (
        result_df.count() == 3000
        and max(count for _, count in rows_per_file_df.collect()) < 750
    )


def capture_searched_sources(operation, *args):
    searched_ids = set()
    original_search = distances.DistanceSearch

    def record_sources(components, sources):
        searched_ids.update(row.paper_id for row in sources.collect())
        return original_search(components, sources)

    with mock.patch.object(distances, "DistanceSearch", record_sources):
        operation(*args)
    return searched_ids


def test_only_affected_sources_are_recomputed(spark, tmp_path):
    links = [
        *make_chain([*range(8), 0]),
        (0, 20),
        *make_chain([3, 30, 31, 32]),
        (5, 40),
    ]
    graph = make_dated_graph(
        spark, links, {p: 1992 + (p == 40) for link in links for p in link}
    )
    store = DistanceStore(spark, str(tmp_path))
    store.update(graph.through(1992))
    assert capture_searched_sources(store.update, graph) == {5, 40}
    papers_df = spark.range(50).toDF("paper_id")
    assert (
        capture_searched_sources(
            store.withdraw, papers_df.where("paper_id IN (20, 30)")
        )
        == set()
    )
    assert capture_searched_sources(
        store.withdraw, papers_df.where("paper_id = 1")
    ) == {7, 0, 2, 3}
    assert_rows_equal(
        store.distances(), recompute_distances(links, without={1, 20, 30})
    )


def recompute_distances(links, without):
    hops_by_pair = brute_force.distances(
        brute_force.neighbors(filter(without.isdisjoint, links))
    )
    return [(src, dst, hops) for (src, dst), hops in hops_by_pair.items() if src < dst]


@pytest.mark.parametrize("seed", [0, pytest.param(1, marks=pytest.mark.exhaustive)])
def test_distances_match_rebuild_after_each_change(spark, tmp_path, seed):
    rng = random.Random(seed)
    links = attach_random_trees(
        make_random_links(range(300), 380, seed), range(300, 400)
    )
    late_ids, withdrawn_ids = (set(rng.sample(range(400), size)) for size in (12, 25))
    graph = make_dated_graph(
        spark, links, {paper: 1992 + (paper in late_ids) for paper in range(400)}
    )
    store = DistanceStore(spark, str(tmp_path))
    store.update(graph.through(1992))
    store.update(graph)
    assert_rows_equal(store.distances(), recompute_distances(links, without=set()))
    store.withdraw(create_small_df(spark, zip(withdrawn_ids), "paper_id bigint"))
    assert_rows_equal(
        store.distances(), recompute_distances(links, without=withdrawn_ids)
    )


def test_withdraw_reports_longer_and_disconnected_pairs_and_is_idempotent(
    spark, tmp_path
):
    store = DistanceStore(spark, str(tmp_path))
    store.update(
        make_dated_graph(
            spark, [*make_chain([1, 2, 3, 4, 5, 1]), *make_chain([7, 8, 9]), (20, 21)]
        )
    )
    withdrawn_df = create_small_df(spark, [(5,), (8,), (8,), (99,)], "paper_id bigint")
    removed = [(1, 5, 1), (2, 5, 2), (3, 5, 2), (4, 5, 1), (7, 8, 1), (8, 9, 1)]
    changes = [(1, 4, 2, 3, "longer"), (7, 9, 2, None, "disconnected")]
    assert_rows_equal(
        store.withdraw(withdrawn_df),
        [*changes, *((*pair, None, "withdrawn") for pair in removed)],
    )
    remaining = [(a, b, b - a) for a in range(1, 5) for b in range(a + 1, 5)]
    assert_rows_equal(store.distances(), [*remaining, (20, 21, 1)])
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_rows(store.withdraw(withdrawn_df)) == []
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_reports_are_merged_exactly_once_across_crashes_and_redeliveries(
    spark, awkward, tmp_path
):
    feed_df = read_table(spark, awkward, "citation_feed")
    store = CitationStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward, "citations"))
    initial_edges = collect_sorted_rows(store.edges())
    with failing(files, "write_marker"):
        store.merge(feed_df)
    store = CitationStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.edges()) == initial_edges

    store.merge(feed_df.where("report_id % 2 = 1"))
    store.merge(feed_df)
    mtimes_before = get_file_mtimes(tmp_path)
    store.merge(feed_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(store.edges(), awkward, stores_sql.CITATION_STORE_MERGE)
    assert_rows_equal(
        store.rejected().groupBy("report_id").count(),
        [(5, 1), (6, 1), (7, 1), (None, 9)],
    )


def test_late_arriving_changes_do_not_overwrite_newer_ones(spark, awkward, tmp_path):
    feed_df = read_table(spark, awkward, "paper_date_feed")
    store = PaperStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward, "paper_dates"))
    store.apply(feed_df.where("change_id % 2 = 0"))
    store.apply(feed_df.where("change_id % 2 = 1"))
    mtimes_before = get_file_mtimes(tmp_path)
    store.apply(feed_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(store.papers(), awkward, stores_sql.PAPER_DATES_UPSERT)


def test_new_direct_link_shortens_stored_path(spark, tmp_path):
    store = PathStore(spark, str(tmp_path))
    for links in ([(1, 2)], [(2, 3), (3, 4)], [(1, 3)], [(1, 3), (1, 2)]):
        mtimes_before = get_file_mtimes(tmp_path)
        store.add_links(make_links_df(spark, links).selectExpr("1992 AS year", "*"))
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = [[1, 2], [1, 3], [1, 3, 4], [2, 3], [2, 3, 4], [3, 4]]
    assert [row[-1] for row in collect_sorted_rows(store.paths())] == expected


def test_update_writes_only_new_or_shorter_distances_and_is_idempotent(spark, tmp_path):
    years = dict.fromkeys([1, 2, 3, 4, 8, 9], 1992) | {5: 1993}
    graph = make_dated_graph(spark, [*make_chain([1, 2, 3, 4, 5, 1]), (8, 9)], years)
    store = DistanceStore(spark, str(tmp_path))
    store.update(graph.through(1992))
    changes = [
        (1, 4, 3, 2),
        (1, 5, None, 1),
        (2, 5, None, 2),
        (3, 5, None, 2),
        (4, 5, None, 1),
    ]
    assert_rows_equal(store.update(graph), changes)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(store.update(graph), changes)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(store.distances().groupBy("hops").count(), [(1, 6), (2, 5)])


def test_new_minimum_id_relabels_merged_components(spark, tmp_path):
    store = ComponentStore(spark, str(tmp_path))
    store.load(make_links_df(spark, [(5, 6), (7, 8), (20, 21)]))
    store.add_citations(
        make_links_df(spark, [(1, 6), (8, 1), (30, 31), (20, 21), (40, 40)])
    )
    assert_rows_equal(store.components(), [(1, 5, 20), (20, 2, 2), (30, 2, 2)])
    expected_members = [
        *((p, 1) for p in (1, 5, 6, 7, 8)),
        (20, 20),
        (21, 20),
        (30, 30),
        (31, 30),
    ]
    assert_rows_equal(store.members(), expected_members)


def test_write_overwrites_only_requested_year_partitions(spark, tmp_path):
    store = IncrementStore(spark, str(tmp_path))
    store.write(make_dated_graph(spark, TOY_CITATIONS, TOY_YEARS))
    mtimes_before = get_file_mtimes(tmp_path / "edge_year=1992")
    store.write(make_dated_graph(spark, [(222, 113)], TOY_YEARS), years=[1993, 1994])
    assert get_file_mtimes(tmp_path / "edge_year=1992") == mtimes_before
    assert_rows_equal(store.increment(1993), [(1993, 222, 113, 1)])
    assert store.snapshot(1994).count() == 5


def test_overwriting_year_joins_only_citations_with_endpoint_in_that_year(
    spark, tmp_path
):
    citations_df = spark.range(20_000).selectExpr(
        "id % 4000 AS src", "pmod(hash(id), 4000) AS dst"
    )
    dates_df = spark.range(4100).selectExpr(
        "id % 4000 AS paper_id", "int(1990 + id % 20) AS pub_year"
    )
    graph = DatedGraph(citations_df, dates_df, Years(1990, 2009))
    store = IncrementStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with mock.patch.object(
            snapshots, "lookup_ends", wraps=snapshots.lookup_ends
        ) as lookup_spy:
            store.write(graph, years=[2000])
    expected_count = citations_df.where("10 IN (src % 20, dst % 20)").count()
    assert lookup_spy.call_args.args[0].count() == expected_count < 20_000 / 9
    assert_rows_equal(
        store.read(),
        collect_sorted_rows(graph.weighted_citations().where("edge_year = 2000")),
    )
