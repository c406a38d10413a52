"""A stream that crashes in the middle of a batch loses and doubles nothing."""

import pytest

from chronocite.queries import streams_sql
from chronocite.queries.inputs import early_graph, whole_graph
from chronocite.sources import files
from chronocite.sources.tables import SCHEMAS, read_table
from chronocite.streaming import citations, deliveries, feeds
from chronocite.streaming.deliveries import read_parquet_stream, read_text_stream
from tests.builders import failing, make_links_df, settings, watching, write_lines
from tests.compare import assert_matches_sql, assert_rows_equal


def make_dates_only_loader(graph):
    return lambda spark, tables: graph(spark, tables).with_citations(
        make_links_df(spark, [])
    )


def make_table_loader(name):
    return lambda spark, tables: read_table(spark, tables, name)


# For each job: what it starts from, the tables that it streams, and its expected result.
JOBS = {
    citations.CitationIngest: (
        [],
        ["citation_lines"],
        streams_sql.STREAM_CITATION_FILE_INGEST,
    ),
    citations.LiveDensification: (
        [make_dates_only_loader(whole_graph)],
        ["citations"],
        streams_sql.STREAM_DENSIFICATION,
    ),
    citations.LiveTwoHopPairs: (
        [make_dates_only_loader(early_graph)],
        ["citations"],
        streams_sql.STREAM_TWO_HOP_PATHS,
    ),
    citations.LiveComponents: (
        [make_table_loader("citations")],
        ["citation_feed"],
        streams_sql.STREAM_CONNECTED_COMPONENTS,
    ),
    feeds.FirstSeenLinks: ([], ["citation_feed"], streams_sql.STREAM_FIRST_SEEN_LINKS),
    feeds.DailyReports: ([], ["citation_feed"], streams_sql.STREAM_DAILY_REPORTS),
    feeds.LivePapersPerYear: (
        [make_table_loader("paper_dates")],
        ["paper_date_feed"],
        streams_sql.STREAM_PAPERS_PER_YEAR,
    ),
    feeds.ReportsWithDates: (
        [],
        ["citation_feed", "paper_date_feed"],
        streams_sql.STREAM_REPORTS_WITH_DATES,
    ),
}


@pytest.mark.parametrize("committed", [True, False])
@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_a_crash_around_a_commit(spark, awkward, tmp_path, kind, committed):
    starts_from, streamed, expected = JOBS[kind]
    for name in streamed:
        read_table(spark, awkward, name).repartition(2).write.parquet(
            str(tmp_path / name)
        )

    def new_job():
        return kind(
            spark,
            str(tmp_path / "job"),
            *(read(spark, awkward) for read in starts_from),
        )

    def catch_up(job):
        streams = [
            read_parquet_stream(spark, str(tmp_path / n), SCHEMAS[n], 1)
            for n in streamed
        ]
        job.start(*streams).awaitTermination()
        return job.result()

    doomed = new_job()
    with failing(files, "write_marker", afterwards=committed):
        catch_up(doomed)
    assert_matches_sql(catch_up(new_job()), awkward, expected)


def test_ingest_keeps_malformed_lines_with_their_positions(spark, tmp_path):
    # The damaged lines are made up for the test.
    deliveries = {
        "a.txt": ["# header", "1 2", " 1,2 "],
        "b.txt": ["1 2", ""],
        "c.txt": [],
    }
    job = citations.CitationIngest(spark, str(tmp_path / "job"))
    for name, lines in deliveries.items():
        write_lines(tmp_path / "inbox" / name, lines)
        job.start(read_text_stream(spark, str(tmp_path / "inbox"))).awaitTermination()
    assert_rows_equal(job.result(), [("a.txt", 2, 1, 2), ("b.txt", 1, 1, 2)])
    assert_rows_equal(job.rejected(), [("a.txt", 3, " 1,2 "), ("b.txt", 2, "")])


def test_a_large_delivery_is_read_in_splits_and_numbered_across_them(spark, tmp_path):
    write_lines(
        tmp_path / "inbox" / "big.txt", (f"{number} 7" for number in range(1, 3001))
    )
    job = citations.CitationIngest(spark, str(tmp_path / "job"))
    small_splits = settings(spark, {"spark.sql.files.maxPartitionBytes": 2000})
    with small_splits, watching(deliveries, "save") as saved:
        job.start(read_text_stream(spark, str(tmp_path / "inbox"))).awaitTermination()
    assert [table.rows for table in saved] == [3000, 10]
    assert_rows_equal(
        job.result(), [("big.txt", number, number, 7) for number in range(1, 3001)]
    )
