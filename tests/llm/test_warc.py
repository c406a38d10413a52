"""Test that pages round-trip through WARC archives and the reader detects corruption."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from chronocite.llm import queries, queries_sql
from chronocite.llm.warc import resolve_revisits, read_archives, write_archives
from chronocite.llm.warc_format import encode_record, format_digest, scan_records
from chronocite.plans.rows import create_small_df
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus

PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (page_id, "https://example.org/same", "<p>same</p>")
        for page_id in range(20, 60)
    ),
    (70, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (71, "https://example.org/é b\r\nWARC-Type: revisit", "<p>other</p>"),
]


def make_pages_df(spark, pages):
    return create_small_df(spark, pages, queries.SCHEMAS["pages"])


def record(payload: bytes) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": format_digest(payload)}
    return encode_record(headers, payload, level=6)


def make_corrupted_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(record(b"the middle")).replace(old, new))


@pytest.mark.parametrize("archive_bytes", [0, 2**27])
def test_pages_round_trip_for_any_archive_size(spark, tmp_path, archive_bytes):
    pages = [
        *PAGES,
        PAGES[-1],
        (None, "about:blank", "<p>same</p>"),
        (None, None, "nameless"),
    ]
    output_dir = str(tmp_path / "web archives")
    pages_df = with_conflicting_columns(make_pages_df(spark, pages))
    write_archives(pages_df, output_dir, archive_bytes=archive_bytes)
    records = resolve_revisits(read_archives(spark, output_dir))
    expected = [(page_id, html or "") for page_id, _, html in pages]
    assert_rows_equal(records.selectExpr("page_id", "string(payload)"), expected)
    assert records.where("page_id = 71").first().url == (
        "https://example.org/é%20b%0D%0AWARC-Type:%20revisit"
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Record-ID") == len(pages)
        and decompressed.count(b"<p>same</p>") == 1
    )


def test_duplicate_payload_is_stored_under_largest_page_id(
    spark, tmp_path, either_size
):
    corpus_dir = write_corpus(tmp_path, pages=PAGES)
    result = queries.archive_round_trip(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries_sql.ARCHIVE_ROUND_TRIP)
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = []
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_rows_equal(result, expected)


def test_archives_roll_over_on_hadoop_only_filesystem(spark, tmp_path):
    pages = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "hex(id) AS html"
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./data", tmp_path.as_uri()
    )
    write_archives(pages, "viewfs://crawl/data/out", archive_bytes=100_000)
    records = collect_sorted_rows(
        read_archives(spark, "viewfs://crawl/data/out").select("page_id")
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("out/*.warc.gz")]
    assert (
        records == list(zip(range(2000))) and len(sizes) > 5 and max(sizes) <= 100_000
    )


def test_reads_payloads_containing_gzip_magic_bytes(spark, tmp_path):
    payloads = [b"\x1f\x1f\x8b\x1f\x8b\x08" * count for count in (1, 0, 40_000, 2)]
    members = [encode_record({}, payload, level=0) for payload in payloads]
    (tmp_path / "stored.warc.gz").write_bytes(b"".join(members))
    offsets = [sum(map(len, members[:i])) for i in range(len(members))]
    result = read_archives(spark, str(tmp_path)).select("offset", "payload")
    assert_rows_equal(result, zip(offsets, payloads, strict=True))


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]
    write_archives(make_pages_df(spark, pages), f"{tmp_path}/out", revisit_bytes=3)
    revisits = read_archives(spark, f"{tmp_path}/out").where("record_type = 'revisit'")
    assert collect_sorted_rows(revisits.select("page_id")) == [(3,)]


def test_record_over_16_mib_is_valid_gzip(spark, tmp_path):
    pages = spark.range(0, 2, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "repeat('a', int(17000000 * (1 - id))) AS html"
    )
    write_archives(pages, f"{tmp_path}/out")
    sizes = read_archives(spark, f"{tmp_path}/out").selectExpr("octet_length(payload)")
    assert collect_sorted_rows(sizes) == [(0,), (17_000_000,)]


def test_record_offsets_are_correct_across_buffer_boundaries():
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 32_600, 200_000, 5)
    ]
    archive = b"".join(map(record, payloads))
    records = list(scan_records(io.BytesIO(archive)))
    assert [r.payload for r in records] == payloads
    assert all(archive[r.offset :].startswith(record(r.payload)) for r in records)


def test_parses_folded_headers_and_hex_digests():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nNote: a\r\n\tb\r\nwarc-block-digest: sha256:{digest}\r\nContent-Length: 2"
    (parsed,) = scan_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode()))
    )
    assert (parsed.headers["note"], parsed.payload) == ("a b", b"hi")


# Synthetic records, deliberately corrupted for this test.
@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (
            make_corrupted_record(b"the middle", b"the muddle"),
            "block-digest does not match",
        ),
        (
            make_corrupted_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload-digest",
        ),
        (
            make_corrupted_record(b"Block-Digest: sha1", b"Block-Digest: own"),
            "unknown algorithm",
        ),
        (make_corrupted_record(b"Length: 10", b"Length: 9"), "does not end where"),
        (
            make_corrupted_record(b"Length: 10", b"Length: 999999999999"),
            "does not end where",
        ),
        (
            make_corrupted_record(b"Length: 10", b"Length: ten"),
            "no valid Content-Length",
        ),
        (make_corrupted_record(b"WARC-Type: ", b""), "malformed header"),
        (make_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC version"),
        (record(b"the middle")[:-8] + bytes(8), "incorrect data check"),
        (b"stray bytes \x1f\x8b\x08 and more", "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_scan_reports_corrupt_record_once_and_continues(damaged, message):
    first, middle, last = scan_records(
        io.BytesIO(record(b"first") + damaged + record(b"last"))
    )
    assert (first.payload, last.payload) == (b"first", b"last")
    assert message in middle.error and middle.offset == len(record(b"first"))


def test_truncated_archive_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        record(b"whole") + record(b"cut short")[:-20]
    )
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    expected = [("whole", None), (None, "the archive ends inside a gzip member")]
    assert_rows_equal(permissive_df.selectExpr("string(payload)", "error"), expected)
    with pytest.raises(Exception, match="cut.warc.gz at byte"):
        read_archives(spark, str(tmp_path)).collect()
