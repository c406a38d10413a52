"""Write web pages as WARC archives, and read archives sequentially with verification."""

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronocite.llm.documents import to_utf8_bytes
from chronocite.llm.warc_format import (
    GZIP_MAGIC,
    encode_record,
    format_digest,
    scan_records,
)
from chronocite.plans.joins import lookup
from chronocite.plans.lineage import save, scratch_scope
from chronocite.plans.rows import aggregate
from chronocite.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Maximum rows written per archive. Each row is a bundle of complete gzip members.
_NUM_BUNDLES = 32
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_BATCH_BYTES = 2**22
# Make the text reader return a gzip file's raw bytes, split at each member's magic number.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting under the key used by Hadoop's shaded client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "lineSep": GZIP_MAGIC.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
}
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
    archive_bytes: int = 2**27,
) -> None:
    """Write one record per row of ``(page_id, url, html)`` to ``*.warc.gz`` in a new ``output_dir``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response record and the others as revisit records that refer to it.
    Duplicates of that row are also written as responses.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id omits the
    ``Page-ID`` header. Spaces and control characters in urls are percent-encoded. Other columns are
    ignored. An archive can exceed ``archive_bytes`` only if it contains individual records larger
    than 1/32 of that limit.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups = aggregate(
        payloads.where(F.octet_length("payload") >= revisit_bytes),
        ["content"],
        stored_in="max(page_id)",
        copies="count(1)",
    )
    with scratch_scope(spark):
        duplicates = save(payload_groups.where("copies > 1").drop("copies"))
        encode = partial(
            _encode_pages, date=date, level=level, size=archive_bytes // _NUM_BUNDLES
        )
        bundles = lookup(payloads, duplicates, ["content"], "left").mapInArrow(
            encode, "value binary"
        )
        # The text writer copies bytes unchanged, commits each task exactly once and supports any
        # file system. It requires a line separator, which supplies each bundle's final zero byte.
        writer = bundles.selectExpr("string(value)").write.option(
            "maxRecordsPerFile", _NUM_BUNDLES
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    for name in files.children(spark, output_dir):
        if name.endswith(".txt"):
            files.commit_path(
                spark, f"{output_dir}/{name}", f"{output_dir}/{name[:-4]}.warc.gz"
            )


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read WARC records from a file, directory or glob. Each file is read sequentially by one task.

    Columns: ``file, offset, record_id, record_type, page_id, url, payload_digest,
    refers_to_record, headers, payload, error``. Header names are lowercased. Checksums, lengths
    and digests are verified: a corrupt record fails the job if ``strict``, and otherwise produces a
    row with only ``file``, ``offset`` and ``error`` set.

    Spark streams the compressed bytes, so an archive can be of any size and on any supported file
    system. File names must end in ``.gz`` so that Spark treats them as non-splittable.
    """
    chunks = spark.read.options(**_PASSTHROUGH_CODEC_OPTIONS).text(path)
    file_chunks = chunks.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value)"
    )
    scan = partial(_scan_archives, strict=strict)
    records = file_chunks.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))
    return records.selectExpr(
        "file",
        "offset",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-payload-digest'] AS payload_digest",
        "headers['warc-refers-to'] AS refers_to_record",
        "headers",
        "payload",
        "error",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page's id as ``refers_to``.

    Both are null if the referenced response is not in ``records``.
    """
    records = save(records.drop("refers_to")).table
    revisits = records.where("record_type <=> 'revisit'")
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    join_key = ["refers_to_record"]
    referenced = save(
        responses.join(
            revisits.select(join_key).distinct(), join_key, "semi"
        ).dropDuplicates(join_key)
    )
    resolved = lookup(revisits.drop(*columns), referenced, join_key, "left")
    non_revisits = records.where("NOT record_type <=> 'revisit'")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _encode_pages(
    batches: Iterable[pa.RecordBatch], date: str, level: int, size: int
) -> Iterator[pa.RecordBatch]:
    bundle = bytearray()
    for page in (page for batch in batches for page in batch.to_pylist()):
        member = _encode_page(date, level, **page)
        if bundle and len(bundle) + len(member) > size:
            yield _to_record_batch(bundle)
            bundle = bytearray()
        bundle += member
    if bundle:
        yield _to_record_batch(bundle)


def _to_record_batch(members: bytearray) -> pa.RecordBatch:
    # A gzip member ends with the most significant byte of its uncompressed size, which is zero
    # below 16 MiB. If it is nonzero, append an empty member, which gzip readers skip.
    zero_terminated = members + _EMPTY_GZIP_MEMBER if members[-1] else members
    return pa.record_batch({"value": pa.array([zero_terminated[:-1]], pa.binary())})


def _encode_page(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    stored_in: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{content.hex()}').urn}>"

    is_revisit = stored_in not in (None, page_id)
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": format_digest(payload),
        "WARC-Refers-To": make_record_id(stored_in) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return encode_record(headers, block, level)


def _scan_archives(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    chunks = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (path, size), file_chunks in groupby(chunks, lambda row: row[:2]):
        if not path.endswith(".gz"):
            raise ValueError(f"{path} is not named like a gzip file")
        for record in scan_records(
            _restore_separators((row[2] for row in file_chunks), size)
        ):
            if strict and record.error:
                raise ValueError(f"{path} at byte {record.offset}: {record.error}")
            rows.append({"file": path, **record._asdict()})
            buffered_bytes += 1024 + len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _restore_separators(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Yield a file's ``size`` bytes, reinserting the separators stripped by the text reader."""
    for chunk in chunks:
        yield (restored := (chunk + GZIP_MAGIC)[:size])
        size -= len(restored)
