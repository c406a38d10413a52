"""Streaming file sources, and backfills that replay stored tables through them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronocite.plans.joins import lookup
from chronocite.plans.lineage import save, scratch_folder
from chronocite.plans.rows import aggregate, window_clause
from chronocite.streaming.base import StreamJob


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in the ``inbox`` directory as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def read_text_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the text files arriving in ``inbox`` as a stream of ``(file_name, split, line)``.

    A large file is read by multiple tasks; ``split`` is the starting byte offset of a task's split.
    """
    lines_df = spark.readStream.text(inbox, lineSep="\n")
    split_expr = "_metadata.file_block_start AS split"
    return lines_df.selectExpr("_metadata.file_name", split_expr, "value AS line")


def add_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, line)`` for one micro-batch of :func:`read_text_stream`.

    Lines are numbered in read order within each split, then offset by the line count of the
    file's preceding splits.
    """
    split_keys = ["file_name", "split"]
    indexed_df = save(
        batch_df.selectExpr("*", "monotonically_increasing_id() AS place")
    ).table
    split_stats_df = aggregate(
        indexed_df, split_keys, last="max(place)", lines="count(1)"
    )
    offsets_df = split_stats_df.selectExpr(
        *split_keys,
        f"sum(lines) {window_clause(['file_name'], 'split')} - last AS shift",
    )
    joined_df = lookup(indexed_df, save(offsets_df), split_keys)
    return joined_df.selectExpr("file_name", "place + shift AS line_no", "line")


def run_backfill(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Backfill a new ``job`` from stored tables, one per input stream, and return its result.

    Every row is delivered exactly once, unmodified. The job starts from its checkpoint for each
    batch and stops afterwards, as it would in a scheduled run.
    """
    input_dirs = [scratch_folder(job.spark, "inbox") for _ in tables]
    batch_cols = [_assign_batch(table, num_batches) for table in tables]
    for batch_index in range(num_batches):
        streams = []
        for table, batch_col, input_dir in zip(
            tables, batch_cols, input_dirs, strict=True
        ):
            table.where(batch_col == batch_index).write.mode("append").parquet(
                input_dir
            )
            streams.append(read_parquet_stream(job.spark, input_dir, table.schema))
        job.start(*streams).awaitTermination()
    return job.result()


def _assign_batch(table: DataFrame, num_batches: int) -> Column:
    """Assign each row a batch index by ``received_at`` quantile, or by hash without that column."""
    if "received_at" not in table.columns:
        return F.pmod(F.xxhash64(*table.columns), F.lit(num_batches))
    arrival_expr = (
        "double(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at))"
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = table.selectExpr(f"{arrival_expr} AS arrival").approxQuantile(
        "arrival", probabilities, 0.01
    )
    return F.expr(
        " + ".join(
            ["0", *(f"int({arrival_expr} > {boundary}D)" for boundary in boundaries)]
        )
    )
