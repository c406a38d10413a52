"""Truncate lineage by writing intermediate tables to the cluster's shared checkpoint directory.

A saved table survives executor loss, so a failure recomputes one iteration rather than the whole
loop. Metrics are collected during the write, which lets the next step choose a strategy from exact
sizes without another scan.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chronocite.sources.files import ScratchDirectory, qualify_path

# A saved table is read only after its write has returned, so it needs no _SUCCESS marker.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# By default, Parquet checks its buffer size only every 100 rows, which is too rare for wide rows.
_WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_spaces: dict[str, ScratchDirectory] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Saved:
    """A materialized table and the metrics collected while writing it."""

    table: DataFrame
    folder: str
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    def select(self, *expressions: str) -> "Saved":
        """Select a subset of the columns. The measured size remains an upper bound."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def where(self, condition: str) -> "Saved":
        """Filter the rows. The measured size remains an upper bound."""
        return replace(self, table=self.table.where(condition))

    def reread(self) -> DataFrame:
        """Read the saved columns as a new scan that Spark can distinguish from ``table``."""
        return self.table.sparkSession.read.schema(self.table.schema).parquet(
            self.folder
        )

    def discard(self) -> None:
        """Delete the files of a scratch table that will not be read again."""
        spark = self.table.sparkSession
        if self.folder:
            _get_scratch_space(spark).release(spark, self.folder)


def save(table: DataFrame, **metrics: str) -> Saved:
    """Write ``table`` to scratch space, computing the SQL aggregates ``metrics`` as it writes."""
    return save_to(table, scratch_folder(table.sparkSession, "table"), **metrics)


def save_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], **metrics: str
) -> Saved:
    """Save the table that ``build`` returns, then delete the intermediate tables it saved."""
    folder = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return save_to(build(), folder, **metrics)


def save_to(table: DataFrame, folder: str, **metrics: str) -> Saved:
    """Like :func:`save`, but write to ``folder``, which must not exist yet."""
    writer, observation = _create_observed_writer(table, metrics)
    writer.parquet(folder)
    return _saved(
        table.sparkSession.read.schema(table.schema).parquet(folder),
        folder,
        observation,
    )


def save_bucketed(
    table: DataFrame, key: Sequence[str], num_buckets: int, **metrics: str
) -> Saved:
    """Like :func:`save`, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so ``table`` should already be
    partitioned by ``key``. The catalog entry is needed only to declare the bucketing and is dropped
    before this returns.
    """
    spark = table.sparkSession
    table_name = f"chronocite_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, "table")
    writer, observation = _create_observed_writer(table, metrics)
    bucketed_writer = writer.options(**_WIDE_ROW_OPTIONS).bucketBy(num_buckets, *key)
    bucketed_writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, folder))
    saved_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _saved(saved_df, folder, observation)


def measure_table(table: DataFrame) -> Saved:
    """Measure an already stored table without writing it. It has no scratch files to discard."""
    row_count, size_bytes = table.selectExpr(*_size_metrics(table).values()).first()
    return Saved(table, "", row_count, size_bytes, {})


def read_saved_tables(parts: Sequence[Saved]) -> DataFrame:
    """Read any number of saved tables with the same schema in a single scan."""
    first_df = parts[0].table
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(part.folder for part in parts)
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that lasts until the scope or application ends."""
    return f"{_scratch_scope.get() or _get_scratch_space(spark).root}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables saved inside the block on exit, e.g. after a micro-batch."""
    folder = scratch_folder(spark, "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        _get_scratch_space(spark).release(spark, folder)


def releasing_scratch(job: Callable[..., Any]) -> Callable[..., Any]:
    """Wrap ``job(spark, ...)`` in a scratch scope. Its result must be read from its own output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Any:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files as soon as that step finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where that is unset, the warehouse folder.

    On a cluster a local warehouse is refused, since each machine would write to its own disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return folder.rstrip("/")


def _create_observed_writer(
    table: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrameWriter, Observation]:
    all_metrics = {**_size_metrics(table), **metrics}
    observation = Observation()
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in all_metrics.items()]
    return (
        table.observe(observation, *columns).write.options(**_WRITE_OPTIONS),
        observation,
    )


def _size_metrics(table: DataFrame) -> dict[str, str]:
    row_bytes = " + ".join(
        ["8L", *(_value_size_sql(f"`{f.name}`", f.dataType) for f in table.schema)]
    )
    return {"rows": "count(1)", "size_bytes": f"coalesce(sum({row_bytes}), 0)"}


def _saved(saved_df: DataFrame, folder: str, observation: Observation) -> Saved:
    metrics = dict(observation.get)
    return Saved(
        saved_df, folder, metrics.pop("rows"), metrics.pop("size_bytes"), metrics
    )


def _get_scratch_space(spark: SparkSession) -> ScratchDirectory:
    root = shared_folder(spark)
    return _scratch_spaces.get(root) or _scratch_spaces.setdefault(
        root, ScratchDirectory(spark, root)
    )


def _value_size_sql(column: str, kind: DataType) -> str:
    """Build SQL for a value's in-memory size in bytes, which compressed file sizes understate."""
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_size_sql(f"map_entries({column})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        item_size = _value_size_sql("item", kind.elementType)
        if item_size.isdecimal():
            return f"8 + coalesce(16 + {item_size}L * array_size({column}), 0)"
        return f"8 + coalesce(aggregate({column}, 16L, (so_far, item) -> so_far + {item_size}), 0)"
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({column}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_value_size_sql(f"{column}.`{f.name}`", f.dataType) for f in kind)]
        )
    return "8"
