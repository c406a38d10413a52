"""Merge-on-read upserts on plain Parquet: commits write only changed rows, and the latest wins.

Commits are written with :mod:`chronocite.sources.sorted_files`, so looking up a batch of keys
reads only the pages that contain them, and almost none for new keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.plans.joins import lookup
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import create_small_df, top_n_per_group, union_all
from chronocite.sources.commits import Commit, CommitLog
from chronocite.sources.sorted_files import (
    FileRange,
    RangePartitionedTable,
    build_key_range_metrics,
    build_range_filters,
    write_range_partitioned,
    write_sorted,
)

# Maximum number of segments per table that a reader has to merge; more triggers compaction.
MAX_PARTS = 16
# A segment with fewer rows than this per lookup key is scanned in full instead of being pruned.
PRUNED_ROWS_PER_KEY = 8


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema and primary key. A table without a key is append-only.

    Rows are looked up by ``key``, or by the ``found_by`` columns if there is no key.
    """

    schema: str
    key: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns of the table's files."""
        return self.key or self.found_by


@dataclass(frozen=True)
class _Segment:
    folder: str
    rows: int
    files: list[FileRange]  # empty unless the rows are sorted by an integer column


class KeyedStore:
    """A set of tables under ``root`` that are committed together atomically."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, TableSpec]
    ) -> None:
        self.spark = spark
        self._tables = tables
        self._log = CommitLog(spark, root)

    def has(self, label: str) -> bool:
        """Return whether a commit with this ``label`` exists."""
        return self._log.find(label) is not None

    def version(self) -> int:
        """Return the number of commits so far."""
        return len(self._log.commits())

    def read(self, name: str, keys: Saved | None = None) -> DataFrame:
        """Return the current rows of a table, optionally filtered to the given ``keys``.

        ``keys`` must be distinct, and its columns must be a prefix of the table's lookup columns.
        """
        return self._merge(name, self._parts(name), keys)

    def written_by(self, label: str, name: str) -> DataFrame:
        """Return the rows that the commit ``label`` wrote to a table."""
        return self._scan(name, [_get_segment(self._log.find(label), name).folder])

    def upsert(self, label: str, **changes: DataFrame | RangePartitionedTable) -> None:
        """Commit new or changed rows, one per key, to the named tables. Idempotent per label."""
        if self.has(label):
            return
        self._commit(label, changes)
        for name in changes:
            if len(self._parts(name)) > MAX_PARTS:
                self._fold(name)

    def _commit(
        self,
        label: str,
        changes: Mapping[str, DataFrame | RangePartitionedTable],
        replaces: int = 0,
    ) -> None:
        commit_dir = self._log.new_folder()
        segments = {
            name: self._write(name, rows, commit_dir) for name, rows in changes.items()
        }
        stats = {
            "rows": {name: segment.rows for name, segment in segments.items()},
            "files": {name: segment.files for name, segment in segments.items()},
        }
        self._log.commit(label, commit_dir, {**stats, "replaces": replaces})

    def _write(
        self, name: str, rows: DataFrame | RangePartitionedTable, commit_dir: str
    ) -> _Segment:
        spec = self._tables[name]
        path = f"{commit_dir}/{name}"
        schema = self._scan(name, []).schema
        if isinstance(rows, RangePartitionedTable):
            files = write_range_partitioned(rows.table.to(schema), path, spec.order)
            return _Segment(path, rows.rows, files)
        rows, files = rows.to(schema), []
        if spec.order:
            materialized = save(rows, **build_key_range_metrics(spec.order[0]))
            files = write_sorted(materialized, path, spec.order)
        else:
            materialized = save(rows)
            materialized.table.write.parquet(path)
        materialized.discard()
        return _Segment(path, materialized.rows, files)

    def _fold(self, name: str) -> None:
        """Compact recent segments into one, skipping old ones larger than all newer combined."""
        segments = self._parts(name)
        while len(segments) > 2 and segments[0].rows > sum(
            segment.rows for segment in segments[1:]
        ):
            del segments[0]
        self._commit(
            f"fold-{self.version()}", {name: self._merge(name, segments)}, len(segments)
        )

    def _parts(self, name: str) -> list[_Segment]:
        segments: list[_Segment] = []
        for commit in self._log.commits():
            if commit.notes["rows"].get(name):
                segments[len(segments) - commit.notes["replaces"] :] = [
                    _get_segment(commit, name)
                ]
        return segments

    def _merge(
        self, name: str, parts: list[_Segment], keys: Saved | None = None
    ) -> DataFrame:
        """Merge segments, keeping the latest row per key.

        The oldest segment is usually by far the largest, so it is only filtered, never ranked.
        """
        key_cols = list(self._tables[name].key)
        scans = self._scans(name, parts, keys)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows if keys is None else lookup(rows, keys, keys.table.columns, "semi")
            )

        if not key_cols or len(scans) < 2:
            return filter_by_keys(union_all(scans or [self._scan(name, [])]))
        base, *deltas = scans
        versions = union_all(
            scan.withColumn("_version", F.lit(n)) for n, scan in enumerate(deltas)
        )
        latest = top_n_per_group(
            filter_by_keys(versions), key_cols, "_version DESC", 1
        ).select(*base.columns)
        return latest.unionByName(filter_by_keys(base).join(versions, key_cols, "anti"))

    def _scans(
        self, name: str, parts: list[_Segment], keys: Saved | None
    ) -> list[DataFrame]:
        """Return one scan per segment, each containing a superset of its rows matching ``keys``."""
        scans, range_filters = [], None
        for segment in parts:
            if (
                keys is None
                or not segment.files
                or segment.rows < PRUNED_ROWS_PER_KEY * keys.rows
            ):
                scans.append(self._scan(name, [segment.folder]))
                continue
            range_filters = range_filters or build_range_filters(
                keys, self._tables[name].order
            )
            files = filter(range_filters[0].reaches_into, segment.files)
            scan = self._scan(name, [f"{segment.folder}/{file.name}" for file in files])
            scans.append(scan.where(" AND ".join(f.condition() for f in range_filters)))
        return scans

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self._tables[name].schema
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _get_segment(commit: Commit, name: str) -> _Segment:
    files = [FileRange(*file) for file in commit.notes.get("files", {}).get(name, [])]
    return _Segment(f"{commit.folder}/{name}", commit.notes["rows"][name], files)
