"""Parquet files sorted by key, so that lookups can skip most non-matching data.

Pruning relies on three Parquet features: row group min/max statistics, a per-row-group Bloom filter
on the first key column, which rejects absent keys within the range, and page min/max statistics.
The writers also return each file's key range, so that whole files can be skipped without opening.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.plans import limits
from chronocite.plans.lineage import Saved
from chronocite.plans.rows import aggregate

MOST_FILES = 2**16
ROW_GROUP_ROWS = 2**15
PAGE_ROWS, RANGED_PAGE_ROWS = 2**8, 2**10
# Maximum number of keys collected for file pruning. Above this, only the min and max are used.
MOST_KEYS = 2**20
# A predicate lists up to MOST_POINTS keys, or else covers them with up to MOST_RANGES ranges.
MOST_POINTS, MOST_RANGES = 1024, 64
# Spark pushes longer IN lists down to Parquet in a form that prunes pages only by min and max.
_LIST_LENGTH = 10
_TESTS_PER_BRANCH = 4


class FileRange(NamedTuple):
    """The min and max key of a file. An empty name means it is the only file in its directory."""

    name: str
    low: int
    high: int


class RangePartitionedTable(NamedTuple):
    """Rows ordered within and across partitions, with long runs of the first key column."""

    table: DataFrame
    rows: int


@dataclass(frozen=True)
class ColumnRangeFilter:
    """Ascending ranges that cover a column's lookup values. Each is usually a single value."""

    column: str
    lows: np.ndarray
    highs: np.ndarray

    def reaches_into(self, file: FileRange) -> bool:
        """Return whether any of the ranges overlaps the key range of ``file``."""
        index = np.searchsorted(self.highs, file.low)
        return index < len(self.lows) and self.lows[index] <= file.high

    def condition(self) -> str:
        """Build a SQL predicate covering all lookup values that Spark can fully push to Parquet."""
        column = self.column
        if len(self.lows) <= MOST_POINTS and np.array_equal(self.lows, self.highs):
            literals = [f"{value}L" for value in self.lows.tolist()]
            chunks = (
                literals[i : i + _LIST_LENGTH]
                for i in range(0, len(literals), _LIST_LENGTH)
            )
            predicates = [
                (chunk[0], f"{column} IN ({', '.join(chunk)})") for chunk in chunks
            ]
        else:
            gaps = self.lows[1:].astype(float) - self.highs[:-1]
            split_indices = np.sort(np.argsort(-gaps)[: MOST_RANGES - 1])
            ranges = zip(
                self.lows[[0, *split_indices + 1]],
                self.highs[[*split_indices, -1]],
                strict=True,
            )
            predicates = [
                (f"{low}L", f"{column} >= {low}L AND {column} <= {high}L")
                for low, high in ranges
            ]
        return f"({_build_binary_search_predicate(column, predicates) if predicates else 'false'})"


def build_range_filters(keys: Saved, order: Sequence[str]) -> list[ColumnRangeFilter]:
    """Build range filters that cover ``keys`` on the integer sort columns ``order``.

    The first column always gets a filter. Later columns get one only if the total number of values
    stays small; they prune pages when a high-degree node has many rows with the same first column.
    """
    if keys.rows > MOST_KEYS:
        low, high = aggregate(
            keys.table, [], **build_key_range_metrics(order[0])
        ).first()
        return [
            ColumnRangeFilter(order[0], np.array([low or 0]), np.array([high or 0]))
        ]
    arrow_keys = keys.table.dropna().toArrow()
    filters = []
    for column in order[: arrow_keys.num_columns]:
        values = np.unique(arrow_keys[column].to_numpy()).astype(np.int64)
        if (
            not filters
            or len(values) + sum(len(f.lows) for f in filters) <= MOST_POINTS
        ):
            filters.append(ColumnRangeFilter(column, values, values))
    return filters


def write_sorted(rows: Saved, folder: str, key: Sequence[str]) -> list[FileRange]:
    """Write ``rows`` sorted by ``key`` and return the key range of each file.

    ``rows`` must carry the metrics defined by :func:`build_key_range_metrics`.
    """
    spark, first_col = rows.table.sparkSession, key[0]
    num_files = min(math.ceil(rows.rows / limits.task_rows(spark)), MOST_FILES)
    num_files = max(
        1, num_files, min(limits.core_count(spark), rows.rows // (4 * ROW_GROUP_ROWS))
    )
    partitioned_df = rows.table.coalesce(1)
    if num_files > 1:
        # Salt with a row hash so that a skewed key can be split across several files.
        partitioned_df = rows.table.repartitionByRange(
            num_files, *key, F.xxhash64(*rows.table.columns)
        )
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": PAGE_ROWS,
        # With dictionary encoding, reading a single page requires reading the whole dictionary.
        "parquet.enable.dictionary": False,
        f"parquet.bloom.filter.enabled#{first_col}": True,
        f"parquet.bloom.filter.expected.ndv#{first_col}": min(
            ROW_GROUP_ROWS, rows.rows // num_files + 1
        ),
        f"parquet.bloom.filter.fpp#{first_col}": 0.01 / MOST_POINTS,
    }
    partitioned_df.sortWithinPartitions(*key).write.options(**options).parquet(folder)
    if num_files > 1:
        return _get_file_ranges(rows.table, folder, first_col)
    low = rows.metrics["low"]
    high = rows.metrics["high"]
    return [FileRange("", low, high)] if isinstance(low, int) else []


def write_range_partitioned(
    rows: DataFrame, folder: str, key: Sequence[str]
) -> list[FileRange]:
    """Write a :class:`RangePartitionedTable`'s DataFrame with delta encoding and no shuffle.

    No Bloom filter is written: page statistics already limit the lookup of an absent key to at
    most one page.
    """
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": RANGED_PAGE_ROWS,
        "parquet.enable.dictionary": False,
        "parquet.writer.version": "v2",
    }
    rows.write.options(**options).parquet(folder)
    return _get_file_ranges(rows, folder, key[0])


def build_key_range_metrics(column: str) -> dict[str, str]:
    """Return the ``low`` (min) and ``high`` (max) aggregate expressions for a key column."""
    return {"low": f"min({column})", "high": f"max({column})"}


def _get_file_ranges(rows: DataFrame, folder: str, first: str) -> list[FileRange]:
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    file_keys_df = written_df.select("_metadata.file_name", first)
    ranges = aggregate(
        file_keys_df, ["file_name"], **build_key_range_metrics(first)
    ).collect()
    return [FileRange(*row) for row in ranges if isinstance(row[1], int)]


def _build_binary_search_predicate(
    column: str, predicates: list[tuple[str, str]]
) -> str:
    """Combine (min key, predicate) pairs into an OR, nested so each row evaluates only a few."""
    if len(predicates) <= _TESTS_PER_BRANCH:
        return " OR ".join(predicate for _, predicate in predicates)
    mid = len(predicates) // 2
    pivot = predicates[mid][0]
    left, right = (
        _build_binary_search_predicate(column, half)
        for half in (predicates[:mid], predicates[mid:])
    )
    return f"{column} < {pivot} AND ({left}) OR {column} >= {pivot} AND ({right})"
