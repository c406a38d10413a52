"""Pack pairs of papers before a shuffle, then sort and deduplicate them afterwards."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from chronocite.kernels.numbering import loads
from chronocite.kernels.packing import pack_by_key, find_run_starts, unpack_all

PAIRS_SCHEMA = "src bigint, dst bigint, bits bigint"
PACKED_PAIRS_SCHEMA = "share int, pairs binary"

_COLUMNS = ["src", "dst", "bits"]
_OUTPUT_BATCH_ROWS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def wrap(
    shares: int,
    borders: np.ndarray | None,
    rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of about ``rows`` pairs into ``PACKED_PAIRS_SCHEMA`` rows.

    Pairs are range-partitioned on ``src`` if ``borders`` is given, and otherwise hash-partitioned
    on ``src`` into ``shares`` partitions.
    """
    for chunk in loads(batches, rows):
        src, dst, bits = (chunk[name].to_numpy() for name in _COLUMNS)
        order = _argsort_pairs(src, dst)
        if borders is None:
            partition_ids = (
                src[order].view(np.uint64) * _HASH_MULTIPLIER >> 32
            ) % shares
            partition_ids = partition_ids.astype(np.min_scalar_type(shares))
            partition_order = np.argsort(partition_ids, kind="stable")
            order = order[partition_order]
            partition_ids = partition_ids[partition_order]
        else:
            partition_ids = np.searchsorted(borders, src[order])
        pairs = np.column_stack([src[order], dst[order], bits[order]])
        yield pa.record_batch(
            list(pack_by_key(partition_ids, pairs, ascending=2)), ["share", "pairs"]
        )


def unwrap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack a task's pairs into sorted ``PAIRS_SCHEMA`` rows, merging duplicates by bitwise OR."""
    pairs = [pairs for batch in batches for pairs in unpack_all(batch["pairs"])]
    if not pairs:
        return
    pairs = np.concatenate(pairs)
    pairs = pairs.take(_argsort_pairs(pairs[:, 0], pairs[:, 1]), axis=0)
    is_run_start = np.zeros(len(pairs), bool)
    is_run_start[find_run_starts(pairs[:, 0])] = is_run_start[
        find_run_starts(pairs[:, 1])
    ] = True
    starts = np.flatnonzero(is_run_start)
    columns = [
        pairs[starts, 0],
        pairs[starts, 1],
        np.bitwise_or.reduceat(pairs[:, 2], starts),
    ]
    yield from pa.table(columns, _COLUMNS).to_batches(_OUTPUT_BATCH_ROWS)


def _argsort_pairs(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Argsort by ``(src, dst)`` using unstable sorts, several times faster than ``np.lexsort``."""
    dst_order = np.argsort(dst)
    ranks = np.unique(src, return_inverse=True)[1][dst_order]
    return dst_order[np.sort(ranks << 32 | np.arange(len(src))) & 0xFFFFFFFF]
