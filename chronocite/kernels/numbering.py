"""Map the ids in a task's rows to dense array indices."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class VertexIndex(NamedTuple):
    """Dense index of the vertices in an edge list, ordered by group and id."""

    ids: np.ndarray  # paper id of each vertex
    rows: np.ndarray  # for each vertex, the row of one incident edge
    src: np.ndarray  # for each edge, the vertex indices of its endpoints
    dst: np.ndarray


def loads(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches into chunks, emitting each once it reaches ``rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield _drain_batches(buffer)
    if buffer:
        yield _drain_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` into chunks of about ``rows`` without splitting a group."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(map(len, buffer)) >= rows:
            key_matches = [
                batch[key].to_numpy() == buffer[-1][key][-1].as_py() for key in keys
            ]
            group_end = np.logical_and.reduce(key_matches).sum()
            if group_end < len(batch):
                yield pa.concat_batches([*buffer, batch[:group_end]])
                buffer, batch = [], batch[group_end:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def assign_group_ids(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a group id for each row, with one id per distinct combination of ``keys``."""
    group_ids = np.zeros(rows.num_rows, np.int64)
    for key in keys:
        values, codes = np.unique(rows[key].to_numpy(), return_inverse=True)
        group_ids = np.unique(group_ids * len(values) + codes, return_inverse=True)[1]
    return group_ids


def build_vertex_index(edges: pa.RecordBatch, group_ids: np.ndarray) -> VertexIndex:
    """Index the endpoints of ``edges``. The same id in two groups counts as two vertices."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    positions, ranks = _dense_rank(endpoints)
    if group_ids.any():
        ranks += np.tile(group_ids * len(positions), 2)
        positions, ranks = _dense_rank(ranks)
    return VertexIndex(
        endpoints[positions], positions % edges.num_rows, *np.split(ranks, 2)
    )


def build_keyed_batch(
    source: pa.RecordBatch, keys: Sequence[str], rows: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch from the ``keys`` of the given ``rows`` of ``source``, plus ``columns``."""
    return pa.record_batch({**{key: source[key].take(rows) for key in keys}, **columns})


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer so that rows are not held in memory twice."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct value, in ascending order, and each value's dense rank.

    ``np.unique`` does the same, but allocates several more copies of the values.
    """
    order = np.argsort(values)
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = np.diff(values[order])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32)
    ranks -= 1
    return order[is_run_start], ranks
