"""Find the connected components of the edges within one task."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa

from chronocite.kernels.numbering import (
    loads,
    assign_group_ids,
    build_vertex_index,
    build_keyed_batch,
)

_OUTPUT_BATCH_ROWS = 2**15


def nominate_leaders(
    batches: Iterable[pa.RecordBatch], by: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Label each paper with the paper that has the lowest random priority in its component.

    Components are computed separately for each chunk of about ``rows`` edges.
    """
    return chain.from_iterable(
        map(partial(_label_components, by=by), loads(batches, rows))
    )


def _label_components(
    links: pa.RecordBatch, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    ids, rows, src, dst = build_vertex_index(links, assign_group_ids(links, by))
    order = _random_edge_order(links, len(ids), src, dst)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids), dtype=rank.dtype)
    roots = order[find_component_roots(len(ids), rank[src], rank[dst])[rank]]
    degree = np.bincount(src, minlength=len(ids))
    degree += np.bincount(dst, minlength=len(ids))
    for start in range(0, len(ids), _OUTPUT_BATCH_ROWS):
        part = slice(start, start + _OUTPUT_BATCH_ROWS)
        columns = {
            "paper_id": ids[part],
            "label": ids[roots[part]],
            "degree": degree[part],
        }
        # Copy the slices so that output batches do not keep the whole chunk in memory.
        yield build_keyed_batch(
            links, by, rows[part], **{name: x.copy() for name, x in columns.items()}
        )


def _random_edge_order(
    links: pa.RecordBatch, size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    priorities = np.empty(size, np.int64)
    priorities[src], priorities[dst] = (
        links["src_draw"].to_numpy(),
        links["dst_draw"].to_numpy(),
    )
    return np.argsort(priorities).astype(np.int32)


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach each root to a lower one, then compress the paths."""
    root = np.arange(size, dtype=src.dtype)
    while src.size:
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root
