"""Tighten the upper bounds on core numbers as far as one task's edges allow."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa

from chronocite.kernels.numbering import rebatch_by_group
from chronocite.kernels.relay import History, Papers, Rule, Turn

BOUNDS_SCHEMA = "degree bigint, bound bigint"


def make_core_number_program(ceiling: int) -> Rule:
    """Build the vertex program that lowers bounds from ``ceiling``, which no core number exceeds.

    For each *h* up to its bound, a paper stores its *support*: the number of neighbors whose bounds
    are at least *h*. Messages therefore only need to carry decreases, as (old, new) bound pairs.
    """
    return Rule(partial(_init_bounds, ceiling), _count_bound_updates, _update_bounds)


def last_bounds(papers: Papers, history: History) -> dict[str, np.ndarray]:
    """Return the ``BOUNDS_SCHEMA`` columns for each paper after applying all updates."""
    bound = papers.leaving.copy()
    for _, senders, updates in history:
        bound[senders] = updates[:, 1]
    return {"degree": papers.leaving, "bound": bound}


def settle_cells(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Tighten the bounds in a task's sorted partitions, about ``rows`` rows at a time."""
    return map(settle_bounds, rebatch_by_group(batches, ["bound", "cell"], rows))


def settle_bounds(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Lower each paper's bound until it has that many neighbors with an equal or higher bound.

    Each row represents ``weight`` neighbors of ``paper_id`` whose bound is ``offer``. If ``peer``
    differs from ``paper_id``, that neighbor is in the same partition and its current bound is used.
    """
    ids, first_rows, paper = np.unique(
        rows["paper_id"].to_numpy(), return_index=True, return_inverse=True
    )
    peer = np.searchsorted(ids, rows["peer"].to_numpy())
    fixed_bound = rows["offer"].to_numpy()
    weight = rows["weight"].to_numpy()
    old_bound = rows["bound"].to_numpy()[first_rows]
    bound = old_bound.copy()
    while True:
        neighbor_bound = np.where(peer == paper, fixed_bound, bound[peer])
        lacks_support = (
            np.bincount(paper, weight * (neighbor_bound >= bound[paper])) < bound
        )
        if not lacks_support.any():
            break
        selected = np.flatnonzero(lacks_support[paper])
        bound[lacks_support] = _compute_h_indexes(
            paper[selected], neighbor_bound[selected], weight[selected]
        )
    degree = np.bincount(paper, weight).astype(np.int64)
    return pa.record_batch(
        {"paper_id": ids, "degree": degree, "bound": bound, "before": old_bound}
    )


def _init_bounds(ceiling: int, papers: Papers) -> Turn:
    bound = np.minimum(papers.leaving, ceiling).astype(np.int32)
    support = np.repeat(
        papers.leaving.astype(np.min_scalar_type(papers.leaving.max())), bound
    )
    updates = np.column_stack([np.full_like(bound, ceiling), bound])
    return Turn(np.arange(len(bound)), updates, [bound, support])


def _update_bounds(
    kept: Sequence[np.ndarray], targets: np.ndarray, falls: np.ndarray
) -> Turn:
    old_bound, support = kept
    starts = np.cumsum(old_bound) - old_bound
    num_slots = len(support) + 1
    range_ends, range_starts = (
        np.bincount(
            starts[targets] + np.minimum(level, old_bound[targets]),
            falls[:, 2],
            num_slots,
        )
        for level in falls[:, :2].T
    )
    support -= np.cumsum((range_starts - range_ends)[:-1].astype(np.int64)).astype(
        support.dtype
    )
    is_supported = support > np.arange(len(support)) - np.repeat(starts, old_bound)
    changed, decrements = np.unique_counts(
        np.searchsorted(starts, np.flatnonzero(~is_supported), "right") - 1
    )
    bound = old_bound.copy()
    bound[changed] -= decrements
    return Turn(
        changed,
        np.column_stack([old_bound[changed], bound[changed]]),
        [bound, support[is_supported]],
    )


def _count_bound_updates(
    targets: np.ndarray, falls: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's distinct bound updates and the number of neighbors that sent each."""
    target_ranks = np.cumsum(np.diff(targets, prepend=targets[0]) > 0)
    width = int(falls.max()) + 1
    codes = np.ravel_multi_index(
        (target_ranks, *falls.T), (target_ranks[-1] + 1, width, width)
    )
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    return targets[first_rows], np.column_stack(
        [falls[first_rows], counts.astype(np.int32)]
    )


def _compute_h_indexes(
    paper: np.ndarray, bound: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return, in paper order, the largest h such that h neighbors have a bound of at least h."""
    order = np.lexsort((-bound, paper))
    paper = paper[order]
    bound = bound[order]
    weight = weight[order]
    starts = np.flatnonzero(np.diff(paper, prepend=-1))
    cum_weight = np.cumsum(weight)
    offsets = np.repeat(
        (cum_weight - weight)[starts], np.diff(starts, append=len(paper))
    )
    return np.maximum.reduceat(np.minimum(bound, cum_weight - offsets), starts)
