"""Count, in log space, the citation paths that end at each paper in a partition.

Each paper sends its count once, after receiving a count along every incoming edge. The superstep
in which it sends equals the length of its longest path.
"""

from collections.abc import Sequence

import numpy as np

from chronocite.kernels.packing import find_run_starts
from chronocite.kernels.relay import History, Papers, Rule, Turn

PATH_COUNTS_SCHEMA = "longest int, chains double"


def make_path_count_program() -> Rule:
    """Build the vertex program that counts paths. The graph must be acyclic."""
    return Rule(_init_path_counts, _logsumexp_by_target, _update_path_counts)


def counts(papers: Papers, history: History) -> dict[str, np.ndarray]:
    """Return the ``PATH_COUNTS_SCHEMA`` columns for each paper."""
    longest = np.zeros(len(papers.ids), np.int32)
    log_counts = np.zeros(len(papers.ids))
    for superstep, senders, values in history:
        longest[senders], log_counts[senders] = superstep, values
    return {"longest": longest, "chains": log_counts}


def _init_path_counts(papers: Papers) -> Turn:
    ready = np.flatnonzero(papers.entering == 0)
    has_partial = np.zeros(len(papers.ids), bool)
    return Turn(
        ready, np.zeros(len(ready)), [papers.entering, has_partial, np.zeros(0)]
    )


def _update_path_counts(
    kept: Sequence[np.ndarray], targets: np.ndarray, values: np.ndarray
) -> Turn:
    """Accumulate incoming counts, storing sums only for papers with some but not all inputs."""
    pending, has_partial, partial_sums = kept
    log_counts = np.full(len(pending), -np.inf)
    log_counts[has_partial] = partial_sums
    max_logs = log_counts.copy()
    np.maximum.at(max_logs, targets, values[:, 0])
    sums = np.bincount(targets, np.exp(values[:, 0] - max_logs[targets]), len(pending))
    received = np.bincount(targets, values[:, 1], len(pending)).astype(np.int64)
    active = np.flatnonzero(received)
    log_counts[active] = max_logs[active] + np.log(
        sums[active] + np.exp(log_counts[active] - max_logs[active])
    )
    pending -= received
    has_partial[active] = pending[active] > 0
    ready = active[pending[active] == 0]
    return Turn(
        ready, log_counts[ready], [pending, has_partial, log_counts[has_partial]]
    )


def _logsumexp_by_target(
    targets: np.ndarray, logs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target with its log-sum-exp and the number of contributing edges."""
    starts = find_run_starts(targets)
    max_logs = np.maximum.reduceat(logs, starts)
    edge_counts = np.diff(starts, append=len(logs))
    sums = np.add.reduceat(np.exp(logs - np.repeat(max_logs, edge_counts)), starts)
    return targets[starts], np.column_stack([max_logs + np.log(sums), edge_counts])
