"""Count the later papers that cite a paper or its references, from compressed lists of pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from chronocite.kernels.numbering import loads
from chronocite.kernels.packing import pack_by_key, find_run_starts, unpack_all

# Bit flags in ``tie``: the later paper cites the paper, a hub that it cites, or another reference.
CITES, BY_HUB, BY_OTHER = 1, 2, 4
MESSAGE_SCHEMA = "cell int, pairs binary"
COUNTS_SCHEMA = "paper_id bigint, citing bigint, both bigint, sharing bigint"


def bundle(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Pack ``(cell, paper_id, later, tie)`` rows into ``MESSAGE_SCHEMA`` messages.

    Each chunk of about ``rows`` rows produces one message per destination partition.
    """
    return map(_build_messages, loads(batches, rows))


def count(letters: pa.Table) -> pa.Table:
    """Deduplicate one partition's pairs and aggregate them into ``COUNTS_SCHEMA`` rows."""
    papers, later_ids, flags = np.concatenate(unpack_all(letters["pairs"])).T
    ids, papers = np.unique_inverse(papers)
    pair_keys = papers * len(later_ids) + np.unique_inverse(later_ids).inverse_indices
    order = np.argsort(pair_keys)
    starts = find_run_starts(pair_keys[order])
    papers, flags = papers[order[starts]], np.bitwise_or.reduceat(flags[order], starts)
    cites = flags & CITES > 0
    masks = {
        "citing": cites,
        "both": cites & (flags != CITES),
        "sharing": flags & BY_OTHER > 0,
    }
    counts = {
        name: np.bincount(papers[mask], minlength=len(ids))
        for name, mask in masks.items()
    }
    return pa.table({"paper_id": ids, **counts})


def _build_messages(load: pa.RecordBatch) -> pa.RecordBatch:
    partition_ids, *pairs = (
        load[name].to_numpy() for name in ("cell", "paper_id", "later", "tie")
    )
    order = np.lexsort((pairs[0], partition_ids))
    partition_ids, packed = pack_by_key(
        partition_ids[order], np.column_stack([x[order] for x in pairs]), ascending=1
    )
    return pa.record_batch({"cell": partition_ids, "pairs": packed})
