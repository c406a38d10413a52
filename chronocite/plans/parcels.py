"""Shuffle large numbers of paper pairs as sorted, compressed arrays instead of as rows."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from chronocite.kernels import parcels as kernel
from chronocite.plans import limits

_SAMPLED_ROWS_PER_TASK = 32


def partition_pairs(
    pairs: DataFrame, num_tasks: int, boundaries: np.ndarray | None = None
) -> DataFrame:
    """Deduplicate ``(src, dst)``, OR their ``bits`` together, and sort within each partition.

    Pairs go to ``num_tasks`` partitions by ``src``: by hash, or by range given ``boundaries``.
    """
    pack = partial(
        kernel.wrap, num_tasks, boundaries, limits.task_rows(pairs.sparkSession)
    )
    typed_pairs = pairs.selectExpr("bigint(src)", "bigint(dst)", "bigint(bits)")
    packed = typed_pairs.mapInArrow(pack, kernel.PACKED_PAIRS_SCHEMA).repartitionById(
        num_tasks, "share"
    )
    return packed.mapInArrow(kernel.unwrap, kernel.PAIRS_SCHEMA)


def sample_range_boundaries(pairs: DataFrame, rows: int, num_tasks: int) -> np.ndarray:
    """Estimate range partition boundaries on ``src``. Sampling affects balance, not results."""
    sample = pairs.select("src").sample(
        min(1.0, _SAMPLED_ROWS_PER_TASK * num_tasks / rows), seed=0
    )
    src_ids = np.sort(sample.toArrow()["src"].to_numpy())
    return (
        src_ids[np.arange(1, num_tasks) * len(src_ids) // num_tasks]
        if len(src_ids)
        else src_ids
    )
