"""Randomize a citation graph into a null model that preserves each paper's yearly citation counts.

Citations with the same citing and cited years swap their cited papers. A swap is accepted only if
it creates no self-citation and no duplicate, so the graph is valid after every round, even where a
hub leaves few swaps possible.

Large graphs perform the same swaps with the array kernels in :mod:`chronocite.kernels.trades`.
Citations then stay in their buckets, and each round shuffles only compressed swap messages.
"""

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from chronocite.kernels import trades as kernel
from chronocite.plans import limits
from chronocite.plans.joins import lookup, summarize
from chronocite.plans.lineage import Saved, prompt_shuffle_cleanup, save, save_bucketed
from chronocite.plans.rows import aggregate, window_clause, create_small_df

ROUNDS = 8
# Approximate size of the random batches in which citations are paired. Each is sorted in one task.
LOT_ROWS = 2**14
# Swaps mostly fail for a paper with more than this share of its year pair's citations. Every other
# round pairs such citations only with each other, so that the rest mix regardless of hubs.
CROWDED_SHARE = 0.02

_YEARS = ["citing_year", "cited_year"]
# Memory used by one citation in the array kernels, measured in links.
_LINKS_PER_CITATION = 4


def rewire(references: DataFrame, seed: int = 0, rounds: int = ROUNDS) -> DataFrame:
    """Rewire distinct, dated ``references`` into ``(src, dst, citing_year, cited_year, new_dst)``.

    The result is deterministic for a given ``seed`` and set of references.
    """
    year_exprs = "src_year AS citing_year", "dst_year AS cited_year"
    rows = save(references.selectExpr("src", "dst", *year_exprs))
    flagged_df, pools = _assign_pools(rows)
    if _should_use_arrays(rows):
        return _BucketedCitations(flagged_df, pools, rows.rows).deal(seed, rounds)
    held_expr = "struct(dst AS new_dst, crowded, pool) AS held"
    pooled_df = lookup(flagged_df, pools, [*_YEARS, "crowded"])
    state = save(pooled_df.selectExpr("src", "dst", *_YEARS, "group", held_expr))
    for round_idx in range(rounds):
        proposals = save(
            _propose_swaps(
                state.table, f"{seed}L, {round_idx}", apart=round_idx % 2 == 1
            )
        )
        state.discard()
        state = save(_trade(proposals.table))
        proposals.discard()
    return state.table.select("src", "dst", *_YEARS, "held.new_dst")


def _assign_pools(rows: Saved) -> tuple[DataFrame, Saved]:
    """Return the citations with a ``crowded`` hub flag, and the ``pool`` and ``group`` sizes."""
    cited_df = summarize(rows, [*_YEARS, "dst"], citers="count(1)").table
    group_sizes = summarize(rows, _YEARS, group="count(1)")
    crowded_expr = f"citers > {CROWDED_SHARE} * group AS crowded"
    cited_df = save(
        lookup(cited_df, group_sizes, _YEARS).selectExpr("*", crowded_expr)
    ).table
    pools = save(aggregate(cited_df, [*_YEARS, "crowded", "group"], pool="sum(citers)"))
    hubs = save(cited_df.where("crowded").select(*_YEARS, "dst", "crowded"))
    return (
        lookup(rows.table, hubs, [*_YEARS, "dst"], "left").fillna(False, "crowded"),
        pools,
    )


def _should_use_arrays(rows: Saved) -> bool:
    """Return whether the citations exceed one task, have bigint ids, and fit one task per paper."""
    max_rows = limits.task_rows(rows.table.sparkSession)
    if rows.rows <= max_rows or {dtype for _, dtype in rows.table.dtypes[:2]} != {
        "bigint"
    }:
        return False
    return (
        aggregate(rows.table, ["src"], cites="count(1)")
        .where(f"cites > {max_rows}")
        .isEmpty()
    )


class _BucketedCitations:
    """Citations hash-partitioned into bucketed cells by citing paper, two pools per year pair."""

    def __init__(self, flagged_df: DataFrame, pools: Saved, rows: int) -> None:
        self._spark = spark = flagged_df.sparkSession
        self._count = limits.uncapped_task_count(spark, _LINKS_PER_CITATION * rows)
        self._buckets = limits.bucket_count(
            spark, limits.uncapped_task_count(spark, rows)
        )
        pool_id_expr = f"2 * (dense_rank() {window_clause([], ', '.join(_YEARS))} - 1) + int(crowded) AS pool"
        self._pools = save(
            pools.table.withColumnRenamed("pool", "size").selectExpr("*", pool_id_expr)
        )
        pooled_df = flagged_df.join(
            F.broadcast(self._pools.table), [*_YEARS, "crowded"]
        )
        cell_expr = f"int(pmod(xxhash64(src), {self._count})) AS cell"
        partitioned_df = pooled_df.selectExpr(
            cell_expr, "src", "dst", "pool"
        ).repartition(self._buckets, "cell")
        cells = partitioned_df.withColumn("new_dst", F.col("dst")).groupBy("cell")
        self._first = self._latest = self._save(
            cells.applyInArrow(kernel.gather, kernel.CELL)
        )
        self._returns = create_small_df(spark, [], kernel.MESSAGE_SCHEMA)

    def deal(self, seed: int, rounds: int) -> DataFrame:
        """Run the swap rounds and return the rewired citations, as described in :func:`rewire`."""
        with prompt_shuffle_cleanup(self._spark):
            for round_idx in range(rounds):
                self._trade(
                    self._round(f"{seed}L, {round_idx}", apart=round_idx % 2 == 1)
                )
        rewired_df = self._with_mail(self._returns).applyInArrow(
            kernel.spread, kernel.SWAP_SCHEMA
        )
        dated_df = rewired_df.join(F.broadcast(self._pools.table), "pool")
        return dated_df.select("src", "dst", *_YEARS, "new_dst")

    def _round(self, salt: str, apart: bool) -> kernel.SwapRound:
        """Plan a round's batches. The two pools of a group share batches unless ``apart``."""
        pools = self._pools.table.selectExpr(
            "pool", "size", "group", f"xxhash64({salt})"
        ).collect()
        pool_ids, pool_sizes, group_sizes, salts = np.array(pools).T
        owner_ids = pool_ids if apart else pool_ids & ~1
        batch_counts, batch_offsets = np.zeros((2, pool_ids.max() + 1), np.int64)
        batch_counts[owner_ids] = -(-(pool_sizes if apart else group_sizes) // LOT_ROWS)
        batch_offsets[pool_ids], batch_counts[pool_ids] = (
            np.cumsum(batch_counts) - batch_counts
        )[owner_ids], batch_counts[owner_ids]
        return kernel.SwapRound(int(salts[0]), batch_offsets, batch_counts, self._count)

    def _trade(self, swap_round: kernel.SwapRound) -> None:
        proposals_df = self._with_mail(self._returns).applyInArrow(
            lambda cell, messages: kernel.propose_swaps(swap_round, cell, messages),
            kernel.MESSAGE_SCHEMA,
        )
        matches_df = self._by(proposals_df, "market").applyInArrow(
            lambda messages: kernel.match_swap_partners(swap_round, messages),
            kernel.MESSAGE_SCHEMA,
        )
        resolved_df = self._with_mail(matches_df.union(self._returns)).applyInArrow(
            lambda cell, messages: kernel.resolve_swaps(swap_round, cell, messages),
            from_arrow_schema(kernel.SWAP_RESULT_SCHEMA),
        )
        previous, self._latest = self._latest, self._save(resolved_df)
        if previous is not self._first:
            previous.discard()
        replies_df = self._latest.reread().selectExpr(
            "inline(arrays_zip(partners, returns))"
        )
        self._returns = replies_df.selectExpr(
            "partners cell", "int(NULL) AS market", "returns rows"
        )

    def _with_mail(self, messages: DataFrame) -> PandasCogroupedOps:
        cells = self._latest.table
        if self._latest is not self._first:
            endpoints_df = self._first.table.select("cell", "ends")
            cells = endpoints_df.join(
                cells.select("cell", "held").hint("merge"), "cell"
            )
        return cells.groupBy("cell").cogroup(self._by(messages, "cell"))

    def _by(self, messages: DataFrame, key: str) -> GroupedData:
        return messages.repartition(self._buckets, key).groupBy(key)

    def _save(self, cells: DataFrame) -> Saved:
        return save_bucketed(cells, ["cell"], self._buckets)


def _propose_swaps(state_df: DataFrame, salt: str, apart: bool) -> DataFrame:
    """Pair citations at random and add each partner's cited paper as ``offered``."""
    size_col, kind_expr = ("held.pool", "held.crowded") if apart else ("group", "false")
    hashed_df = state_df.selectExpr("*", f"xxhash64({salt}, src, dst) AS draw")
    batch_key = f"struct({', '.join(_YEARS)}, {kind_expr} AS kind, pmod(draw, ceil({size_col} / {LOT_ROWS})) AS n)"
    window = window_clause(["lot"], "draw, src, dst")
    row_number = f"row_number() {window}"
    return hashed_df.selectExpr("*", f"{batch_key} AS lot").selectExpr(
        *state_df.columns,
        f"if({row_number} % 2 = 1, src, lag(src) {window}) AS trade_src",
        f"if({row_number} % 2 = 1, dst, lag(dst) {window}) AS trade_dst",
        f"if({row_number} % 2 = 1, lead(held) {window}, lag(held) {window}) AS offered",
    )


def _trade(proposals_df: DataFrame) -> DataFrame:
    """Apply the swaps whose two new citations neither exist nor are proposed by another swap."""
    swap_key = ["trade_src", "trade_dst"]
    stack_expr = (
        "stack(2, held.new_dst, false, offered.new_dst, true) AS (cited, is_new)"
    )
    candidates_df = aggregate(
        proposals_df.selectExpr("src", *swap_key, stack_expr),
        ["src", "cited"],
        is_free="count(1) = 1 AND bool_and(is_new)",
        **{name: f"max({name})" for name in swap_key},
    )
    valid_counts_df = aggregate(
        candidates_df.where("is_free AND src <> cited"), swap_key, free="count(1)"
    )
    return proposals_df.join(valid_counts_df, swap_key, "left").selectExpr(
        "src", "dst", *_YEARS, "group", "if(free = 2, offered, held) AS held"
    )
