"""Pregel-style iterative message passing over a large graph stored as arrays.

Papers are hashed into vertex partitions (``cell``) and edges into edge blocks (``sheaf``). Each
covers about ``taskRows`` edges and is one row of a bucketed table. A superstep joins a partition's
values to its edge blocks and shuffles one message batch from each block to each partition, so an
edge costs array operations rather than a joined row. A hub's edges span many blocks, and messages
to a hub are combined within each block before the shuffle.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chronocite.kernels import relay as kernel
from chronocite.kernels.relay import Report, Rule
from chronocite.plans import limits
from chronocite.plans.joins import fits_broadcast
from chronocite.plans.lineage import Saved, prompt_shuffle_cleanup, save, save_bucketed
from chronocite.plans.rows import aggregate, union_all

# Messages from this many supersteps are compacted into one table, and their states are deleted.
_PASSES_HELD = 24
# Processing a vertex partition is faster than launching a task, so a task handles about this many.
_CELLS_PER_TASK = 16


class MessagePassingResult(NamedTuple):
    """All ``sent`` messages, the total of each superstep, and whether the run converged."""

    sent: DataFrame
    totals: list[float]
    is_finished: bool


def should_use_message_passing(links: Saved) -> bool:
    """Return whether ``links`` is too large both for a single task and for a broadcast."""
    return links.rows > limits.task_rows(
        links.table.sparkSession
    ) and not fits_broadcast(links)


class MessagePassingGraph:
    """A partitioned graph built from ``rows`` directed edges ``(paper_id, neighbor)``.

    ``arcs`` should be cheap to read twice. If ``num_layers`` is above 1, the zero-based ``layer``
    column identifies separate graphs of roughly equal size.
    """

    def __init__(self, arcs: DataFrame, rows: int, num_layers: int = 1) -> None:
        spark = arcs.sparkSession
        self._layers = num_layers
        partitions_per_layer = math.ceil(
            limits.uncapped_task_count(spark, rows) / num_layers
        )
        self._cell_count = partitions_per_layer * num_layers
        self._buckets = limits.bucket_count(spark, self._cell_count // _CELLS_PER_TASK)

        def partition_sql(id_col: str) -> str:
            return f"int(pmod(xxhash64({id_col}), {partitions_per_layer}) * {num_layers} + layer)"

        layer_expr = "int(layer)" if num_layers > 1 else "0 AS layer"
        arcs = arcs.selectExpr("bigint(paper_id)", "bigint(neighbor)", layer_expr)
        assigned = arcs.selectExpr("*", f"{partition_sql('paper_id')} AS cell")
        block_count_expr = (
            f"greatest(int(round(count(1) / {limits.task_rows(spark)})), 1)"
        )
        self._parts = save(
            aggregate(assigned, ["cell"], parts=block_count_expr), most="max(parts)"
        )
        block_id_expr = (
            f"cell + {self._cell_count} * pmod(hash(neighbor), parts) AS sheaf"
        )
        partitioned = (
            assigned.join(F.broadcast(self._parts.table), "cell")
            .selectExpr(block_id_expr, "paper_id", "neighbor")
            .repartition(2 * self._cell_count, "sheaf")
            .selectExpr(
                "*",
                f"sheaf % {self._cell_count} AS cell",
                f"sheaf % {num_layers} AS layer",
            )
        )
        with prompt_shuffle_cleanup(spark):
            self._number(
                partitioned.selectExpr(
                    "* EXCEPT (layer)", f"{partition_sql('neighbor')} other_cell"
                )
            )

    def run(self, rule: Rule, most_passes: int | None = None) -> MessagePassingResult:
        """Apply ``rule`` until no paper sends a message, for at most ``most_passes`` supersteps."""
        partitions = self._by(self._cells, "cell")
        next_state = partitions.applyInArrow(
            lambda vertices: kernel.begin(rule, vertices), kernel.STATE
        )
        metrics = {"sending": "sum(sending)", "total": "coalesce(sum(total), 0)"}
        totals, states, compacted = [], {}, []
        with prompt_shuffle_cleanup(next_state.sparkSession):
            while True:
                superstep = len(totals)
                states[superstep] = state = save_bucketed(
                    next_state, ["cell"], self._buckets, **metrics
                )
                totals.append(state.metrics["total"])
                if not state.metrics["sending"] or superstep == most_passes:
                    is_finished = not state.metrics["sending"]
                    return MessagePassingResult(
                        union_all([*compacted, _get_sent_messages(states)]),
                        totals,
                        is_finished,
                    )
                if len(states) > _PASSES_HELD:
                    old_states = {step: states.pop(step) for step in list(states)[:-1]}
                    compacted.append(save(_get_sent_messages(old_states)).table)
                    for old_state in old_states.values():
                        old_state.discard()
                next_state = self.after_pass(rule, state.table)

    def after_pass(self, rule: Rule, state: DataFrame) -> DataFrame:
        """Advance ``state`` by one superstep. A partition's first edge block shares its bucket."""
        active = state.where("sending > 0")
        payload_cols = ("senders AS active", "values")
        colocated = active.selectExpr("cell AS sheaf", *payload_cols)
        joined_blocks = [
            self._first_sheaves.join(colocated.hint("shuffle_hash"), "sheaf")
        ]
        if self._further_sheaves is not None:
            skewed = active.join(
                F.broadcast(self._parts.table.where("parts > 1")), "cell"
            )
            block_ids = f"transform(sequence(1, parts - 1), part -> cell + {self._cell_count} * part)"
            replicated = skewed.selectExpr(
                f"explode({block_ids}) AS sheaf", *payload_cols
            )
            replicated = replicated.repartition(self._buckets, "sheaf").hint(
                "shuffle_hash"
            )
            joined_blocks.append(self._further_sheaves.join(replicated, "sheaf"))
        send = partial(kernel.send, rule.combine)
        messages = union_all(
            blocks.mapInArrow(send, kernel.MAIL) for blocks in joined_blocks
        )
        cogrouped = (
            state.select("cell", "kept")
            .groupBy("cell")
            .cogroup(self._by(messages, "cell"))
        )
        return cogrouped.applyInArrow(
            lambda vertex_state, incoming: kernel.receive(rule, vertex_state, incoming),
            kernel.STATE,
        )

    def report(
        self, result: MessagePassingResult, report_fn: Report, columns: str
    ) -> DataFrame:
        """Build ``(layer, paper_id, *columns)`` from sent messages, for each paper with an edge."""
        cogrouped = self._by(self._cells, "cell").cogroup(self._by(result.sent, "cell"))
        papers = cogrouped.applyInArrow(
            lambda vertices, messages: kernel.conclude(report_fn, vertices, messages),
            f"cell int, paper_id bigint, {columns}",
        )
        return papers.selectExpr(f"cell % {self._layers} AS layer", "* EXCEPT (cell)")

    def _number(self, arcs: DataFrame) -> None:
        """Build the edge blocks and resolve their paper ids to indices in the vertex partitions."""
        raw_blocks = save(
            arcs.groupBy("sheaf").applyInArrow(kernel.gather, kernel.LOOSE_SHEAF)
        )
        id_lists = raw_blocks.table.selectExpr(
            "sheaf", "inline(arrays_zip(cells, papers)) (cell, papers)"
        )
        partitions = save(
            self._by(id_lists, "cell").applyInArrow(kernel.enroll, kernel.CELL)
        ).table
        indices = partitions.selectExpr(
            "cell", "inline(arrays_zip(sheaves, places)) (sheaf, places)"
        )
        unindexed = raw_blocks.table.select("sheaf", "senders", "targets")

        def index_blocks(condition: str) -> DataFrame:
            blocks, block_indices = (
                self._by(df.where(condition), "sheaf") for df in (unindexed, indices)
            )
            indexed = blocks.cogroup(block_indices).applyInArrow(
                kernel.bind, kernel.SHEAF
            )
            return save_bucketed(indexed, ["sheaf"], self._buckets).table

        is_first = f"sheaf < {self._cell_count}"
        self._first_sheaves = index_blocks(is_first)
        self._further_sheaves = (
            index_blocks(f"NOT {is_first}") if self._parts.metrics["most"] > 1 else None
        )
        self._cells = partitions.select("cell", "papers")
        raw_blocks.discard()

    def _by(self, rows: DataFrame, key: str) -> GroupedData:
        return rows.repartition(self._buckets, key).groupBy(key)


def _get_sent_messages(states: dict[int, Saved]) -> DataFrame:
    """Return the messages ``(passes, cell, senders, values)`` sent in the given supersteps."""
    return union_all(
        state.table.where("sending > 0").selectExpr(
            f"{step} passes", "cell", "senders", "values"
        )
        for step, state in states.items()
    )
