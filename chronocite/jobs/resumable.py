"""Fault-tolerant hop plot job that checkpoints after every hop and resumes on restart."""

import hashlib
import itertools

from pyspark.sql import DataFrame, SparkSession

from chronocite.functions.bitsets import Bitsets
from chronocite.functions.coverage import YEARLY_STOP_RULE, StopRule
from chronocite.operators import frontier
from chronocite.operators.components import find_components
from chronocite.operators.edges import to_arcs
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.adjacency import Adjacency
from chronocite.plans.lineage import save_to, scratch_scope
from chronocite.plans.rows import create_small_df
from chronocite.sources import files
from chronocite.sources.commits import Commit, CommitLog
from chronocite.sources.outputs import to_single_sorted_partition

_EDGES_SCHEMA = "src bigint, dst bigint"
_PLOT_SCHEMA = "hops int, pairs bigint, cum_pairs bigint, coverage double"


class ResumableHopPlot:
    """Compute the hop plot of one snapshot, checkpointing progress to ``<folder>/progress``.

    The first commit stores the snapshot's edges and total pair count, so a resumed run does not
    re-read the inputs. Each later commit stores the BFS state and pair count for one hop.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: StopRule = YEARLY_STOP_RULE
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._log = CommitLog(spark, f"{folder}/progress")

    def run(
        self, graph: DatedGraph, pause_after: int | None = None
    ) -> DataFrame | None:
        """Resume from the last committed hop and return the plot written to ``<folder>/histogram``.

        If the search is still incomplete after hop ``pause_after``, stop there and return None.
        The output directory is tied to the graph's input files and years and to the stop rule;
        a run with different ones is rejected.
        """
        input_files = sorted({*graph.citations.inputFiles(), *graph.dates.inputFiles()})
        digest = hashlib.sha256("\n".join(input_files).encode()).hexdigest()
        job_signature = f"hop plot of {graph.years} in {len(input_files)} files ({digest}), {self._rule}"
        files.claim_folder(self._spark, self._folder, job_signature)
        with scratch_scope(self._spark):
            self._search(graph, pause_after)
        return self._write_once() if self._is_finished() else None

    def pairs_by_hop(self) -> list[int]:
        """Return the number of ordered pairs found at each completed hop, starting at hop 1."""
        return [commit.notes["pairs"] for commit in self._log.commits()[1:]]

    def _search(self, graph: DatedGraph, pause_after: int | None) -> None:
        initial_commit = self._log.find("start") or self._prepare(graph)

        def should_continue() -> bool:
            is_paused = (
                pause_after is not None and len(self.pairs_by_hop()) >= pause_after
            )
            return not is_paused and not self._is_finished()

        if should_continue():
            edges_df = self._spark.read.schema(_EDGES_SCHEMA).parquet(
                f"{initial_commit.folder}/links"
            )
            with Adjacency(to_arcs(edges_df)) as adjacency:
                while should_continue():
                    self._add_hop(adjacency)

    def _prepare(self, graph: DatedGraph) -> Commit:
        commit_dir = self._log.new_folder()
        components = find_components(graph.links())
        components.links.write.parquet(f"{commit_dir}/links")
        lanes_df = frontier.assign_lanes(
            components.members.table, ["label"]
        ).table.drop("label")
        state_df = frontier.init_search_state(
            lanes_df, Bitsets.for_sources(components.typical_size)
        )
        state_df.write.parquet(f"{commit_dir}/state")
        total_pairs = components.pair_totals().first().total_pairs or 0
        metadata = {"total_pairs": total_pairs, "state_schema": state_df.schema.toDDL()}
        return self._log.commit("start", commit_dir, metadata)

    def _add_hop(self, adjacency: Adjacency) -> None:
        commits = self._log.commits()
        reader = self._spark.read.schema(commits[0].notes["state_schema"])
        state_df = reader.parquet(f"{commits[-1].folder}/state")
        commit_dir = self._log.new_folder()
        next_state_df = frontier.advance(state_df, adjacency)
        checkpoint = save_to(
            next_state_df,
            f"{commit_dir}/state",
            pairs=f"sum({frontier.new_pair_count_sql(state_df)})",
        )
        self._log.commit(
            f"hop-{len(commits)}",
            commit_dir,
            {"pairs": checkpoint.metrics["pairs"] or 0},
        )

    def _total_pairs(self) -> int:
        return self._log.commits()[0].notes["total_pairs"]

    def _is_finished(self) -> bool:
        pair_counts = self.pairs_by_hop()
        total_pairs = self._total_pairs()
        return sum(pair_counts) == total_pairs or self._rule.stops(
            len(pair_counts), sum(pair_counts), total_pairs
        )

    def _write_once(self) -> DataFrame:
        histogram_path = f"{self._folder}/histogram"
        if not files.exists(self._spark, histogram_path):
            pair_counts = self.pairs_by_hop()
            total_pairs = self._total_pairs()
            hop_counts = zip(
                itertools.count(1), pair_counts, itertools.accumulate(pair_counts)
            )
            rows = [
                (hops, pairs, cum_pairs, cum_pairs / total_pairs)
                for hops, pairs, cum_pairs in hop_counts
            ]
            temp_dir = self._log.new_folder()
            to_single_sorted_partition(
                create_small_df(self._spark, rows, _PLOT_SCHEMA), "hops"
            ).write.parquet(temp_dir)
            files.commit_path(self._spark, temp_dir, histogram_path)
        return self._spark.read.schema(_PLOT_SCHEMA).parquet(histogram_path)
