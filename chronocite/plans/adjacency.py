"""Prepare a graph once for iterative message passing along its arcs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronocite.plans import limits
from chronocite.plans.joins import HotKeys, fits_broadcast
from chronocite.plans.lineage import Saved, save


class Adjacency:
    """Arcs ``(*by, paper_id, neighbor)``, prepared for repeated joins on ``paper_id``.

    The arcs are broadcast if their measured size is small enough. Otherwise they are partitioned,
    sorted and cached, so that each iteration shuffles only the messages and never the graph. Hot
    keys are salted across several partitions. Use as a context manager to release the arcs on exit.
    """

    def __init__(self, arcs: DataFrame | Saved, by: Sequence[str] = ()) -> None:
        self.by = tuple(by)
        self._key = ["paper_id", *by]
        self._hubs = None
        self._saved = saved = arcs if isinstance(arcs, Saved) else save(arcs)
        self.arcs = arcs = saved.table
        if fits_broadcast(saved):
            self._laid_out = F.broadcast(arcs)
            return
        self._hubs = HotKeys.find(arcs, self._key)
        if self._hubs:
            arcs = self._hubs.scatter(arcs, "_part")
            self._key = [*self._key, "_part"]
        partitioned_df = arcs.repartition(
            limits.task_count(arcs.sparkSession, saved.rows), *self._key
        )
        self._laid_out = partitioned_df.sortWithinPartitions(*self._key).persist()

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *error: object) -> None:
        self._laid_out.unpersist()
        self._saved.discard()

    def send(self, values: DataFrame) -> DataFrame:
        """Join each row of ``values`` to its paper's outgoing arcs, adding ``neighbor``."""
        if self._hubs:
            values = self._hubs.replicate(values, "_part")
        return values.join(self._laid_out, self._key).drop("_part")
