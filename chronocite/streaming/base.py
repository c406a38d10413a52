"""Base class for streaming jobs: directory layout, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chronocite.plans.lineage import scratch_scope


class StreamJob(ABC):
    """A streaming job that writes to ``<folder>/store`` and checkpoints to ``<folder>/checkpoint``.

    After a failure, Spark replays the last micro-batch. Batch commits are atomic and idempotent,
    so every row is counted exactly once. No watermarks are used because reports can arrive weeks
    late and must not be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.store_root = f"{folder}/store"
        self._checkpoint = f"{folder}/checkpoint"

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query: trigger every ``interval`` if set, else process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Commit one micro-batch. A replayed batch has the same ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed micro-batch."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, f"batch-{batch_id}")
