"""Citations partitioned by the year in which they enter the graph."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.snapshots import DatedGraph
from chronocite.sources.outputs import overwrite_year_partitions

_SCHEMA = "src bigint, dst bigint, weight bigint, edge_year int"


class IncrementStore:
    """``(edge_year, src, dst, weight)`` rows, partitioned by year for partition pruning."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def write(self, graph: DatedGraph, years: Iterable[int] | None = None) -> None:
        """Overwrite the partitions for ``years`` (default: all in ``graph``), keeping the rest."""
        years = list(graph.years if years is None else years)
        overwrite_year_partitions(
            graph.weighted_citations(years), self._root, years, "edge_year"
        )

    def read(self) -> DataFrame:
        """Return all stored citations."""
        citations = self._spark.read.schema(_SCHEMA).parquet(self._root)
        return citations.select("edge_year", "src", "dst", "weight")

    def snapshot(self, year: int) -> DataFrame:
        """Return the citations added up to and including ``year``."""
        return self.read().where(f"edge_year <= {year}")

    def increment(self, year: int) -> DataFrame:
        """Return the citations added in ``year``."""
        return self.read().where(f"edge_year = {year}")
