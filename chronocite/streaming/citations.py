"""Streaming jobs that ingest citations and update counts, two-hop paths and components."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.growth import densification, yearly_totals
from chronocite.operators.snapshots import BY_SNAPSHOT, DatedGraph
from chronocite.plans.rows import aggregate
from chronocite.sources import text
from chronocite.sources.tables import SCHEMAS
from chronocite.stores.components import ComponentStore
from chronocite.stores.keyed import KeyedStore, TableSpec
from chronocite.stores.paths import PathStore
from chronocite.streaming.base import StreamJob
from chronocite.streaming.deliveries import add_line_numbers


class CitationIngest(StreamJob):
    """Parse incoming text files or ``(file_name, line_no, line)`` rows and append their edges."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        tables = {
            "edges": TableSpec(
                "file_name string, line_no bigint, src bigint, dst bigint"
            ),
            "rejected": TableSpec(SCHEMAS["citation_lines"]),
        }
        self._store = KeyedStore(spark, self.store_root, tables)

    def apply(self, batch: DataFrame, label: str) -> None:
        lines = batch if "line_no" in batch.columns else add_line_numbers(batch)
        parsed = text.parse_text(lines, text.CITATION_FORMAT)
        self._store.upsert(label, edges=parsed.rows, rejected=parsed.rejected)

    def result(self) -> DataFrame:
        return self._store.read("edges")

    def rejected(self) -> DataFrame:
        """Return the raw malformed lines with their file names and line numbers."""
        return self._store.read("rejected")


class LiveDensification(StreamJob):
    """Maintain yearly node and edge counts as citations are added to ``graph``."""

    def __init__(self, spark: SparkSession, folder: str, graph: DatedGraph) -> None:
        super().__init__(spark, folder)
        series_spec = TableSpec(
            "snapshot_year int, nodes bigint, edges bigint", key=BY_SNAPSHOT
        )
        self._store = KeyedStore(spark, self.store_root, {"series": series_spec})
        self._store.upsert("start", series=densification(graph))
        self._graph = graph

    def apply(self, batch: DataFrame, label: str) -> None:
        new_edges = self._graph.with_citations(batch).weighted_citations()
        increments = new_edges.selectExpr(
            "edge_year AS snapshot_year", "0L nodes", "weight edges"
        )
        combined = self.result().unionByName(
            yearly_totals(increments, self._graph.years)
        )
        series = aggregate(
            combined, BY_SNAPSHOT, nodes="sum(nodes)", edges="sum(edges)"
        )
        self._store.upsert(label, series=series)

    def result(self) -> DataFrame:
        return self._store.read("series")


class LiveTwoHopPairs(StreamJob):
    """Maintain the pairs at most two hops apart as citations are added to ``graph``."""

    def __init__(self, spark: SparkSession, folder: str, graph: DatedGraph) -> None:
        super().__init__(spark, folder)
        self._paths = PathStore(spark, self.store_root)
        self._paths.add_links(graph.dated_links())
        self._graph = graph

    def apply(self, batch: DataFrame, label: str) -> None:
        self._paths.add_links(self._graph.with_citations(batch).dated_links())

    def result(self) -> DataFrame:
        return self._paths.paths().select("src", "dst", "hops")


class LiveComponents(StreamJob):
    """Maintain components and their pair counts as reports extend the initial ``citations``."""

    def __init__(self, spark: SparkSession, folder: str, citations: DataFrame) -> None:
        super().__init__(spark, folder)
        self.components = ComponentStore(spark, self.store_root)
        self.components.load(citations)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.components.add_citations(batch)

    def result(self) -> DataFrame:
        return self.components.components()
