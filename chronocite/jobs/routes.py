"""Build a reusable index for a snapshot and run shortest-path queries against it."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.routes import LANDMARKS, RouteIndex
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.lineage import releasing_scratch
from chronocite.sources import files
from chronocite.sources.outputs import OutputFolder


@releasing_scratch
def write_route_index(
    spark: SparkSession,
    graph: DatedGraph,
    output: str,
    landmarks: int = LANDMARKS,
    *,
    overwrite: bool = False,
) -> None:
    """Index the latest snapshot of ``graph`` and write ``<output>/arcs`` and ``<output>/papers``."""
    folder = OutputFolder(spark, output, overwrite)
    route_index = RouteIndex.build(graph.papers.table, graph.links(), landmarks)
    folder.write_table("arcs", route_index.arcs)
    folder.write_table("papers", route_index.papers)


@releasing_scratch
def write_routes(
    spark: SparkSession,
    index: str,
    requests: DataFrame,
    output: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write shortest paths for ``(src, dst)`` requests to ``<output>/routes`` using only ``index``."""
    folder = OutputFolder(spark, output, overwrite)
    table_paths = f"{index}/papers", f"{index}/arcs"
    if not all(files.exists(spark, path) for path in table_paths):
        raise FileNotFoundError(f"{index} holds no route index")
    route_index = RouteIndex(*map(spark.read.parquet, table_paths))
    return folder.write_table("routes", route_index.answer(requests))
