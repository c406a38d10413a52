"""Stage snapshots so that downstream jobs do not need the raw citation or date files.

A staging directory contains two Parquet tables, both partitioned by ``snapshot_year``:
``neighbors`` stores each paper's adjacency list in blocks, and ``paths`` stores one shortest path
for each pair at most two hops apart.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.functions.lines import format_neighbor_line, format_path_line
from chronocite.jobs.loading import read_graph
from chronocite.operators.neighbors import snapshot_blocks
from chronocite.operators.paths import two_hop_paths
from chronocite.operators.snapshots import DatedGraph, explode_snapshots
from chronocite.plans.lineage import releasing_scratch, save
from chronocite.sources import files
from chronocite.sources.outputs import OutputFolder
from chronocite.years import EARLY_YEARS, DATASET_START_YEAR, Years

_SCHEMAS = {
    "neighbors": "snapshot_year int, paper_id bigint, block_no int, neighbors array<bigint>",
    "paths": "snapshot_year int, src bigint, dst bigint, hops int, path array<bigint>",
}


@releasing_scratch
def stage_snapshots(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Years = EARLY_YEARS,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Stage a snapshot for each of ``years`` in ``output`` and return the ``paths`` table.

    Snapshots are cumulative from ``record_start``, regardless of which years are staged.
    """
    folder = OutputFolder(spark, output, overwrite)
    graph = read_graph(
        spark, citations, dates, years.record_from(record_start), folder, strict
    )
    for table_name, df in build_staged_tables(graph, years).items():
        folder.write_table(table_name, df, by_year=True)
    return read_staged(spark, output, "paths", years)


@releasing_scratch
def stage_year(
    spark: SparkSession,
    citations: str,
    dates: str,
    year: int,
    neighbors: str,
    paths: str,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
    overwrite: bool = False,
) -> None:
    """Stage one snapshot as text in the unpartitioned directories ``neighbors`` and ``paths``.

    Long adjacency lists are split across lines and merged by readers. Malformed input lines go to
    the sibling directory ``<neighbors>-notes``, so that both outputs contain only staged data.
    """
    output_dirs = [
        neighbors.rstrip("/"),
        paths.rstrip("/"),
        f"{neighbors.rstrip('/')}-notes",
    ]
    if len(set(output_dirs)) < len(output_dirs):
        raise ValueError("neighbor lists and paths need folders of their own")
    neighbors_folder, paths_folder, quarantine_folder = (
        OutputFolder(spark, path, overwrite) for path in output_dirs
    )
    for path in (neighbors, paths):
        if not all(
            name.startswith(("part-", "_", ".")) for name in files.children(spark, path)
        ):
            raise FileExistsError(
                f"{path} holds more than staged files, so it is not overwritten"
            )
    input_years = Years(year, year).record_from(record_start)
    tables = build_staged_tables(
        read_graph(spark, citations, dates, input_years, quarantine_folder, strict),
        [year],
    )
    neighbors_folder.write_lines(
        None, tables["neighbors"].select(format_neighbor_line())
    )
    paths_folder.write_lines(None, tables["paths"].select(format_path_line()))


def build_staged_tables(
    graph: DatedGraph, snapshot_years: Iterable[int]
) -> dict[str, DataFrame]:
    """Build ``neighbors`` and ``paths`` once for the full graph, then slice them by snapshot year."""
    snapshot_years = list(snapshot_years)
    edges = save(graph.dated_links())
    return {
        "neighbors": snapshot_blocks(edges, snapshot_years),
        "paths": explode_snapshots(
            two_hop_paths(edges), snapshot_years, since="first_year"
        ),
    }


def read_staged(
    spark: SparkSession,
    staging_dir: str,
    table_name: str,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Read the staged ``neighbors`` or ``paths`` table, optionally filtered to ``years``."""
    df = spark.read.schema(_SCHEMAS[table_name]).parquet(f"{staging_dir}/{table_name}")
    df = df.selectExpr("snapshot_year", "* EXCEPT (snapshot_year)")
    return df if years is None else df.where(F.col("snapshot_year").isin(list(years)))
