"""Resumable workflow that stages the graph and then computes each year's hop plot."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.functions.coverage import YEARLY_STOP_RULE
from chronocite.jobs.loading import read_graph
from chronocite.jobs.staging import read_staged, build_staged_tables
from chronocite.operators.components import find_components
from chronocite.operators.hop_plots import hop_plot
from chronocite.operators.snapshots import BY_SNAPSHOT
from chronocite.plans.lineage import releasing_scratch
from chronocite.sources import files
from chronocite.sources.outputs import OutputFolder, overwrite_year_partitions
from chronocite.years import EARLY_YEARS, DATASET_START_YEAR, Years

_PLOT_COLUMNS = ("snapshot_year", "hops", "pairs", "cum_pairs", "coverage")
_PLOT_SCHEMA = (
    "snapshot_year int, hops int, pairs bigint, cum_pairs bigint, coverage double"
)


@releasing_scratch
def stage_and_plot(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Years = EARLY_YEARS,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Stage ``years`` in ``output``, then write their hop plots to ``<output>/histograms``.

    Completion markers for each step and year are stored under ``<output>/finished``. Each run
    processes all pending years together, overwriting partial output from interrupted runs. The
    plots depend only on the staged tables, so the raw files are not read once staging is complete.
    The folder is tied to these input paths and ``record_start``; runs with others are rejected.
    """
    dataset_years = years.record_from(record_start)
    inputs = " and ".join(
        files.qualify_path(spark, path) for path in (citations, dates)
    )
    files.claim_folder(
        spark, output, f"staging and hop plots of {inputs} from {record_start} on"
    )
    if years_to_stage := _get_pending_years(spark, output, "staging", years):
        folder = OutputFolder(spark, output, overwrite=True)
        graph = read_graph(
            spark,
            citations,
            dates,
            dataset_years.through(max(years_to_stage)),
            folder,
            strict,
        )
        for name, table_df in build_staged_tables(graph, years_to_stage).items():
            overwrite_year_partitions(table_df, f"{output}/{name}", years_to_stage)
        _mark_finished(spark, output, "staging", years_to_stage)

    if years_to_plot := _get_pending_years(spark, output, "histograms", years):
        adjacency_df = read_staged(spark, output, "neighbors", years_to_plot)
        edges_df = adjacency_df.selectExpr(
            "snapshot_year", "paper_id AS src", "explode(neighbors) AS dst"
        )
        plots_df = hop_plot(
            find_components(edges_df.where("src < dst"), BY_SNAPSHOT), YEARLY_STOP_RULE
        )
        overwrite_year_partitions(
            plots_df.select(*_PLOT_COLUMNS), f"{output}/histograms", years_to_plot
        )
        _mark_finished(spark, output, "histograms", years_to_plot)

    result_df = (
        spark.read.schema(_PLOT_SCHEMA)
        .parquet(f"{output}/histograms")
        .select(*_PLOT_COLUMNS)
    )
    return result_df.where(f"snapshot_year BETWEEN {years.first} AND {years.last}")


def _get_pending_years(
    spark: SparkSession, output: str, step: str, years: Years
) -> list[int]:
    finished_years = files.children(spark, f"{output}/finished/{step}")
    return [year for year in years if str(year) not in finished_years]


def _mark_finished(
    spark: SparkSession, output: str, step: str, years: list[int]
) -> None:
    for year in years:
        files.write_marker(spark, f"{output}/finished/{step}/{year}")
