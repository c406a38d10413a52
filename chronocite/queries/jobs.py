"""Queries that run the file jobs on a collection's archived text and write to scratch folders."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from chronocite.jobs import (
    control,
    growth,
    hop_plots,
    loading,
    routes,
    staging,
    workflow,
)
from chronocite.jobs.resumable import ResumableHopPlot
from chronocite.operators.staged import sum_pair_estimates, paths_per_paper
from chronocite.plans.lineage import scratch_folder
from chronocite.plans.rows import create_small_df
from chronocite.queries.inputs import (
    early_graph,
    export_text_files,
    prepare_text_job_paths,
    whole_graph,
)
from chronocite.sources import text
from chronocite.sources.outputs import list_partition_years, get_year_partition_path
from chronocite.sources.tables import read_table
from chronocite.years import EARLY_YEARS

_MAX_CONCURRENT_RUNS = 6


def load_citation_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load the citation files into a typed edge table."""
    return loading.load_files(
        spark, *_prepare_load_arguments(spark, tables, text.CITATION_FORMAT)
    )


def load_paper_date_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load the date files into a typed table of ids, years and validated dates."""
    return loading.load_files(
        spark, *_prepare_load_arguments(spark, tables, text.DATE_FORMAT)
    )


def load_staged_neighbor_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load the staged neighbor lists for all years into a typed table."""
    return loading.load_yearly_files(
        spark, *_prepare_load_arguments(spark, tables, text.NEIGHBOR_FORMAT)
    )


def load_staged_path_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load the staged paths for all years into a typed table."""
    return loading.load_yearly_files(
        spark, *_prepare_load_arguments(spark, tables, text.PATH_FORMAT)
    )


def densification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the report of yearly node and edge counts and return its lines."""
    return growth.write_growth_report(spark, *prepare_text_job_paths(spark, tables))


def growth_and_diameter_study(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the yearly series for the densification and effective diameter charts."""
    return growth.write_study(spark, *prepare_text_job_paths(spark, tables))


def stage_snapshot_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stage paths of up to two hops for 1992 to 1997 and read them back."""
    return staging.stage_snapshots(spark, *prepare_text_job_paths(spark, tables))


def stage_chosen_year(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 1997 to unpartitioned folders and read back each paper's neighbors and path counts."""
    citations_path, dates_path, output_dir = prepare_text_job_paths(spark, tables)
    folders = {
        fmt: f"{output_dir}/{fmt.name}"
        for fmt in (text.NEIGHBOR_FORMAT, text.PATH_FORMAT)
    }
    staging.stage_year(
        spark, citations_path, dates_path, EARLY_YEARS.last, *folders.values()
    )
    neighbors, paths = (
        fmt.parse(text.read_lines(spark, path)) for fmt, path in folders.items()
    )
    return paths_per_paper(neighbors, paths)


def staged_folders_to_diameter(spark: SparkSession, tables: str) -> DataFrame:
    """Run each staged year independently and return its histogram and effective diameter."""
    staging_dir = export_text_files(
        spark, tables, text.NEIGHBOR_FORMAT, text.PATH_FORMAT
    )
    input_dirs = [
        f"{staging_dir}/{fmt.name}" for fmt in (text.NEIGHBOR_FORMAT, text.PATH_FORMAT)
    ]
    totals = dict(
        sum_pair_estimates(read_table(spark, tables, "pair_estimates")).collect()
    )
    output_dir = scratch_folder(spark, "output")

    def run_year(year: int) -> tuple:
        total = None if totals.get(year) is None else int(totals[year])
        folders = (get_year_partition_path(folder, year) for folder in input_dirs)
        diameter = hop_plots.write_staged_histogram(
            spark, *folders, total, f"{output_dir}/{year}"
        )
        if diameter is None:
            return year, total, None, None
        histogram_lines = text.read_lines(spark, f"{output_dir}/{year}/histogram")
        return year, total, [row.line for row in histogram_lines.collect()], diameter

    years = set.intersection(
        *(set(list_partition_years(spark, folder)) for folder in input_dirs)
    )
    schema = (
        f"{hop_plots.TOTALS_SCHEMA}, histogram array<string>, effective_diameter double"
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RUNS) as pool:
        return create_small_df(spark, pool.map(run_year, sorted(years)), schema)


def hop_plot_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 1992 hop histogram up to 90% coverage directly from the raw files."""
    return hop_plots.write_hop_plot(
        spark, *prepare_text_job_paths(spark, tables), EARLY_YEARS.first
    )


def hop_plot_from_staged_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each staged year's hop histogram, to 90% of its manual pair estimate or 19 hops."""
    staging_dir = export_text_files(
        spark, tables, text.PATH_FORMAT, text.NEIGHBOR_FORMAT
    )
    totals = sum_pair_estimates(read_table(spark, tables, "pair_estimates"))
    return hop_plots.write_staged_hop_plots(
        spark, staging_dir, totals, scratch_folder(spark, "output")
    )


def stage_then_hop_plot(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the 1992 to 1997 snapshots, then compute their hop plots."""
    return workflow.stage_and_plot(spark, *prepare_text_job_paths(spark, tables))


def hop_plot_resumed(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 1997 hop plot, pausing after the third hop and resuming in a second run."""
    graph = early_graph(spark, tables)
    folder = scratch_folder(spark, "output")
    ResumableHopPlot(spark, folder).run(graph, pause_after=3)
    return ResumableHopPlot(spark, folder).run(graph)


def shuffled_control_record(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the real graph to a random null model with the same yearly citations per paper."""
    return control.write_control_record(spark, *prepare_text_job_paths(spark, tables))


def shortest_paths_on_request(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the 2003 distance and a shortest path for each feed pair in a stored index."""
    index_dir = scratch_folder(spark, "index")
    output_dir = scratch_folder(spark, "output")
    routes.write_route_index(spark, whole_graph(spark, tables), index_dir)
    return routes.write_routes(
        spark, index_dir, read_table(spark, tables, "citation_feed"), output_dir
    )


def _prepare_load_arguments(
    spark: SparkSession, tables: str, line_format: text.LineFormat
) -> tuple[text.LineFormat, str, str]:
    folder = export_text_files(spark, tables, line_format)
    return line_format, f"{folder}/{line_format.name}", scratch_folder(spark, "output")
