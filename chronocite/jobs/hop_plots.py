"""Jobs that compute hop plots from raw or staged files and write ``(hops,pairs)`` lines."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chronocite.functions.coverage import (
    EFFECTIVE_DIAMETER_QUANTILE,
    YEARLY_STOP_RULE,
    StopRule,
)
from chronocite.functions.lines import format_histogram_line
from chronocite.jobs.loading import read_graph, quarantine_malformed_lines
from chronocite.operators.components import find_components
from chronocite.operators.histograms import (
    add_cumulative_coverage,
    interpolate_effective_diameter,
)
from chronocite.operators.hop_plots import hop_plot
from chronocite.operators.snapshots import BY_SNAPSHOT
from chronocite.operators.staged import staged_hop_plot
from chronocite.plans.lineage import releasing_scratch, save
from chronocite.plans.rows import aggregate, create_small_df
from chronocite.sources import files, text
from chronocite.sources.outputs import OutputFolder, to_single_sorted_partition
from chronocite.years import DATASET_START_YEAR, Years

TOTALS_SCHEMA = "snapshot_year int, total_pairs bigint"
# Used as the snapshot year for unpartitioned directories, whose paths do not encode a year.
_PLACEHOLDER_YEAR = 0


@releasing_scratch
def write_hop_plot(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    year: int,
    share: float = EFFECTIVE_DIAMETER_QUANTILE,
    total_pairs: int | None = None,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write the hop histogram of one snapshot to ``<output>/histogram`` and return it.

    The snapshot contains the papers from ``record_start`` through ``year``. The search stops once
    it covers ``share`` of ``total_pairs``, checked from hop 2 onward, with no hop limit.
    ``total_pairs`` defaults to the actual number of connected pairs.
    """
    rule = StopRule(share, min_hops=2, max_hops=None)
    folder = OutputFolder(spark, output, overwrite)
    input_years = Years(year, year).record_from(record_start)
    graph = read_graph(spark, citations, dates, input_years, folder, strict)
    components = find_components(graph.snapshot_links([year]), BY_SNAPSHOT)
    totals_df = None
    if total_pairs is not None:
        totals_df = create_small_df(spark, [(year, total_pairs)], TOTALS_SCHEMA)
    lines_df = to_single_sorted_partition(
        hop_plot(components, rule, totals_df), "hops"
    ).select(format_histogram_line())
    written_df = text.read_lines(spark, folder.write_lines("histogram", lines_df))
    return text.HISTOGRAM_FORMAT.parse(written_df).select("hops", "pairs")


@releasing_scratch
def write_staged_hop_plots(
    spark: SparkSession,
    staging: str,
    totals: DataFrame,
    output: str,
    years: Iterable[int] | None = None,
    rule: StopRule = YEARLY_STOP_RULE,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Extend each year's staged paths until they reach the coverage threshold or the hop limit.

    ``staging`` contains ``neighbors`` and ``paths``, as text or staged Parquet. Coverage is
    measured against ``totals``, and histograms for years that reach the threshold are written to
    ``<output>/histograms``. Returns ``(snapshot_year, hops, pairs, reached)`` for all years, also
    written to ``<output>/plots``.
    """
    years = None if years is None else list(years)
    folder = OutputFolder(spark, output, overwrite)
    parsed_paths, parsed_neighbors = (
        text.read_yearly(
            spark, f"{staging}/{line_format.name}", line_format, years, strict
        )
        for line_format in (text.PATH_FORMAT, text.NEIGHBOR_FORMAT)
    )
    quarantine_malformed_lines(folder, parsed_paths, parsed_neighbors)
    plots_df = staged_hop_plot(parsed_paths.rows, parsed_neighbors.rows, totals, rule)
    plots_df = folder.write_table(
        "plots", plots_df.select("snapshot_year", "hops", "pairs", "reached")
    )
    covered_df = to_single_sorted_partition(
        plots_df.where("reached"), "snapshot_year", "hops"
    )
    folder.write_lines(
        "histograms", covered_df.select("snapshot_year", format_histogram_line())
    )
    return plots_df


@releasing_scratch
def write_staged_histogram(
    spark: SparkSession,
    neighbors: str,
    paths: str,
    total_pairs: int | None,
    output: str,
    rule: StopRule = YEARLY_STOP_RULE,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> float | None:
    """Write one staged year's histogram to ``<output>/histogram`` and return its effective diameter.

    ``neighbors`` and ``paths`` are unpartitioned directories. If the coverage threshold is not
    reached within the hop limit, no histogram rows are written and the result is None.
    """
    folder = OutputFolder(spark, output, overwrite)
    parsed_inputs = [
        text.read_yearly(spark, {_PLACEHOLDER_YEAR: path}, line_format, strict=strict)
        for path, line_format in (
            (paths, text.PATH_FORMAT),
            (neighbors, text.NEIGHBOR_FORMAT),
        )
    ]
    quarantine_malformed_lines(
        folder,
        *(
            replace(parsed, rejected=parsed.rejected.select("line"))
            for parsed in parsed_inputs
        ),
    )
    totals_df = create_small_df(
        spark, [(_PLACEHOLDER_YEAR, total_pairs)], TOTALS_SCHEMA
    )
    covered = save(
        staged_hop_plot(
            *(parsed.rows for parsed in parsed_inputs), totals_df, rule
        ).where("reached")
    )
    histogram_path = f"{output}/histogram"
    # Overwrite existing output even if the result is empty, so that no stale rows remain.
    if covered.rows or files.exists(spark, histogram_path):
        folder.write_lines(
            "histogram",
            to_single_sorted_partition(covered.table, "hops").select(
                format_histogram_line()
            ),
        )
    return (
        read_diameter(spark, histogram_path, total_pairs, rule.share)
        if covered.rows
        else None
    )


@releasing_scratch
def read_diameter(
    spark: SparkSession,
    histogram: str,
    total_pairs: int,
    share: float = EFFECTIVE_DIAMETER_QUANTILE,
    *,
    strict: bool = False,
) -> float | None:
    """Return a stored histogram's effective diameter, or None if coverage is below ``share``."""
    histogram_df = text.read_yearly(
        spark, {_PLACEHOLDER_YEAR: histogram}, text.HISTOGRAM_FORMAT, strict=strict
    ).rows
    totals_df = create_small_df(
        spark, [(_PLACEHOLDER_YEAR, total_pairs)], TOTALS_SCHEMA
    )
    if row := _compute_diameters(histogram_df, totals_df, share).first():
        return row.effective_diameter
    raise ValueError(f"{histogram} has no line of the form (<hops>,<pairs>)")


@releasing_scratch
def write_diameters(
    spark: SparkSession,
    histograms: text.YearlyInput,
    totals: DataFrame,
    output: str,
    share: float = EFFECTIVE_DIAMETER_QUANTILE,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write the effective diameters of stored yearly histograms as CSV to ``<output>/series``.

    A year that has only a histogram or only a total is included with a null diameter.
    """
    folder = OutputFolder(spark, output, overwrite)
    parsed = text.read_yearly(spark, histograms, text.HISTOGRAM_FORMAT, strict=strict)
    if parsed.rows.isEmpty():
        raise ValueError(f"{histograms} has no line of the form (<hops>,<pairs>)")
    quarantine_malformed_lines(folder, parsed)
    unmatched_df = totals.join(parsed.rows, "snapshot_year", "anti")
    series_df = _compute_diameters(parsed.rows, totals, share).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return folder.write_csv(
        "series", to_single_sorted_partition(series_df, "snapshot_year")
    )


def _compute_diameters(
    histogram_df: DataFrame, totals: DataFrame, share: float
) -> DataFrame:
    counts_df = aggregate(histogram_df, [*BY_SNAPSHOT, "hops"], pairs="max(pairs)")
    return interpolate_effective_diameter(
        add_cumulative_coverage(counts_df, BY_SNAPSHOT, totals), BY_SNAPSHOT, share
    ).drop("longest")
