"""Jobs that report yearly graph growth, alone or together with the effective diameter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronocite.jobs.loading import read_graph
from chronocite.operators.growth import densification, format_report_lines
from chronocite.operators.hop_plots import effective_diameters
from chronocite.operators.sketches import estimate_effective_diameters
from chronocite.plans.lineage import releasing_scratch
from chronocite.sources.outputs import OutputFolder, to_single_sorted_partition
from chronocite.years import ALL_YEARS, EARLY_YEARS, DATASET_START_YEAR, Years


@releasing_scratch
def write_growth_report(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Years = ALL_YEARS,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write yearly node and edge counts as text to ``<output>/report`` and return the lines.

    Counts are cumulative from ``record_start``, regardless of which ``years`` are reported.
    """
    folder = OutputFolder(spark, output, overwrite)
    graph = read_graph(
        spark, citations, dates, years.record_from(record_start), folder, strict
    )
    series_df = densification(graph).where(f"snapshot_year >= {years.first}")
    lines_df = to_single_sorted_partition(
        format_report_lines(series_df, years), "line_no"
    )
    report_df = spark.read.text(
        folder.write_lines("report", lines_df.select("line")), wholetext=True
    )
    report_lines_df = report_df.selectExpr(
        r"posexplode(split(btrim(value, '\n'), '\n')) AS (position, line)"
    )
    return report_lines_df.selectExpr("position + 1 AS line_no", "line")


@releasing_scratch
def write_study(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Years = ALL_YEARS,
    diameters_through: int = EARLY_YEARS.last,
    estimate_later: bool = False,
    *,
    record_start: int = DATASET_START_YEAR,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``(snapshot_year, nodes, edges, effective_diameter)`` as CSV to ``<output>/series``.

    The cost of exact diameters is proportional to the number of connected pairs, so they are only
    computed through ``diameters_through`` and are null for later years. With ``estimate_later``,
    those years are approximated in a single sketch pass and flagged in the ``estimated`` column.
    Snapshots are cumulative from ``record_start``.
    """
    folder = OutputFolder(spark, output, overwrite)
    graph = read_graph(
        spark, citations, dates, years.record_from(record_start), folder, strict
    )
    series_df = densification(graph).where(f"snapshot_year >= {years.first}")
    if years.first <= diameters_through:
        exact_years = years.through(min(diameters_through, years.last))
        edges_df = graph.through(exact_years.last).snapshot_links(exact_years)
        diameters_df = effective_diameters(edges_df, "snapshot_year", exact_years)
        series_df = series_df.join(
            diameters_df.drop("total_pairs", "stop_hop"), "snapshot_year", "left"
        )
    else:
        series_df = series_df.selectExpr("*", "double(NULL) AS effective_diameter")
    if estimate_later:
        series_df = series_df.selectExpr(
            "*", f"snapshot_year > {diameters_through} AS estimated"
        )
    if estimate_later and years.last > diameters_through:
        first_estimated_year = max(years.first, diameters_through + 1)
        estimates_df = estimate_effective_diameters(graph, first_estimated_year).toDF(
            "snapshot_year", "estimate"
        )
        diameter_col = F.expr("if(estimated, estimate, effective_diameter)")
        joined_df = series_df.join(estimates_df, "snapshot_year", "left")
        series_df = joined_df.withColumn("effective_diameter", diameter_col).drop(
            "estimate"
        )
    return folder.write_csv(
        "series", to_single_sorted_partition(series_df, "snapshot_year")
    )
