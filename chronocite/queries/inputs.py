"""Helpers that load a collection's tables as inputs for operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.functions.lines import IS_VALID
from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.lineage import scratch_folder
from chronocite.plans.rows import repartition_if_underparallelized
from chronocite.sources import text
from chronocite.sources.tables import read_table
from chronocite.years import ALL_YEARS, EARLY_YEARS, Years

# Maps each text format to the table that archives its raw lines.
_LINE_TABLES = {
    text.CITATION_FORMAT: "citation_lines",
    text.DATE_FORMAT: "paper_date_lines",
    text.NEIGHBOR_FORMAT: "staged_neighbor_lines",
    text.PATH_FORMAT: "staged_path_lines",
}


def whole_graph(
    spark: SparkSession, tables: str, years: Years = ALL_YEARS
) -> DatedGraph:
    """Build the graph from the citation and date tables, by default for 1992 to 2003."""
    citations, dates = (
        read_table(spark, tables, name) for name in ("citations", "paper_dates")
    )
    return DatedGraph.from_dates(citations, dates, years)


def early_graph(spark: SparkSession, tables: str) -> DatedGraph:
    """Build the graph from the citation and date tables for 1992 to 1997."""
    return whole_graph(spark, tables, EARLY_YEARS)


def good_lines(
    spark: SparkSession, tables: str, line_format: text.LineFormat
) -> DataFrame:
    """Parse the archived lines of the given format and return the valid records."""
    lines = repartition_if_underparallelized(
        read_table(spark, tables, _LINE_TABLES[line_format])
    )
    return line_format.parse(lines).where(IS_VALID).drop("line", "kind")


def export_text_files(
    spark: SparkSession, tables: str, *line_formats: text.LineFormat
) -> str:
    """Export archived lines as text to a new folder, one subfolder per format; return its path."""
    folder = scratch_folder(spark, "text")
    for line_format in line_formats:
        lines = read_table(spark, tables, _LINE_TABLES[line_format])
        text.restore_text_files(lines, f"{folder}/{line_format.name}")
    return folder


def prepare_text_job_paths(spark: SparkSession, tables: str) -> tuple[str, str, str]:
    """Export the citation and date files and return their paths plus a new output path."""
    folder = export_text_files(spark, tables, text.CITATION_FORMAT, text.DATE_FORMAT)
    return f"{folder}/citations", f"{folder}/dates", scratch_folder(spark, "output")
