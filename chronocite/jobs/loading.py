"""Load text files into typed tables, quarantining malformed lines in ``<output>/rejected/<input>``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.snapshots import DatedGraph
from chronocite.plans.lineage import releasing_scratch
from chronocite.sources import text
from chronocite.sources.outputs import OutputFolder
from chronocite.years import Years


@releasing_scratch
def load_files(
    spark: SparkSession,
    line_format: text.LineFormat,
    path: str,
    output: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Load citation or date files into ``<output>/table`` and return that table."""
    folder = OutputFolder(spark, output, overwrite)
    parsed = text.parse_text(text.read_lines(spark, path), line_format, strict)
    quarantine_malformed_lines(folder, parsed)
    return folder.write_table("table", parsed.rows)


@releasing_scratch
def load_yearly_files(
    spark: SparkSession,
    line_format: text.LineFormat,
    source: text.YearlyInput,
    output: str,
    years: Iterable[int] | None = None,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Load staged files, one directory per year, into ``<output>/table``, partitioned by year."""
    folder = OutputFolder(spark, output, overwrite)
    parsed = text.read_yearly(spark, source, line_format, years, strict)
    quarantine_malformed_lines(folder, parsed)
    return folder.write_table("table", parsed.rows, by_year=True)


def read_graph(
    spark: SparkSession,
    citations_path: str,
    dates_path: str,
    years: Years,
    folder: OutputFolder,
    strict: bool,
) -> DatedGraph:
    """Build a graph from citation and date text files, quarantining malformed lines."""
    parsed_citations = text.parse_text(
        text.read_lines(spark, citations_path), text.CITATION_FORMAT, strict
    )
    parsed_dates = text.parse_text(
        text.read_lines(spark, dates_path), text.DATE_FORMAT, strict
    )
    quarantine_malformed_lines(folder, parsed_citations, parsed_dates)
    return DatedGraph(parsed_citations.rows, parsed_dates.rows, years)


def quarantine_malformed_lines(
    folder: OutputFolder, *parsed_inputs: text.ParsedText
) -> None:
    """Write each input's malformed lines verbatim to ``rejected/<input>``."""
    for parsed in parsed_inputs:
        folder.write_lines(f"rejected/{parsed.name}", parsed.rejected)
