"""Data quality audits of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators import audits, staged
from chronocite.queries.inputs import good_lines
from chronocite.sources import text
from chronocite.sources.tables import read_table
from chronocite.years import ALL_YEARS


def input_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each raw file's lines by type and find the first line that would fail a strict job."""
    citation_lines = read_table(spark, tables_dir, "citation_lines")
    return audits.audit_input_files(
        citation_lines, read_table(spark, tables_dir, "paper_date_lines")
    )


def citation_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count citation rows that are incomplete, duplicated, mutual, undated or cite later papers."""
    citations = read_table(spark, tables_dir, "citations")
    return audits.audit_citations(
        citations, read_table(spark, tables_dir, "paper_dates")
    )


def paper_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the papers that have more than one date record."""
    return audits.find_date_conflicts(read_table(spark, tables_dir, "paper_dates"))


def undated_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the paper ids missing from every snapshot, with the reason and citation row counts."""
    citations = read_table(spark, tables_dir, "citations")
    return audits.find_undated_papers(
        citations, read_table(spark, tables_dir, "paper_dates"), ALL_YEARS
    )


def staged_files_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each year's staged paths and neighbor lists are well-formed and consistent."""
    path_lines = read_table(spark, tables_dir, "staged_path_lines")
    return audits.audit_staged_files(
        path_lines, read_table(spark, tables_dir, "staged_neighbor_lines")
    )


def pair_estimate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each year's manual pair estimate with the connected pairs in its staged lists."""
    totals = staged.sum_pair_estimates(read_table(spark, tables_dir, "pair_estimates"))
    return staged.audit_totals(
        good_lines(spark, tables_dir, text.NEIGHBOR_FORMAT), totals
    )
