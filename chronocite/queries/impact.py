"""Paper impact queries: citation half-life and disruption index."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators import impact
from chronocite.sources.tables import read_table
from chronocite.years import ALL_YEARS


def citation_half_life(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median age of citations received and made, per publication year."""
    return impact.half_lives(_load_references(spark, tables), ALL_YEARS)


def paper_disruption(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each paper's disruption index: whether it is cited without or with its references."""
    return impact.disruption(_load_references(spark, tables))


def _load_references(spark: SparkSession, tables: str) -> DataFrame:
    citations, dates = (
        read_table(spark, tables, name) for name in ("citations", "paper_dates")
    )
    return impact.dated_references(citations, dates, ALL_YEARS)
