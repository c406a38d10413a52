"""Queries on the recorded output of previous hop plot runs."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators import runs
from chronocite.sources.tables import read_table


def effective_diameters_from_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's effective diameter using the pair total supplied to that run."""
    return runs.run_diameters(read_table(spark, tables, "hop_runs"))


def hop_run_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the runs whose histogram or pair total fails validation, with each reason."""
    return runs.audit_runs(read_table(spark, tables, "hop_runs"))


def diameter_trend_by_collection(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear trend of effective diameter against year for each collection."""
    trends = runs.diameter_trends(read_table(spark, tables, "hop_runs"), base_year=1992)
    return trends.withColumnRenamed("fitted", "fitted_1992")
