"""Queries on degree distributions, hubs and preferential attachment."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators import degrees
from chronocite.queries.inputs import whole_graph


def degree_distribution_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Count the papers with exactly and at least each degree, per snapshot."""
    return degrees.degree_distribution(whole_graph(spark, tables))


def approx_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile degree of each snapshot."""
    return degrees.degree_quantiles(whole_graph(spark, tables), [50, 90, 99])


def degree_tail_exponent(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the power-law exponent of each snapshot's degree tail (degree >= 5)."""
    return degrees.tail_exponents(whole_graph(spark, tables), min_degree=5)


def attachment_exponent(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the preferential attachment exponent of each year's new links."""
    return degrees.attachment_exponents(whole_graph(spark, tables))


def most_cited_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten papers by number of citing papers in each snapshot."""
    return degrees.most_cited(whole_graph(spark, tables), count=10)


def degree_assortativity_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each snapshot's assortativity: the degree correlation between linked papers."""
    return degrees.assortativity(whole_graph(spark, tables))
