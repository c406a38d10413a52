"""Word count query for a text collection."""

from pyspark.sql import DataFrame, SparkSession

from chronocite.operators.words import count_words
from chronocite.sources.tables import read_table


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return count_words(read_table(spark, tables_dir, "documents"))
