"""Writers for job output directories and year-partitioned tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from chronocite.sources import files

YEAR = "snapshot_year"


class OutputFolder:
    """A job's output directory, with one subdirectory per table.

    Fails fast, before any work is done, if the directory already exists. With ``overwrite``, Spark
    replaces only the subdirectories that the job writes and leaves everything else in place.
    """

    def __init__(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        if not overwrite and files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists already; choose another folder, or overwrite"
            )
        self._spark, self._path = spark, path
        self._mode = "overwrite" if overwrite else "errorifexists"

    def write_table(self, name: str, df: DataFrame, by_year: bool = False) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        table_dir = f"{self._path}/{name}"
        self._writer(df, by_year).parquet(table_dir)
        return self._spark.read.schema(df.schema).parquet(table_dir).select(*df.columns)

    def write_lines(self, name: str | None, lines_df: DataFrame) -> str:
        """Write the ``line`` column as text and return the directory path.

        The output is partitioned by year if the year column is present. Without a ``name``, the
        files are written directly to the output directory.
        """
        table_dir = f"{self._path}/{name}" if name else self._path
        self._writer(lines_df, YEAR in lines_df.columns).text(table_dir, lineSep="\n")
        return table_dir

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return a DataFrame that reads the written files."""
        table_dir = f"{self._path}/{name}"
        self._writer(df, by_year=False).csv(table_dir, header=True)
        return self._spark.read.csv(table_dir, df.schema, header=True)

    def _writer(self, df: DataFrame, by_year: bool) -> DataFrameWriter:
        writer = df.write.mode(self._mode).option("partitionOverwriteMode", "static")
        return writer.partitionBy(YEAR) if by_year else writer


def to_single_sorted_partition(report_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition a small report (a few rows per year or hop) to be written as one sorted file."""
    return report_df.repartition(1).sortWithinPartitions(*sort_cols)


def get_year_partition_path(
    table_dir: str, year: int, partition_col: str = YEAR
) -> str:
    """Return the path of a table's partition directory for ``year``."""
    return f"{table_dir}/{partition_col}={year}"


def list_partition_years(
    spark: SparkSession, table_dir: str, partition_col: str = YEAR
) -> list[int]:
    """Return the sorted years that have a partition directory under ``table_dir``."""
    parts = (name.partition("=") for name in files.children(spark, table_dir))
    return sorted(int(value) for name, _, value in parts if name == partition_col)


def overwrite_year_partitions(
    df: DataFrame, table_dir: str, years: Iterable[int], partition_col: str = YEAR
) -> None:
    """Overwrite only the given ``years`` of a partitioned Parquet table with rows from ``df``."""
    years = set(years)
    existing_years = years.intersection(
        list_partition_years(df.sparkSession, table_dir, partition_col)
    )
    observation = Observation()
    filtered_df = df.where(F.col(partition_col).isin(years))
    observed_df = filtered_df.observe(
        observation, F.collect_set(partition_col).alias("years")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(partition_col).parquet(table_dir)
    # Dynamic partition overwrite skips years with no new rows, so clear their stale data here.
    for year in existing_years.difference(observation.get["years"]):
        empty_df = df.drop(partition_col).limit(0)
        empty_df.write.mode("overwrite").parquet(
            get_year_partition_path(table_dir, year, partition_col)
        )
