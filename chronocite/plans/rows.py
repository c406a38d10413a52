"""Rank, accumulate and repeat rows without collecting a whole group in one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronocite.plans import limits
from chronocite.plans.lineage import save


def aggregate(rows: DataFrame, by: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Group by the SQL expressions ``by`` and compute each named SQL aggregate."""
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregations.items()]
    return rows.groupBy(*map(F.expr, by)).agg(*columns)


def window_clause(by: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL window clause partitioned by the columns ``by``, which may be empty."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def repartition_if_underparallelized(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle during costly per-row work.

    This happens with small or gzipped files. Any other scan is returned unchanged.
    """
    num_cores = limits.core_count(df.sparkSession)
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def build_schema_ddl(rows: DataFrame, columns: Sequence[str], extra_ddl: str) -> str:
    """Build a DDL schema string for the given ``columns`` of ``rows``, then ``extra_ddl``."""
    dtypes = dict(rows.dtypes)
    return ", ".join([*(f"{column} {dtypes[column]}" for column in columns), extra_ddl])


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or counters without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def number_rows(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, numbered within each partition, and offset by their group's row
    count in earlier partitions. Only groups that span a partition boundary need an offset, so there
    are fewer offsets than partitions and they can be broadcast.
    """
    partitioned = rows.repartitionByRange(*by, *order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    saved_df = save(partitioned).table
    keys = [*by, "_range"]
    offsets = (
        aggregate(saved_df, keys, size="count(1)")
        .selectExpr(*keys, f"sum(size) {window_clause(by, '_range')} - size AS _shift")
        .where("_shift > 0")
    )
    row_number = f"coalesce(_shift, 0) + row_number() {window_clause(keys, ', '.join(order_by))} AS {output_col}"
    return saved_df.join(F.broadcast(offsets), keys, "left").selectExpr(
        *rows.columns, row_number
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each input partition sends
    at most ``n`` rows per group.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() {window_clause(by, order_by)} AS place"
    )
    return ranked.where(f"place <= {n}")


def running_totals(
    increments: DataFrame, step_col: str, first: int, last: int
) -> DataFrame:
    """Return cumulative sums of the other columns for each step from ``first`` to ``last``."""
    value_cols = [column for column in increments.columns if column != step_col]
    sums = {column: f"sum({column})" for column in value_cols}
    zero_row = increments.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"{first} AS {step_col}", *(f"0L AS {column}" for column in value_cols)
    )
    per_step = aggregate(increments.unionByName(zero_row), [step_col], **sums)
    exploded = per_step.selectExpr(
        f"explode(sequence({step_col}, {last})) AS {step_col}", *value_cols
    )
    return aggregate(exploded, [step_col], **sums)


def repeat_rows(rows: DataFrame, count_col: str, most: int) -> DataFrame:
    """Repeat each row by its value in ``count_col``, which must be between 1 and ``most``."""
    spark = rows.sparkSession
    columns = [column for column in rows.columns if column != count_col]
    chunk_size = limits.task_rows(spark)
    if most > chunk_size:
        rows = (
            rows.selectExpr(
                "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size}L)) AS _done"
            )
            .repartition(limits.shuffle_partitions(spark), *columns, "_done")
            .selectExpr(
                *columns, f"least({count_col} - _done, {chunk_size}) AS {count_col}"
            )
        )
    return rows.selectExpr(
        *columns, f"explode(sequence(1L, {count_col})) AS _copy"
    ).drop("_copy")
