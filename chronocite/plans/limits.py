"""Size limits that control partitioning. All are read from the Spark session."""

import math
import re

from pyspark.sql import SparkSession

TASK_ROWS = "spark.chronocite.taskRows"
HOT_KEY_ROWS = "spark.chronocite.hotKeyRows"

_MAX_TASKS_PER_CORE = 8
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of edges one task may hold in memory as arrays."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def concurrent_row_capacity(spark: SparkSession) -> int:
    """Return the number of edges that can be held in memory across all cores at once."""
    return task_rows(spark) * core_count(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]


def task_count(spark: SparkSession, rows: int) -> int:
    """Return one task per ``task_rows``, at least one per core, capped to limit shuffle cost."""
    max_tasks = max(shuffle_partitions(spark), _MAX_TASKS_PER_CORE * core_count(spark))
    return max(2, core_count(spark), min(max_tasks, math.ceil(rows / task_rows(spark))))


def uncapped_task_count(spark: SparkSession, rows: int) -> int:
    """Return :func:`task_count` without the cap, for steps that hold all their rows in memory."""
    return max(2, core_count(spark), math.ceil(rows / task_rows(spark)))


def bucket_count(spark: SparkSession, requested: int) -> int:
    """Clamp ``requested`` to at least one bucket per core and at most Spark's per-table limit."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(2, core_count(spark), requested), max_buckets)
