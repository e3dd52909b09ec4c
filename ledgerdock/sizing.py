"""Size-based heuristics for partitioning and broadcast joins. None of them triggers a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size, which does not account for per-row processing cost.
_BYTES_PER_SCAN_TASK = 4 * 2**20

# Minimum amount of compressed text that justifies a separate parsing task.
_BYTES_PER_PARSING_TASK = 2**18

# A task can sort or aggregate this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK_SETTING = "spark.ledgerdock.rowsPerTask"
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to fit the rows in memory: one, or at least `defaultParallelism`."""
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to parse or format if its scan would leave most cores idle.

    Larger input is returned unchanged, without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(
        size_bytes // _BYTES_PER_PARSING_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    scan_partitions = 1 + size_bytes // _BYTES_PER_SCAN_TASK
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else df
    )
