"""Task count estimation that keeps per-task memory stable as the input grows.

Spark never exceeds the configured number of shuffle partitions, and coalesces them by compressed
size. Narrow rows take many times that size when sorted or hashed. Steps that hold rows in memory
therefore request an explicit partition count, which Spark does not coalesce.
"""

import math

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.tidegate.taskRows"
DEFAULT_TASK_ROWS = 250_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for ``n_rows``, rounded up to full waves; None if one task suffices."""
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if min_tasks <= 1:
        return None
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_per_wave = min(n_partitions, spark.sparkContext.defaultParallelism)
    return math.ceil(min_tasks / tasks_per_wave) * tasks_per_wave
