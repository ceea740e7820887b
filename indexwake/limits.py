"""Size thresholds at which operators switch strategy. Each can be set in the Spark configuration.

They affect only the execution strategy, never the result.
"""

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES_KEY = "spark.indexwake.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.indexwake.rowsPerTask"
BATCH_BYTES_KEY = "spark.indexwake.batchBytes"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum row count of a group handled by one task. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def coalesce_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a materialized DataFrame to one partition if ``row_count`` fits in one task.

    Grouping or sorting a single partition needs no shuffle, and therefore no extra job.
    """
    return df.coalesce(1) if row_count <= get_max_rows_per_task(df.sparkSession) else df


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum total file size that one micro-batch reads from a stored table."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(16 * 1024**3)))
