"""Partition counts for compute-heavy workloads, where Spark's size-based partitioning would create too few tasks."""

import math

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and caps partition size, while avoiding tiny partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def repartition_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition training data evenly, once, before an iterative estimator makes repeated passes over it."""
    return df.repartition(choose_partition_count(df.sparkSession, n_rows))
