"""Replay a stored table through a streaming job in a fixed order, to rebuild its outputs from historical data."""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, unix_millis
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.operators.intervals import with_bucket_index
from cdrwatch.operators.quantiles import BASIS_POINT_SCALE, exact_quantiles
from cdrwatch.sources.files import Files
from cdrwatch.sources.lines import collect_file_names
from cdrwatch.sources.scratch import create_local_df, temporary_folder
from cdrwatch.streaming.runs import await_queries

MAX_DELIVERY_ROWS = 1_000_000_000
# Parquet files are split across tasks by row group. Keep row groups small, since a delivery may have only a few files.
ROW_GROUP_BYTES = 4 * 2**20

StartJob = Callable[[DataFrame], Sequence[StreamingQuery]]


def assign_deliveries_by_position(
    df: DataFrame, position_column: str, min_deliveries: int = 2
) -> DataFrame:
    """Add a `delivery` column that splits the rows into ascending `position_column` ranges of similar, bounded size.

    The number of deliveries grows with the row count, so use this only for jobs whose results don't depend on it.
    """
    n_deliveries = max(min_deliveries, math.ceil(df.count() / MAX_DELIVERY_ROWS))
    quantile_levels = sorted(
        {BASIS_POINT_SCALE * i // n_deliveries for i in range(1, n_deliveries)}
    ) or [BASIS_POINT_SCALE]
    boundaries = np.unique(
        [
            quantile.value
            for quantile in exact_quantiles(
                df, f"double({position_column})", quantile_levels
            ).values()
        ]
    )
    return with_bucket_index(df, position_column, boundaries, "delivery")


def assign_deliveries_by_arrival(messages: DataFrame, period_ms: int) -> DataFrame:
    """Add a `delivery` column that buckets messages into arrival-time periods of `period_ms`."""
    return messages.withColumn("delivery", floor(unix_millis("arrived_at") / period_ms))


def assign_deliveries_by_file(lines: DataFrame) -> DataFrame:
    """Add a `delivery` column with one value per `file_name`, numbered in byte order of the names."""
    file_index_df = create_local_df(
        lines.sparkSession,
        enumerate(collect_file_names(lines)),
        "delivery int, file_name string",
    )
    return lines.join(broadcast(file_index_df), "file_name")


def _write_partitioned(df: DataFrame, partition_column: str, folder: str) -> None:
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        partition_column
    ).parquet(folder)


def as_file_stream(lines: DataFrame, folder: str, files_per_batch: int) -> DataFrame:
    """Write the lines to `folder` partitioned by `file_name`, and stream them back `files_per_batch` files at a time."""
    _write_partitioned(lines.withColumn("file", col("file_name")), "file", folder)
    reader = lines.sparkSession.readStream.schema(lines.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{folder}/file=*/*.parquet")


def replay(df: DataFrame, start_job: StartJob) -> None:
    """Replay the rows unchanged through a job, one micro-batch per `delivery`, in ascending order.

    Each delivery is a folder whose file count depends on its size. The folders are moved into the stream's source
    directory one at a time, and after each move the job resumes from its checkpoint and runs until it has caught up.
    """
    spark = df.sparkSession
    fs = Files(spark)
    with temporary_folder(spark, "replay") as folder:
        _write_partitioned(df, "delivery", f"{folder}/waiting")
        stream_df = spark.readStream.schema(df.drop("delivery").schema).parquet(
            f"{folder}/inbox/*"
        )
        name_parts = (name.partition("=") for name in fs.names(f"{folder}/waiting"))
        for delivery in sorted(
            int(value) for column, _, value in name_parts if column == "delivery"
        ):
            fs.move(
                f"{folder}/waiting/delivery={delivery}", f"{folder}/inbox/{delivery}"
            )
            await_queries(start_job(stream_df))
