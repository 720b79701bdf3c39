"""Generate message ids for text file sources, whose lines have no ids of their own.

Files are numbered from 0 as they enter the stream. Each id has the file number in its high bits and the 1-based line
number in its low bits. Ids therefore increase in arrival order, identify the source line, and don't depend on how files
are split into tasks. The checkpoint records each batch's files and their numbers, so ids are stable across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.joins import join_lookup
from cdrwatch.operators.numbering import number_rows
from cdrwatch.sources.lines import BLOCK_COLUMNS, with_line_numbers
from cdrwatch.sources.scratch import cached, temporary_folder
from cdrwatch.sources.table import Table
from cdrwatch.streaming.commits import BatchStateStore, commit_outputs
from cdrwatch.streaming.runs import BatchHandler, Run
from cdrwatch.streaming.topics import Topic

LINE_BITS = 32


def files_table(spark: SparkSession, run: Run, name: str) -> Table:
    """Return the table that maps each `file_no` in the named query's message ids to its `path`."""
    return Table(
        spark,
        f"{run.checkpoint}/{name}/files",
        "file_no bigint, path string, batch_id bigint",
        ("batch_id",),
    )


def _with_message_ids(
    batch_df: DataFrame, batch_id: int, file_index: Table, id_column: str, scratch: str
) -> DataFrame:
    state_store = BatchStateStore(file_index.spark, f"{file_index.path}/_counts")
    file_offset = state_store.before(batch_id, 0)
    lines_df = batch_df.withColumn("path", col("block_file"))
    arrivals_df = lines_df.groupBy("path").agg(
        *aliased_columns(arrived_at="min(arrived_at)")
    )
    files_df, n_files = number_rows(
        arrivals_df, ["arrived_at", "path"], "file_no", file_offset, f"{scratch}/files"
    )
    commit_outputs(
        [(Topic("parquet", file_index.path), files_df.select("file_no", "path"))],
        batch_id,
    )
    state_store.record(batch_id, file_offset + n_files)

    lookup_df = file_index.read_partitions([batch_id]).drop("batch_id")
    joined = join_lookup(
        with_line_numbers(lines_df, f"{scratch}/blocks"),
        lookup_df,
        ["path"],
        "left",
        at_most=n_files,
    )
    message_id_sql = f"""IF(line_id < {2**LINE_BITS}L, shiftleft(file_no, {LINE_BITS}) + line_id,
                        raise_error('A file has too many lines for its ids: ' || path))"""
    return joined.withColumn(id_column, expr(message_id_sql)).drop(
        "path", "file_no", "line_id"
    )


def foreach_batch_with_ids(
    run: Run,
    name: str,
    messages: DataFrame,
    handler: BatchHandler,
    id_column: str = "message_id",
) -> StreamingQuery:
    """Wrap `run.each_batch` for handlers that need ids or reuse a batch. Batches are cached to read the source once.

    Rows from text files are assigned their ids here, so upstream transformations must not drop or reorder them.
    """
    file_index = files_table(messages.sparkSession, run, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not set(BLOCK_COLUMNS) <= set(batch_df.columns):
                return handler(batch_df, batch_id)
            with temporary_folder(file_index.spark, "ids") as scratch:
                return handler(
                    _with_message_ids(
                        batch_df, batch_id, file_index, id_column, scratch
                    ),
                    batch_id,
                )

    return run.each_batch(name, messages, process_batch)
