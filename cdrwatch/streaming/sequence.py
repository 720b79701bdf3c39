"""Assign gapless sequence numbers to the messages of a topic with any number of partitions.

Ids increase monotonically only within a partition, and partitions may lag, go idle or be added. Each batch is therefore
numbered partition by partition, and a state store alongside the table tracks each partition's progress.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.features import filter_valid_records
from cdrwatch.operators.numbering import number_rows
from cdrwatch.schema import FIELDS, schema_ddl
from cdrwatch.sources.lines import parse_messages
from cdrwatch.sources.scratch import collect_bounded, create_local_df, temporary_folder
from cdrwatch.sources.table import Table
from cdrwatch.streaming.commits import BatchStateStore
from cdrwatch.streaming.identity import foreach_batch_with_ids
from cdrwatch.streaming.runs import Run
from cdrwatch.streaming.topics import KAFKA_PARTITION_BITS


class PartitionProgress(NamedTuple):
    """The number of messages numbered so far in a partition, and their maximum id."""

    n_numbered: int = 0
    last_id: int = -(2**63)


def sequence_table(spark: SparkSession, path: str) -> Table:
    schema = schema_ddl(
        "message_id",
        "seq",
        *FIELDS,
        "partition_no",
        "partition_seq",
        "in_order",
        "batch_id",
    )
    return Table(spark, path, schema, ("batch_id",))


def number_messages(
    messages: DataFrame, table_path: str, run: Run
) -> list[StreamingQuery]:
    """Append valid messages to a table with a global `seq` and a `partition_seq` per `partition_no` (0 if missing).

    Both sequences start at 0, are gapless across batches and restarts, and follow id order within each partition. A
    replayed batch gets the same numbers. A message that arrives in a later batch than a higher id from its partition is
    numbered on arrival, with `in_order` set to false. A range sort distributes a partition of any size across tasks.
    """
    spark = messages.sparkSession
    table = sequence_table(spark, table_path)
    state_store = BatchStateStore(spark, f"{table_path}/_partitions")
    run.claim(spark, sequence=[table_path])

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {
            partition_id: PartitionProgress(*state)
            for partition_id, state in state_store.before(batch_id, [])
        }
        valid_df = filter_valid_records(batch_df).select(
            "partition_no", "message_id", *FIELDS
        )
        start_seq = sum(partition.n_numbered for partition in progress.values())
        with temporary_folder(spark, "numbering") as temp_dir:
            numbered_df, _ = number_rows(
                valid_df,
                ["partition_no", "message_id"],
                "seq",
                start_seq,
                f"{temp_dir}/rows",
            )
            stats_df = numbered_df.groupBy("partition_no").agg(
                *aliased_columns(at="min(seq)", n="count(*)", top="max(message_id)")
            )
            seq_offsets = []
            for partition_id, first_seq, n_new, max_id in collect_bounded(
                stats_df, 2**KAFKA_PARTITION_BITS, "partitions"
            ):
                n_numbered, last_id = progress.get(partition_id, PartitionProgress())
                seq_offsets.append((partition_id, n_numbered - first_seq, last_id))
                progress[partition_id] = PartitionProgress(
                    n_numbered + n_new, max(last_id, max_id)
                )
            seq_offsets_df = broadcast(
                create_local_df(
                    spark, seq_offsets, "partition_no int, shift bigint, last_id bigint"
                )
            )
            derived_columns = aliased_columns(
                partition_seq="seq + shift",
                in_order="message_id >= last_id",
                batch_id=f"{batch_id}L",
            )
            table.replace_partitions(
                numbered_df.join(seq_offsets_df, "partition_no")
                .select("*", *derived_columns)
                .select(*table.columns)
            )
        state_store.record(batch_id, sorted(progress.items()))

    partition_no = expr(
        "coalesce(int(partition_no), 0)" if "partition_no" in messages.columns else "0"
    )
    parsed_df = parse_messages(messages.withColumn("partition_no", partition_no)).drop(
        "payload", "message_key"
    )
    return [foreach_batch_with_ids(run, "sequence", parsed_df, append_batch)]
