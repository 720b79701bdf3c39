"""Jobs that depend on the order of a topic: first occurrences and the dashboard's views.

The order is that of the batches, and within a batch that of the ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.activity import channel_totals
from cdrwatch.functions.clock import floor_time
from cdrwatch.functions.messages import dashboard_json
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.dashboard import Placeholders
from cdrwatch.operators.features import filter_valid_records
from cdrwatch.operators.joins import MAX_BROADCAST_ROWS
from cdrwatch.operators.numbering import number_rows
from cdrwatch.operators.quality import drop_repeats
from cdrwatch.schema import ACTIVITIES, FIELDS, HOUR_MS, schema_ddl
from cdrwatch.sources.lines import parse_messages
from cdrwatch.sources.results import decode_results
from cdrwatch.sources.scratch import collect_bounded, temporary_folder
from cdrwatch.sources.table import MAX_TOUCHED_PARTITIONS, Table
from cdrwatch.streaming.identity import foreach_batch_with_ids
from cdrwatch.streaming.runs import Run
from cdrwatch.streaming.topics import Topic

# Number of most recent results shown on the dashboard's map and in its table.
MAP_ROWS = 11
TABLE_ROWS = 7

_FEED_VALUES = ("result_id", "square_id", "time_ms", *ACTIVITIES, "is_anomaly")
_VIEW_VALUES = ("result_id", "time_ms", "sms", "calls", "internet", "is_anomaly")


def feed_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        schema_ddl("seq", *_FEED_VALUES, "pool", "lat", "lon", "payload", "batch_id"),
        ("batch_id",),
    )


def latest_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        schema_ddl("seq", *_VIEW_VALUES, "in_table", "batch_id", "view_no"),
        ("view_no",),
    )


def first_occurrences_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        schema_ddl("message_id", *FIELDS, "hour_ms", "batch_id"),
        ("hour_ms", "batch_id"),
    )


def dashboard_feed(
    results: DataFrame,
    placeholders: Placeholders,
    table_path: str,
    run: Run,
    topic: Topic | None = None,
) -> list[StreamingQuery]:
    """Decode each result, add a sequence number and coordinates, and store it with its dashboard JSON as `payload`.

    If `topic` is given, each batch's JSON is also published to it. On startup the sequence resumes from the last
    preceding batch, so a replayed batch gets the same numbers.
    """
    table, next_seq = feed_table(results.sparkSession, table_path), None
    run.claim(table.spark, feed=[table_path, *(topic.folders if topic else ())])

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal next_seq
        if next_seq is None:
            (next_seq,) = (
                table.read_last_before(batch_id)
                .selectExpr("coalesce(max(seq) + 1, 0)")
                .first()
            )
        with temporary_folder(table.spark, "numbering") as folder:
            # Duplicates of a redelivered message can be numbered in any order, so they can be spread across tasks.
            feed_df = batch_df.select(*_FEED_VALUES).withColumn(
                "_task", spark_partition_id()
            )
            numbered_df, n_rows = number_rows(
                feed_df, ["result_id", "_task"], "seq", next_seq, f"{folder}/rows"
            )
            located_df = placeholders.locate(numbered_df.drop("_task"))
            table.replace_partitions(
                located_df.withColumns(
                    {"payload": dashboard_json(), "batch_id": lit(batch_id)}
                )
            )
        next_seq += n_rows
        if topic:
            topic.publish_batch(table.read_partitions([batch_id]), batch_id)

    return [
        foreach_batch_with_ids(
            run, "feed", decode_results(results), append_batch, "result_id"
        )
    ]


def latest_results(
    results: DataFrame, table_path: str, run: Run
) -> list[StreamingQuery]:
    """Maintain a small table of the latest results. Only the rows of each batch that can be displayed are decoded."""
    table = latest_table(results.sparkSession, table_path)
    run.claim(table.spark, latest=[table_path])
    view_cols = (*_VIEW_VALUES, "view_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_rows = batch_df.count()
        latest_df = decode_results(batch_df.orderBy(desc("result_id")).limit(MAP_ROWS))
        changes_df = latest_df.withColumns(
            {**channel_totals(), "view_no": lit(0)}
        ).select(*view_cols)

        def merge_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            # These windows are cheap: they process at most 2 * MAP_ROWS rows.
            recency_rank_sql = (
                "row_number() OVER (PARTITION BY seq IS NULL ORDER BY result_id DESC)"
            )
            seq_sql = f"coalesce(seq, coalesce(max(seq) OVER (), -1) + {n_rows} + 1 - {recency_rank_sql})"
            return (
                existing_df.unionByName(new_df, allowMissingColumns=True)
                .withColumn("seq", expr(seq_sql))
                .withColumn("age", expr("max(seq) OVER () - seq"))
                .filter(f"age < {MAP_ROWS}")
                .selectExpr("seq", *view_cols, f"age < {TABLE_ROWS} AS in_table")
            )

        table.merge_batch(changes_df, batch_id, merge_latest)

    return [foreach_batch_with_ids(run, "latest", results, process_batch, "result_id")]


def first_occurrences(
    messages: DataFrame, table_path: str, run: Run
) -> list[StreamingQuery]:
    """Append each distinct record once, with its lowest `message_id`, no matter how late a duplicate arrives.

    A duplicate has the same event time as its original, so each batch is deduplicated against only the matching
    hourly partitions of the output table. A state store would have to hold every record ever seen.
    """
    table = first_occurrences_table(messages.sparkSession, table_path)
    run.claim(table.spark, first_occurrences=[table_path])
    hour_col = floor_time("time_ms", HOUR_MS)

    def append_new_records(parsed_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_records(parsed_df).select("message_id", *FIELDS)
        aggs = aliased_columns(
            n_rows="count(*)", first_ms="min(time_ms)", last_ms="max(time_ms)"
        )
        hour_stats = collect_bounded(
            valid_df.groupBy(hour_col).agg(*aggs),
            MAX_TOUCHED_PARTITIONS,
            "hours in a batch",
        )
        if not hour_stats:
            return
        hours, row_counts, min_times, max_times = zip(*hour_stats)
        seen_df = table.read_partitions(hours)
        seen_df = seen_df.filter(
            f"batch_id < {batch_id} AND time_ms BETWEEN {min(min_times)} AND {max(max_times)}"
        )
        if sum(row_counts) <= MAX_BROADCAST_ROWS:
            # Common case: broadcast the batch so that the history is only scanned and just its matches are shuffled.
            seen_df = seen_df.join(broadcast(valid_df), list(FIELDS), "left_semi")
        new_df = (
            drop_repeats(valid_df, "message_id")
            .drop("copies")
            .join(seen_df, list(FIELDS), "left_anti")
        )
        output_df = new_df.withColumns({"hour_ms": hour_col, "batch_id": lit(batch_id)})
        table.replace_partitions(output_df.hint("rebalance", "hour_ms"))

    parsed_messages = parse_messages(messages).drop("payload", "message_key")
    return [
        foreach_batch_with_ids(
            run, "first_occurrences", parsed_messages, append_new_records
        )
    ]
