"""End-to-end streaming pipeline: one subscription feeds the result topic, which in turn feeds the dashboard data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.messages import geojson_point, marker_color
from cdrwatch.functions.numbers import is_finite_sql
from cdrwatch.operators.dashboard import build_activity_table
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.joins import join_lookup
from cdrwatch.operators.numbering import number_rows
from cdrwatch.schema import ACTIVITIES, schema_ddl
from cdrwatch.sources.results import decode_results
from cdrwatch.sources.scratch import cached, temporary_folder
from cdrwatch.sources.table import Table
from cdrwatch.streaming.commits import BatchStateStore, commit_outputs
from cdrwatch.streaming.runs import POLL_SECONDS, DownstreamQuery, Run
from cdrwatch.streaming.scoring import score_live
from cdrwatch.streaming.topics import Topic

DISPLAY_COLUMNS = (
    "message_id",
    "seq",
    "square_id",
    "clock",
    "sms",
    "calls",
    "internet",
    "error",
    "color",
    "lat",
    "lon",
)
_DECODED_COLUMNS = (
    "message_id",
    "square_id",
    "time_ms",
    *ACTIVITIES,
    "error",
    "is_anomaly",
)


def live_view_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/table",
        schema_ddl(*DISPLAY_COLUMNS, "batch_id"),
        ("batch_id",),
    )


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every message processed by `start_scoring_and_live_view` with its `outcome`: shown or rejected."""
    shown_df = (
        live_view_table(spark, folder)
        .read()
        .selectExpr("message_id", "'shown' AS outcome", *DISPLAY_COLUMNS[1:])
    )
    rejects_df = Table(spark, f"{folder}/rejects", schema_ddl("message_id")).read()
    return shown_df.unionByName(
        rejects_df.selectExpr("message_id", "'rejected' AS outcome"),
        allowMissingColumns=True,
    )


def _deduplicate_messages(results: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`. The output is range-partitioned and sorted, so numbering needs no extra shuffle or sort."""
    partitioned_df = results.repartitionByRange("message_id")
    ranked_df = partitioned_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY message_id ORDER BY message_id) AS _copy"
    )
    return ranked_df.filter("_copy = 1").drop("_copy")


def start_live_view(
    results: DataFrame, grid: DataFrame, folder: str, run: Run
) -> list[StreamingQuery]:
    """Write published results to `folder/table`, and those with coordinates to `folder/map` as GeoJSON.

    `seq` starts at 0 and follows `message_id` order within a batch. Republished results are deduplicated; the table is
    only scanned for duplicates when a batch's minimum id is at or below the highest id already written. Payloads without
    a message id are quarantined in `folder/unreadable`. All three outputs share a single commit.
    """
    spark = results.sparkSession
    table = live_view_table(spark, folder)
    state_store = BatchStateStore(spark, f"{folder}/table/_counts")
    topics = (
        Topic("parquet", table.path),
        Topic("text", f"{folder}/map"),
        Topic("parquet", f"{folder}/unreadable"),
    )
    run.claim(spark, dashboard=[topic.location for topic in topics])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_shown, last_id = state_store.before(batch_id, [0, None])
        with cached(batch_df), temporary_folder(spark, "numbering") as temp_dir:
            stats_exprs = (
                "min(message_id)",
                "max(message_id)",
                "count_if(message_id IS NULL)",
            )
            min_id, max_id, n_unreadable = batch_df.selectExpr(*stats_exprs).first()
            new_df = _deduplicate_messages(
                batch_df.filter("message_id IS NOT NULL").drop("payload")
            )
            if None not in (min_id, last_id) and min_id <= last_id:
                existing_df = table.read().filter(
                    f"batch_id < {batch_id} AND message_id BETWEEN {min_id} AND {max_id}"
                )
                new_df = new_df.join(existing_df, "message_id", "left_anti")
            numbered_df, n_new = number_rows(
                new_df, ["message_id"], "seq", n_shown, f"{temp_dir}/rows"
            )
            enriched_df = join_lookup(
                numbered_df,
                grid.select("square_id", "lat", "lon"),
                ["square_id"],
                "left",
            )
            display_df = (
                build_activity_table(enriched_df)
                .withColumn("color", marker_color())
                .select(*DISPLAY_COLUMNS)
            )
            geolocated_df = display_df.filter(
                f"{is_finite_sql('lat')} AND {is_finite_sql('lon')}"
            )
            output_dfs = [
                display_df,
                geolocated_df.select(
                    geojson_point("message_id", "seq", "color").alias("payload")
                ),
            ]
            if n_unreadable:
                output_dfs.append(
                    batch_df.filter("message_id IS NULL").select("payload")
                )
            commit_outputs(list(zip(topics, output_dfs)), batch_id)
        state_store.record(
            batch_id, [n_shown + n_new, max({last_id, max_id} - {None}, default=None)]
        )

    decoded_df = decode_results(
        results.selectExpr("payload", "payload AS original"), id_key="message_id"
    )
    projected_df = decoded_df.selectExpr(
        *_DECODED_COLUMNS, "IF(message_id IS NULL, original, NULL) AS payload"
    )
    return [run.each_batch("dashboard", projected_df, write_batch)]


def start_scoring_and_live_view(
    messages: DataFrame,
    model: DistanceModel,
    results: Topic,
    grid: DataFrame,
    folder: str,
    run: Run,
) -> list[StreamingQuery | DownstreamQuery]:
    """Start the scoring and live view queries. They share only the result topic, so each can be stopped or run alone."""
    (scoring_query,) = score_live(
        messages, model, results, f"{folder}/rejects", run, with_ids=True
    )
    view_runner = (
        replace(run, until_caught_up=False, interval=f"{POLL_SECONDS} seconds")
        if run.until_caught_up
        else run
    )
    try:
        (view_query,) = start_live_view(
            results.from_start().read(messages.sparkSession, "result_id"),
            grid,
            folder,
            view_runner,
        )
    except BaseException:
        scoring_query.stop()
        raise
    return [
        scoring_query,
        (
            DownstreamQuery(view_query, scoring_query)
            if run.until_caught_up
            else view_query
        ),
    ]
