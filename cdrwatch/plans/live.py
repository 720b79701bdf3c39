"""Queries that run a streaming job over the stored topics until it has caught up, then return its output.

Order-independent jobs stream a table's files directly. Order-dependent jobs consume an ordered replay of the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cdrwatch.ml.stages import read_metadata
from cdrwatch.operators.dashboard import Placeholders
from cdrwatch.operators.distance import SCORE_COLUMNS, DistanceModel
from cdrwatch.operators.novelty import centres_sql
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs
from cdrwatch.schema import CHANNEL_FEATURES, DAY_MS, FIELDS, POINT_FEATURES, schema_ddl
from cdrwatch.sources.coordinates import parse_coordinates
from cdrwatch.sources.table import Table
from cdrwatch.streaming import feed, learning, live_view, monitoring, scoring, sequence
from cdrwatch.streaming.replay import (
    as_file_stream,
    assign_deliveries_by_arrival,
    assign_deliveries_by_file,
    assign_deliveries_by_position,
    replay,
)
from cdrwatch.streaming.runs import await_queries
from cdrwatch.streaming.topics import Topic


def score_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid live message and return its error, anomaly flag and published JSON."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    await_queries(
        scoring.score_live(
            inputs.stream("cdr_messages"),
            inputs.model,
            out.results,
            out.rejects,
            out.run,
        )
    )
    published_df = out.published(
        "message_id", *FIELDS, "error", "is_anomaly", "payload"
    )
    return published_df.withColumnRenamed("payload", "result_json")


def detect_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the daily files, save and reload the model, then score the live messages with it."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    lines = inputs.table("cdr_lines")
    messages = inputs.stream("cdr_messages")
    await_queries(
        learning.train_and_score(
            lines, messages, out.model, out.results, out.rejects, out.run
        )
    )
    centre = f"get({centres_sql(DistanceModel.load(spark, out.model))}, cluster_no)"
    return out.published("message_id", *POINT_FEATURES, *SCORE_COLUMNS).selectExpr(
        "message_id",
        *POINT_FEATURES,
        f"{centre}[0] AS centre_total",
        f"{centre}[1] AS centre_hour",
        *SCORE_COLUMNS[1:],
    )


def forest_detect_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the daily files (all channels and the hour), save and reload it, then score live messages."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    lines = inputs.table("cdr_lines")
    messages = inputs.stream("cdr_messages")
    await_queries(
        learning.train_forest_and_score(
            lines, messages, out.model, out.results, out.rejects, out.run
        )
    )
    scored_df = out.published("message_id", *CHANNEL_FEATURES, "score", "is_anomaly")
    return scored_df.withColumn(
        "n_trained", lit(read_metadata(spark, out.model)["n_real"]).cast("long")
    )


def live_dashboard_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live message's outcome: rejected, or the dashboard row built from the result topic."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    result_topic = Topic("text", out.results.location)
    grid = inputs.table("grid_squares")
    messages = assign_deliveries_by_position(inputs.table("cdr_messages"), "message_id")
    replay(
        messages,
        lambda stream: live_view.start_scoring_and_live_view(
            stream, inputs.model, result_topic, grid, out.folder, out.run
        ),
    )
    return live_view.outcomes(spark, out.folder)


def backfill_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily files' valid lines through live scoring, limiting the number of files per micro-batch."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    lines = as_file_stream(
        inputs.table("cdr_lines"),
        f"{out.folder}/files",
        spark.sparkContext.defaultParallelism,
    )
    await_queries(
        scoring.backfill(lines, inputs.model, out.results, out.rejects, out.run)
    )
    return out.published(
        "line_id",
        "file_name",
        "square_id",
        "time_ms",
        "cluster_no",
        "error",
        "is_anomaly",
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid live messages and return them with their rejection reasons."""
    out = Outputs(spark)
    await_queries(
        scoring.quarantine(
            Inputs(spark, data_dir).stream("cdr_messages"), out.rejects, out.run
        )
    )
    return Table(
        spark, out.rejects, schema_ddl("message_id", "reason", "n_fields", "payload")
    ).read()


def stream_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid live message with the stored forest, which also detects daytime activity levels at night."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    messages = inputs.stream("cdr_messages")
    await_queries(
        scoring.score_live_with_forest(
            messages, inputs.forest(), out.results, out.rejects, out.run
        )
    )
    return out.published("message_id", "square_id", "time_ms", "score", "is_anomaly")


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid live message with the stored model that was active at its arrival time."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    messages = inputs.stream("cdr_messages")
    await_queries(
        scoring.score_live_with_rollover(
            messages, inputs.load_registry, out.results, out.rejects, out.run
        )
    )
    return out.published(
        "message_id", "model_name", "cluster_no", "error", "is_anomaly"
    )


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten scored lines of each micro-batch, with one daily file per batch."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    lines = assign_deliveries_by_file(inputs.table("cdr_lines"))
    replay(
        lines,
        lambda stream: scoring.preview(
            stream, inputs.model, out.results.publish_batch, out.run
        ),
    )
    return out.published(
        "file_name", "row_no", "line_id", "square_id", "time_ms", "error"
    )


def stream_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to valid live messages, without gaps across micro-batches and restarts."""
    out = Outputs(spark)
    messages = assign_deliveries_by_position(
        Inputs(spark, data_dir).table("cdr_messages"), "message_id"
    )
    replay(
        messages, lambda stream: sequence.number_messages(stream, out.table, out.run)
    )
    return (
        sequence.sequence_table(spark, out.table)
        .read()
        .select("message_id", "seq", "square_id", "time_ms")
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live records resent by the producer, keeping the first message for each."""
    out = Outputs(spark)
    messages = assign_deliveries_by_position(
        Inputs(spark, data_dir).table("cdr_messages"), "message_id"
    )
    replay(messages, lambda stream: feed.first_occurrences(stream, out.table, out.run))
    return (
        feed.first_occurrences_table(spark, out.table)
        .read()
        .drop("hour_ms", "batch_id")
    )


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each result message and assign it a sequence number and placeholder map coordinates."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    placeholders = Placeholders.load(
        parse_coordinates(inputs.table("coordinate_lines"))
    )
    results = assign_deliveries_by_position(
        inputs.table("result_messages"), "result_id"
    )
    replay(
        results,
        lambda stream: feed.dashboard_feed(stream, placeholders, out.table, out.run),
    )
    return feed.feed_table(spark, out.table).read().drop("payload", "batch_id")


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's final state: the latest eleven results on the map, seven of them also in the table."""
    out = Outputs(spark)
    results = assign_deliveries_by_position(
        Inputs(spark, data_dir).table("result_messages"), "result_id"
    )
    replay(results, lambda stream: feed.latest_results(stream, out.table, out.run))
    return feed.latest_table(spark, out.table).read().drop("batch_id", "view_no")


def stream_hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live message counts, anomaly counts and activity by square and hour."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    await_queries(
        monitoring.hourly_anomalies(
            inputs.stream("cdr_messages"), inputs.model, out.table, out.run
        )
    )
    metric_columns = "n_messages", "n_flagged", "activity", "max_error"
    return (
        monitoring.hourly_table(spark, out.table)
        .read()
        .select("square_id", "hour_ms", *metric_columns)
    )


def stream_district_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a district has at least three live anomalies."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    messages = inputs.stream("cdr_messages")
    grid = inputs.table("grid_squares")
    await_queries(
        monitoring.district_alerts(messages, inputs.model, grid, out.table, out.run)
    )
    return monitoring.alerts_table(spark, out.table).read().drop("hour_ms")


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each square's live anomalies into incidents, so that a surge raises only one alert."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    await_queries(
        monitoring.incidents(
            inputs.stream("cdr_messages"), inputs.model, out.table, out.run
        )
    )
    return (
        monitoring.incidents_table(spark, out.table).read().drop("batch_id", "utc_date")
    )


def stream_square_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each square's latest live message and running counts for the live map."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    await_queries(
        monitoring.square_status(
            inputs.stream("cdr_messages"), inputs.model, out.table, out.run
        )
    )
    return monitoring.status_table(spark, out.table).read().drop("batch_id", "bucket")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live topic's volume, invalid message count and delay by arrival hour."""
    out = Outputs(spark)
    await_queries(
        monitoring.feed_health(
            Inputs(spark, data_dir).stream("cdr_messages"), out.table, out.run
        )
    )
    return monitoring.health_table(spark, out.table).read().drop("utc_date")


def stream_centre_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's centres and weights after an incremental update with each daily file."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    lines = assign_deliveries_by_file(inputs.table("cdr_lines"))
    replay(
        lines,
        lambda stream: learning.update_centres(
            stream, inputs.model, out.table, out.run
        ),
    )
    return learning.centres_table(spark, out.table).read().drop("batch_id")


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid live message once, using a model trained on the messages that arrived the previous day."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    messages = assign_deliveries_by_arrival(inputs.table("cdr_messages"), DAY_MS)
    schedule = {"period_ms": DAY_MS, "history_periods": 1}
    replay(
        messages,
        lambda stream: learning.retrain_and_swap(
            stream, inputs.model, out.table, out.run, **schedule
        ),
    )
    return (
        learning.retrained_scores_table(spark, out.table)
        .read()
        .drop("payload", "batch_id")
    )
