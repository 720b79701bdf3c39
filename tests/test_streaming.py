"""Test that streaming jobs produce the same tables regardless of batching, restarts and replays."""

import json
import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cdrwatch.operators.dashboard import Placeholders
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.registry import Registry
from cdrwatch.plans import live, live_sql
from cdrwatch.schema import DAY_MS, MINUTE_MS
from cdrwatch.sources.coordinates import parse_coordinates
from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import create_local_df
from cdrwatch.sources.warehouse import SCHEMAS
from cdrwatch.streaming import feed, learning, monitoring, scoring, sequence
from cdrwatch.streaming.replay import (
    assign_deliveries_by_file,
    assign_deliveries_by_position,
    replay,
)
from cdrwatch.streaming.runs import Run, await_queries
from cdrwatch.streaming.topics import Topic, kafka_records_to_messages
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    brute_force_nearest,
    expected_rows,
    run_sql,
)
from tests.odd_tables import APRIL_6_MS, build


def delete_last_commit(checkpoint_path: str) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(checkpoint_path).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def replay_with_crashes(df, start_job, runner: Run) -> None:
    """Replay the rows as micro-batches, forcing the job to process every batch twice."""

    def run_and_restart(stream):
        await_queries(start_job(stream))
        delete_last_commit(runner.checkpoint)
        return start_job(stream)

    replay(df, run_and_restart)


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", until_caught_up=True)


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/output"


def assert_matches_sql(df, sql, folder):
    expected = run_sql(sql, folder)
    assert_same_rows(df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            monitoring.hourly_anomalies,
            monitoring.hourly_table,
            live_sql.STREAM_HOURLY_ANOMALIES,
        ),
        (
            monitoring.incidents,
            monitoring.incidents_table,
            live_sql.STREAM_ALERT_SESSIONS,
        ),
        (
            monitoring.square_status,
            monitoring.status_table,
            live_sql.STREAM_SQUARE_STATUS,
        ),
    ],
    ids=["hourly", "incidents", "status"],
)
def test_scored_tables_handle_replays_and_late_messages(
    spark, odd, run, path, job, table, sql
):
    messages_df = assign_deliveries_by_position(
        odd.table("cdr_messages"), "message_id", 3
    )
    replay_with_crashes(
        messages_df, lambda stream: job(stream, odd.model, path, run), run
    )
    assert_matches_sql(table(spark, path).read(), sql, odd.folder)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (monitoring.feed_health, monitoring.health_table, live_sql.STREAM_FEED_HEALTH),
        (sequence.number_messages, sequence.sequence_table, live_sql.STREAM_SEQUENCE),
        (
            feed.first_occurrences,
            feed.first_occurrences_table,
            live_sql.STREAM_DROP_REPEATS,
        ),
    ],
    ids=["health", "sequence", "first occurrences"],
)
def test_message_tables_handle_replays_and_batch_without_valid_messages(
    spark, odd, run, path, job, table, sql
):
    messages_df = odd.table("cdr_messages").selectExpr(
        "*", "int(sign(message_id % 10000) + message_id % 10000 div 2000) AS delivery"
    )
    replay_with_crashes(messages_df, lambda stream: job(stream, path, run), run)
    assert_matches_sql(table(spark, path).read(), sql, odd.folder)


def test_district_alerts_accumulate_across_out_of_order_batches(spark, odd, run, path):
    messages_df = odd.table("cdr_messages").selectExpr(
        "*", "int(message_id % 3) AS delivery"
    )
    grid_df = odd.table("grid_squares")
    replay_with_crashes(
        messages_df,
        lambda stream: monitoring.district_alerts(
            stream, odd.model, grid_df, path, run
        ),
        run,
    )
    assert_matches_sql(
        monitoring.alerts_table(spark, path).read(),
        live_sql.STREAM_DISTRICT_ALERTS,
        odd.folder,
    )


def test_latest_results_retains_older_rows_after_small_batch(spark, odd, run, path):
    results_df = odd.table("result_messages")
    (max_id,) = results_df.selectExpr("max(result_id)").first()
    deliveries_df = results_df.selectExpr(
        "*", f"int(result_id > {max_id - 30}) + int(result_id = {max_id}) AS delivery"
    )
    replay_with_crashes(
        deliveries_df, lambda stream: feed.latest_results(stream, path, run), run
    )
    assert_matches_sql(
        feed.latest_table(spark, path).read(),
        live_sql.STREAM_LATEST_RECORDS,
        odd.folder,
    )


def test_dashboard_feed_publishes_each_message_exactly_once(
    spark, odd, run, path, tmp_path
):
    placeholders = Placeholders.load(parse_coordinates(odd.table("coordinate_lines")))
    results_df = odd.table("result_messages")
    topic = Topic("text", f"{tmp_path}/topic")
    replay_with_crashes(
        assign_deliveries_by_position(results_df, "result_id", 2),
        lambda stream: feed.dashboard_feed(stream, placeholders, path, run, topic),
        run,
    )
    rows = feed.feed_table(spark, path).read().orderBy("seq").collect()
    published = sorted(
        (json.loads(row.value) for row in spark.read.text(topic.location).collect()),
        key=lambda message: message["seq"],
    )
    assert [row.seq for row in rows] == list(range(results_df.count()))
    assert published == [
        {key: row["time_ms" if key == "time" else key] for key in published[0]}
        for row in rows
    ]


def test_centre_updates_are_applied_exactly_once(spark, odd, run, path):
    replay_with_crashes(
        assign_deliveries_by_file(odd.table("cdr_lines")),
        lambda stream: learning.update_centres(stream, odd.model, path, run),
        run,
    )
    assert_matches_sql(
        learning.centres_table(spark, path).read(),
        live_sql.STREAM_CENTRE_UPDATES,
        odd.folder,
    )


def test_centre_updates_process_files_in_name_order_within_batch(spark, odd, run, path):
    await_queries(
        learning.update_centres(odd.stream("cdr_lines"), odd.model, path, run)
    )
    assert_matches_sql(
        learning.centres_table(spark, path).read(),
        live_sql.STREAM_CENTRE_UPDATES,
        odd.folder,
    )


def test_scores_and_rejects_are_written_exactly_once(spark, odd, run, path, tmp_path):
    results_topic = Topic("parquet", path)
    rejects_path = f"{tmp_path}/rejects"
    messages_df = assign_deliveries_by_position(
        odd.table("cdr_messages"), "message_id", 2
    )
    replay_with_crashes(
        messages_df,
        lambda stream: scoring.score_live(
            stream, odd.model, results_topic, rejects_path, run
        ),
        run,
    )
    published_ids = results_topic.published(spark, "message_id").toPandas().message_id
    assert (
        sorted(published_ids)
        == expected_rows("messages", odd.folder).message_id.tolist()
    )
    assert_matches_sql(
        spark.read.parquet(rejects_path), live_sql.QUARANTINE_MESSAGES, odd.folder
    )


def test_running_query_switches_to_newly_registered_model(spark, odd, path, tmp_path):
    input_dir = tmp_path / "inbox"
    results_topic = Topic("parquet", path)
    input_dir.mkdir()
    registry = Registry({"old": odd.model}, {"old": 0})
    messages = arrow_table("cdr_messages", build()["cdr_messages"])
    runner = Run(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    queries = scoring.score_live_with_rollover(
        Topic("parquet", str(input_dir)).read(spark),
        lambda: registry,
        results_topic,
        f"{tmp_path}/rejects",
        runner,
    )
    try:
        for batch_id, batch in enumerate([messages[:200], messages[200:]]):
            pq.write_table(batch, tmp_path / "next.parquet")
            os.rename(tmp_path / "next.parquet", input_dir / f"{batch_id}.parquet")
            deadline = time.monotonic() + 120
            while not Path(runner.checkpoint, "scores/commits", str(batch_id)).exists():
                assert queries[0].isActive and time.monotonic() < deadline
                time.sleep(0.1)
            registry = Registry(
                {"old": odd.model, "new": odd.registry["v2"]},
                {"old": 0, "new": APRIL_6_MS * 1_000},
            )
    finally:
        for query in queries:
            query.stop()
    published = (
        spark.read.parquet(path).select("batch_id", "model_name", "payload").collect()
    )
    batch_models = {
        (row.batch_id, row.model_name, json.loads(row.payload)["model_name"])
        for row in published
    }
    assert batch_models == {(0, "old", "old"), (1, "new", "new")}


def test_retraining_uses_arrival_time_regardless_of_batching_without_data_loss(
    spark, odd, run, path
):
    messages_df = assign_deliveries_by_position(
        odd.table("cdr_messages"), "message_id", 3
    )
    schedule = {"period_ms": DAY_MS, "history_periods": 1}
    replay_with_crashes(
        messages_df,
        lambda stream: learning.retrain_and_swap(
            stream, odd.model, path, run, **schedule
        ),
        run,
    )
    scores = learning.retrained_scores_table(spark, path).read().toPandas()
    assert (
        sorted(scores.message_id)
        == expected_rows("messages", odd.folder).message_id.tolist()
    )
    assert (
        scores.model_name.nunique() == 3
        and (scores.is_anomaly == (scores.error > scores.threshold)).all()
    )

    model = odd.model
    for start_ms, day_scores in scores.groupby("start_ms"):
        training_points = scores[scores.start_ms == start_ms - DAY_MS][
            ["total", "utc_hour"]
        ]
        if len(training_points) >= len(odd.model.centres):
            model = DistanceModel.load(
                spark, f"{path}/models/{day_scores.model_name.iloc[0]}"
            )
            assert (
                model.threshold
                == brute_force_nearest(training_points, model.centres)[1].max()
            )
        np.testing.assert_array_equal(
            day_scores.error,
            brute_force_nearest(day_scores[["total", "utc_hour"]], model.centres)[1],
        )


def test_retraining_on_sample_data_lowers_mean_error(spark, larger_folder):
    scores = (
        live.stream_retrain_and_swap(spark, larger_folder)
        .toPandas()
        .sort_values("message_id", ignore_index=True)
    )
    baseline = expected_rows("live", larger_folder)
    assert (
        scores.message_id.tolist() == baseline.message_id.tolist()
        and scores.model_name.nunique() >= 3
    )
    retrained_mask = scores.model_name != "initial"
    assert scores.error[retrained_mask].mean() < baseline.error[retrained_mask].mean()


def get_table_jobs(inputs, path):
    """Return (source table name, job, extra arguments) for every job that writes to a file sink."""
    placeholders = Placeholders.load(
        parse_coordinates(inputs.table("coordinate_lines"))
    )
    model = inputs.model
    grid_df = inputs.table("grid_squares")
    topic = Topic("parquet", path)
    rejects_path = f"{path}-rejects"
    model_jobs = (
        monitoring.hourly_anomalies,
        monitoring.incidents,
        monitoring.square_status,
        learning.retrain_and_swap,
    )
    path_only_jobs = (
        monitoring.feed_health,
        sequence.number_messages,
        feed.first_occurrences,
        scoring.quarantine,
    )
    return [
        *(("cdr_messages", job, (model, path)) for job in model_jobs),
        *(("cdr_messages", job, (path,)) for job in path_only_jobs),
        ("cdr_messages", monitoring.district_alerts, (model, grid_df, path)),
        ("cdr_messages", scoring.score_live, (model, topic, rejects_path)),
        (
            "cdr_messages",
            scoring.score_live_with_forest,
            (inputs.forest(), topic, rejects_path),
        ),
        (
            "cdr_messages",
            scoring.score_live_with_rollover,
            (inputs.load_registry, topic, rejects_path),
        ),
        ("cdr_lines", scoring.backfill, (model, topic, rejects_path)),
        ("cdr_lines", learning.update_centres, (model, path)),
        ("result_messages", feed.dashboard_feed, (placeholders, path)),
        ("result_messages", feed.latest_results, (path,)),
    ]


@pytest.mark.parametrize("number", range(16))
def test_mismatched_checkpoint_is_rejected_and_table_is_unchanged(
    spark, odd, run, path, tmp_path, number
):
    source_name, job, job_args = get_table_jobs(odd, path)[number]
    source_df = odd.table(source_name)
    source_df.limit(3).write.parquet(f"{tmp_path}/first")
    await_queries(
        job(
            spark.readStream.schema(source_df.schema).parquet(f"{tmp_path}/first"),
            *job_args,
            run,
        )
    )

    def read_output_files():
        return {
            file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()
        }

    snapshot = read_output_files()
    with pytest.raises(FileExistsError, match="wasn't written under the checkpoint"):
        job(
            odd.stream(source_name),
            *job_args,
            Run(f"{tmp_path}/other", until_caught_up=True),
        )
    assert read_output_files() == snapshot and not spark.streams.active


@pytest.mark.parametrize(
    ("job", "history", "sql"),
    [
        (monitoring.hourly_anomalies, "hour_ms={}", live_sql.STREAM_HOURLY_ANOMALIES),
        (monitoring.incidents, "utc_date={}-01-01", live_sql.STREAM_ALERT_SESSIONS),
        (feed.first_occurrences, "hour_ms={}/batch_id=0", live_sql.STREAM_DROP_REPEATS),
        (sequence.number_messages, "batch_id={}", live_sql.STREAM_SEQUENCE),
    ],
    ids=["hourly", "incidents", "first occurrences", "sequence"],
)
def test_batch_does_not_list_read_or_rewrite_historical_partitions(
    spark, odd, run, path, monkeypatch, job, history, sql
):
    # The historical files are deliberately invalid Parquet, so reading any of them fails the job.
    old_files = [
        Path(path, history.format(partition_value), "old.parquet")
        for partition_value in range(3_000, 6_000)
    ]
    job_args = (
        (odd.model, path, run) if job.__module__ == monitoring.__name__ else (path, run)
    )
    listed_folders, list_names = [], Files.names

    def start_with_history(stream):
        if Path(path).exists():
            monkeypatch.setattr(
                Files,
                "names",
                lambda fs, folder: listed_folders.append(folder)
                or list_names(fs, folder),
            )
            for file in old_files:
                file.parent.mkdir(parents=True)
                file.write_text("old")
        return job(stream, *job_args)

    replay(
        assign_deliveries_by_position(odd.table("cdr_messages"), "message_id", 2),
        start_with_history,
    )
    assert path not in listed_folders and all(
        file.read_text() == "old" for file in old_files
    )
    assert_matches_sql(
        spark.read.parquet(path, pathGlobFilter="part-*"), sql, odd.folder
    )


def test_late_messages_merge_incidents_across_dates_without_stale_rows(
    spark, odd, run, path
):
    def make_spike_messages(timestamps, delivery):
        return [
            (message_id, None, None, f"1\t{time_ms}\t1\t9e6\t\t\t\t", delivery)
            for message_id, time_ms in enumerate(timestamps)
        ]

    timestamps = range(APRIL_6_MS, APRIL_6_MS + 4 * DAY_MS, 30 * MINUTE_MS)
    batches = [
        timestamps[150:],
        timestamps[:20],
        timestamps[60:100],
        timestamps[20:60],
        timestamps[100:150],
        [timestamps[-1] + DAY_MS],
    ]
    rows = [
        row
        for delivery, batch in enumerate(batches)
        for row in make_spike_messages(batch, delivery)
    ]
    messages_df = create_local_df(
        spark, rows, f"{SCHEMAS['cdr_messages']}, delivery int"
    )
    replay(
        messages_df, lambda stream: monitoring.incidents(stream, odd.model, path, run)
    )
    incidents_df = (
        monitoring.incidents_table(spark, path)
        .read()
        .select("first_ms", "last_ms", "n_flagged")
    )
    assert sorted(incidents_df.collect()) == [
        (timestamps[0], timestamps[-1], len(timestamps)),
        (*batches[-1], *batches[-1], 1),
    ]


def test_query_failure_stops_other_queries(spark, odd, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("no room left")

    runner = Run(f"{tmp_path}/checkpoint")
    queries = [
        *scoring.quarantine(odd.stream("cdr_messages"), f"{tmp_path}/rejects", runner),
        runner.each_batch("failing", odd.stream("cdr_messages"), fail_batch),
    ]
    with pytest.raises(StreamingQueryException, match="no room left"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)


def test_parses_topic_addresses():
    kafka_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "startingOffsets": "earliest",
    }
    assert Topic.parse("kafka://a:9092,b:9092/calls?startingOffsets=earliest") == Topic(
        "kafka", "calls", kafka_options
    )
    assert Topic.parse("parquet:hdfs://host/calls") == Topic(
        "parquet", "hdfs://host/calls"
    )
    assert Topic.parse("hdfs://host/calls") == Topic("text", "hdfs://host/calls")
    assert Topic.parse("parquet") == Topic("text", "parquet")


def test_kafka_records_convert_to_messages_with_unique_ordered_ids(spark):
    records = [(b"key", b"first", 1, 0), (None, b"second", 0, 1), (None, None, 1, 1)]
    kafka_df = create_local_df(
        spark, records, "key binary, value binary, partition int, offset bigint"
    )
    rows = (
        kafka_records_to_messages(
            kafka_df.selectExpr("*", "current_timestamp() AS timestamp")
        )
        .orderBy("message_id")
        .collect()
    )
    assert [row.payload for row in rows] == ["first", "second", None] and len(
        {row.message_id for row in rows}
    ) == 3
