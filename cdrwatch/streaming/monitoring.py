"""Monitoring tables maintained incrementally from the live topic, including arbitrarily late messages.

Late data must never be dropped, so watermarks can't be used. For low-cardinality keys (arrival hours), Spark's state
store holds the running aggregates. For keys that grow with traffic or network size, each batch is aggregated and merged
into the affected table partitions, so old partitions cost nothing until a late message updates them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.clock import floor_time, utc_date
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.joins import join_lookup
from cdrwatch.schema import DAY_MS, HOUR_MS, MINUTE_MS, SLOT_MS, schema_ddl
from cdrwatch.sources.files import Files
from cdrwatch.sources.lines import parse_messages
from cdrwatch.sources.scratch import cached
from cdrwatch.sources.table import MergeFunction, Table
from cdrwatch.streaming.identity import foreach_batch_with_ids
from cdrwatch.streaming.runs import Run
from cdrwatch.streaming.scoring import messages_to_points

SQUARE_BUCKETS = 16
WATERMARK_DELAY_MS = 2 * SLOT_MS
ALERT_WINDOW_MS = HOUR_MS
ALERT_MIN_FLAGGED = 3
INCIDENT_GAP_MS = 30 * MINUTE_MS


def hourly_table(spark: SparkSession, path: str) -> Table:
    schema = schema_ddl(
        "square_id",
        "n_messages",
        "n_flagged",
        "activity",
        "max_error",
        "batch_id",
        "hour_ms",
    )
    return Table(spark, path, schema, ("hour_ms",))


def alerts_table(spark: SparkSession, folder: str) -> Table:
    schema = schema_ddl(
        "district", "start_ms", "n_flagged", "n_squares", "max_error", "hour_ms"
    )
    return Table(spark, f"{folder}/alerts", schema, ("hour_ms",))


def _window_squares_table(spark: SparkSession, folder: str) -> Table:
    schema = schema_ddl(
        "district",
        "start_ms",
        "square_id",
        "n_flagged",
        "max_error",
        "batch_id",
        "hour_ms",
    )
    return Table(spark, f"{folder}/window_squares", schema, ("hour_ms",))


def incidents_table(spark: SparkSession, path: str) -> Table:
    """Return the incidents table, partitioned by start date. The rare incidents longer than a day go in the null partition."""
    schema = schema_ddl(
        "square_id",
        "first_ms",
        "last_ms",
        "n_flagged",
        "max_error",
        "batch_id",
        "utc_date",
    )
    return Table(spark, path, schema, ("utc_date",))


def status_table(spark: SparkSession, path: str) -> Table:
    latest_columns = ("message_id", "time_ms", "error", "is_anomaly")
    schema = schema_ddl(
        "square_id",
        *latest_columns,
        "n_messages",
        "n_flagged",
        "last_flagged_ms",
        "batch_id",
        "bucket",
    )
    return Table(spark, path, schema, ("bucket",))


def health_table(spark: SparkSession, path: str) -> Table:
    schema = schema_ddl(
        "hour_ms",
        "n_messages",
        "n_invalid",
        "n_late",
        "n_early",
        "max_delay_ms",
        "utc_date",
    )
    return Table(spark, path, schema, ("utc_date",))


def _aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and aggregate each measure column with its function, such as `sum` or `max`."""
    return df.groupBy(*keys).agg(
        *aliased_columns(
            **{name: f"{function}({name})" for name, function in measures.items()}
        )
    )


def _make_aggregate_merger(
    keys: Sequence[str], measures: Mapping[str, str]
) -> MergeFunction:
    return lambda existing_df, new_df: _aggregate_measures(
        existing_df.unionByName(new_df), keys, measures
    )


def _get_flagged_records(messages: DataFrame, model: DistanceModel) -> DataFrame:
    flagged_df = model.score(messages_to_points(messages)).filter("is_anomaly")
    return flagged_df.selectExpr(
        "square_id", "time_ms", "1L AS n_flagged", "error AS max_error"
    )


def hourly_anomalies(
    messages: DataFrame, model: DistanceModel, table_path: str, run: Run
) -> list[StreamingQuery]:
    """Maintain the message count, anomaly count, total activity and maximum error per square and event-time hour."""
    table = hourly_table(messages.sparkSession, table_path)
    run.claim(table.spark, hourly=[table_path])
    keys = ("square_id", "hour_ms")
    measures = {
        "n_messages": "sum",
        "n_flagged": "sum",
        "activity": "sum",
        "max_error": "max",
    }
    metrics_df = (
        model.score(messages_to_points(messages))
        .withColumn("hour_ms", floor_time("time_ms", HOUR_MS))
        .select(
            *keys,
            *aliased_columns(
                n_messages="1L",
                n_flagged="bigint(is_anomaly)",
                activity="total",
                max_error="error",
            ),
        )
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge_batch(
            _aggregate_measures(batch_df, keys, measures),
            batch_id,
            _make_aggregate_merger(keys, measures),
        )

    return [run.each_batch("hourly", metrics_df, merge_batch)]


def district_alerts(
    messages: DataFrame, model: DistanceModel, grid: DataFrame, folder: str, run: Run
) -> list[StreamingQuery]:
    """Maintain one row in `folder/alerts` per district and one-hour sliding window with at least three anomalies.

    Windows slide every ten minutes. Counts are stored per square and window, even below the alert threshold,
    so the distinct square count stays exact.
    """
    spark = messages.sparkSession
    run.claim(spark, district_alerts=[folder])
    counts = _window_squares_table(spark, folder)
    alerts = alerts_table(spark, folder)
    districts_df = grid.filter("district IS NOT NULL").select("square_id", "district")
    window_keys = ("hour_ms", "district", "start_ms")
    measures = {"n_flagged": "sum", "max_error": "max"}
    window_starts_sql = (
        f"explode(sequence(slot_ms - {ALERT_WINDOW_MS - SLOT_MS}, slot_ms, {SLOT_MS}L))"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_df = _aggregate_measures(
            batch_df.withColumn("slot_ms", floor_time("time_ms", SLOT_MS)),
            ["square_id", "slot_ms"],
            measures,
        )
        updates_df = (
            join_lookup(slots_df, districts_df, ["square_id"])
            .withColumn("start_ms", expr(window_starts_sql))
            .withColumn("hour_ms", floor_time("start_ms", HOUR_MS))
            .drop("slot_ms")
        )
        affected_hours = counts.merge_batch(
            updates_df,
            batch_id,
            _make_aggregate_merger([*window_keys, "square_id"], measures),
        )
        # Counts only increase, so an alerts partition never becomes empty. Alerts can be recomputed after any restart.
        counts_df = counts.read_partitions(affected_hours).withColumn(
            "n_squares", lit(1)
        )
        alerts_df = _aggregate_measures(
            counts_df, window_keys, {"n_squares": "sum", **measures}
        ).filter(f"n_flagged >= {ALERT_MIN_FLAGGED}")
        alerts.replace_partitions(alerts_df.hint("rebalance", "hour_ms"))

    return [
        run.each_batch(
            "district_alerts", _get_flagged_records(messages, model), merge_batch
        )
    ]


def merge_incidents(
    intervals_df: DataFrame, gap_ms: int = INCIDENT_GAP_MS
) -> DataFrame:
    """Merge each square's `first_ms` to `last_ms` intervals that overlap or are at most `gap_ms` apart."""
    window_sql = "PARTITION BY square_id ORDER BY first_ms, last_ms ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sessionized_df = intervals_df.selectExpr(
        "*", f"first_ms - max(last_ms) OVER ({window_sql} 1 PRECEDING) AS silence_ms"
    ).selectExpr(
        "*",
        f"count_if(silence_ms > {gap_ms}) OVER ({window_sql} CURRENT ROW) AS incident_no",
    )
    measures = {
        "first_ms": "min",
        "last_ms": "max",
        "n_flagged": "sum",
        "max_error": "max",
    }
    return _aggregate_measures(
        sessionized_df, ["square_id", "incident_no"], measures
    ).drop("incident_no")


def incidents(
    messages: DataFrame, model: DistanceModel, table_path: str, run: Run
) -> list[StreamingQuery]:
    """Sessionize each square's flagged messages into incidents with a 30-minute gap. A late message may merge two.

    Messages in the same half hour always belong to the same incident, so they are pre-aggregated into one interval
    and the window function sees at most 48 new rows per square per day. A batch rewrites only the date partitions
    that could hold an incident mergeable with its intervals, plus the null partition of long incidents.
    """
    table = incidents_table(messages.sparkSession, table_path)
    run.claim(table.spark, incidents=[table_path])
    boundaries_sql = f"array(first_ms - {INCIDENT_GAP_MS + DAY_MS}, first_ms - {INCIDENT_GAP_MS}, last_ms + {INCIDENT_GAP_MS})"
    measures = aliased_columns(
        first_ms="min(time_ms)",
        last_ms="max(time_ms)",
        n_flagged="count(*)",
        max_error="max(max_error)",
    )
    partition_date = when(expr(f"last_ms - first_ms <= {DAY_MS}"), utc_date("first_ms"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods_df = batch_df.groupBy(
            "square_id", floor_time("time_ms", INCIDENT_GAP_MS).alias("period_ms")
        ).agg(*measures)
        with cached(periods_df.drop("period_ms")) as intervals_df:

            def merge_with_existing(existing_df: DataFrame) -> DataFrame:
                return merge_incidents(
                    existing_df.drop("utc_date").unionByName(intervals_df)
                ).withColumn("utc_date", partition_date)

            candidate_dates_df = intervals_df.selectExpr(
                f"explode({boundaries_sql}) AS time_ms"
            ).withColumn("utc_date", utc_date())
            if affected_dates := table.partitions_of(candidate_dates_df):
                table.rework_batch(
                    [*affected_dates, None], batch_id, merge_with_existing
                )

    return [
        run.each_batch("incidents", _get_flagged_records(messages, model), merge_batch)
    ]


def _merge_square_states(states_df: DataFrame) -> DataFrame:
    """Merge partial states into one row per square. The merge is associative and commutative."""
    measures = {
        "latest": "max",
        "n_messages": "sum",
        "n_flagged": "sum",
        "last_flagged_ms": "max",
    }
    with_latest_df = states_df.selectExpr(
        "*", "struct(time_ms, message_id, error, is_anomaly) AS latest"
    )
    return _aggregate_measures(
        with_latest_df, ("square_id", "bucket"), measures
    ).selectExpr("* EXCEPT (latest)", "latest.*")


def square_status(
    messages: DataFrame,
    model: DistanceModel,
    table_path: str,
    run: Run,
    buckets: int = SQUARE_BUCKETS,
) -> list[StreamingQuery]:
    """Maintain each square's running counts and latest message, ordered by event time and then id.

    The table is the job's only state. Squares are hashed into `buckets` partitions, and a batch rewrites only the
    affected ones. The bucket count is fixed when the table is created. Text file lines get ids from `streaming.identity`.
    """
    table = status_table(messages.sparkSession, table_path)
    run.claim(table.spark, square_status=[table_path])
    buckets = int(Files(table.spark).pin_text(f"{table_path}/_buckets", str(buckets)))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        states_df = model.score(messages_to_points(batch_df)).selectExpr(
            "*",
            "1L AS n_messages",
            "bigint(is_anomaly) AS n_flagged",
            "IF(is_anomaly, time_ms, NULL) AS last_flagged_ms",
            f"int(pmod(xxhash64(square_id), {buckets})) AS bucket",
        )
        updates_df = _merge_square_states(states_df)
        table.merge_batch(
            updates_df,
            batch_id,
            lambda existing_df, new_df: _merge_square_states(
                existing_df.unionByName(new_df)
            ),
        )

    return [foreach_batch_with_ids(run, "square_status", messages, merge_batch)]


def feed_health(messages: DataFrame, table_path: str, run: Run) -> list[StreamingQuery]:
    """Maintain volume, invalid message counts and delay metrics per arrival hour. Delay is arrival time minus event time."""
    table = health_table(messages.sparkSession, table_path)
    run.claim(table.spark, feed_health=[table_path])
    health_df = (
        parse_messages(messages)
        .withColumn(
            "delay_ms",
            expr("IF(reason IS NULL, unix_millis(arrived_at) - time_ms, NULL)"),
        )
        .groupBy(floor_time("unix_millis(arrived_at)", HOUR_MS).alias("hour_ms"))
        .agg(
            *aliased_columns(
                n_messages="count(*)",
                n_invalid="count(reason)",
                n_late=f"count_if(delay_ms > {WATERMARK_DELAY_MS})",
                n_early="count_if(delay_ms < 0)",
                max_delay_ms="max(delay_ms)",
            )
        )
        .withColumn("utc_date", utc_date("hour_ms"))
    )
    return [
        run.each_batch(
            "feed_health",
            health_df,
            lambda updates_df, _: table.upsert(updates_df, ["hour_ms"]),
            "update",
        )
    ]
