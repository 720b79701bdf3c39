"""DuckDB reference SQL for the individual pipeline steps."""

from cdrwatch.plans.common_sql import (
    ACTIVITIES,
    FIELDS,
    FILLED_FIELDS,
    LINES_CTE,
    MESSAGES_CTE,
    RECORDS_CTE,
    SCORED_LINES_CTE,
    SCORED_MESSAGES_CTE,
    SCORED_RECORDS_CTE,
    ERROR_EXPR,
    centres_subquery,
    round_significant_sql,
    forest_predict_cte,
)

SPLIT_MESSAGE = (
    f"WITH {MESSAGES_CTE} SELECT message_id, f AS fields FROM parsed_messages"
)

PARSE_RECORDS = f"WITH {MESSAGES_CTE} SELECT message_id, {FIELDS} FROM messages"

FILL_MISSING = f"SELECT record_id, {FILLED_FIELDS} FROM cdr_records"

UTC_HOUR = "SELECT record_id, time_ms, hour(epoch_ms(time_ms))::INT AS utc_hour FROM cdr_records"

TOTAL_ACTIVITY = f"WITH {RECORDS_CTE} SELECT record_id, total FROM records"

PROJECT_FEATURES = f"WITH {LINES_CTE} SELECT line_id, total, utc_hour FROM lines"

FEATURE_VECTOR = f"WITH {RECORDS_CTE} SELECT record_id, [{ACTIVITIES}, utc_hour] AS features FROM records"

SQUARED_DISTANCE = f"""
WITH {RECORDS_CTE}
SELECT record_id, {ERROR_EXPR} AS squared_distance, list_distance([{ACTIVITIES}, utc_hour], means) ** 2 AS channel_distance
FROM records, (
    SELECT avg(total) AS centre_total, avg(utc_hour) AS centre_hour,
           [avg(sms_in), avg(sms_out), avg(call_in), avg(call_out), avg(internet), centre_hour] AS means
    FROM records
)
"""

KMEANS_ASSIGN = f"WITH {SCORED_RECORDS_CTE} SELECT record_id, cluster_no FROM scored"

KMEANS_SCORE = f"WITH {SCORED_RECORDS_CTE} SELECT record_id, error FROM scored"

KMEANS_COST = f"WITH {SCORED_RECORDS_CTE} SELECT count(*) AS n_records, sum(error) AS wssse FROM scored"

ANOMALY_THRESHOLD = (
    f"WITH {SCORED_RECORDS_CTE} SELECT max(error) AS threshold FROM scored"
)

ATTACH_ERROR = (
    f"WITH {SCORED_MESSAGES_CTE} SELECT message_id, {FIELDS}, error FROM live"
)

FLAG_ANOMALIES = f"WITH {SCORED_MESSAGES_CTE} SELECT message_id, error, threshold, is_anomaly FROM live"

MODEL_SAVE = f"""
WITH {SCORED_RECORDS_CTE}
SELECT *, (SELECT coalesce(max(error), 0) FROM scored) AS threshold FROM {centres_subquery("v1")}
"""

MODEL_LOAD = f"""
WITH {SCORED_RECORDS_CTE}, {SCORED_LINES_CTE}
SELECT line_id, cluster_no, error, error > (SELECT coalesce(max(error), 0) FROM scored) AS is_anomaly FROM scored_lines
"""

COUNT_SCORED = f"""
WITH RECURSIVE {RECORDS_CTE}, {forest_predict_cte("classified", "records")}
SELECT count(*) AS n_scored, count(*) FILTER (prediction = 0) AS n_anomalies FROM classified
"""

CHANNEL_TOTALS = f"""
WITH {RECORDS_CTE}
SELECT record_id, sms_in + sms_out AS sms, call_in + call_out AS calls, internet FROM records
"""

ROUND_SIGNIFICANT = f"WITH {RECORDS_CTE} SELECT record_id, total, {round_significant_sql('total')} AS shown FROM records"

CLOCK_LABEL = """
SELECT record_id, hour(utc) || ':' || minute(utc) AS utc_clock, hour(local) || ':' || minute(local) AS local_clock
FROM (SELECT record_id, epoch_ms(time_ms) AS utc, timezone('Europe/Berlin', timezone('UTC', utc)) AS local
    FROM cdr_records)
"""

LATEST_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT record_id, {FIELDS} FROM records ORDER BY time_ms DESC, record_id DESC LIMIT 11
"""

STREAM_SOURCE = "SELECT message_id, payload FROM cdr_messages"

STREAM_SCORE = f"WITH {SCORED_MESSAGES_CTE} SELECT message_id, total, utc_hour, cluster_no, error FROM live"

STREAM_SINK = f"WITH {SCORED_MESSAGES_CTE} SELECT {FIELDS}, error, is_anomaly FROM live"
