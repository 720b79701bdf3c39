"""DuckDB reference SQL for the output of the streaming jobs after they have processed all available input."""

from cdrwatch.plans.common_sql import (
    ERROR_EXPR,
    FIELDS,
    LINES_CTE,
    MESSAGES_CTE,
    RESULTS_CTE,
    SCORED_LINES_CTE,
    SCORED_MESSAGES_CTE,
    round_significant_sql,
    forest_predict_cte,
)

LIVE_DASHBOARD_END_TO_END = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT message_id, 'shown' AS outcome, row_number() OVER (ORDER BY message_id) - 1 AS seq, square_id,
       (time_ms // 3600000 % 24) || ':' || (time_ms // 60000 % 60) AS clock,
       {round_significant_sql("(sms_in + sms_out)")} AS sms, {round_significant_sql("(call_in + call_out)")} AS calls,
       {round_significant_sql("internet")} AS internet, error, IF(is_anomaly, '#ef0404', '#007cbf') AS color, lat, lon
FROM live LEFT JOIN grid_squares USING (square_id)
UNION ALL BY NAME
SELECT message_id, 'rejected' AS outcome FROM parsed_messages WHERE reason IS NOT NULL
"""

BACKFILL_ARCHIVE_STREAM = f"""
WITH {SCORED_LINES_CTE}
SELECT line_id, file_name, square_id, time_ms, cluster_no, error, is_anomaly FROM scored_lines
"""

QUARANTINE_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT message_id, reason, n_fields, payload FROM parsed_messages WHERE reason IS NOT NULL
"""

STREAM_FOREST_SCORE = f"""
WITH RECURSIVE {MESSAGES_CTE}, {forest_predict_cte("classified", "messages")}
SELECT message_id, square_id, time_ms, score, prediction = 0 AS is_anomaly FROM classified
"""

STREAM_MODEL_ROLLOVER = f"""
WITH {MESSAGES_CTE},
chosen AS (
    SELECT message_id, total, utc_hour, model_name, threshold FROM messages
    LEFT JOIN kmeans_models ON valid_from <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY valid_from DESC, model_name DESC) = 1
)
SELECT message_id, model_name, cluster_no, {ERROR_EXPR} AS error, coalesce(error > threshold, false) AS is_anomaly
FROM chosen LEFT JOIN model_centres USING (model_name)
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY error, cluster_no) = 1
"""

STREAM_PREVIEW = f"""
WITH {SCORED_LINES_CTE}
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1)::INT AS row_no, line_id,
       square_id, time_ms, error
FROM scored_lines QUALIFY row_no < 10
"""

STREAM_SEQUENCE = f"""
WITH {MESSAGES_CTE}
SELECT message_id, row_number() OVER (ORDER BY message_id) - 1 AS seq, square_id, time_ms FROM messages
"""

STREAM_DROP_REPEATS = f"""
WITH {MESSAGES_CTE}
SELECT min(message_id) AS message_id, {FIELDS} FROM messages GROUP BY {FIELDS}
"""

STREAM_LATEST_RECORDS = f"""
WITH {RESULTS_CTE}
SELECT row_number() OVER (ORDER BY result_id) - 1 AS seq, result_id, time_ms, sms_in + sms_out AS sms,
       call_in + call_out AS calls,
       internet, is_anomaly, seq >= count(*) OVER () - 7 AS in_table
FROM result_messages JOIN results USING (result_id)
QUALIFY seq >= count(*) OVER () - 11
"""

STREAM_HOURLY_ANOMALIES = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT square_id, time_ms // 3600000 * 3600000 AS hour_ms, count(*) AS n_messages,
       count(*) FILTER (is_anomaly) AS n_flagged,
       sum(total) AS activity, max(error) AS max_error
FROM live GROUP BY 1, 2
"""

STREAM_DISTRICT_ALERTS = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT district, (time_ms // 600000 - slots_back) * 600000 AS start_ms, count(*) AS n_flagged,
       count(DISTINCT square_id) AS n_squares, max(error) AS max_error
FROM live JOIN grid_squares USING (square_id), range(6) windows(slots_back)
WHERE is_anomaly AND district IS NOT NULL
GROUP BY 1, 2 HAVING n_flagged >= 3
"""

STREAM_ALERT_SESSIONS = f"""
WITH {SCORED_MESSAGES_CTE},
steps AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY square_id ORDER BY time_ms) > 1800000 AS is_break FROM live
    WHERE is_anomaly
)
SELECT square_id, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS n_flagged, max(error) AS max_error
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY square_id ORDER BY time_ms) AS incident_no FROM steps)
GROUP BY square_id, incident_no
"""

STREAM_SQUARE_STATUS = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT square_id, message_id, time_ms, error, is_anomaly, count(*) OVER square AS n_messages,
       count(*) FILTER (is_anomaly) OVER square AS n_flagged,
       max(time_ms) FILTER (is_anomaly) OVER square AS last_flagged_ms
FROM live WINDOW square AS (PARTITION BY square_id)
QUALIFY row_number() OVER (PARTITION BY square_id ORDER BY time_ms DESC, message_id DESC) = 1
"""

STREAM_FEED_HEALTH = f"""
WITH {MESSAGES_CTE}
SELECT arrived_ms // 3600000 * 3600000 AS hour_ms, count(*) AS n_messages, count(reason) AS n_invalid,
       count(*) FILTER (delay_ms > 1200000) AS n_late, count(*) FILTER (delay_ms < 0) AS n_early,
       max(delay_ms) AS max_delay_ms
FROM (SELECT reason, epoch_us(arrived_at) // 1000 AS arrived_ms,
    CASE WHEN reason IS NULL THEN arrived_ms - time_ms END AS delay_ms
      FROM parsed_messages)
GROUP BY 1
"""

STREAM_CENTRE_UPDATES = f"""
WITH RECURSIVE {LINES_CTE},
files AS MATERIALIZED (SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no FROM cdr_lines
    GROUP BY file_name),
history AS (
    SELECT 0::BIGINT AS file_no, cluster_no, centre_total, centre_hour, 1::BIGINT AS weight FROM model_centres
    WHERE model_name = 'v1'
    UNION ALL
    SELECT file_no + 1, cluster_no,
           coalesce((weight * centre_total + totals) / (weight + m), centre_total),
           coalesce((weight * centre_hour + hours) / (weight + m), centre_hour), weight + coalesce(m, 0)
    FROM history LEFT JOIN (
        SELECT cluster_no, count(*) AS m, sum(total) AS totals, sum(utc_hour) AS hours
        FROM (SELECT total, utc_hour, min([{ERROR_EXPR}, cluster_no])[2]::INT AS cluster_no
              FROM lines JOIN files USING (file_name) JOIN history ON history.file_no = files.file_no - 1
              GROUP BY line_id, total, utc_hour)
        GROUP BY cluster_no
    ) USING (cluster_no)
    WHERE file_no < (SELECT count(*) FROM files)
)
SELECT file_name, cluster_no, centre_total, centre_hour, weight FROM history JOIN files USING (file_no)
"""
