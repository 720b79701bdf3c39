"""DuckDB reference SQL for the model evaluation and threshold tuning queries."""

from cdrwatch.plans.common_sql import (
    HOLDOUT_START_MS,
    RECORDS_CTE,
    SCORED_MESSAGES_CTE,
    SCORED_RECORDS_CTE,
    ERROR_EXPR,
    centres_subquery,
    scored,
)

MODEL_COST_THRESHOLD = f"""
WITH {RECORDS_CTE},
errors AS (SELECT model_name, record_id, min({ERROR_EXPR}) AS error FROM records, model_centres GROUP BY ALL)
SELECT model_name, (SELECT count(*)::INT FROM model_centres c WHERE c.model_name = m.model_name) AS n_centres,
       count(record_id) AS n_records, sum(error) AS wssse, max(error) AS max_error,
       first(record_id ORDER BY error DESC, record_id) AS worst_record_id,
       count(*) FILTER (error > threshold) AS n_flagged
FROM kmeans_models m LEFT JOIN errors USING (model_name) GROUP BY model_name
"""

COMPARE_MODELS = f"""
WITH {RECORDS_CTE}, {scored("v1", "records", "v1")}, {scored("v2", "records", "v2")}
SELECT v1.cluster_no AS cluster_v1, v2.cluster_no AS cluster_v2, count(*) AS n_records,
       count(*) FILTER (v1.is_anomaly AND v2.is_anomaly) AS n_both,
       count(*) FILTER (v1.is_anomaly AND NOT v2.is_anomaly) AS n_v1_only,
       count(*) FILTER (v2.is_anomaly AND NOT v1.is_anomaly) AS n_v2_only,
       sum(v1.error) AS cost_v1, sum(v2.error) AS cost_v2
FROM v1 JOIN v2 USING (record_id) GROUP BY 1, 2
"""

CLUSTER_PROFILE = f"""
WITH {SCORED_RECORDS_CTE},
countries AS (SELECT cluster_no, country, count(*) AS n FROM scored GROUP BY ALL)
SELECT cluster_no, count(record_id) AS n_records, count(DISTINCT square_id) AS n_squares,
       avg(total) AS mean_total, avg(utc_hour) AS mean_hour, avg(error) AS mean_error, max(error) AS max_error,
       (SELECT first(country ORDER BY n DESC, country) FROM countries t
           WHERE t.cluster_no = c.cluster_no) AS top_country
FROM {centres_subquery("v1")} c LEFT JOIN scored USING (cluster_no) GROUP BY cluster_no
"""

MODEL_SILHOUETTE = f"""
WITH {SCORED_RECORDS_CTE},
clusters AS (
    SELECT cluster_no AS other_no, count(*) AS n, avg(total) AS centre_total, avg(utc_hour) AS centre_hour,
           var_pop(total) + var_pop(utc_hour) AS variance
    FROM scored GROUP BY cluster_no
),
widths AS (
    SELECT record_id, cluster_no,
           max(({ERROR_EXPR} + variance) * n / nullif(n - 1, 0)) FILTER (other_no = cluster_no) AS a,
           min({ERROR_EXPR} + variance) FILTER (other_no != cluster_no) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS width
    FROM scored, clusters GROUP BY record_id, cluster_no
)
SELECT cluster_no, count(*) AS n_records, avg(width) AS silhouette, (SELECT avg(width) FROM widths) AS overall
FROM widths GROUP BY cluster_no
"""

CLUSTER_DRIFT = f"""
WITH {SCORED_RECORDS_CTE}, {SCORED_MESSAGES_CTE},
days AS (SELECT utc_date, count(*) AS n_messages, avg(error) AS mean_error FROM live GROUP BY utc_date),
then_counts AS (SELECT cluster_no, count(*) AS n_then FROM scored GROUP BY ALL),
now_counts AS (SELECT utc_date, cluster_no, count(*) AS n_now FROM live GROUP BY ALL)
SELECT utc_date, n_messages, mean_error,
       sum(abs(coalesce(n_now, 0) / n_messages
               - coalesce(n_then, 0) / (SELECT nullif(count(*), 0) FROM scored))) / 2 AS drift
FROM days CROSS JOIN {centres_subquery("v1")} LEFT JOIN then_counts USING (cluster_no)
LEFT JOIN now_counts USING (utc_date, cluster_no)
GROUP BY utc_date, n_messages, mean_error
"""

PLANTED_SPIKE_RECALL = f"""
WITH {RECORDS_CTE},
boosts(boost) AS (VALUES (256), (1024), (4096), (65536)),
trials AS (
    SELECT boost, record_id % 97 = 0 AS planted, utc_hour,
           sms_in + sms_out + call_in + call_out + (internet + CASE WHEN planted THEN boost ELSE 0 END) AS total
    FROM records, boosts WHERE time_ms >= {HOLDOUT_START_MS}
),
{scored("outcomes", "trials")}
SELECT boost, count(*) FILTER (planted) AS n_planted, count(*) FILTER (planted AND is_anomaly) AS n_caught,
       n_caught / nullif(n_planted, 0) AS recall,
       count(*) FILTER (NOT planted) AS n_others, count(*) FILTER (NOT planted AND is_anomaly) AS n_others_flagged
FROM boosts LEFT JOIN outcomes USING (boost) GROUP BY boost
"""

FLAG_LIVE_AGAINST_HISTORY = f"""
WITH {SCORED_RECORDS_CTE}, {SCORED_MESSAGES_CTE}
SELECT message_id, square_id, time_ms, total, error, largest AS threshold
FROM live, (SELECT max(error) AS largest FROM scored) WHERE error > largest
"""

SQUARE_THRESHOLDS = f"""
WITH {SCORED_RECORDS_CTE}, {SCORED_MESSAGES_CTE}
SELECT message_id, square_id, error, coalesce(largest, threshold) AS threshold, largest IS NOT NULL AS own_history,
       error > coalesce(largest, threshold) AS is_anomaly
FROM live LEFT JOIN (SELECT square_id, max(error) AS largest FROM scored GROUP BY square_id) USING (square_id)
"""

CLUSTER_THRESHOLDS = f"""
WITH {SCORED_RECORDS_CTE}, {SCORED_MESSAGES_CTE},
cuts AS (
    SELECT cluster_no, count(*) AS n, list(error ORDER BY error)[(99 * count(*) + 99) // 100] AS cut FROM scored
    GROUP BY cluster_no
)
SELECT cluster_no, coalesce(n, 0) AS n_history, cut AS threshold, count(message_id) AS n_live,
       count(*) FILTER (error > cut) AS n_flagged
FROM {centres_subquery("v1")} LEFT JOIN cuts USING (cluster_no) LEFT JOIN live USING (cluster_no) GROUP BY cluster_no, n, cut
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_RECORDS_CTE}, {SCORED_MESSAGES_CTE},
ranked AS (SELECT error AS cut, row_number() OVER (ORDER BY error) AS place, count(*) OVER () AS n FROM scored)
SELECT basis_points, cut AS threshold,
       (SELECT count(*) FROM scored WHERE error > cut) AS n_history_above,
       (SELECT count(*) FROM live WHERE error > cut) AS n_live_above
FROM ranked, (VALUES (9000), (9900), (9990), (9999), (10000)) levels(basis_points)
WHERE place = (n * basis_points + 9999) // 10000
"""

ROLLING_THRESHOLD_BACKTEST = f"""
WITH {SCORED_RECORDS_CTE},
days AS (SELECT utc_date, max(error) AS largest FROM scored GROUP BY utc_date),
cuts AS (
    SELECT utc_date, lookback_days,
           (SELECT max(largest) FROM days e
               WHERE e.utc_date BETWEEN d.utc_date - lookback_days AND d.utc_date - 1) AS cut
    FROM days d, (VALUES (1), (7)) lookbacks(lookback_days)
)
SELECT utc_date, lookback_days, cut AS threshold, count(*) AS n_records, max(error) AS max_error,
       count(*) FILTER (error > cut) AS n_flagged
FROM cuts JOIN scored USING (utc_date) GROUP BY utc_date, lookback_days, cut
"""
