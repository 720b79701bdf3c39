"""DuckDB reference SQL for the reports on the scored archive."""

from cdrwatch.plans.common_sql import ACTIVITIES, SCORED_RECORDS_CTE

SCORE_RECORDS = f"""
WITH {SCORED_RECORDS_CTE}
SELECT record_id, utc_date, total, utc_hour, cluster_no, error, is_anomaly FROM scored
"""

TOP_ANOMALIES_PER_DAY = f"""
WITH {SCORED_RECORDS_CTE}
SELECT utc_date, (row_number() OVER (PARTITION BY utc_date ORDER BY error DESC, record_id))::INT AS place,
       record_id, square_id, time_ms, total, error, is_anomaly
FROM scored QUALIFY place <= 20
"""

ANOMALY_ROLLUP = f"""
WITH {SCORED_RECORDS_CTE}
SELECT (3 - bit_count(grouping(utc_date, utc_hour, country)))::INT AS depth, utc_date, utc_hour, country,
       count(*) AS n_records, count(*) FILTER (is_anomaly) AS n_flagged, n_flagged / n_records AS flag_rate,
       sum(total) AS activity, max(error) AS max_error
FROM scored GROUP BY ROLLUP (utc_date, utc_hour, country) HAVING n_records > 0
"""

SQUARE_ANOMALY_RANKING = f"""
WITH {SCORED_RECORDS_CTE}
SELECT square_id, district, count(*) AS n_records, count(*) FILTER (is_anomaly) AS n_flagged,
       n_flagged / n_records AS flag_rate,
       (count(DISTINCT utc_date) FILTER (is_anomaly))::INT AS days_flagged, max(error) AS max_error,
       (rank() OVER (PARTITION BY district ORDER BY n_flagged DESC))::INT AS place
FROM scored LEFT JOIN grid_squares USING (square_id) GROUP BY square_id, district
"""

ANOMALY_EPISODES = f"""
WITH {SCORED_RECORDS_CTE},
flagged AS (
    SELECT *, time_ms // 600000 AS slot,
           slot - dense_rank() OVER (PARTITION BY square_id ORDER BY time_ms // 600000) AS run
    FROM scored WHERE is_anomaly
)
SELECT square_id, min(slot) * 600000 AS start_ms, (max(slot) + 1) * 600000 AS end_ms,
       count(DISTINCT slot)::INT AS n_slots,
       count(*) AS n_flagged, max(error) AS max_error, first(record_id ORDER BY error DESC, record_id) AS peak_record_id
FROM flagged GROUP BY square_id, run
"""

ANOMALY_HOTSPOTS = f"""
WITH RECURSIVE {SCORED_RECORDS_CTE},
flagged AS MATERIALIZED (
    SELECT record_id, square_id, time_ms, error, grid_x::BIGINT AS x, grid_y::BIGINT AS y, time_ms // 600000 AS slot
    FROM scored JOIN grid_squares USING (square_id) WHERE is_anomaly
),
touching AS MATERIALIZED (
    SELECT a.record_id AS source, b.record_id AS target
    FROM flagged a, range(-1, 2) steps(step), flagged b
    WHERE b.slot = a.slot + step AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
),
reached AS (
    SELECT record_id, record_id AS origin FROM flagged
    UNION SELECT target, origin FROM reached JOIN touching ON source = record_id WHERE origin < target
)
SELECT hotspot_id, count(*) AS n_records, count(DISTINCT square_id) AS n_squares,
       min(time_ms) AS first_ms, max(time_ms) AS last_ms, max(error) AS max_error
FROM flagged JOIN (SELECT record_id, min(origin) AS hotspot_id FROM reached GROUP BY record_id) USING (record_id)
GROUP BY hotspot_id
"""

ANOMALY_HEATMAP = f"""
WITH {SCORED_RECORDS_CTE}
SELECT tile_size, floor(grid_x / tile_size)::INT AS tile_x, floor(grid_y / tile_size)::INT AS tile_y,
       count(DISTINCT square_id) AS n_squares, count(*) AS n_records, count(*) FILTER (is_anomaly) AS n_flagged,
       sum(total) AS activity, CASE WHEN n_flagged > 0 THEN '#ef0404' ELSE '#007cbf' END AS color
FROM scored JOIN grid_squares USING (square_id), (VALUES (1), (4), (16)) sizes(tile_size)
GROUP BY 1, 2, 3
"""

EXPLAIN_ANOMALIES = f"""
WITH {SCORED_RECORDS_CTE},
channels AS (
    SELECT record_id, square_id, utc_hour, is_anomaly, unnest(range(5)) AS channel_no,
           unnest(string_split('{ACTIVITIES}', ', ')) AS channel, unnest([{ACTIVITIES}]) AS observed
    FROM scored
),
peers AS (SELECT square_id, utc_hour, channel, count(*) AS n, avg(observed) AS mean FROM channels WHERE NOT is_anomaly
    GROUP BY ALL)
SELECT record_id, square_id, utc_hour, coalesce(n, 0) AS n_peers, channel, observed, coalesce(mean, 0) AS usual,
       observed - usual AS excess
FROM channels LEFT JOIN peers USING (square_id, utc_hour, channel)
WHERE is_anomaly
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY excess DESC, channel_no) = 1
"""
