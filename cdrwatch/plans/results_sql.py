"""DuckDB reference SQL for the queries on published results."""

from cdrwatch.plans.common_sql import (
    ACTIVITIES,
    FIELDS,
    RECORDS_CTE,
    RESULTS_CTE,
    round_significant_sql,
)

DECODE_RESULTS = f"WITH {RESULTS_CTE} SELECT * FROM results"

JOIN_SCORES = f"""
WITH {RECORDS_CTE}, {RESULTS_CTE}
SELECT record_id, records.square_id, records.time_ms, count(*) AS n_results, max(result_id) AS result_id,
       arg_max(error, result_id) AS error
FROM records JOIN (SELECT *, "time" AS time_ms FROM numbers WHERE error IS NOT NULL) USING ({FIELDS})
GROUP BY 1, 2, 3
"""

RECONCILE_PUBLISHED_RESULTS = f"""
WITH {RECORDS_CTE}, {RESULTS_CTE},
both_sides AS (
    SELECT {FIELDS}, 1 AS is_record FROM records
    UNION ALL SELECT * FROM (SELECT square_id, "time", country, {ACTIVITIES}, 0 FROM numbers)
    WHERE COLUMNS(*) IS NOT NULL
),
contents AS (SELECT time_ms, sum(is_record) AS a, sum(1 - is_record) AS b FROM both_sides GROUP BY {FIELDS})
SELECT DATE '1970-01-01' + floor(time_ms / 86400000)::INT AS utc_date, sum(a)::BIGINT AS n_records,
       sum(b)::BIGINT AS n_results,
       sum(least(a, b))::BIGINT AS n_matched, n_records - n_matched AS n_unpublished, n_results - n_matched AS n_surplus
FROM contents GROUP BY 1
"""

ACTIVITY_REPORT = f"""
WITH {RESULTS_CTE}
SELECT result_id, (time_ms // 3600000 % 24) || ':' || (time_ms // 60000 % 60) AS clock,
       {round_significant_sql("(sms_in + sms_out)")} AS sms, {round_significant_sql("(call_in + call_out)")} AS calls,
       {round_significant_sql("internet")} AS internet, is_anomaly, CASE WHEN is_anomaly THEN '#f44336' END AS highlight
FROM results
"""
