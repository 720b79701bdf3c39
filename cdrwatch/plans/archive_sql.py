"""Reference DuckDB SQL for the queries in `archive.py`."""

from cdrwatch.plans.common_sql import FIELDS, LINES_CTE, RECORDS_CTE

LOAD_CDR_FILES = f"""
WITH {LINES_CTE}
SELECT line_id, file_name, {FIELDS}, DATE '1970-01-01' + (time_ms // 86400000)::INT AS utc_date
FROM parsed_lines WHERE reason IS NULL
"""

FILE_QUALITY_REPORT = f"""
WITH {LINES_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (reason IS NULL) AS n_valid,
       count(*) FILTER (reason = 'no_time') AS n_no_time,
       count(*) FILTER (reason = 'field_count') AS n_field_count,
       count(*) FILTER (reason = 'bad_number') AS n_bad_number,
       coalesce(sum(len([field FOR field IN f[4:8] IF field = ''])) FILTER (reason IS NULL), 0)::BIGINT AS n_blanks,
       n_valid - count(DISTINCT line_text) FILTER (reason IS NULL) AS n_repeats,
       min(time_ms) FILTER (reason IS NULL) AS first_ms,
       max(time_ms) FILTER (reason IS NULL) AS last_ms
FROM parsed_lines GROUP BY file_name
"""

MERGE_CORRECTED_FILES = f"""
WITH {RECORDS_CTE}, {LINES_CTE}
SELECT coalesce(file_name, 'archive') AS origin, origin_id, {FIELDS}
FROM (SELECT NULL AS file_name, record_id AS origin_id, {FIELDS} FROM records
      UNION ALL SELECT file_name, line_id, {FIELDS} FROM lines)
QUALIFY rank() OVER (PARTITION BY square_id, time_ms, country ORDER BY file_name DESC NULLS LAST) = 1
"""

DROP_REPEATED_RECORDS = f"""
SELECT min(record_id) AS record_id, {FIELDS}, count(*) AS copies FROM cdr_records GROUP BY {FIELDS}
"""

EXTRACT_FEATURES = f"""
WITH {RECORDS_CTE}
SELECT record_id, square_id, country, total, utc_hour, [total, utc_hour::DOUBLE] AS features FROM records
"""

HEAD_ROWS = f"""
WITH {RECORDS_CTE}
SELECT (row_number() OVER (ORDER BY record_id) - 1)::INT AS row_no, record_id, total, utc_hour
FROM records QUALIFY row_no < 3
"""

ROW_INDEX = """
SELECT record_id, time_ms, row_number() OVER (ORDER BY time_ms NULLS LAST, record_id) - 1 AS row_no FROM cdr_records
"""

SQUARE_SLOT_ACTIVITY = f"""
WITH {RECORDS_CTE}
SELECT square_id, time_ms // 600000 * 600000 AS slot_ms, count(*) AS n_records,
       count(DISTINCT country)::INT AS n_countries,
       sum(sms_in + sms_out) AS sms, sum(call_in + call_out) AS calls, sum(internet) AS internet, sum(total) AS total
FROM records GROUP BY 1, 2
"""

COVERAGE_GAPS = """
SELECT square_id, lag(time_ms) OVER (PARTITION BY square_id ORDER BY time_ms) AS before_ms, time_ms AS after_ms,
       after_ms - before_ms AS gap_ms
FROM (SELECT DISTINCT square_id, time_ms FROM cdr_records WHERE square_id IS NOT NULL AND time_ms IS NOT NULL)
QUALIFY gap_ms >= 43200000
"""

APPROX_HEAVY_SOURCES = f"""
WITH {RECORDS_CTE}
SELECT square_id, country, count(*) AS n_estimate, (SELECT count(*) FROM records) AS n_total
FROM records GROUP BY square_id, country HAVING n_estimate * 1000 >= n_total
"""
