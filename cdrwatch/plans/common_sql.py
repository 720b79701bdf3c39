"""Shared DuckDB SQL fragments for the reference queries, deliberately favouring simplicity over speed.

Each `*_CTE` constant holds one or more common table expressions, to be listed after `WITH`.
"""

ACTIVITIES = "sms_in, sms_out, call_in, call_out, internet"
FIELDS = f"square_id, time_ms, country, {ACTIVITIES}"
FILLED_FIELDS = """
    coalesce(square_id, 0) AS square_id, time_ms, coalesce(country, 0) AS country,
    coalesce(sms_in, 0) AS sms_in, coalesce(sms_out, 0) AS sms_out, coalesce(call_in, 0) AS call_in,
    coalesce(call_out, 0) AS call_out, coalesce(internet, 0) AS internet"""
POINT_FEATURES = """
    sms_in + sms_out + call_in + call_out + internet AS total,
    (time_ms // 3600000 % 24)::INT AS utc_hour,
    DATE '1970-01-01' + (time_ms // 86400000)::INT AS utc_date"""
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
HOLDOUT_START_MS = "epoch_ms(TIMESTAMP '2024-03-25')"

RECORDS_CTE = f"""
records AS (
    SELECT *, {POINT_FEATURES}
    FROM (SELECT record_id, {FILLED_FIELDS} FROM cdr_records WHERE time_ms IS NOT NULL)
    WHERE isfinite(sms_in) AND isfinite(sms_out) AND isfinite(call_in) AND isfinite(call_out) AND isfinite(internet)
)"""


def _parse_cte(name: str, table: str, line_expr: str) -> str:
    integer_checks = "".join(
        f"\n AND (f[{n}] = '' OR (regexp_full_match(f[{n}], '[+-]?[0-9]+') AND try_cast(f[{n}] AS {sql_type}) IS NOT NULL))"
        for n, sql_type in enumerate(["BIGINT", "BIGINT", "INT"], 1)
    )
    decimal_checks = "".join(
        f"\n AND (f[{n}] = '' OR (regexp_full_match(f[{n}], {DECIMAL_PATTERN})"
        f" AND coalesce(isfinite(try_cast(f[{n}] AS DOUBLE)), false)))"
        for n in range(4, 9)
    )
    return f"""
parsed_{name} AS (
    SELECT *, len(f)::INT AS n_fields,
           CASE WHEN coalesce(f[2], '') = '' THEN 'no_time'
                WHEN len(f) != 8 THEN 'field_count'
                WHEN NOT (true {integer_checks} {decimal_checks}) THEN 'bad_number' END AS reason,
           try_cast(f[1] AS BIGINT) AS square_id, try_cast(f[2] AS BIGINT) AS time_ms, try_cast(f[3] AS INT) AS country,
           try_cast(f[4] AS DOUBLE) AS sms_in, try_cast(f[5] AS DOUBLE) AS sms_out, try_cast(f[6] AS DOUBLE) AS call_in,
           try_cast(f[7] AS DOUBLE) AS call_out, try_cast(f[8] AS DOUBLE) AS internet
    FROM (SELECT *, string_split({line_expr}, chr(9)) AS f FROM {table})
)"""


LINES_CTE = f"""{_parse_cte("lines", "cdr_lines", "line_text")},
lines AS MATERIALIZED (
    SELECT *, {POINT_FEATURES} FROM (SELECT line_id, file_name, {FILLED_FIELDS} FROM parsed_lines WHERE reason IS NULL)
)"""

MESSAGES_CTE = f"""{_parse_cte("messages", "cdr_messages", r"regexp_extract(coalesce(payload, ''), '^[^\r\n]*')")},
messages AS MATERIALIZED (
    SELECT *, {POINT_FEATURES} FROM (SELECT message_id, arrived_at, {FILLED_FIELDS} FROM parsed_messages WHERE reason IS NULL)
)"""

ERROR_EXPR = "(total - centre_total) * (total - centre_total) + (utc_hour - centre_hour) * (utc_hour - centre_hour)"


def centres_subquery(model_name: str) -> str:
    """Build a subquery that selects a stored model's centres."""
    return f"(SELECT cluster_no, centre_total, centre_hour FROM model_centres WHERE model_name = '{model_name}')"


def assign_clusters_cte(name: str, points: str, centres: str) -> str:
    """Build a CTE that adds the nearest centre's `cluster_no` and `error` to `points` by brute-force search."""
    return f"""
{name} AS MATERIALIZED (
    SELECT p.*, n.best.cluster_no AS cluster_no, n.best.error AS error
    FROM {points} p JOIN (
        SELECT total, utc_hour, min({{'error': {ERROR_EXPR}, 'cluster_no': cluster_no}}) AS best
        FROM (SELECT DISTINCT total, utc_hour FROM {points}), {centres}
        GROUP BY ALL
    ) n USING (total, utc_hour)
)"""


def scored(name: str, points: str, model_name: str = "v1") -> str:
    """Build CTEs that score `points` with a stored model, adding `cluster_no`, `error`, `threshold`, `is_anomaly`."""
    return f"""{assign_clusters_cte(f"{name}_assigned", points, centres_subquery(model_name))},
{name} AS (
    SELECT *, error > threshold AS is_anomaly
    FROM {name}_assigned, (SELECT threshold FROM kmeans_models WHERE model_name = '{model_name}')
)"""


def traverse_trees_cte(
    name: str, points: str, features: str = "total, utc_hour"
) -> str:
    """The `node_no` and `vote` at which each distinct point ends in each stored tree. Needs `WITH RECURSIVE`."""
    feature_columns = [f"w.{feature}" for feature in features.split(", ")]
    when_clauses = " ".join(
        f"WHEN '{column.removeprefix('w.')}' THEN {column}"
        for column in feature_columns
    )
    return f"""
{name}_steps AS (
    SELECT {features}, tree_no, node_no, feature, split_at, vote
    FROM (SELECT DISTINCT {features} FROM {points}), forest_nodes WHERE node_no = 1
    UNION ALL
    SELECT {", ".join(feature_columns)}, n.tree_no, n.node_no, n.feature, n.split_at, n.vote
    FROM {name}_steps w JOIN forest_nodes n
      ON n.tree_no = w.tree_no AND n.node_no = 2 * w.node_no + (CASE w.feature {when_clauses} END > w.split_at)::INT
),
{name} AS (
    SELECT {features}, tree_no, max(node_no) AS node_no, arg_max(vote, node_no) AS vote FROM {name}_steps GROUP BY ALL
)"""


def forest_predict_cte(
    name: str, points: str, features: str = "total, utc_hour"
) -> str:
    """`points` with `votes_0`, `score` and `prediction`, by walking every stored tree. Needs `WITH RECURSIVE`."""
    return f"""{traverse_trees_cte(f"{name}_ends", points, features)},
{name} AS (
    SELECT p.*, votes_0, votes_0 / n_trees AS score, (2 * votes_0 < n_trees)::INT AS prediction
    FROM {points} p JOIN (
        SELECT {features}, count(*) FILTER (vote = 0)::INT AS votes_0, count(*) AS n_trees FROM {name}_ends GROUP BY ALL
    ) USING ({features})
)"""


SCORED_RECORDS_CTE = f"{RECORDS_CTE}, {scored('scored', 'records')}"
SCORED_LINES_CTE = f"{LINES_CTE}, {scored('scored_lines', 'lines')}"
SCORED_MESSAGES_CTE = f"{MESSAGES_CTE}, {scored('live', 'messages')}"

_NUMERIC_KEYS = (
    "square_id",
    "time",
    "country",
    "sms_in",
    "sms_out",
    "call_in",
    "call_out",
    "internet",
    "error",
)
_NUMERIC_COLUMNS = [
    f"max(number) FILTER (key = '{key}' AND isfinite(number)) AS \"{key}\""
    for key in _NUMERIC_KEYS
]

# `numbers` holds each result's unrounded values; `results` floors the square ID, time and country to integers.
RESULTS_CTE = f"""
objects AS MATERIALIZED (
    SELECT result_id,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM (SELECT DISTINCT result_id, payload FROM result_messages)
),
members AS (
    SELECT result_id, key, arg_max_null(value, place) AS value
    FROM (SELECT result_id, lower(unnest(json_keys(object))) AS key, unnest(json_extract(object, '$.*')) AS value,
                 unnest(range(len(json_keys(object)))) AS place
          FROM objects)
    GROUP BY ALL
),
numbers AS MATERIALIZED (
    SELECT result_id, any_value(object IS NOT NULL) AS readable,
           {", ".join(_NUMERIC_COLUMNS)},
           coalesce(bool_or(key IN ('isanomaly', 'is_anomaly') AND value::VARCHAR = 'true'), false) AS is_anomaly
    FROM objects LEFT JOIN (
        SELECT *, CASE WHEN regexp_full_match(value ->> '$', {DECIMAL_PATTERN})
                       THEN try_cast(value ->> '$' AS DOUBLE) END AS number
        FROM members
    ) USING (result_id)
    GROUP BY result_id
),
results AS (
    SELECT result_id, readable, try_cast(floor(square_id) AS BIGINT) AS square_id,
           try_cast(floor("time") AS BIGINT) AS time_ms,
           try_cast(floor(country) AS INT) AS country, {ACTIVITIES}, error, is_anomaly
    FROM numbers
)"""


def round_significant_sql(value: str) -> str:
    """Build SQL that rounds the value's shortest decimal form to three significant digits, half away from zero."""
    scale = f"(2 - floor(log10(abs(nullif({value}, 0))))::INT)"
    shifted = f"(format('{{}}', {value})::DECIMAL(38, 22)::VARCHAR || 'e' || {scale})::DECIMAL(38, 22)"
    return f"CASE WHEN {value} = 0 THEN 0 ELSE (round({shifted})::BIGINT || 'e' || -{scale})::DOUBLE END"
