"""Call detail record (CDR) schema, derived feature sets and column types for stored tables."""

# The eight CDR fields and their types, in the order they appear in a raw text line.
FIELD_TYPES = {
    "square_id": "bigint",
    "time_ms": "bigint",
    "country": "int",
    "sms_in": "double",
    "sms_out": "double",
    "call_in": "double",
    "call_out": "double",
    "internet": "double",
}
FIELDS = tuple(FIELD_TYPES)
KEY_FIELDS = FIELDS[:3]
ACTIVITIES = FIELDS[3:]

# The default features for both detectors, and a wider set with one feature per channel.
POINT_FEATURES = ("total", "utc_hour")
CHANNEL_FEATURES = (*ACTIVITIES, "utc_hour")

HOURS_PER_DAY = 24
MINUTE_MS = 60_000
SLOT_MS = 10 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = HOURS_PER_DAY * HOUR_MS

DEFAULT_SEED = 42

# Each column name maps to the same data type in every table.
_COLUMNS_BY_TYPE = {
    "bigint": """record_id line_id message_id result_id origin_id batch_id seq weight hour_ms start_ms first_ms last_ms
                 last_flagged_ms max_delay_ms n_messages n_flagged n_squares n_invalid n_late n_early partition_seq""",
    "int": "utc_hour cluster_no row_no n_fields bucket view_no partition_no",
    "double": "total sms calls activity error max_error threshold score centre_total centre_hour lat lon",
    "boolean": "is_anomaly in_table in_order",
    "string": "file_name payload reason model_name district pool clock color",
    "date": "utc_date",
}
COLUMN_TYPES = FIELD_TYPES | {
    name: data_type
    for data_type, names in _COLUMNS_BY_TYPE.items()
    for name in names.split()
}


def schema_ddl(*columns: str) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
