"""JSON serialisation of scored records, dashboard messages and map features."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cdrwatch.functions.sql import list_sql
from cdrwatch.schema import ACTIVITIES, FIELDS

# Dashboard colours: map markers for anomalous and normal records, and the table's highlighted rows.
ANOMALY_COLOR = "#ef0404"
NORMAL_COLOR = "#007cbf"
HIGHLIGHT_COLOR = "#f44336"


def json_key(column: str) -> str:
    """Return the JSON key under which a column is published."""
    return "time" if column == "time_ms" else column


def _json_object(columns: Iterable[str]) -> Column:
    struct_args = list_sql(f"'{json_key(column)}', {column}" for column in columns)
    return expr(
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
    )


def result_json(*score_columns: str) -> Column:
    """Serialise a record's eight fields followed by `score_columns` (default: `error` and `is_anomaly`)."""
    return _json_object([*FIELDS, *(score_columns or ("error", "is_anomaly"))])


def dashboard_json() -> Column:
    """Serialise a result with its sequence number and map coordinates."""
    return _json_object(
        ["seq", "square_id", "time_ms", *ACTIVITIES, "is_anomaly", "lat", "lon"]
    )


def marker_color(is_anomaly: str = "is_anomaly") -> Column:
    """Return the map marker colour: red for anomalies, blue otherwise."""
    return expr(f"IF({is_anomaly}, '{ANOMALY_COLOR}', '{NORMAL_COLOR}')")


def geojson_point(*properties: str) -> Column:
    """Build a GeoJSON point feature from the row's `lat` and `lon`. GeoJSON puts the longitude first."""
    return expr(f"""to_json(named_struct(
                'type', 'Feature',
                'geometry', named_struct('type', 'Point', 'coordinates', array(lon, lat)),
                'properties', struct({list_sql(properties)})))""")
