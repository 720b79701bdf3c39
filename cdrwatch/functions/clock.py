"""Date and time expressions on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cdrwatch.schema import DAY_MS, HOUR_MS, MINUTE_MS


def floor_time_sql(time_ms: str, step_ms: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of `step_ms`."""
    return f"({time_ms} - pmod({time_ms}, {step_ms}))"


def floor_time(time_ms: str, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of `step_ms`."""
    return expr(floor_time_sql(time_ms, step_ms))


def utc_hour(time_ms: str = "time_ms") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return expr(f"int(pmod({time_ms}, {DAY_MS}) div {HOUR_MS})")


def utc_date(time_ms: str = "time_ms") -> Column:
    """Return the UTC date, or null if the timestamp is outside the supported date range."""
    return expr(
        f"date_from_unix_date(try_cast({floor_time_sql(time_ms, DAY_MS)} div {DAY_MS} AS int))"
    )


def format_hour_minute(time_ms: str = "time_ms", time_zone: str = "UTC") -> Column:
    """Format a timestamp as hour and minute without zero padding, e.g. `7:0` or `13:40`."""
    local_ms = time_ms
    if time_zone != "UTC":
        local_ms = f"unix_millis(from_utc_timestamp(timestamp_millis({time_ms}), '{time_zone}'))"
    return expr(
        f"concat(pmod({local_ms}, {DAY_MS}) div {HOUR_MS}, ':', pmod({local_ms}, {HOUR_MS}) div {MINUTE_MS})"
    )
