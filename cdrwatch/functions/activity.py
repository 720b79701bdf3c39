"""Column expressions for a record's activity totals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cdrwatch.schema import ACTIVITIES


def total_activity() -> Column:
    """Return the sum of all five activity columns, added left to right."""
    return expr(" + ".join(ACTIVITIES))


def channel_totals() -> dict[str, Column]:
    """Return the `sms` and `calls` totals (inbound plus outbound) for use with `withColumns`."""
    return {"sms": expr("sms_in + sms_out"), "calls": expr("call_in + call_out")}
