"""Helpers for building expressions as SQL strings, which need only one JVM call regardless of their size."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `agg`, `groupBy` or `select`, e.g. `aliased_columns(n_records="count(*)")`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def struct_sql(**fields: object) -> str:
    """Return SQL for a struct with the given named fields."""
    return f"struct({list_sql(f'{expression} AS {name}' for name, expression in fields.items())})"


def double_sql(value: float) -> str:
    """Return a SQL double literal that round-trips without loss of precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def list_sql(values: Iterable[object]) -> str:
    """Join column names, expressions or numbers into a comma-separated list."""
    return ", ".join(str(value) for value in values)


def array_sql(values: Iterable, element_type: str) -> str:
    """Return SQL for a constant array of numbers or lists of numbers, JSON-encoded so large arrays parse quickly."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def quote_columns(columns: Iterable[str]) -> list[str]:
    """Escape and backtick-quote column names for safe use in SQL strings."""
    return ["`" + name.replace("`", "``") + "`" for name in columns]
