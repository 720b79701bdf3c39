"""Numeric expressions for parsing, distances, binning and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cdrwatch.functions.sql import double_sql

# Accepted number formats: ASCII digits only, no whitespace, no NaN or Infinity.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Doubles represent every integer below this magnitude exactly.
EXACT_DOUBLE_LIMIT = 2**53


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is false for infinities and NaN (which Spark sorts above them) and null for null."""
    return f"abs({value}) < double('inf')"


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed and an infinity on overflow."""
    return expr(rf"IF({text} RLIKE r'\A{DECIMAL_PATTERN}\z', double({text}), NULL)")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF({is_finite_sql(value)}, {value}, NULL)")


def floor_to_integer(value: str, text: str, data_type: str) -> Column:
    """Floor `value` and cast it to `data_type`, returning null on overflow.

    Values too large for a double to represent exactly are parsed from the original `text` instead.
    """
    return expr(
        f"""CASE WHEN abs({value}) < {EXACT_DOUBLE_LIMIT} THEN try_cast(floor({value}) AS {data_type})
                 WHEN abs({value}) < 1e19 THEN try_cast(floor(try_cast({text} AS decimal(38, 18))) AS {data_type})
            END"""
    )


def squared_distance_sql(point: Sequence[str], centre: Sequence[str]) -> str:
    """Return SQL for the squared Euclidean distance between two lists of coordinates."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(point, centre, strict=True)
    )


def array_distance_sql(point: str, centre: str) -> str:
    """Return SQL for the squared Euclidean distance between two numeric arrays of any length, in double precision.

    The result is null if either array is null or contains a null, or if their lengths differ. Two empty arrays give 0.
    """
    differences = f"zip_with({point}, {centre}, (_a, _b) -> double(_a) - _b)"
    return f"aggregate({differences}, 0D, (_sum, _gap) -> _sum + _gap * _gap)"


def log_bin(value: str, bins_per_e: int, unit: float = 1.0) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in `value`.

    Bins are `unit / bins_per_e` wide near zero and widen in proportion to the value beyond `unit`,
    so the bin count grows only logarithmically with the range.
    """
    log_magnitude = f"least(log1p(abs({value}) / {double_sql(unit)}), 1000)"
    return expr(f"floor(sign({value}) * {log_magnitude} * {bins_per_e})")


def round_significant(value: str, digits: int = 3) -> Column:
    """Round the value's decimal representation to `digits` significant digits, with ties away from zero."""
    return expr(
        f"IF({is_finite_sql(value)}, double(format_string('%.{digits - 1}e', {value})), {value})"
    )
