"""Data quality checks: malformed lines, duplicate records, coverage gaps and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrwatch.functions.activity import total_activity
from cdrwatch.functions.clock import floor_time, utc_date
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.joins import join_lookup
from cdrwatch.schema import ACTIVITIES, FIELDS, HOUR_MS, KEY_FIELDS, SLOT_MS
from cdrwatch.sources.lines import parse_lines
from cdrwatch.sources.scratch import materialise

REJECT_REASONS = ("no_time", "field_count", "bad_number")


def compute_file_quality(lines: DataFrame) -> DataFrame:
    """Count each file's valid lines and its rejected lines by reason.

    For valid lines, also report the number of empty activity fields, the number of duplicates and the time range.
    """
    parsed = parse_lines(
        lines.groupBy("file_name", "line_text").agg(*aliased_columns(copies="count(*)"))
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in ACTIVITIES)
    return parsed.groupBy("file_name").agg(
        *aliased_columns(
            n_lines="sum(copies)",
            n_valid="sum(IF(reason IS NULL, copies, 0))",
            **{
                f"n_{reason}": f"sum(IF(reason = '{reason}', copies, 0))"
                for reason in REJECT_REASONS
            },
            n_blanks=f"sum(IF(reason IS NULL, copies * ({null_count_sql}), 0))",
            n_repeats="sum(IF(reason IS NULL, copies - 1, 0))",
            first_ms="min(IF(reason IS NULL, time_ms, NULL))",
            last_ms="max(IF(reason IS NULL, time_ms, NULL))",
        )
    )


def drop_repeats(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Deduplicate records on all eight fields, keeping the lowest key and adding the row count as `copies`.

    Null equals only null, NaN equals NaN, and -0.0 equals 0.0.
    """
    deduplicated = records.groupBy(*FIELDS).agg(
        F.min(key).alias(key), *aliased_columns(copies="count(*)")
    )
    return deduplicated.select(key, *FIELDS, "copies")


def keep_latest_source(rows: DataFrame) -> DataFrame:
    """Keep the rows with the greatest `file_name` per (square, time, country) key, treating null as the oldest.

    Only keys with multiple sources can lose rows, so only those are materialised for the lookup join.
    Rows that come from a file and have a null key field are dropped.
    """
    valid_rows = rows.filter(
        f"file_name IS NULL OR ({' AND '.join(f'{name} IS NOT NULL' for name in KEY_FIELDS)})"
    )
    sources = valid_rows.groupBy(*KEY_FIELDS).agg(
        *aliased_columns(
            _newest="max(file_name)",
            oldest="min(file_name)",
            in_archive="any(file_name IS NULL)",
        )
    )
    corrected_keys = sources.filter(
        "_newest IS NOT NULL AND (in_archive OR oldest != _newest)"
    ).select(*KEY_FIELDS, "_newest")
    joined = join_lookup(valid_rows, materialise(corrected_keys), KEY_FIELDS, "left")
    return joined.filter("_newest IS NULL OR file_name = _newest").select(*rows.columns)


def aggregate_slot_activity(records: DataFrame) -> DataFrame:
    """Sum activity across countries per square and 10-minute slot. Null activities must already be filled."""
    slot_totals = records.groupBy(
        "square_id", floor_time("time_ms", SLOT_MS).alias("slot_ms")
    ).agg(
        *aliased_columns(
            n_records="count(*)",
            n_countries="int(count(DISTINCT country))",
            sms="sum(sms_in + sms_out)",
            calls="sum(call_in + call_out)",
            internet="sum(internet)",
        ),
        F.sum(total_activity()).alias("total"),
    )
    return slot_totals.withColumn("utc_date", utc_date("slot_ms"))


def coverage_gaps(records: DataFrame, min_gap_ms: int = 12 * HOUR_MS) -> DataFrame:
    """Find gaps of at least `min_gap_ms` between consecutive record timestamps in each square.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is pre-aggregated to its min and max
    timestamp. By default, the window function then processes at most two rows per square per day, regardless of volume.
    """
    return (
        records.filter("square_id IS NOT NULL AND time_ms IS NOT NULL")
        .groupBy("square_id", floor_time("time_ms", min_gap_ms).alias("period_ms"))
        .agg(*aliased_columns(first_ms="min(time_ms)", last_ms="max(time_ms)"))
        .selectExpr(
            "square_id",
            "lag(last_ms) OVER (PARTITION BY square_id ORDER BY period_ms) AS before_ms",
            "first_ms AS after_ms",
        )
        .selectExpr("*", "after_ms - before_ms AS gap_ms")
        .filter(f"gap_ms >= {min_gap_ms}")
    )


def find_heavy_hitters(
    records: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Find the (square, country) pairs that account for at least `1 / support_denominator` of all records.

    The pair's count `n_estimate` and the overall count `n_total` are exact. Partial aggregation emits one row per
    pair per task and, unlike a frequent-items sketch, does not need a single task to merge the results.
    """
    source_counts = records.groupBy("square_id", "country").agg(
        *aliased_columns(n_estimate="count(*)")
    )
    with_total = source_counts.withColumn(
        "n_total", source_counts.agg(F.sum("n_estimate")).scalar()
    )
    return with_total.filter(f"n_estimate * {support_denominator} >= n_total")
