"""Anomaly reports by location, time and cause for records scored by the distance detector."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cdrwatch.functions.clock import floor_time
from cdrwatch.functions.messages import marker_color
from cdrwatch.functions.sql import list_sql, aliased_columns, struct_sql
from cdrwatch.operators.joins import join_lookup
from cdrwatch.schema import ACTIVITIES, DEFAULT_SEED, SLOT_MS
from cdrwatch.sources.scratch import materialise

COUNT_AGGS = {"n_records": "count(*)", "n_flagged": "count_if(is_anomaly)"}
SUBTOTAL_AGGS = {
    "n_records": "sum(n_records)",
    "n_flagged": "sum(n_flagged)",
    "activity": "sum(activity)",
}
FLAG_RATE = "n_flagged / n_records AS flag_rate"
# Theta sketches of 2^14 entries are exact up to that size and within about 1% beyond it.
SKETCH_LG_K = 14


def top_per_day(scored_df: DataFrame, n: int = 20) -> DataFrame:
    """Return each date's top `n` records by error, ranked in `place`. Each task emits at most `n` rows per date."""
    rank_sql = (
        "row_number() OVER (PARTITION BY utc_date ORDER BY error DESC, record_id)"
    )
    return scored_df.withColumn("place", F.expr(rank_sql)).filter(f"place <= {n}")


def rollup(scored_df: DataFrame) -> DataFrame:
    """Aggregate counts by date, hour and country (`depth` 3), with subtotals up to the grand total (`depth` 0)."""
    levels = ("utc_date", "utc_hour", "country")
    return (
        scored_df.groupBy(*levels)
        .agg(
            *aliased_columns(
                **COUNT_AGGS, activity="sum(total)", max_error="max(error)"
            )
        )
        .rollup(*levels)
        .agg(
            *aliased_columns(
                depth=f"{len(levels)} - bit_count(grouping_id())",
                **SUBTOTAL_AGGS,
                max_error="max(max_error)",
            )
        )
        .selectExpr("depth", *levels, *COUNT_AGGS, FLAG_RATE, "activity", "max_error")
    )


def rank_squares(scored_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return each square's counts and its rank (`place`) within its district by flagged records. Ties share a rank.

    Ranks are computed from a histogram of the counts, so a very large district is never sorted in a single task.
    Squares with a null district are ranked together.
    """
    days_flagged = "int(count(DISTINCT IF(is_anomaly, utc_date, NULL)))"
    squares_df = materialise(
        scored_df.groupBy("square_id")
        .agg(
            *aliased_columns(
                **COUNT_AGGS, days_flagged=days_flagged, max_error="max(error)"
            )
        )
        .join(grid_df.select("square_id", "district"), "square_id", "left")
    )
    # A struct join key makes the join null-safe, so null districts match each other.
    keyed_df = squares_df.withColumn("standing", struct("district", "n_flagged"))
    running_count_sql = "sum(count) OVER (PARTITION BY standing.district ORDER BY standing.n_flagged DESC)"
    ranks_df = (
        keyed_df.groupBy("standing")
        .count()
        .selectExpr("standing", f"int({running_count_sql} - count + 1) AS place")
    )
    return join_lookup(keyed_df, ranks_df, ["standing"]).selectExpr(
        "square_id",
        "district",
        *COUNT_AGGS,
        FLAG_RATE,
        "days_flagged",
        "max_error",
        "place",
    )


def find_episodes(scored_df: DataFrame) -> DataFrame:
    """Find runs of consecutive 10-minute slots in which a square has flagged records (gaps and islands).

    Records are pre-aggregated by slot, so the window processes at most 144 rows per square per day.
    """
    run_id_sql = f"slot_ms div {SLOT_MS} - row_number() OVER (PARTITION BY square_id ORDER BY slot_ms)"
    return (
        scored_df.filter("is_anomaly")
        .groupBy("square_id", floor_time("time_ms", SLOT_MS).alias("slot_ms"))
        .agg(
            *aliased_columns(
                n_flagged="count(*)",
                peak="min(struct(-error AS negated_error, record_id))",
            )
        )
        .withColumn("run", F.expr(run_id_sql))
        .groupBy("square_id", "run")
        .agg(
            *aliased_columns(
                start_ms="min(slot_ms)",
                end_ms=f"max(slot_ms) + {SLOT_MS}",
                n_slots="int(count(*))",
                n_flagged="sum(n_flagged)",
                max_error="-min(peak).negated_error",
                peak_record_id="min(peak).record_id",
            )
        )
        .drop("run")
    )


def build_heatmap(
    scored_df: DataFrame, grid_df: DataFrame, tile_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate counts and activity per map tile at each tile size. Squares missing from the grid are dropped."""
    return (
        scored_df.groupBy("square_id")
        .agg(*aliased_columns(**COUNT_AGGS, activity="sum(total)"))
        .join(grid_df.select("square_id", "grid_x", "grid_y"), "square_id")
        .withColumn("tile_size", F.expr(f"explode(array({list_sql(tile_sizes)}))"))
        .groupBy(
            "tile_size",
            *aliased_columns(
                tile_x="int(floor(grid_x / tile_size))",
                tile_y="int(floor(grid_y / tile_size))",
            ),
        )
        .agg(*aliased_columns(n_squares="count(*)", **SUBTOTAL_AGGS))
        .withColumn("color", marker_color("n_flagged > 0"))
    )


def explain(scored_df: DataFrame) -> DataFrame:
    """For each flagged record, return the channel that most exceeds its baseline, taking the first on ties.

    The baseline is the mean of the unflagged records with the same square and hour of day, or 0 if there are none.
    """
    keys = ("square_id", "utc_hour")
    baseline_aggs = {
        f"usual_{name}": f"coalesce(avg(IF(is_anomaly, NULL, {name})), 0)"
        for name in ACTIVITIES
    }
    baselines_df = materialise(
        scored_df.groupBy(*keys)
        .agg(*aliased_columns(**COUNT_AGGS, **baseline_aggs))
        .filter("n_flagged > 0")
    )
    flagged_df = scored_df.filter("is_anomaly").select("record_id", *keys, *ACTIVITIES)

    max_excess_sql = (
        f"greatest({list_sql(f'{name} - usual_{name}' for name in ACTIVITIES)})"
    )
    when_clauses = " ".join(
        f"WHEN {name} - usual_{name} = excess THEN {struct_sql(channel=repr(name), observed=name, usual=baseline_col)}"
        for name, baseline_col in zip(ACTIVITIES, baseline_aggs)
    )
    return (
        join_lookup(flagged_df, baselines_df, keys)
        .selectExpr(
            "*", "n_records - n_flagged AS n_peers", f"{max_excess_sql} AS excess"
        )
        .selectExpr("*", f"CASE {when_clauses} END AS leading")
        .select("record_id", *keys, "n_peers", "leading.*", "excess")
    )


def estimate_distinct_counts(scored_df: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct squares, sources and flagged squares per date, plus flagged squares over a trailing window.

    Each date's sketch of flagged squares is merged into those of the following dates, so records are scanned once.
    Theta sketches depend only on the set of values, so ordering and duplicates don't affect the result.
    """

    def sketch_sql(expr: str) -> str:
        return f"theta_sketch_agg({expr}, {SKETCH_LG_K})"

    daily_df = scored_df.groupBy("utc_date").agg(
        *aliased_columns(
            n_records="count(*)",
            squares=f"theta_sketch_estimate({sketch_sql('square_id')})",
            sources=f"theta_sketch_estimate({sketch_sql('xxhash64(square_id, country)')})",
            flagged=sketch_sql("IF(is_anomaly, square_id, NULL)"),
        )
    )
    same_day_aggs = {
        name: f"max(IF(days_later = 0, {name}, NULL))"
        for name in ("n_records", "squares", "sources")
    }
    return (
        daily_df.withColumn(
            "days_later", F.expr(f"explode(sequence(0, {trailing_days - 1}))")
        )
        .groupBy(*aliased_columns(utc_date="date_add(utc_date, days_later)"))
        .agg(
            *aliased_columns(
                **same_day_aggs,
                flagged_squares="max(IF(days_later = 0, theta_sketch_estimate(flagged), NULL))",
                flagged_squares_week=f"theta_sketch_estimate(theta_union_agg(flagged, {SKETCH_LG_K}))",
            )
        )
        .filter("n_records IS NOT NULL")
    )


def bootstrap_daily_rates(
    scored_df: DataFrame,
    resamples: int = 200,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each date's flag rate with a percentile bootstrap confidence interval, `rate_low` to `rate_high`.

    The number flagged among n records sampled with replacement is Binomial(n, rate). Resamples are drawn directly
    from that distribution using the daily counts, so their cost is independent of the number of records.
    """
    daily_df = (
        scored_df.groupBy("utc_date")
        .agg(*aliased_columns(**COUNT_AGGS))
        .selectExpr("*", FLAG_RATE)
    )
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def add_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = np.empty((2, len(batch)))
            for i, row in enumerate(batch.to_pylist()):
                rng = np.random.default_rng([seed, row["utc_date"].toordinal()])
                rates = (
                    rng.binomial(row["n_records"], row["flag_rate"], resamples)
                    / row["n_records"]
                )
                low[i], high[i] = np.quantile(rates, quantiles)
            yield batch.append_column("rate_low", pa.array(low)).append_column(
                "rate_high", pa.array(high)
            )

    return daily_df.mapInArrow(
        add_intervals, f"{daily_df.schema.toDDL()}, rate_low double, rate_high double"
    )
