"""Strategies for deriving anomaly thresholds from scored history and evaluating what each would flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, isnotnull

from cdrwatch.functions.sql import double_sql, list_sql, aliased_columns, struct_sql
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.joins import join_lookup
from cdrwatch.operators.quantiles import BASIS_POINT_SCALE, exact_quantiles
from cdrwatch.sources.scratch import cached, create_local_df, materialise

SWEEP_QUANTILES_BP = (9_000, 9_900, 9_990, 9_999, BASIS_POINT_SCALE)
HOURLY_QUANTILES_BP = (5_000, 9_000, 9_900, 9_990)


def filter_above_historical_max(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return the live rows whose error exceeds the historical maximum, which is added as `threshold`."""
    return live.withColumn("threshold", history.agg(F.max("error")).scalar()).filter(
        "error > threshold"
    )


def compute_square_thresholds(history: DataFrame) -> DataFrame:
    """Return the maximum error per square as `square_id, threshold`."""
    return history.groupBy("square_id").agg(*aliased_columns(threshold="max(error)"))


def flag_by_square(live: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Flag scored rows using per-square thresholds, falling back to the model's where `own_history` is false."""
    square_thresholds = thresholds.selectExpr("square_id", "threshold AS _own")
    return (
        join_lookup(live, square_thresholds, ["square_id"], "left")
        .withColumns(
            {
                "threshold": coalesce("_own", "threshold"),
                "own_history": isnotnull("_own"),
            }
        )
        .withColumn("is_anomaly", expr("error > threshold"))
        .drop("_own")
    )


def compute_cluster_thresholds(
    history: DataFrame, live: DataFrame, model: DistanceModel, basis_points: int = 9_900
) -> DataFrame:
    """Compute an exact historical error quantile per cluster as `threshold`, and count the live rows above it."""
    with cached(history.select("cluster_no", "error")) as errors:
        quantiles = exact_quantiles(errors, "error", [basis_points], "cluster_no")
    cluster_quantiles = {
        cluster_no: quantiles.get((cluster_no, basis_points))
        for cluster_no in model.cluster_nos.tolist()
    }
    thresholds = create_local_df(
        history.sparkSession,
        [
            (cluster_no, q.n_values, q.value) if q else (cluster_no, 0, None)
            for cluster_no, q in cluster_quantiles.items()
        ],
        "cluster_no int, n_history bigint, threshold double",
    )
    counts = (
        live.select("cluster_no", "error")
        .join(broadcast(thresholds), "cluster_no", "left")
        .groupBy("cluster_no")
        .agg(
            *aliased_columns(n_live="count(*)", n_flagged="count_if(error > threshold)")
        )
    )
    return thresholds.join(counts, "cluster_no", "left").fillna(
        0, ["n_live", "n_flagged"]
    )


def sweep_thresholds(
    history: DataFrame,
    live: DataFrame,
    basis_points: Sequence[int] = SWEEP_QUANTILES_BP,
) -> DataFrame:
    """Count the historical and live rows above each exact quantile of the historical error."""
    with cached(history.select("error")) as errors:
        quantiles = exact_quantiles(errors, "error", basis_points)
    if not quantiles:
        schema = "basis_points int, threshold double, n_history_above bigint, n_live_above bigint"
        return create_local_df(live.sparkSession, [], schema)
    level_structs = [
        struct_sql(
            basis_points=level,
            threshold=double_sql(quantile.value),
            n_history_above=f"{quantile.n_above}L",
            n_live_above=f"count_if(error > {double_sql(quantile.value)})",
        )
        for (_, level), quantile in sorted(quantiles.items())
    ]
    return live.selectExpr(f"array({list_sql(level_structs)}) AS levels").selectExpr(
        "inline(levels)"
    )


def rolling_backtest(scored: DataFrame, lookbacks: Sequence[int] = (1, 7)) -> DataFrame:
    """For each date and lookback, count the rows that exceed the maximum error of the preceding calendar days."""
    daily_max = scored.groupBy("utc_date").agg(*aliased_columns(error="max(error)"))
    # Propagate each date's maximum error to the later dates whose lookback window includes it.
    thresholds = materialise(
        daily_max.withColumn(
            "days_later", expr(f"explode(sequence(1, {max(lookbacks)}))")
        )
        .groupBy(*aliased_columns(utc_date="date_add(utc_date, days_later)"))
        .agg(
            *aliased_columns(
                **{
                    f"threshold_{days}": f"max(IF(days_later <= {days}, error, NULL))"
                    for days in lookbacks
                }
            )
        )
    )
    outcome_structs = [
        struct_sql(
            lookback_days=days,
            threshold=f"max(threshold_{days})",
            n_records="count(*)",
            max_error="max(error)",
            n_flagged=f"count_if(error > threshold_{days})",
        )
        for days in lookbacks
    ]
    return (
        join_lookup(
            scored.select("utc_date", "error"), thresholds, ["utc_date"], "left"
        )
        .groupBy("utc_date")
        .agg(*aliased_columns(outcomes=f"array({list_sql(outcome_structs)})"))
        .selectExpr("utc_date", "inline(outcomes)")
    )


def compute_hourly_quantiles(
    scored: DataFrame, basis_points: Sequence[int] = HOURLY_QUANTILES_BP
) -> DataFrame:
    """Compute error quantiles per hour of the day. Histograms are exact and cheaper than a per-task sketch."""
    with cached(scored.select("utc_hour", "error")) as errors:
        quantiles = exact_quantiles(errors, "error", basis_points, "utc_hour")
    rows = [
        (hour, level, quantile.n_values, quantile.value)
        for (hour, level), quantile in sorted(quantiles.items())
    ]
    return create_local_df(
        scored.sparkSession,
        rows,
        "utc_hour int, basis_points int, n_records bigint, error_at double",
    )
