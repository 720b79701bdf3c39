"""Novelty detection and hourly profile clustering, using k-means models fitted on demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cdrwatch.functions.sql import array_sql, list_sql, aliased_columns
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.kmeans import DEFAULT_CENTRES, fit_kmeans
from cdrwatch.schema import DEFAULT_SEED, HOURS_PER_DAY
from cdrwatch.sources.scratch import materialise

HOURLY_SHARE_COLUMNS = tuple(f"share_{hour}" for hour in range(HOURS_PER_DAY))


def centres_sql(model: DistanceModel) -> str:
    """Return the model's centres as a nested SQL array literal."""
    return array_sql(model.centres.tolist(), "array<double>")


def find_top_novelties(
    baseline_df: DataFrame,
    target_df: DataFrame,
    n: int = 20,
    k: int = DEFAULT_CENTRES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the `n` target points furthest from their nearest baseline centre, with rank (`place`) and `centres`."""
    model = fit_kmeans(baseline_df, k, seed=seed).detector()
    top_df = (
        model.score(target_df)
        .filter("error IS NOT NULL")
        .orderBy(desc("error"), "record_id")
        .limit(n)
    )
    rank_sql = "row_number() OVER (ORDER BY error DESC, record_id)"
    return top_df.select(
        "*", *aliased_columns(place=rank_sql, centres=centres_sql(model))
    )


def build_hourly_profiles(points: DataFrame) -> DataFrame:
    """Return the `profile` of each square with positive total activity: the fraction in each hour of the day."""
    hourly_sums = {
        name: f"sum(IF(utc_hour = {hour}, total, 0))"
        for hour, name in enumerate(HOURLY_SHARE_COLUMNS)
    }
    return (
        points.groupBy("square_id")
        .agg(*aliased_columns(activity="sum(total)", **hourly_sums))
        .filter("activity > 0")
        .selectExpr(
            "square_id",
            f"array({list_sql(f'{name} / activity' for name in HOURLY_SHARE_COLUMNS)}) AS profile",
        )
    )


def cluster_hourly_profiles(
    points: DataFrame, k: int = 8, seed: int = DEFAULT_SEED, restarts: int = 10
) -> DataFrame:
    """Cluster squares by hourly `profile`; `error` is the squared distance from the profile to its cluster's `centre`."""
    profiles_df = materialise(build_hourly_profiles(points))
    model = fit_kmeans(profiles_df, k, ["profile"], seed=seed, restarts=restarts).model
    return model.score(profiles_df).select(
        "square_id",
        "profile",
        "cluster_no",
        expr(f"get({centres_sql(model)}, cluster_no) AS centre"),
        "error",
    )
