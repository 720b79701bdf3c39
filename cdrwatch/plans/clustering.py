"""Queries that train variants of the k-means distance detector."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.functions.sql import double_sql
from cdrwatch.jobs import promotion, training
from cdrwatch.operators import districts, kmeans, lloyd, novelty
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs
from cdrwatch.schema import POINT_FEATURES
from cdrwatch.sources.mllib import write_mllib_model
from cdrwatch.sources.scratch import cached, create_local_df

CENTRE_COLUMNS = ("cluster_no", "centre[0] AS centre_total", "centre[1] AS centre_hour")
ELBOW_KS = (10, 25, 50, 100, 200)


def train_kmeans_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k=100 model on the daily files; return one row per centre with the model's cost and threshold."""
    out = Outputs(spark)
    fit = training.train_distance_detector(
        Inputs(spark, data_dir).table("cdr_lines"), out.model, out.rejects
    )
    return fit.clusters(spark).selectExpr(
        *CENTRE_COLUMNS,
        "n_records AS n_lines",
        "cost",
        "max_error",
        f"{double_sql(fit.cost)} AS wssse",
        f"{double_sql(fit.max_error)} AS threshold",
        f"{fit.n_rows}L AS n_valid",
    )


def kmeans_channel_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k=100 model on all five channels and the hour, scaled so that internet doesn't dominate."""
    fit = training.train_channel_detector(
        Inputs(spark, data_dir).points(), Outputs(spark).model
    )
    return fit.clusters(spark).selectExpr(
        "*", f"{double_sql(fit.max_error)} AS threshold", f"{fit.n_rows}L AS n_total"
    )


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve on the archive for k from 10 to 200, to show where adding centres stops helping."""
    return kmeans.compute_elbow_curve(Inputs(spark, data_dir).points(), ELBOW_KS)


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a retrained model against the latest stored one on the latest daily file and report which is chosen.

    A promoted candidate is registered in a copy of the model tables; the `promote` command updates them in place.
    """
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    staging = Inputs(spark, out.table)
    for table_name in ("kmeans_models", "model_centres"):
        inputs.table(table_name).write.parquet(staging.path(table_name))
    rows = [
        (role, model.centres.tolist(), model.threshold, *result)
        for role, _, model, *result in promotion.promote_if_better(
            inputs.table("cdr_lines"), staging, out.rejects
        )
    ]
    schema = """role string, centres array<array<double>>, threshold double, n_holdout bigint, holdout_cost double,
                n_flagged bigint, chosen boolean"""
    return create_local_df(spark, rows, schema)


def export_kmeans_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored model in MLlib format, reload it with MLlib and return its centres and cost on the archive."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    rows = []
    with cached(inputs.points().select(*POINT_FEATURES)) as points:
        for name, model in inputs.registry.models.items():
            write_mllib_model(
                spark, model, model_path := f"{out.model}/kmeans-{quote(name, safe='')}"
            )
            fit = lloyd.evaluate_exported_model(points, model_path)
            clusters = zip(
                fit.model.cluster_nos.tolist(),
                fit.model.centres.tolist(),
                fit.sizes.tolist(),
            )
            rows += [
                (
                    name,
                    cluster_no,
                    centre_no,
                    *centre,
                    fit.model.threshold,
                    size,
                    fit.n_rows,
                    fit.cost,
                )
                for centre_no, (cluster_no, centre, size) in enumerate(clusters)
            ]
    schema = """model_name string, cluster_no int, centre_no int, centre_total double, centre_hour double,
                threshold double, n_assigned bigint, n_records bigint, wssse double"""
    return create_local_df(spark, rows, schema)


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the production model's centres with ten iterations on the archive, preserving cluster numbers."""
    inputs = Inputs(spark, data_dir)
    fit = training.refine_detector(inputs.points(), inputs.model, Outputs(spark).model)
    return fit.clusters(spark).selectExpr(
        *CENTRE_COLUMNS, "n_records", "cost", "max_error"
    )


def kmeans_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the production model's centres with five iterations that trim the 1% of records with the highest error."""
    inputs = Inputs(spark, data_dir)
    clusters = lloyd.fit_trimmed(inputs.points(), inputs.model)
    return clusters.selectExpr(
        *CENTRE_COLUMNS, "n_records AS n_kept", "n_trimmed", "threshold"
    )


def kmeans_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate k=4 model and threshold for each district."""
    inputs = Inputs(spark, data_dir)
    return districts.fit_per_district(inputs.points(), inputs.table("grid_squares"))


def kmeans_daily_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector for each date in the archive, and count the next day's records that it flags."""
    return training.train_daily_detectors(
        Inputs(spark, data_dir).points(), Outputs(spark).model
    )


def novel_records_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty holdout records that are most novel relative to the training period."""
    top_df = novelty.find_top_novelties(*Inputs(spark, data_dir).holdout())
    return top_df.select(
        "place",
        "record_id",
        *POINT_FEATURES,
        "error",
        "threshold",
        "is_anomaly",
        "centres",
    )


def square_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group squares into eight clusters by hourly activity profile, and score how unusual each profile is."""
    return novelty.cluster_hourly_profiles(Inputs(spark, data_dir).points())
