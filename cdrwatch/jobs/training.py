"""Jobs that train and save anomaly detectors."""

import datetime
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cdrwatch.functions.sql import aliased_columns
from cdrwatch.jobs.intake import accepted_lines, parse_line_points
from cdrwatch.ml.forest import ForestDetector, ForestDetectorModel
from cdrwatch.ml.stages import read_metadata
from cdrwatch.operators.distance import DistanceModel, score_by_model
from cdrwatch.operators.forest import ForestModel, ForestSettings, train_forest
from cdrwatch.operators.kmeans import (
    DEFAULT_CENTRES,
    MAX_MODELS,
    fit_per_model,
    fit_kmeans,
)
from cdrwatch.operators.lloyd import Fit, measure
from cdrwatch.operators.registry import MAX_REGISTRY_ROWS
from cdrwatch.schema import CHANNEL_FEATURES, DEFAULT_SEED, POINT_FEATURES
from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import (
    cached,
    collect_bounded,
    create_local_df,
    materialise,
)
from cdrwatch.sources.table import Table
from cdrwatch.sources.warehouse import SCHEMAS, Warehouse

EPOCH = datetime.date(1970, 1, 1)


class ForestTrainingResult(NamedTuple):
    model: ForestModel
    scores: DataFrame
    class_counts: dict[int, int]

    @property
    def n_scored(self) -> int:
        return sum(self.class_counts.values())


def _ensure_model_absent(spark: SparkSession, model_path: str) -> None:
    if DistanceModel.is_saved(spark, model_path):
        raise FileExistsError(f"{model_path} already holds a model")


def train_distance_detector(
    lines: DataFrame,
    model_path: str,
    rejects_path: str,
    k: int = DEFAULT_CENTRES,
    seed: int = DEFAULT_SEED,
    **kwargs,
) -> Fit:
    """Fit k-means on the valid input lines and save the model, using the maximum error as the anomaly threshold.

    Extra `kwargs`, such as `max_iterations` and `restarts`, are passed to `fit_kmeans`.
    """
    _ensure_model_absent(lines.sparkSession, model_path)
    with accepted_lines(
        parse_line_points(lines), POINT_FEATURES, rejects_path
    ) as points:
        fit = fit_kmeans(points, k, seed=seed, is_cached=True, **kwargs)
    fit.detector().save(lines.sparkSession, model_path)
    return fit


def calibrate_detector(
    lines: DataFrame, model: DistanceModel, model_path: str, rejects_path: str
) -> Fit:
    """Save the given centres as a new model, using the maximum error on the valid lines as the threshold."""
    _ensure_model_absent(lines.sparkSession, model_path)
    with accepted_lines(
        parse_line_points(lines), model.features, rejects_path
    ) as points:
        fit = measure(points, model)
    fit.detector().save(lines.sparkSession, model_path)
    return fit


def get_model_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the `kmeans_models` and `model_centres` tables, which may not exist yet."""
    return tuple(
        Table(warehouse.spark, warehouse.path(t), SCHEMAS[t])
        for t in ("kmeans_models", "model_centres")
    )


def read_stored_centres(
    warehouse: Warehouse, name: str
) -> list[tuple[int, float, float]]:
    """Return a model's `cluster_no, centre_total, centre_hour` rows, even if its registration was interrupted."""
    centres_df = (
        get_model_tables(warehouse)[1]
        .read()
        .filter(col("model_name") == name)
        .drop("model_name")
    )
    return sorted(map(tuple, collect_bounded(centres_df, MAX_REGISTRY_ROWS, "centres")))


def register_detector(
    warehouse: Warehouse, name: str, model: DistanceModel, valid_from: datetime.datetime
) -> None:
    """Register a model in the warehouse under a new name, for reports and for live scoring from `valid_from` onwards.

    The centres are written first, and the model only becomes visible to readers once its own row is appended. If the
    job fails between the two writes, registering the same model again completes the registration.
    """
    if (
        model.features != POINT_FEATURES
        or model.scaling
        or not math.isfinite(model.threshold)
        or not len(model.centres)
    ):
        raise ValueError(
            "The stored tables hold only models with a threshold and unscaled (total, hour) centres"
        )
    spark, (models, centres), stored = (
        warehouse.spark,
        get_model_tables(warehouse),
        read_stored_centres(warehouse, name),
    )
    rows = [
        (cluster_no, *centre)
        for cluster_no, centre in zip(
            model.cluster_nos.tolist(), model.centres.tolist()
        )
    ]
    if stored not in ([], rows) or models.read().filter(col("model_name") == name).take(
        1
    ):
        raise ValueError(f"The name {name!r} is taken")
    if not stored:
        centres.append(
            create_local_df(
                spark, ((name, *row) for row in rows), centres.schema
            ).coalesce(1)
        )
    models.append(
        create_local_df(spark, [(name, valid_from, model.threshold)], models.schema)
    )


def train_channel_detector(
    points: DataFrame,
    model_path: str,
    k: int = DEFAULT_CENTRES,
    seed: int = DEFAULT_SEED,
) -> Fit:
    """Standardise the five activity features and the hour, fit k-means, and save the model with its scaling."""
    _ensure_model_absent(points.sparkSession, model_path)
    fit = fit_kmeans(points, k, CHANNEL_FEATURES, standardise=True, seed=seed)
    fit.detector().save(points.sparkSession, model_path)
    return fit


def train_forest_detector(
    lines: DataFrame,
    folder: str,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> ForestTrainingResult:
    """Train a random forest to distinguish the valid input lines from synthetic points, then score those lines.

    Writes `model`, `scores` and `rejects` under `folder`. Class 0 is the anomaly class.
    """
    with accepted_lines(
        parse_line_points(lines), POINT_FEATURES, f"{folder}/rejects"
    ) as points:
        model = train_forest(points, settings, seed)
        model.save(lines.sparkSession, f"{folder}/model")
        scores = materialise(model.score(points).drop("votes_0"), f"{folder}/scores")
    return ForestTrainingResult(
        model, scores, dict(scores.groupBy("prediction").count().collect())
    )


def train_feature_forest(
    lines: DataFrame,
    model_path: str,
    rejects_path: str,
    features: Sequence[str] = CHANNEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> ForestDetectorModel:
    """Train a real-versus-synthetic forest on `features` of the valid lines, and save it with the feature names."""
    if read_metadata(lines.sparkSession, model_path):
        raise FileExistsError(f"{model_path} already holds a model")
    with accepted_lines(parse_line_points(lines), features, rejects_path) as points:
        model = ForestDetector(features, settings, seed=seed).fit(points)
    model.save(model_path)
    return model


def refine_detector(
    points: DataFrame, start: DistanceModel, folder: str, iterations: int = 10
) -> Fit:
    """Warm-start Lloyd's algorithm from an existing model's centres, so that cluster numbers stay stable.

    The centres are checkpointed under `folder` after every iteration, and a rerun resumes from the latest checkpoint.
    The final model is saved to `folder/model`, with the maximum error as its threshold.
    """
    spark = points.sparkSession
    checkpoint_paths = [
        f"{folder}/iteration={iteration}" for iteration in range(1, iterations + 1)
    ]
    completed_paths = [
        path for path in checkpoint_paths if DistanceModel.is_saved(spark, path)
    ]
    model = DistanceModel.load(spark, completed_paths[-1]) if completed_paths else start
    with cached(points.select(*start.features)) as features_df:
        for path in checkpoint_paths[len(completed_paths) :]:
            model = measure(features_df, model).moved()
            model.save(spark, path)
        fit = measure(features_df, model)
    if not DistanceModel.is_saved(spark, f"{folder}/model"):
        fit.detector().save(spark, f"{folder}/model")
    return fit


def _epoch_day_to_date(epoch_day: int) -> datetime.date:
    return EPOCH + datetime.timedelta(epoch_day)


def _load_daily_models(spark: SparkSession, folder: str) -> dict[int, DistanceModel]:
    models = {}
    for name in Files(spark).names(folder):
        if name.startswith("utc_date=") and DistanceModel.is_saved(
            spark, f"{folder}/{name}"
        ):
            date = datetime.date.fromisoformat(name.removeprefix("utc_date="))
            models[(date - EPOCH).days] = DistanceModel.load(spark, f"{folder}/{name}")
    return models


def train_daily_detectors(
    points: DataFrame, folder: str, k: int = DEFAULT_CENTRES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and save a detector for each date without one, and evaluate every date's detector on the next day's data.

    All dates are fitted in the same passes over the data. Each model is saved to `folder/utc_date=<date>`.
    """
    spark = points.sparkSession
    models = _load_daily_models(spark, folder)
    with cached(
        points.selectExpr("unix_date(utc_date) AS model_no", *POINT_FEATURES)
    ) as daily_df:
        untrained_df = daily_df.filter(~col("model_no").isin(list(models)))
        for day, fit in fit_per_model(untrained_df, lambda _: k, seed=seed).items():
            models[day] = fit.detector()
            models[day].save(spark, f"{folder}/utc_date={_epoch_day_to_date(day)}")

        eval_df = daily_df.selectExpr(
            *POINT_FEATURES,
            "stack(2, model_no, true, model_no - 1, false) AS (model_no, is_own)",
        )
        agg_exprs = aliased_columns(
            n_records="count_if(is_own)",
            wssse="sum(IF(is_own, error, 0))",
            n_next="count_if(NOT is_own)",
            n_next_flagged="count_if(NOT is_own AND is_anomaly)",
        )
        metrics_df = (
            score_by_model(eval_df, models)
            .groupBy("model_no")
            .agg(*agg_exprs)
            .filter("n_records > 0")
        )
        daily_metrics = collect_bounded(metrics_df, MAX_MODELS, "dates")
    rows = [
        (
            _epoch_day_to_date(day),
            n_records,
            models[day].centres.tolist(),
            wssse,
            models[day].threshold,
            *next_counts,
        )
        for day, n_records, wssse, *next_counts in sorted(daily_metrics)
    ]
    schema = """utc_date date, n_records bigint, centres array<array<double>>, wssse double, threshold double,
                n_next bigint, n_next_flagged bigint"""
    return create_local_df(spark, rows, schema)
