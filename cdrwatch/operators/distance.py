"""Distance-based anomaly detector: a record's error is its squared distance to the nearest cluster centre."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from cdrwatch.functions.sql import double_sql
from cdrwatch.kernels.centres import find_nearest_centres
from cdrwatch.operators.features import (
    FeatureWidths,
    flatten_features_sql,
    feature_array,
)
from cdrwatch.operators.neighbourhoods import Neighbourhoods
from cdrwatch.operators.shortlists import Centres, Shortlists
from cdrwatch.schema import POINT_FEATURES
from cdrwatch.sources.files import Files

MODEL_FILE = "model.json"
SCORE_COLUMNS = ("cluster_no", "error", "threshold", "is_anomaly")

ScalingParams = tuple[tuple[float, float], ...]


def coordinates_sql(
    features: Sequence[str], scaling: ScalingParams | None
) -> list[str]:
    """Return SQL for each feature, standardised if `scaling` is given. Zero-variance features are scaled to 0."""
    if scaling is None:
        return list(features)
    return [
        (
            f"({feature} - {double_sql(mean)}) / {double_sql(stddev)}"
            if stddev
            else f"abs({feature}) * 0D"
        )
        for feature, (mean, stddev) in zip(features, scaling)
    ]


@dataclass(frozen=True, eq=False)
class DistanceModel:
    """Cluster centres, sorted by cluster number, and the error threshold above which a record is flagged.

    Each feature is a scalar or an array whose length is given by `widths`. `scaling` holds a (mean, standard
    deviation) pair per coordinate if the centres are standardised.
    """

    centres: np.ndarray
    cluster_nos: np.ndarray
    threshold: float = math.inf
    features: tuple[str, ...] = POINT_FEATURES
    scaling: ScalingParams | None = None
    widths: FeatureWidths | None = None

    @classmethod
    def from_centres(
        cls,
        centres: Sequence[Sequence[float]],
        threshold: float = math.inf,
        features: Sequence[str] = POINT_FEATURES,
        scaling: ScalingParams | None = None,
        widths: FeatureWidths | None = None,
    ) -> "DistanceModel":
        """Build a model with clusters numbered from 0 in input order. A single feature's width defaults to the centres'."""
        if (
            widths is None
            and len(features) == 1
            and len(centres)
            and len(centres[0]) > 1
        ):
            widths = [len(centres[0])]
        n_dims = len(flatten_features_sql(features, widths))
        if any(len(centre) != n_dims for centre in centres):
            raise ValueError(
                f"Each centre needs {n_dims} coordinates for {', '.join(features)}"
            )
        centre_matrix = np.array(centres, dtype=float).reshape(-1, n_dims)
        cluster_nos = np.arange(len(centres), dtype=np.int32)
        return cls(
            centre_matrix,
            cluster_nos,
            threshold,
            tuple(features),
            scaling,
            widths and tuple(widths),
        )

    @property
    def coordinates(self) -> list[str]:
        """SQL expressions for a row's coordinates in the model's feature space."""
        return coordinates_sql(
            flatten_features_sql(self.features, self.widths), self.scaling
        )

    def with_centres(self, centres: Sequence[Sequence[float]]) -> "DistanceModel":
        return self.from_centres(
            centres, self.threshold, self.features, self.scaling, self.widths
        )

    def with_threshold(self, threshold: float) -> "DistanceModel":
        return replace(self, threshold=threshold)

    def score(self, points: DataFrame) -> DataFrame:
        """Add the score columns to a batch or streaming DataFrame; see `score_by_model`."""
        return score_by_model(points, {0: self}, "0")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as JSON in `model_dir`, which must not already contain a model."""
        payload = {
            "features": self.features,
            "widths": self.widths,
            "scaling": self.scaling,
            "threshold": self.threshold if math.isfinite(self.threshold) else None,
            "cluster_nos": self.cluster_nos.tolist(),
            "centres": self.centres.tolist(),
        }
        Files(spark).write_text(f"{model_dir}/{MODEL_FILE}", json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DistanceModel":
        """Load a saved model without loss of precision."""
        payload = json.loads(Files(spark).read_text(f"{model_dir}/{MODEL_FILE}"))
        threshold = math.inf if payload["threshold"] is None else payload["threshold"]
        scaling = payload["scaling"] and tuple(map(tuple, payload["scaling"]))
        model = cls.from_centres(
            payload["centres"],
            threshold,
            payload["features"],
            scaling,
            payload.get("widths"),
        )
        return replace(
            model, cluster_nos=np.array(payload["cluster_nos"], dtype=np.int32)
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return Files(spark).exists(f"{model_dir}/{MODEL_FILE}")


def _extract_centres(models: Mapping[int, DistanceModel]) -> dict[int, Centres]:
    return {
        model_no: Centres(model.centres, model.cluster_nos, model.threshold)
        for model_no, model in models.items()
        if len(model.centres)
    }


def score_by_model(
    points: DataFrame, models: Mapping[int, DistanceModel], model_no: str = "model_no"
) -> DataFrame:
    """Score each row with the model selected by its `model_no`, without a shuffle.

    Adds `cluster_no` (the nearest centre, lowest number on ties), `error`, the model's `threshold`, and
    `is_anomaly` (`error > threshold`). Rows with no matching model, a null coordinate or an array of the
    wrong length get nulls and aren't flagged. All models must use the same features and scaling.
    """
    if centres := _extract_centres(models):
        coordinates = next(iter(models.values())).coordinates
        if tuple(coordinates) == POINT_FEATURES and (
            shortlists := Shortlists.build(centres)
        ):
            scored_df = shortlists.score(points, model_no)
        elif neighbourhoods := Neighbourhoods.build(centres):
            scored_df = neighbourhoods.score(points, coordinates, model_no)
        else:
            scored_df = assign_by_products(points, models, model_no)
    else:
        scored_df = points.selectExpr(
            "*",
            "int(NULL) AS cluster_no",
            "double(NULL) AS error",
            "double(NULL) AS threshold",
        )
    return scored_df.withColumn(
        "is_anomaly", expr("coalesce(error > threshold, false)")
    )


def with_model_scores(
    points: DataFrame, models: Mapping[object, DistanceModel]
) -> DataFrame:
    """Score every row with every model in one pass, suffixing each model's columns with `_<model key>`."""
    for suffix, model in models.items():
        points = model.score(points).withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in SCORE_COLUMNS}
        )
    return points


def assign_by_products(
    points: DataFrame, models: Mapping[int, DistanceModel], model_no: str = "model_no"
) -> DataFrame:
    """Add `cluster_no`, `error` and `threshold` by brute-force search, using matrix products on Arrow batches.

    No index is built or broadcast, which suits centres that are single-use, high-dimensional or very numerous.
    """
    coordinates = next(iter(models.values())).coordinates
    centres = _extract_centres(models)

    @arrow_udf("cluster_no int, error double, threshold double")
    def score_batch(model_nos: pa.Array, vectors: pa.Array) -> pa.Array:
        model_keys = model_nos.to_numpy(zero_copy_only=False)
        feature_matrix = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(coordinates))
        )
        cluster_nos = np.zeros(len(feature_matrix), dtype=np.int32)
        errors, thresholds = np.full((2, len(feature_matrix)), np.nan)
        for model_key in centres.keys() & set(np.unique(model_keys)):
            model = centres[model_key]
            row_mask = model_keys == model_key
            nearest, errors[row_mask] = find_nearest_centres(
                feature_matrix[row_mask], model.positions
            )
            cluster_nos[row_mask], thresholds[row_mask] = (
                model.cluster_nos[nearest],
                model.threshold,
            )
        columns = [
            pa.array(column, mask=np.isnan(errors))
            for column in (cluster_nos, errors, thresholds)
        ]
        return pa.StructArray.from_arrays(columns, ["cluster_no", "error", "threshold"])

    scored_df = points.withColumn(
        "_verdict", score_batch(expr(f"bigint({model_no})"), feature_array(coordinates))
    )
    return scored_df.selectExpr("*", "_verdict.*").drop("_verdict")
