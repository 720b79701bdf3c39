"""Lloyd's algorithm on the full data: from initial centres, assign each row, then update each centre to its cluster mean.

Each iteration is a single pass that shuffles and collects one row per centre.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession

from cdrwatch.functions.numbers import squared_distance_sql
from cdrwatch.functions.sql import array_sql, double_sql, list_sql, aliased_columns
from cdrwatch.kernels.centres import move_to_means
from cdrwatch.operators.distance import DistanceModel, score_by_model
from cdrwatch.operators.features import with_feature_vector
from cdrwatch.operators.quantiles import exact_quantiles
from cdrwatch.schema import POINT_FEATURES
from cdrwatch.sources.scratch import cached

# A relative cost reduction below this is floating-point noise caused by summation order.
CONVERGENCE_EPSILON = 1e-24

AssignFn = Callable[[DataFrame, Mapping[int, DistanceModel], str], DataFrame]


@dataclass(frozen=True, eq=False)
class Fit:
    """A model with per-cluster statistics: row count, total and maximum error, and coordinate sums."""

    model: DistanceModel
    sizes: np.ndarray
    costs: np.ndarray
    max_errors: np.ndarray
    sums: np.ndarray

    @classmethod
    def without_rows(cls, model: DistanceModel) -> "Fit":
        k = len(model.centres)
        return cls(
            model,
            np.zeros(k, dtype=np.int64),
            np.zeros(k),
            np.zeros(k),
            np.zeros(model.centres.shape),
        )

    @property
    def n_rows(self) -> int:
        return int(self.sizes.sum())

    @property
    def cost(self) -> float:
        """The within-set sum of squared errors."""
        return float(self.costs.sum())

    @property
    def max_error(self) -> float:
        return float(self.max_errors.max(initial=0.0))

    def detector(self) -> DistanceModel:
        """Return the model with the maximum error as its threshold, so none of the fitted rows are flagged."""
        return self.model.with_threshold(self.max_error)

    def moved(self) -> DistanceModel:
        """Return the model with each centre updated to its cluster mean; empty clusters keep their centre."""
        return replace(
            self.model, centres=move_to_means(self.model.centres, self.sizes, self.sums)
        )

    def has_settled(self, tolerance: float) -> bool:
        """Check convergence: whether updating the centres would reduce the cost by a fraction of at most `tolerance`."""
        cost_reduction = self.sizes @ (
            (self.moved().centres - self.model.centres) ** 2
        ).sum(axis=1)
        return cost_reduction <= tolerance * self.cost

    def clusters(
        self, spark: SparkSession, **extra_columns: np.ndarray | pa.Array
    ) -> DataFrame:
        """Return one row per centre: `cluster_no, centre, n_records, cost, max_error` and any `extra_columns`."""
        columns = {
            "cluster_no": pa.array(self.model.cluster_nos, pa.int32()),
            "centre": pa.array(self.model.centres.tolist(), pa.list_(pa.float64())),
            "n_records": self.sizes,
            "cost": self.costs,
            "max_error": self.max_errors,
        }
        return spark.createDataFrame(pa.table({**columns, **extra_columns}))


def _summarise_clusters(
    scored_df: DataFrame, models: Mapping[int, DistanceModel], model_no_sql: str
) -> dict[int, Fit]:
    fits = {model_no: Fit.without_rows(model) for model_no, model in models.items()}
    sums_sql = list_sql(
        f"sum({coordinate})" for coordinate in next(iter(models.values())).coordinates
    )
    stats_df = scored_df.groupBy(
        *aliased_columns(_model_no=model_no_sql), "cluster_no"
    ).agg(
        *aliased_columns(
            size="count(*)",
            cost="sum(error)",
            max_error="max(error)",
            sums=f"array({sums_sql})",
        )
    )
    for model_no, cluster_no, *stats in stats_df.collect():
        if cluster_no is not None:
            fit = fits[model_no]
            index = fit.model.cluster_nos.searchsorted(cluster_no)
            (
                fit.sizes[index],
                fit.costs[index],
                fit.max_errors[index],
                fit.sums[index],
            ) = stats
    return fits


def measure(
    points: DataFrame, model: DistanceModel, assign_fn: AssignFn = score_by_model
) -> Fit:
    """Assign each point to its nearest centre and return cluster statistics, without updating the centres."""
    return _summarise_clusters(assign_fn(points, {0: model}, "0"), {0: model}, "0")[0]


def evaluate_exported_model(points: DataFrame, path: str) -> Fit:
    """Return cluster statistics for an exported model, using the centres and assignments from MLlib."""
    mllib_model = KMeansModel.load(path)
    model = replace(
        DistanceModel.load(points.sparkSession, path),
        centres=np.array(mllib_model.clusterCenters()),
    )
    centres_literal = array_sql(model.centres.tolist(), "array<double>")
    centre_exprs = [f"_centre[{axis}]" for axis in range(len(model.features))]
    scored_df = (
        mllib_model.transform(with_feature_vector(points, model.coordinates))
        .selectExpr("*", f"{centres_literal}[prediction] AS _centre")
        .selectExpr(
            "*", f"{squared_distance_sql(model.coordinates, centre_exprs)} AS error"
        )
        .selectExpr(
            "*",
            f"{array_sql(model.cluster_nos.tolist(), 'int')}[prediction] AS cluster_no",
        )
    )
    return _summarise_clusters(scored_df, {0: model}, "0")[0]


def iterate_until_converged(
    points: DataFrame,
    models: Mapping[int, DistanceModel],
    max_iterations: int,
    tolerances: Mapping[int, float],
    assign_fn: AssignFn = score_by_model,
) -> dict[int, Fit]:
    """Iterate several models at once, each on the points with its `model_no`, until convergence or `max_iterations`.

    A model with no entry in `tolerances` converges only when its centres stop changing.
    """
    fits: dict[int, Fit] = {}
    for _ in range(max_iterations + 1):
        if not models:
            break
        active_df = (
            points.filter(f"model_no IN ({list_sql(models)})") if fits else points
        )
        new_fits = _summarise_clusters(
            assign_fn(active_df, models, "model_no"), models, "model_no"
        )
        fits.update(new_fits)
        models = {
            no: fit.moved()
            for no, fit in new_fits.items()
            if not fit.has_settled(tolerances.get(no, CONVERGENCE_EPSILON))
        }
    return fits


def _split_at_quantile(
    points: DataFrame, model: DistanceModel, quantile_basis_points: int
) -> tuple[float | None, Fit, Fit]:
    """Return the exact error quantile, the `Fit` of the rows at or below it, and the `Fit` of the rows above it."""
    with cached(
        model.score(points).select(*POINT_FEATURES, "cluster_no", "error")
    ) as scored_df:
        quantiles = exact_quantiles(scored_df, "error", [quantile_basis_points])
        if not quantiles:
            return None, Fit.without_rows(model), Fit.without_rows(model)
        threshold = quantiles[0, quantile_basis_points].value
        fits = _summarise_clusters(
            scored_df, {0: model, 1: model}, f"int(error > {double_sql(threshold)})"
        )
    return threshold, fits[0], fits[1]


def fit_trimmed(
    points: DataFrame,
    initial_model: DistanceModel,
    iterations: int = 5,
    quantile_basis_points: int = 9_900,
) -> DataFrame:
    """Run trimmed k-means, which excludes the rows with the largest errors from centre updates.

    Each iteration updates the centres to the means of the inliers, the rows at or below the error quantile. Returns
    the inliers' statistics in the `Fit.clusters` schema, plus `n_trimmed` and the final quantile as `threshold`.
    """
    with cached(points.select(*POINT_FEATURES)) as features_df:
        threshold, inlier_fit, outlier_fit = _split_at_quantile(
            features_df, initial_model, quantile_basis_points
        )
        for _ in range(iterations):
            threshold, inlier_fit, outlier_fit = _split_at_quantile(
                features_df, inlier_fit.moved(), quantile_basis_points
            )
    thresholds = pa.array([threshold] * len(initial_model.centres), pa.float64())
    return inlier_fit.clusters(
        points.sparkSession, n_trimmed=outlier_fit.sizes, threshold=thresholds
    )
