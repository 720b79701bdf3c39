"""Fit a small distance-based detector for each district."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cdrwatch.kernels.centres import lloyd_until_converged, find_nearest_centres
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from cdrwatch.operators.kmeans import MAX_ITERATIONS
from cdrwatch.operators.lloyd import iterate_until_converged
from cdrwatch.operators.partitions import choose_partition_count
from cdrwatch.schema import POINT_FEATURES
from cdrwatch.sources.scratch import (
    cached,
    collect_bounded,
    create_local_df,
    materialise,
)

# Initial (total, utc_hour) centres for every district: low night-time load, then light, medium and heavy daytime loads.
INITIAL_CENTRES = ((50.0, 3.0), (400.0, 12.0), (1200.0, 15.0), (3000.0, 18.0))
MAX_POINTS_PER_TASK = 4_000_000

_SCHEMA = """district string, cluster_no int, centre_total double, centre_hour double,
             n_records bigint, cost double, threshold double"""


def _fit_grouped(
    points: DataFrame,
    initial_centres: np.ndarray,
    max_iterations: int,
    n_partitions: int,
) -> DataFrame:
    def fit_district(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        feature_matrix = np.column_stack(
            [table[feature].to_numpy() for feature in POINT_FEATURES]
        )
        centres = lloyd_until_converged(feature_matrix, initial_centres, max_iterations)
        k = len(initial_centres)
        assignments, errors = find_nearest_centres(feature_matrix, centres)
        return pa.table(
            {
                "district": pa.repeat(key[0], k),
                "cluster_no": np.arange(k, dtype=np.int32),
                "centre_total": centres[:, 0],
                "centre_hour": centres[:, 1],
                "n_records": np.bincount(assignments, minlength=k),
                "cost": np.bincount(assignments, errors, minlength=k),
                "threshold": np.full(k, errors.max()),
            }
        )

    return (
        points.repartition(n_partitions, "district")
        .groupBy("district")
        .applyInArrow(fit_district, _SCHEMA)
    )


def _fit_distributed(
    points: DataFrame,
    districts: list[str],
    initial_centres: np.ndarray,
    max_iterations: int,
) -> DataFrame:
    spark = points.sparkSession
    model_lookup = create_local_df(
        spark, enumerate(districts), "model_no int, district string"
    )
    models = dict.fromkeys(
        range(len(districts)), DistanceModel.from_centres(initial_centres)
    )
    with cached(
        points.join(broadcast(model_lookup), "district").select(
            "model_no", *POINT_FEATURES
        )
    ) as keyed_df:
        fits = iterate_until_converged(keyed_df, models, max_iterations, tolerances={})
    rows = [
        (
            districts[model_no],
            cluster_no,
            *centre,
            int(fit.sizes[cluster_no]),
            fit.costs[cluster_no],
            fit.max_error,
        )
        for model_no, fit in fits.items()
        for cluster_no, centre in enumerate(fit.model.centres)
    ]
    return create_local_df(spark, rows, _SCHEMA)


def fit_per_district(
    points: DataFrame,
    grid: DataFrame,
    initial_centres: Sequence[Sequence[float]] = INITIAL_CENTRES,
    max_iterations: int = MAX_ITERATIONS,
    max_task_points: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Run Lloyd's algorithm to convergence for each district, returning one row per district and centre.

    `threshold` is the district's maximum error. District sizes are counted first. A district with at most
    `max_task_points` points is fitted within a single task, so all its iterations cost one shuffle. Larger
    districts stay distributed and are fitted together, with one pass per iteration.
    """
    centres = np.array(initial_centres, dtype=float)
    districts = grid.filter("district IS NOT NULL").select("square_id", "district")
    joined_df = materialise(
        join_lookup(points, districts, ["square_id"]).select(
            "district", *POINT_FEATURES
        )
    )
    oversized_df = (
        joined_df.groupBy("district").count().filter(f"count > {max_task_points}")
    )
    oversized = [
        row.district
        for row in collect_bounded(oversized_df, MAX_BROADCAST_ROWS, "large districts")
    ]

    n_partitions = choose_partition_count(points.sparkSession, joined_df.count())
    fitted_df = _fit_grouped(
        joined_df.filter(~col("district").isin(oversized)),
        centres,
        max_iterations,
        n_partitions,
    )
    return (
        fitted_df.unionByName(
            _fit_distributed(joined_df, oversized, centres, max_iterations)
        )
        if oversized
        else fitted_df
    )
