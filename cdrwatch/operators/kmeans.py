"""Fit distance models with k-means.

Standard k-means, including MLlib's, scans every row in each of up to 100 iterations. Here the early
iterations run on a bounded-size summary: every row is aggregated into a cell that stores the mean and
count of its rows. Lloyd's algorithm then continues on the full data until convergence, and its final
pass also yields the cost and the threshold.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p

from cdrwatch.functions.draws import random_uniform
from cdrwatch.functions.numbers import is_finite_sql, log_bin
from cdrwatch.functions.sql import list_sql, aliased_columns
from cdrwatch.kernels.centres import weighted_kmeans
from cdrwatch.operators.distance import DistanceModel, assign_by_products
from cdrwatch.operators.features import (
    flatten_features_sql,
    feature_array,
    infer_feature_widths,
)
from cdrwatch.operators.lloyd import Fit, measure, iterate_until_converged
from cdrwatch.operators.partitions import repartition_for_training
from cdrwatch.schema import DEFAULT_SEED, POINT_FEATURES
from cdrwatch.sources.scratch import cached, collect_bounded, create_local_df

DEFAULT_CENTRES = 100
MAX_ITERATIONS = 100
RESTARTS = 1
MAX_MODELS = 10_000

# Stop when another iteration would reduce the cost by at most this fraction. Full-data iterations use the
# tighter tolerance when the summary is coarse, i.e. its within-cell cost is significant.
ROWS_TOLERANCE = 5e-3
TIGHT_ROWS_TOLERANCE = 5e-4
SUMMARY_TOLERANCE = 2e-4

# Fraction of the iteration budget available for clustering the summary.
SUMMARY_ITERATION_SHARE = 0.8
SUMMARY_TASKS = 64

# Each grid cell spans under 1% of its total, so a model has at most 130,000 cells for totals up to 5e9.
# The grid is refined while the within-cell cost exceeds a small fraction of the clustering cost.
GRID_BINS_PER_E = 128
GRID_UNIT = 4.0
GRID_SPLIT = 16
GRID_REFINEMENTS = 10
MAX_HIDDEN_COST = 0.1
MAX_GRID_CELLS = 1_000_000

# Other features are summarised around sampled candidates: the number of rounds, and samples per centre per round.
CANDIDATE_ROUNDS = 3
CANDIDATES_PER_CENTRE = 4

CentreCountFn = Callable[[int], int]


class _InitialCentres(NamedTuple):
    """Initial centres obtained by clustering one model's summary."""

    centres: list[list[float]]
    iterations: int
    n_cells: int
    is_coarse: bool


def _cluster_summaries(
    summaries_df: DataFrame,
    k_for_model: CentreCountFn,
    max_iterations: int,
    restarts: int,
    seed: int,
) -> dict[int, _InitialCentres]:
    """Cluster each `model_no`'s `position, weight, variance` rows in a single task, keeping the best of `restarts` runs."""
    iteration_budget = int(max_iterations * SUMMARY_ITERATION_SHARE)

    def cluster_summary(key: tuple[pa.Scalar, ...], summary: pa.Table) -> pa.Table:
        model_no, n_cells = key[0].as_py(), len(summary)
        positions = (
            summary["position"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(n_cells, -1)
        )
        weights = summary["weight"].to_numpy()
        within_cell_cost = weights @ summary["variance"].to_numpy()

        order = np.lexsort(positions.T)
        k = k_for_model(model_no)
        rng = np.random.default_rng(seed)
        runs = [
            weighted_kmeans(
                positions[order],
                weights[order],
                k,
                iteration_budget,
                SUMMARY_TOLERANCE,
                rng,
            )
            for _ in range(restarts)
        ]
        cost, iterations, centres = min(runs, key=lambda run: run[0])
        init = _InitialCentres(
            sorted(centres.tolist()),
            iterations,
            n_cells,
            bool(within_cell_cost > MAX_HIDDEN_COST * cost),
        )
        return pa.Table.from_pylist([{"model_no": model_no, **init._asdict()}])

    schema = "model_no bigint, centres array<array<double>>, iterations bigint, n_cells bigint, is_coarse boolean"
    inits_df = (
        summaries_df.repartition(SUMMARY_TASKS, "model_no")
        .groupBy("model_no")
        .applyInArrow(cluster_summary, schema)
    )
    # Sorting lets the bounded collect run as one job instead of a series of increasingly large ones.
    rows = collect_bounded(inits_df.orderBy("model_no"), MAX_MODELS, "models")
    return {model_no: _InitialCentres(*fields) for model_no, *fields in rows}


def _summarise_by_grid(points: DataFrame, bins_per_e: int) -> DataFrame:
    """Return the mean, count and variance of each model's points per hour and logarithmic bin of the total."""
    return (
        points.groupBy("model_no", "utc_hour", log_bin("total", bins_per_e, GRID_UNIT))
        .agg(
            *aliased_columns(
                total="avg(total)", weight="double(count(*))", variance="var_pop(total)"
            )
        )
        .select(
            "model_no",
            feature_array(POINT_FEATURES).alias("position"),
            "weight",
            "variance",
        )
    )


def _summarise_by_candidates(
    points: DataFrame, mean_model: DistanceModel, k: int, seed: int
) -> DataFrame:
    """Return the mean, count and variance of the points nearest each candidate, for data too high-dimensional for a grid.

    As in k-means|| (Bahmani et al., 2012), each round samples distinct points weighted by their cost under
    the current candidates. It samples without replacement by taking the smallest exponential random keys.
    """
    model = mean_model
    with cached(points.groupBy(*model.features).count()) as distinct_df:
        for round_no in range(CANDIDATE_ROUNDS):
            uniform = random_uniform(
                list_sql(model.features), seed, f"candidates {round_no}"
            )
            eligible_df = assign_by_products(distinct_df, {0: model}, "0").filter(
                "error > 0"
            )
            keyed_df = eligible_df.select(
                -log1p(-uniform) / F.expr("count * error"),
                feature_array(model.coordinates),
            )
            sampled_rows = (
                keyed_df.toDF("time", "position")
                .orderBy("time")
                .take(CANDIDATES_PER_CENTRE * k)
            )
            model = model.with_centres(
                [*model.centres.tolist(), *(row.position for row in sampled_rows)]
            )
    fit = measure(points, model, assign_by_products)
    cells = zip(fit.moved().centres.tolist(), fit.sizes.tolist(), fit.costs.tolist())
    rows = [(0, position, size, cost / size) for position, size, cost in cells if size]
    return create_local_df(
        points.sparkSession,
        rows,
        "model_no int, position array<double>, weight double, variance double",
    )


def fit_per_model(
    points: DataFrame,
    k_for_model: CentreCountFn,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    restarts: int = RESTARTS,
) -> dict[int, Fit]:
    """Fit a model with up to `k_for_model(model_no)` centres to the (total, hour) points of each `model_no`.

    All models share the same few passes over `points`, which should be cached. Centres are collected to
    the driver, so more than `MAX_MODELS` models raises an error. If a grid can't be refined enough, a
    tighter tolerance compensates with more full-data iterations.
    """
    inits, pending_df = {}, points
    for refinement in range(GRID_REFINEMENTS):
        summaries_df = _summarise_by_grid(
            pending_df, GRID_BINS_PER_E * GRID_SPLIT**refinement
        )
        inits.update(
            _cluster_summaries(
                summaries_df, k_for_model, max_iterations, restarts, seed
            )
        )
        to_refine = [
            no
            for no, init in inits.items()
            if init.is_coarse and init.n_cells * GRID_SPLIT <= MAX_GRID_CELLS
        ]
        if not to_refine:
            break
        pending_df = points.filter(f"model_no IN ({list_sql(to_refine)})")
    models = {
        no: DistanceModel.from_centres(init.centres) for no, init in inits.items()
    }
    tolerances = {
        no: TIGHT_ROWS_TOLERANCE if init.is_coarse else ROWS_TOLERANCE
        for no, init in inits.items()
    }
    iterations_used = max((init.iterations for init in inits.values()), default=0)
    return iterate_until_converged(
        points, models, max_iterations - iterations_used, tolerances
    )


def _fit_general_kmeans(
    points: DataFrame,
    features: Sequence[str],
    standardise: bool,
    k: int,
    max_iterations: int,
    restarts: int,
    seed: int,
) -> dict[int, Fit]:
    widths = infer_feature_widths(points, features)
    feature_exprs = flatten_features_sql(features, widths)
    valid_df = points
    for name, width in zip(features, widths):
        is_valid_array = f"array_size({name}) = {width} AND forall({name}, _x -> {is_finite_sql('_x')})"
        valid_df = valid_df.filter(is_valid_array if width else is_finite_sql(name))
    agg_exprs = [
        f"{agg}({expr})"
        for agg in ("avg", "stddev_pop")[: 1 + standardise]
        for expr in feature_exprs
    ]
    n_rows, *statistics = valid_df.selectExpr("count(*)", *agg_exprs).first()
    if n_rows == 0:
        return {}
    means = statistics[: len(feature_exprs)]
    stddevs = statistics[len(feature_exprs) :]
    scaling, centroid = (
        (tuple(zip(means, stddevs)), [0.0] * len(means))
        if standardise
        else (None, means)
    )
    mean_model = DistanceModel.from_centres(
        [centroid], features=features, scaling=scaling, widths=widths
    )

    with cached(repartition_for_training(valid_df, n_rows)) as training_df:
        summary_df = _summarise_by_candidates(training_df, mean_model, k, seed)
        init = _cluster_summaries(
            summary_df, lambda _: k, max_iterations, restarts, seed
        )[0]
        models = {0: mean_model.with_centres(init.centres)}
        iterations_left = max_iterations - init.iterations
        final_fit = iterate_until_converged(
            training_df,
            models,
            iterations_left,
            {0: TIGHT_ROWS_TOLERANCE},
            assign_by_products,
        )[0]
        # Compute the threshold with the nearest-centre search used for scoring, so rounding can't flag a training row.
        return {0: measure(training_df, final_fit.model)}


def fit_kmeans(
    points: DataFrame,
    k: int = DEFAULT_CENTRES,
    features: Sequence[str] = POINT_FEATURES,
    standardise: bool = False,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    restarts: int = RESTARTS,
    is_cached: bool = False,
) -> Fit:
    """Fit up to `k` centres: fewer if there are fewer distinct points, and none if the input is empty.

    A feature may be an array column. Rows whose array length differs from the column's most common length are
    excluded, as are rows with null or non-finite values when using non-default features.

    With `standardise`, each feature is scaled to mean 0 and standard deviation 1, and the model stores
    the scaling. The summary is clustered `restarts` times, and the best run initialises the full-data iterations.
    The points are cached during the fit unless `is_cached` is set.
    """
    if k < 1 or restarts < 1 or max_iterations < 0:
        raise ValueError(
            f"Can't fit {k} centres in {restarts} restarts of {max_iterations} iterations"
        )
    with (nullcontext if is_cached else cached)(
        points.select(*features)
    ) as features_df:
        training_df = features_df.withColumn("model_no", lit(0))
        if tuple(features) == POINT_FEATURES and not standardise:
            fits = fit_per_model(
                training_df, lambda _: k, max_iterations, seed, restarts
            )
        else:
            fits = _fit_general_kmeans(
                training_df, features, standardise, k, max_iterations, restarts, seed
            )
        return fits.get(0) or Fit.without_rows(
            DistanceModel.from_centres([], features=features)
        )


def compute_elbow_curve(
    points: DataFrame,
    k_values: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per k with the fitted centres, their cost, and `gain`, the cost reduction from the previous k."""
    with cached(points.select(*POINT_FEATURES)) as features_df:
        replicated_df = features_df.withColumn(
            "model_no", F.expr(f"explode(array({list_sql(k_values)}))")
        )
        fits = fit_per_model(replicated_df, lambda k: k, max_iterations, seed)
    rows, previous_fit = [], None
    for k in sorted(k_values):
        if fit := fits.get(k):
            gain = previous_fit.cost - fit.cost if previous_fit else None
            rows.append(
                (
                    k,
                    fit.n_rows,
                    fit.model.centres.tolist(),
                    fit.cost,
                    fit.max_error,
                    gain,
                )
            )
        else:
            rows.append((k, 0, [], None, None, None))
        previous_fit = fit
    schema = "k int, n_records bigint, centres array<array<double>>, wssse double, max_error double, gain double"
    return create_local_df(points.sparkSession, rows, schema)
