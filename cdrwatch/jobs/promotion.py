"""Promote a retrained distance detector only if it outperforms the current model on holdout data."""

import datetime
import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cdrwatch.functions.sql import list_sql
from cdrwatch.jobs.intake import accepted_lines, parse_line_points
from cdrwatch.jobs.training import (
    get_model_tables,
    register_detector,
    read_stored_centres,
)
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.kmeans import DEFAULT_CENTRES, MAX_ITERATIONS, fit_kmeans
from cdrwatch.operators.lloyd import measure
from cdrwatch.operators.registry import Registry
from cdrwatch.schema import DEFAULT_SEED, POINT_FEATURES
from cdrwatch.sources.lines import collect_file_names
from cdrwatch.sources.warehouse import Warehouse

UNIX_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


class ModelEvaluation(NamedTuple):
    """A model's evaluation metrics on the holdout set."""

    role: str
    name: str
    model: DistanceModel
    n_holdout: int
    holdout_cost: float
    n_flagged: int
    chosen: bool = False


def _evaluate_model(
    role: str, name: str, model: DistanceModel, holdout_df: DataFrame
) -> ModelEvaluation:
    metrics = (
        model.score(holdout_df)
        .selectExpr("count(*)", "sum(error)", "count_if(is_anomaly)")
        .first()
    )
    return ModelEvaluation(role, name, model, *metrics)


def _candidate_name(train_df: DataFrame, *hyperparameters: int) -> str:
    """Derive a model name from a hash of the training data and hyperparameters, independent of row order."""
    checksums = [
        f"sum(cast(xxhash64({salt}, {list_sql(POINT_FEATURES)}) AS decimal(38)))"
        for salt in range(2)
    ]
    fingerprint = repr(
        (*train_df.selectExpr("count(*)", *checksums).first(), *hyperparameters)
    )
    return f"retrained-{hashlib.sha256(fingerprint.encode()).hexdigest()[:12]}"


def promote_if_better(
    lines: DataFrame,
    warehouse: Warehouse,
    rejects_path: str,
    k: int = DEFAULT_CENTRES,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> list[ModelEvaluation]:
    """Train a candidate on all files but the newest, and compare it with the latest registered model on that file.

    The candidate is registered for live scoring if its holdout cost is strictly lower or no model is registered.
    Its name is derived from the training data and hyperparameters, so a corrected file produces a new candidate,
    while a rerun reuses the stored centres and doesn't register a duplicate. Returns an empty list if fewer than
    two files have valid lines.
    """
    registry = Registry.load(*(table.read() for table in get_model_tables(warehouse)))
    latest_names = registry.newest_first()[:1]
    with accepted_lines(
        parse_line_points(lines), POINT_FEATURES, rejects_path
    ) as points:
        file_names = collect_file_names(points)
        if len(file_names) < 2:
            return []
        is_holdout = col("file_name") == file_names[-1]
        train_df = points.filter(~is_holdout)
        holdout_df = points.filter(is_holdout)
        name = _candidate_name(train_df, k, max_iterations, seed)
        if stored_centres := read_stored_centres(warehouse, name):
            fit = measure(
                train_df,
                DistanceModel.from_centres([centre for _, *centre in stored_centres]),
            )
        else:
            fit = fit_kmeans(
                train_df, k, max_iterations=max_iterations, seed=seed, is_cached=True
            )
        baselines = [
            _evaluate_model("current", current, registry[current], holdout_df)
            for current in latest_names
        ]
        candidate = _evaluate_model("candidate", name, fit.detector(), holdout_df)

    is_better = all(
        name != current.name and candidate.holdout_cost < current.holdout_cost
        for current in baselines
    )
    if is_better and name not in registry.models:
        min_start = UNIX_EPOCH + datetime.timedelta(
            microseconds=max(registry.valid_from.values(), default=0) + 1
        )
        register_detector(
            warehouse,
            name,
            candidate.model,
            max(datetime.datetime.now(datetime.UTC), min_start),
        )
    return [
        *(current._replace(chosen=not is_better) for current in baselines),
        candidate._replace(chosen=is_better),
    ]
