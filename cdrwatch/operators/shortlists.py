"""Nearest-centre search with candidate pruning, which compares about four centres out of a hundred.

The (total, hour) plane is divided into grid cells, each with a shortlist of the centres that can be nearest
to a point in it. Broadcast-joining points to that small table gives exactly the same result as a brute-force
search, in generated JVM code and without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cdrwatch.functions.numbers import squared_distance_sql
from cdrwatch.functions.sql import list_sql, quote_columns
from cdrwatch.operators.intervals import with_bucket_index
from cdrwatch.schema import HOURS_PER_DAY, POINT_FEATURES

# Split the total axis at up to this many centres, then bisect intervals whose shortlists exceed the target length.
NUM_INITIAL_CUTS = 128
BISECTION_ROUNDS = 3
TARGET_SHORTLIST_LENGTH = 4

# These limits keep the generated code small and the broadcast table under 1.6 million rows.
MAX_SHORTLIST_LENGTH = 16
MAX_MODELS = 64
MAX_CENTRES = 4_000

# Prune a centre only if it is farther than another by more than floating-point error could explain.
PRUNING_MARGIN = 1 + 1e-12
# Finite substitute for the unbounded ends of the outermost intervals.
TOTAL_BOUND = 1e10


class Centres(NamedTuple):
    """The model parameters needed for scoring, sorted by ascending cluster number."""

    positions: np.ndarray
    cluster_nos: np.ndarray
    threshold: float


def _compute_candidate_mask(positions: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return a mask over (total interval, hour, centre) that is true where the centre can be the nearest.

    The difference between two centres' errors is linear in the total, so a centre dominated by the same centre at both
    endpoints of an interval is dominated throughout it. Each centre is tested against the endpoints' nearest centres.
    """
    bound = max(TOTAL_BOUND, 4 * np.abs(positions).max())
    totals = np.concatenate([[-bound], cuts, [bound]])[:, None, None]
    hours = np.arange(HOURS_PER_DAY)[:, None]
    errors = (totals - positions[:, 0]) ** 2 + (hours - positions[:, 1]) ** 2
    nearest = errors.argmin(axis=2, keepdims=True)

    def is_dominated(endpoint: slice, reference: slice) -> np.ndarray:
        return (
            errors[endpoint]
            > np.take_along_axis(errors[endpoint], nearest[reference], axis=2)
            * PRUNING_MARGIN
        )

    low, high = slice(None, -1), slice(1, None)
    return ~(
        (is_dominated(low, low) & is_dominated(high, low))
        | (is_dominated(low, high) & is_dominated(high, high))
    )


def _build_shortlist_table(
    model_no: int, centres: Centres, mask: np.ndarray, length: int
) -> pa.Table:
    """Build one row per cell, with its candidates sorted by cluster number and padded by repeating the last one."""
    mask = mask.reshape(-1, len(centres.positions))
    n_cells = len(mask)
    candidate_indices = np.nonzero(mask)[1]
    lengths = mask.sum(axis=1)
    columns = {
        "_cell": model_no * n_cells + np.arange(n_cells),
        "threshold": np.full(n_cells, centres.threshold, dtype=float),
    }
    for i in range(length):
        centre_indices = candidate_indices[
            lengths.cumsum() - lengths + np.minimum(i, lengths - 1)
        ]
        columns[f"_cluster_{i}"] = centres.cluster_nos[centre_indices].astype(np.int32)
        columns[f"_total_{i}"], columns[f"_hour_{i}"] = centres.positions[
            centre_indices
        ].T
    return pa.table(columns)


@dataclass(frozen=True)
class Shortlists:
    """A lookup table of `length` candidate centres for each (model, interval between `cuts`, hour)."""

    cuts: np.ndarray
    length: int
    table: pa.Table

    @classmethod
    def build(cls, models: Mapping[int, Centres]) -> "Shortlists | None":
        """Build shortlists for the given models, or return None if they would exceed the size limits."""
        positions = [centres.positions for centres in models.values()]
        if len(models) > MAX_MODELS or sum(map(len, positions)) > MAX_CENTRES:
            return None

        totals = np.unique(np.concatenate(positions)[:, 0])
        cuts = np.unique(
            totals[np.linspace(0, len(totals) - 1, NUM_INITIAL_CUTS).astype(int)]
        )
        for round_no in range(BISECTION_ROUNDS + 1):
            masks = [
                _compute_candidate_mask(model_positions, cuts)
                for model_positions in positions
            ]
            max_lengths = np.max(
                [mask.sum(axis=2).max(axis=1) for mask in masks], axis=0
            )
            needs_split = max_lengths[1:-1] > TARGET_SHORTLIST_LENGTH
            if round_no == BISECTION_ROUNDS or not needs_split.any():
                break
            cuts = np.union1d(cuts, ((cuts[:-1] + cuts[1:]) / 2)[needs_split])

        # A stable length lets training iterations reuse the same generated code.
        length = max(int(max_lengths.max()), TARGET_SHORTLIST_LENGTH)
        if length > MAX_SHORTLIST_LENGTH:
            return None
        tables = [
            _build_shortlist_table(model_no, models[model_no], mask, length)
            for model_no, mask in zip(models, masks)
        ]
        return cls(cuts, length, pa.concat_tables(tables))

    def score(self, points: DataFrame, model_no_expr: str) -> DataFrame:
        """Add `cluster_no`, `error` and `threshold`, which are null for rows whose model has no shortlists."""
        indices = range(self.length)
        cell_key = f"(bigint({model_no_expr}) * {len(self.cuts) + 1} + _interval) * {HOURS_PER_DAY} + utc_hour"
        errors = [
            f"{squared_distance_sql(POINT_FEATURES, [f'_total_{i}', f'_hour_{i}'])} AS _error_{i}"
            for i in indices
        ]
        min_error = f"least({list_sql(f'_error_{i}' for i in indices)})"
        argmin_cases = " ".join(
            f"WHEN _error_{i} = error THEN _cluster_{i}" for i in indices
        )
        shortlists = points.sparkSession.createDataFrame(self.table)
        return (
            with_bucket_index(points, "total", self.cuts, "_interval")
            .join(broadcast(shortlists), expr(f"_cell = {cell_key}"), "left")
            .selectExpr("*", *errors)
            .selectExpr("*", f"{min_error} AS error")
            .selectExpr(
                *quote_columns(points.columns),
                f"CASE {argmin_cases} END AS cluster_no",
                "error",
                "threshold",
            )
        )
