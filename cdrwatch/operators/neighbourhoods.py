"""Nearest-centre search for arbitrary features using broadcast joins, in the JVM and without a shuffle.

A k-d tree over the centres gives an initial guess. If the guess is at distance r, only centres within 2r of it can be
as close (Orchard, 1991), so the point is joined to a list of the guess's neighbours covering that radius. An anti-join
against the same list then keeps only the nearest candidate. The result is identical to a brute-force search.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cdrwatch.functions.numbers import array_distance_sql, squared_distance_sql
from cdrwatch.functions.sql import array_sql, list_sql, quote_columns
from cdrwatch.kernels.centres import squared_distances
from cdrwatch.operators.shortlists import PRUNING_MARGIN, Centres

MAX_TREE_DEPTH = 8
# The trees are embedded in the query plan as literals, so their depth shrinks as the number of models grows.
MAX_TREE_NODES = 8_192
# A point too far from its initial guess for these candidate lists is compared with all centres.
SHORTLIST_LENGTHS = (8, 32)
# Higher-dimensional points are compared as arrays, which Spark evaluates without codegen, so only few centres are allowed.
MAX_UNROLLED = 8
MAX_INTERPRETED_TERMS = 1_024
# Keeps the broadcast candidate lists under about 50 MB.
MAX_COORDINATES = 40_000


def _build_kd_tree(
    positions: np.ndarray, depth: int
) -> tuple[list[int], list[float], np.ndarray]:
    """Return the split axis and value of each internal node (1-indexed) and each leaf's representative centre index."""
    axes, cuts, groups = [0], [0.0], [np.arange(len(positions))]
    for _ in range(depth):
        child_groups = []
        for indices in groups:
            axis = int(np.ptp(positions[indices], axis=0).argmax())
            sorted_indices = indices[positions[indices, axis].argsort()]
            left = sorted_indices[: max(1, len(sorted_indices) // 2)]
            right = sorted_indices[len(sorted_indices) // 2 :]
            axes.append(axis)
            cuts.append(float(positions[[left[-1], right[0]], axis].mean()))
            child_groups += left, right
        groups = child_groups
    return axes, cuts, np.array([indices[len(indices) // 2] for indices in groups])


def _to_non_nullable_table(**columns: object) -> pa.Table:
    """Build an Arrow table with non-nullable columns, so Spark's generated code can skip null checks."""
    table = pa.table(columns)
    return table.cast(pa.schema(field.with_nullable(False) for field in table.schema))


@dataclass(frozen=True)
class Neighbourhoods:
    """A nearest-centre search index over the concatenated k-d trees of several models.

    `guesses` holds each leaf's initial guess and the error bounds below which each of its candidate lists is sufficient.
    `lists` holds the candidate lists.
    """

    model_nos: list[int]
    depth: int
    axes: list[int]
    cuts: list[float]
    guesses: pa.Table
    lists: pa.Table

    @classmethod
    def build(cls, models: Mapping[int, Centres]) -> "Neighbourhoods | None":
        """Build the index for these models, or return None if it would be too large or too slow."""
        shapes = [centres.positions.shape for centres in models.values()]
        max_centres, n_dims = max(shapes)
        use_arrays = n_dims > MAX_UNROLLED
        if len(models) * max_centres * n_dims > MAX_COORDINATES or (
            use_arrays and max_centres * n_dims > MAX_INTERPRETED_TERMS
        ):
            return None

        def to_coordinate_columns(prefix: str, positions: np.ndarray) -> dict:
            columns = [positions.tolist()] if use_arrays else positions.T
            return {f"{prefix}{axis}": column for axis, column in enumerate(columns)}

        depth = min(
            MAX_TREE_DEPTH,
            (max_centres - 1).bit_length(),
            (MAX_TREE_NODES // len(models) // 2).bit_length(),
        )
        all_axes = []
        all_cuts = []
        guess_tables = []
        candidate_tables = []
        for model_index, (positions, cluster_nos, threshold) in enumerate(
            models.values()
        ):
            axes, cuts, guess_indices = _build_kd_tree(positions, depth)
            all_axes += axes
            all_cuts += cuts

            tree_offset = model_index << depth + 1
            leaf_ids = tree_offset + 2**depth + np.arange(2**depth)
            sq_dists = squared_distances(positions[guess_indices], positions)
            neighbours, bounds = sq_dists.argsort(axis=1), {}
            list_keys = [np.full(len(positions), -1 - tree_offset)]
            list_members = [np.arange(len(positions))]
            for level, length in enumerate(SHORTLIST_LENGTHS):
                bounds[f"_reach{level}"] = np.zeros(len(leaf_ids))
                if length < len(positions):
                    bounds[f"_reach{level}"] = (
                        sq_dists[np.arange(len(leaf_ids)), neighbours[:, length]]
                        / 4
                        / PRUNING_MARGIN
                    )
                    list_keys.append(
                        (leaf_ids * len(SHORTLIST_LENGTHS) + level).repeat(length)
                    )
                    list_members.append(neighbours[:, :length].ravel())
            guess_cols = to_coordinate_columns("_guess", positions[guess_indices])
            guess_tables.append(
                _to_non_nullable_table(
                    _leaf=leaf_ids,
                    threshold=np.full(len(leaf_ids), threshold, float),
                    **bounds,
                    **guess_cols,
                )
            )
            candidate_indices = np.concatenate(list_members)
            key_cols = {
                "_centre_list": np.concatenate(list_keys),
                "_centre_no": cluster_nos[candidate_indices].astype(np.int32),
            }
            candidate_tables.append(
                _to_non_nullable_table(
                    **key_cols,
                    **to_coordinate_columns("_centre", positions[candidate_indices]),
                )
            )
        return cls(
            list(models),
            depth,
            all_axes,
            all_cuts,
            pa.concat_tables(guess_tables),
            pa.concat_tables(candidate_tables),
        )

    def score(
        self, points: DataFrame, coordinates: Sequence[str], model_no_sql: str
    ) -> DataFrame:
        """Add `cluster_no`, `error` and `threshold`; all are null if a row has no model or a null or NaN coordinate."""
        spark = points.sparkSession
        input_cols = quote_columns(points.columns)
        use_arrays = len(coordinates) > MAX_UNROLLED
        guesses_df = spark.createDataFrame(self.guesses)
        candidates_df = spark.createDataFrame(self.lists)
        other_candidates_df = candidates_df.toDF(
            *(name.replace("_centre", "_rival") for name in candidates_df.columns)
        )
        value_exprs = [
            f"coalesce(double({coordinate}), double('nan'))"
            for coordinate in coordinates
        ]
        columns = [f"array({list_sql(value_exprs)})"] if use_arrays else value_exprs
        point_cols = [f"_x{axis}" for axis in range(len(columns))]

        def distance_sql(prefix: str) -> str:
            centre_cols = [f"{prefix}{axis}" for axis in range(len(point_cols))]
            return (
                array_distance_sql(*point_cols, *centre_cols)
                if use_arrays
                else squared_distance_sql(point_cols, centre_cols)
            )

        model_index_sql = f"int(array_position({array_sql(self.model_nos, 'bigint')}, bigint({model_no_sql}))) - 1"
        with_root_df = points.selectExpr(
            "*",
            *map("{} AS {}".format, columns, point_cols),
            f"({model_index_sql}) << {self.depth} AS _root",
        )
        traversal_df = with_root_df.selectExpr(
            "*",
            f"{'_x0' if use_arrays else f'array({list_sql(point_cols)})'} AS _x",
            "1 AS _node",
        )
        axis_sql, cut_sql = (
            f"get({array_sql(*args)}, _root | _node)"
            for args in ((self.axes, "int"), (self.cuts, "double"))
        )
        for _ in range(self.depth):
            traversal_df = traversal_df.withColumn(
                "_node",
                expr(
                    f"shiftleft(_node, 1) | IF(get(_x, {axis_sql}) > {cut_sql}, 1, 0)"
                ),
            )

        when_clauses = (
            f"WHEN _bound < _reach{n} THEN _leaf * {len(SHORTLIST_LENGTHS)} + {n}"
            for n in range(len(SHORTLIST_LENGTHS))
        )
        # Key 0 matches no list. A nullable join key would make Spark duplicate the tree traversal in a filter.
        list_key_sql = f"coalesce(CASE {' '.join(when_clauses)} WHEN NOT isnan(_bound) THEN -1 - 2 * _root END, 0)"
        error_sql = distance_sql("_centre")
        is_other_closer = f"sign(nanvl({distance_sql('_rival')} - error, 0)) < int(_rival_no < cluster_no)"
        return (
            traversal_df.join(
                broadcast(guesses_df),
                expr("_leaf = coalesce(2 * _root + _node, 0)"),
                "left",
            )
            .selectExpr("*", f"{distance_sql('_guess')} AS _bound")
            .selectExpr(
                *input_cols,
                *point_cols,
                "threshold",
                "_bound",
                f"{list_key_sql} AS _list",
            )
            .join(
                broadcast(candidates_df),
                expr(f"_centre_list = _list AND {error_sql} <= _bound"),
                "left",
            )
            .selectExpr(
                *input_cols,
                *point_cols,
                "threshold",
                "_list",
                "_centre_no AS cluster_no",
                f"{error_sql} AS error",
            )
            .join(
                broadcast(other_candidates_df),
                expr(f"_rival_list = _list AND {is_other_closer}"),
                "left_anti",
            )
            .selectExpr(
                *input_cols,
                "cluster_no",
                "error",
                "IF(cluster_no IS NULL, NULL, threshold) AS threshold",
            )
        )
