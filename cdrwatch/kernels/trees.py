"""Decision trees over two binned features, represented as decision surfaces with one value per (total bin, hour)."""

from collections.abc import Mapping

import numpy as np

from cdrwatch.schema import HOURS_PER_DAY, POINT_FEATURES

Node = tuple[str | None, float | None, int]


def stored_tree_surface(
    nodes: Mapping[int, Node], total_upper_bounds: np.ndarray
) -> np.ndarray:
    """Convert a tree's `{node_no: (feature, split_at, vote)}` into a surface that is 1 where it predicts class 0.

    At node n, values <= `split_at` go to child 2n and all others to child 2n + 1. If the feature, the split
    threshold or that child is missing, node n's own vote is used.
    """
    axes = (total_upper_bounds, np.arange(HOURS_PER_DAY))
    surface = np.zeros([len(axis) for axis in axes])
    stack = [(1, [slice(0, len(axis)) for axis in axes])]
    while stack:
        node_no, bounds = stack.pop()
        feature, split_at, vote = nodes[node_no]
        surface[tuple(bounds)] = vote == 0
        if feature is None or split_at is None:
            continue
        axis = POINT_FEATURES.index(feature)
        low, high = bounds[axis].start, bounds[axis].stop
        boundary = min(max(int(axes[axis].searchsorted(split_at, "right")), low), high)
        for child, child_slice in enumerate(
            [slice(low, boundary), slice(boundary, high)], 2 * node_no
        ):
            if child in nodes:
                stack.append(
                    (child, [*bounds[:axis], child_slice, *bounds[axis + 1 :]])
                )
    return surface


def _best_splits(
    prefix_sums: np.ndarray, lows: np.ndarray, highs: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Find the best split along the first axis for each node, whose cells span `lows` up to `highs`.

    Returns each node's Gini gain, split boundary and fraction of synthetic rows.
    `prefix_sums[:, i, j]` holds the synthetic and total row counts of the cells before (i, j).
    """
    sizes = highs[0] - lows[0]
    starts = sizes.cumsum() - sizes
    boundaries = np.arange(sizes.sum()) + (lows[0] + 1 - starts).repeat(sizes)

    def count_rows_before(
        boundary: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        flat_sums = prefix_sums.reshape(2, -1)
        offset = boundary * prefix_sums.shape[2]
        return flat_sums.take(offset + high, axis=1) - flat_sums.take(
            offset + low, axis=1
        )

    left_counts = count_rows_before(
        boundaries, lows[1].repeat(sizes), highs[1].repeat(sizes)
    )
    left_counts -= count_rows_before(lows[0], lows[1], highs[1]).repeat(sizes, axis=1)
    node_counts = left_counts[:, starts + sizes - 1]
    (left_synthetic, left_rows), (node_synthetic, node_rows) = (
        left_counts,
        node_counts.repeat(sizes, axis=1),
    )
    right_rows = node_rows - left_rows
    gain = (left_synthetic * node_rows - node_synthetic * left_rows) ** 2 / np.maximum(
        left_rows * right_rows, 1
    )
    gain *= np.minimum(left_rows, right_rows) >= min_leaf_rows

    best_gain = np.maximum.reduceat(gain, starts)
    best_indices = np.flatnonzero(gain == best_gain.repeat(sizes))
    first_best = best_indices[best_indices.searchsorted(starts)]
    # Boundaries separated only by empty cells produce the same split, so use the middle one.
    n_tied = np.add.reduceat(
        left_rows == left_rows[first_best].repeat(sizes), starts, dtype=int
    )
    return np.stack(
        [
            best_gain,
            boundaries[first_best] + n_tied // 2,
            node_counts[0] / np.maximum(node_counts[1], 1),
        ]
    )


def fit_tree_surface(
    synthetic: np.ndarray, real: np.ndarray, max_depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Fit a Gini tree to per-cell synthetic and real row counts, and return the synthetic fraction of each cell's leaf.

    Each node is a rectangle of cells, so prefix sums give its counts in constant time. The tree grows level by level.
    """
    prefix_sums = (
        np.pad(np.stack([synthetic, synthetic + real]), [(0, 0), (1, 0), (1, 0)])
        .cumsum(1, float)
        .cumsum(2)
    )
    transposed_sums = prefix_sums.swapaxes(1, 2).copy()
    lows = np.zeros((2, 1), dtype=int)
    highs = np.array(real.shape)[:, None]
    difference_array = np.zeros(prefix_sums.shape[1:])
    for depth in range(max_depth + 1):
        total_splits = _best_splits(prefix_sums, lows, highs, min_leaf_rows)
        hour_splits = _best_splits(
            transposed_sums, lows[::-1], highs[::-1], min_leaf_rows
        )
        is_hour_split = hour_splits[0] > total_splits[0]
        gain, boundary, fraction = np.where(is_hour_split, hour_splits, total_splits)

        is_leaf = (gain == 0) | (depth == max_depth)
        for total_bin, hour, sign in [
            (lows, lows, 1),
            (highs, lows, -1),
            (lows, highs, -1),
            (highs, highs, 1),
        ]:
            np.add.at(
                difference_array,
                (total_bin[0, is_leaf], hour[1, is_leaf]),
                sign * fraction[is_leaf],
            )
        if is_leaf.all():
            break

        is_split_axis = np.stack([~is_hour_split, is_hour_split])
        boundary = boundary.astype(int)
        lows = np.hstack(
            [lows[:, ~is_leaf], np.where(is_split_axis, boundary, lows)[:, ~is_leaf]]
        )
        highs = np.hstack(
            [np.where(is_split_axis, boundary, highs)[:, ~is_leaf], highs[:, ~is_leaf]]
        )
    return difference_array.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
