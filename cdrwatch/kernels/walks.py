"""Vectorised decision tree traversal, with both the points and the trees stored as flat arrays."""

from typing import NamedTuple

import numpy as np

# Points traverse a tree in batches that fit in the CPU cache. Finished points are removed every few levels.
POINTS_PER_BATCH = 16_384
LEVELS_PER_PASS = 4


class FlatForest(NamedTuple):
    """Tree nodes as parallel arrays. `children[i]` holds node i's (right, left) child indices, or i for no child."""

    roots: np.ndarray
    axes: np.ndarray
    split_ats: np.ndarray
    children: np.ndarray
    votes: np.ndarray


def link(
    tree_nos: np.ndarray,
    node_nos: np.ndarray,
    axes: np.ndarray,
    split_ats: np.ndarray,
    votes: np.ndarray,
) -> FlatForest:
    """Build a `FlatForest` from nodes sorted by tree and node number. A negative axis marks a leaf."""
    children = np.arange(len(node_nos), dtype=np.int32).repeat(2).reshape(-1, 2)
    _, starts, sizes = np.unique(tree_nos, return_index=True, return_counts=True)
    for start, end in zip(starts, starts + sizes):
        tree_node_nos = node_nos[start:end]
        parents = start + np.flatnonzero(axes[start:end] >= 0)
        # Spark orders NaN above every number, so all points go left at a NaN threshold.
        child_nos = 2 * node_nos[parents, None] + (1, 0) * ~np.isnan(
            split_ats[parents, None]
        )
        offsets = tree_node_nos.searchsorted(child_nos)
        children[parents] = np.where(
            tree_node_nos.take(offsets, mode="clip") == child_nos,
            start + offsets,
            parents[:, None],
        )
    downcast_axes = np.maximum(axes, 0).astype(np.min_scalar_type(max(axes.max(), 0)))
    return FlatForest(
        np.flatnonzero(node_nos == 1), downcast_axes, split_ats, children, votes
    )


def sum_tree_votes(forest: FlatForest, points: np.ndarray) -> np.ndarray:
    """For each row of `points`, sum the votes of the terminal nodes it reaches across all trees."""
    (n_points, n_features), values = points.shape, points.ravel()
    axes = forest.axes.astype(np.intp)
    children = forest.children.astype(np.intp).ravel()
    vote_sums = np.zeros(n_points, np.int64)
    row_offsets = np.arange(n_points) * n_features
    for root in forest.roots:
        for batch_start in range(0, n_points, POINTS_PER_BATCH):
            active_offsets = row_offsets[batch_start : batch_start + POINTS_PER_BATCH]
            nodes = np.full(len(active_offsets), root)
            while len(nodes):
                for _ in range(LEVELS_PER_PASS):
                    goes_left = values.take(
                        active_offsets + axes.take(nodes)
                    ) <= forest.split_ats.take(nodes)
                    prev_nodes = nodes
                    nodes = children.take(2 * nodes + goes_left)
                finished = np.flatnonzero(nodes == prev_nodes)
                remaining = np.flatnonzero(nodes != prev_nodes)
                vote_sums[
                    active_offsets.take(finished) // n_features
                ] += forest.votes.take(nodes.take(finished))
                active_offsets = active_offsets.take(remaining)
                nodes = nodes.take(remaining)
    return vote_sums
