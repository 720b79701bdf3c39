"""Connected-component labelling of the occupied grid cells in a single tile."""

import itertools

import numpy as np


def _adjacent_pairs(cells: np.ndarray) -> np.ndarray:
    """Return each adjacent pair once, as a column of two row indices. Cost scales with cell count, not tile volume."""
    local_coords = cells - cells.min(axis=0) + 1
    strides = np.cumprod([1, *(local_coords.max(axis=0) + 2)[:-1]])
    keys = local_coords @ strides
    order = keys.argsort()
    offsets = (
        np.array(list(itertools.product((-1, 0, 1), repeat=len(strides)))) @ strides
    )
    sorted_keys, pairs = keys[order], []
    for offset in offsets[offsets > 0]:
        positions = sorted_keys.searchsorted(sorted_keys + offset).clip(
            max=len(keys) - 1
        )
        is_occupied = sorted_keys[positions] == sorted_keys + offset
        pairs.append([order[is_occupied], order[positions[is_occupied]]])
    return np.concatenate(pairs, axis=1)


def label_connected_regions(cells: np.ndarray) -> np.ndarray:
    """Label each cell with the lowest row index in its connected component.

    The rows of `cells` must be distinct. Two cells are adjacent if their coordinates differ by at most 1 on every axis.
    """
    labels = np.arange(len(cells))
    pairs = _adjacent_pairs(cells)
    while (pairs := pairs[:, labels[pairs[0]] != labels[pairs[1]]]).size:
        min_labels, max_labels = np.sort(labels[pairs], axis=0)
        np.minimum.at(labels, max_labels, min_labels)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
