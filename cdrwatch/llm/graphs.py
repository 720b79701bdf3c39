"""Connected components of an edge list that fits in memory."""

import numpy as np


def connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each one, the smallest node in its connected component."""
    nodes, node_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]
