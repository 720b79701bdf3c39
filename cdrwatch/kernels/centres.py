"""Nearest-centre assignment and weighted k-means on NumPy arrays."""

import itertools

import numpy as np

SMALL_K_THRESHOLD = 4
DISTANCES_PER_BLOCK = 1 << 17
# Distances within this tolerance, relative to the squared norms, are recomputed from coordinate differences.
TIE_TOLERANCE = 1e-12


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with one row per point and one column per centre."""
    return sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it. Ties go to the lowest index."""
    if len(centres) <= SMALL_K_THRESHOLD:
        distances = squared_distances(centres, points)
        return distances.argmin(axis=0), distances.min(axis=0)
    squared_norms = (centres**2).sum(axis=1)
    labels = np.empty(len(points), dtype=np.intp)
    block_size = max(1, DISTANCES_PER_BLOCK // len(centres))
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        shifted_distances = block @ (-2 * centres.T) + squared_norms
        nearest = shifted_distances.argmin(axis=1)
        tolerance = TIE_TOLERANCE * (squared_norms.max() + (block**2).sum(axis=1))
        tie_threshold = shifted_distances[np.arange(len(block)), nearest] + tolerance
        is_near_tie = (
            np.count_nonzero(shifted_distances <= tie_threshold[:, None], axis=1) > 1
        )
        nearest[is_near_tie] = squared_distances(block[is_near_tie], centres).argmin(
            axis=1
        )
        labels[start : start + block_size] = nearest
    return labels, ((points - centres[labels]) ** 2).sum(axis=1)


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `k` initial centres using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    errors = squared_distances(points[centre_indices], points)[0]
    while len(centre_indices) < k and (cost := weights @ errors) > 0:
        candidates = rng.choice(
            len(points), size=2 + int(np.log(k)), p=weights * errors / cost
        )
        candidate_errors = np.minimum(
            errors, squared_distances(points[candidates], points)
        )
        best = (candidate_errors @ weights).argmin()
        centre_indices.append(candidates[best])
        errors = candidate_errors[best]
    return points[centre_indices]


def move_to_means(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster as its new centre. Empty clusters keep their current centre."""
    return np.divide(
        sums, sizes[:, None], out=centres.astype(float), where=sizes[:, None] > 0
    )


def _sums_by_centre(labels: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([np.bincount(labels, column, k) for column in values.T])


def weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iterations: int,
    tolerance: float,
    rng: np.random.Generator,
) -> tuple[float, int, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation until the relative cost reduction is at most `tolerance`.

    Returns the cost, the number of iterations and the centres.
    """
    centres = init_kmeans_plus_plus(points, weights, k, rng)
    weighted_points = points * weights[:, None]
    for iteration in itertools.count():
        labels, errors = find_nearest_centres(points, centres)
        cost = weights @ errors
        sizes = np.bincount(labels, weights, len(centres))
        new_centres = move_to_means(
            centres, sizes, _sums_by_centre(labels, weighted_points, len(centres))
        )
        if (
            iteration == max_iterations
            or sizes @ ((new_centres - centres) ** 2).sum(axis=1) <= tolerance * cost
        ):
            return cost, iteration, centres
        centres = new_centres


def lloyd_until_converged(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on (total, hour) points until the centres stop changing, for at most `max_iterations`.

    Points with the same hour are collinear, so a sorted run whose endpoints have the same nearest centre can be
    assigned to it in bulk. Only the few runs that cross a cluster boundary are assigned point by point.
    """
    totals, hours = points.T
    distinct_hours, counts = np.unique(hours, return_counts=True)
    sorted_totals = np.concatenate(
        [np.sort(totals[hours == hour]) for hour in distinct_hours]
    )
    points = np.column_stack([sorted_totals, distinct_hours.repeat(counts)])
    run_length = 1 + int(np.sqrt(len(points) / 64))
    starts = np.union1d(
        np.arange(0, len(points), run_length), np.flatnonzero(np.diff(points[:, 1])) + 1
    )
    lengths = np.diff(starts, append=len(points))
    run_sums = np.add.reduceat(points, starts)
    endpoints = points[np.concatenate([starts, starts + lengths - 1])]
    for _ in range(max_iterations):
        start_labels, end_labels = find_nearest_centres(endpoints, centres)[0].reshape(
            2, -1
        )
        is_uniform = start_labels == end_labels
        boundary_points = points[(start_labels != end_labels).repeat(lengths)]
        labels = np.concatenate(
            [
                start_labels[is_uniform],
                find_nearest_centres(boundary_points, centres)[0],
            ]
        )
        sizes = np.bincount(
            labels,
            np.concatenate([lengths[is_uniform], np.ones(len(boundary_points))]),
            len(centres),
        )
        sums = _sums_by_centre(
            labels, np.vstack([run_sums[is_uniform], boundary_points]), len(centres)
        )
        new_centres = move_to_means(centres, sizes, sums)
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
