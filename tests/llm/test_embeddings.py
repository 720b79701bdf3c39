"""Tests comparing spill forest near-duplicate search with brute force."""

import math

import numpy as np
import pytest

from cdrwatch.llm import queries
from cdrwatch.llm.embeddings import SpillForest, find_near_duplicate_vectors
from tests.llm.helpers import (
    collect_by_id,
    reference_connected_components,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, dict]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & np.equal.outer(
        labels, labels
    )
    pairs = np.argwhere(np.triu(adjacency, 1)).tolist()
    return adjacency.sum(axis=1) - 1, reference_connected_components(
        range(len(vectors)), pairs
    )


def search(
    spark, vectors: np.ndarray, labels: np.ndarray, forest: SpillForest
) -> tuple[np.ndarray, dict]:
    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    results = collect_by_id(find_near_duplicate_vectors(df, forest=forest), "vec_id")
    return np.array([results[vec_id].n_links for vec_id in sorted(results)]), {
        vec_id: row.component_id for vec_id, row in results.items()
    }


def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = unit(rng.standard_normal((1_500, 64)))
    noise = rng.standard_normal((1_500, 64))
    orthogonal = unit(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosines = rng.uniform(0.92, 0.94, (1_500, 1))
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    labels = np.zeros(3_000, int)
    n_links = search(spark, vectors, labels, SpillForest(leaf_rows=64))[0]
    expected = brute_force_duplicates(vectors, labels)[0]
    assert (
        n_links <= expected
    ).all() and n_links.sum() >= 0.99 * expected.sum() > 1_000


@pytest.mark.parametrize("n_outliers", [0, 300])
def test_deep_trees_meet_recall_target_on_clustered_vectors(spark, n_outliers):
    rng = np.random.default_rng(2)
    centroid = np.eye(256)[0]
    offsets = unit(rng.standard_normal((1_500, 256)))
    # Cosine similarity is about 0.85 between any two clustered vectors, and about 0.932 within a pair.
    pairs = [
        np.sqrt(0.082) * offsets
        + np.sqrt(0.068) * unit(rng.standard_normal((1_500, 256)))
        for _ in range(2)
    ]
    vectors = np.vstack(
        [
            np.sqrt(0.85) * centroid + np.vstack(pairs),
            rng.standard_normal((n_outliers, 256)),
        ]
    )
    labels = np.zeros(len(vectors), int)
    n_links = search(spark, vectors, labels, SpillForest(leaf_rows=32))[0]
    expected = brute_force_duplicates(vectors, labels)[0]
    assert (
        n_links <= expected
    ).all() and n_links.sum() >= 0.998 * expected.sum() > 1_000


def test_dense_clusters_of_near_and_exact_duplicates_are_counted_exactly_across_tiles(
    spark,
):
    rng = np.random.default_rng(1)
    centroids = unit(rng.standard_normal((2, 32)))
    cluster = centroids[0] + 0.012 * rng.standard_normal((400, 32))
    vectors = np.vstack(
        [
            rng.standard_normal((300, 32)),
            cluster,
            cluster[:50],
            np.tile(centroids[1], (200, 1)),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    n_links, components = search(spark, vectors, labels, SpillForest(leaf_rows=64))
    assert (n_links.tolist(), components) == (
        brute_force_duplicates(vectors, labels)[0].tolist(),
        brute_force_duplicates(vectors, labels)[1],
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
        (None, [1.0, 1.1], 1),
    ]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    expected = [
        (
            (vec_id, 3, 30, vec_id == 30)
            if vec_id in (30, 31, None)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, *_ in rows
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(vectors).collect()), key=str
    ) == sorted(expected, key=str)
    assert find_near_duplicate_vectors(vectors.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(vectors, 1.5)


def test_query_matches_brute_force(spark, larger_folder):
    rows = sorted(
        read_stored_rows(larger_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    n_links, components = brute_force_duplicates(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    ids = [row["vec_id"] for row in rows]
    expected = [
        (ids[i], n_links[i], ids[components[i]], components[i] == i)
        for i in range(len(ids))
    ]
    assert (
        sorted(queries.group_similar_vectors(spark, larger_folder).collect())
        == expected
    )
