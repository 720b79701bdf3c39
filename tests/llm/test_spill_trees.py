"""Tests for spill tree structure, estimated versus measured recall, and determinism."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cdrwatch.llm import spill_trees
from cdrwatch.llm.spill_trees import SpillForest, split_probabilities
from cdrwatch.sources.scratch import materialise

THRESHOLD = 0.93


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_at_threshold(
    n_vectors: int, mean_cosine: float, width: int = 128
) -> np.ndarray:
    """Generate unit vectors around one centre. Rows 2n and 2n + 1 have a cosine similarity of exactly THRESHOLD."""
    rng = np.random.default_rng(0)
    cos_sq_half_angle = (1 + THRESHOLD) / 2
    offsets, noise = rng.standard_normal((2, n_vectors // 2, width))
    centre_weight = mean_cosine / cos_sq_half_angle
    midpoints = unit(
        math.sqrt(centre_weight) * np.eye(width)[0]
        + math.sqrt(1 - centre_weight) * unit(offsets)
    )
    orthogonal = unit(
        noise - (noise * midpoints).sum(axis=1, keepdims=True) * midpoints
    )
    endpoints = [
        math.sqrt(cos_sq_half_angle) * midpoints
        + sign * math.sqrt(1 - cos_sq_half_angle) * orthogonal
        for sign in (1, -1)
    ]
    return np.stack(endpoints, axis=1).reshape(n_vectors, width)


def compute_leaves(
    spark,
    vectors: np.ndarray,
    forest: SpillForest,
    n_files: int = 8,
    threshold: float = THRESHOLD,
):
    nodes = np.arange(len(vectors))
    df = spark.createDataFrame(
        pa.table({"node": nodes, "space": 0 * nodes, "vector": list(vectors)})
    )
    return (
        forest.leaves(materialise(df.repartition(n_files)), threshold)
        .toArrow()
        .to_pandas()
    )


def pair_recall(leaves: pd.DataFrame) -> float:
    assignments = leaves.assign(pair=leaves.node // 2)
    return (
        assignments[assignments.duplicated(["pair", "bucket"])].pair.nunique()
        / assignments.pair.nunique()
    )


@pytest.mark.parametrize("spread, margin", [(1.0, 0.125), (0.45, 0.056), (0.35, 0.0)])
def test_split_probabilities_match_monte_carlo_estimate(spread, margin):
    distance, (midpoints, gaps) = 0.374, np.random.default_rng(0).standard_normal(
        (2, 500_000)
    )
    projections = math.sqrt(spread**2 - distance**2 / 4) * midpoints + np.outer(
        [0.5, -0.5], distance * gaps
    )
    is_separated = projections.prod(axis=0) < 0
    is_spilled = np.abs(projections).min(axis=0) < margin
    p_same_side, spill_recovery_ratio = split_probabilities(spread, margin, distance)
    assert (p_same_side, p_same_side * spill_recovery_ratio) == pytest.approx(
        (1 - is_separated.mean(), (is_separated & is_spilled).mean()), abs=0.005
    )


@pytest.mark.parametrize(
    "mean_cosine, leaf_rows", [(0.0, 1_024), (0.8, 1_024), (0.8, 128)]
)
def test_replication_is_linear_in_depth_and_target_recall_is_met(
    spark, mean_cosine, leaf_rows
):
    forest = SpillForest(leaf_rows, recall=0.9)
    n_vectors = 12_000
    leaves = compute_leaves(
        spark, make_pairs_at_threshold(n_vectors, mean_cosine), forest
    )
    tree_stats = leaves.groupby("tree").agg(
        rows=("node", "size"), vectors=("node", "nunique"), leaves=("bucket", "nunique")
    )
    assert (tree_stats.vectors == n_vectors).all() and not leaves.duplicated(
        ["node", "bucket"]
    ).any()
    assert (
        tree_stats.rows / n_vectors
        < 1 + spill_trees.MAX_SPILLED_SHARE * (np.log2(tree_stats.leaves) + 1)
    ).all()
    assert leaves.bucket.value_counts().max() <= forest.max_leaf_rows
    assert pair_recall(leaves) >= forest.recall


def test_small_or_unsplittable_group_forms_single_leaf(spark):
    collinear_vectors = np.outer(np.arange(1, 301), [0.1, 0.2, 0.3])
    for vectors, threshold in (
        (make_pairs_at_threshold(64, 0.0), THRESHOLD),
        (collinear_vectors, THRESHOLD),
        (collinear_vectors, 1.0),
    ):
        leaves = compute_leaves(
            spark, vectors, SpillForest(leaf_rows=64), threshold=threshold
        )
        assert len(leaves) == len(vectors) and leaves.bucket.nunique() == 1


def test_leaves_are_independent_of_partitioning_and_broadcasting(spark, monkeypatch):
    vectors = make_pairs_at_threshold(3_000, 0.0, width=16)
    forest = SpillForest(leaf_rows=512, recall=0.9)
    expected = compute_leaves(spark, vectors, forest)
    monkeypatch.setattr(spill_trees, "MAX_BROADCAST_BRANCHES", 0)
    actual = compute_leaves(spark, vectors, forest, n_files=3)
    assert sorted(expected.itertuples(index=False)) == sorted(
        actual.itertuples(index=False)
    )
