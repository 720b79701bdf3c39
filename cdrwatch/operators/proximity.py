"""Proximity-based outlier detection (Breiman, 2001): outliers rarely share a leaf with other points.

The proximity of two points is the fraction of trees in which they reach the same leaf. Its square is the fraction of
tree pairs in which they share a leaf in both trees. A point's sum of squared proximities can therefore be computed from
the pairwise intersection sizes of its leaves, which avoids comparing points pairwise.
"""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cdrwatch.functions.numbers import is_finite_sql
from cdrwatch.functions.sql import list_sql, aliased_columns
from cdrwatch.operators.contrast import BinEdges, bin_column_names, with_bins
from cdrwatch.operators.joins import join_lookup
from cdrwatch.operators.numbering import with_exclusive_cumsum
from cdrwatch.operators.partitions import choose_partition_count
from cdrwatch.operators.trees import NodeForest
from cdrwatch.sources.scratch import collect_bounded, materialise

MAX_THRESHOLDS = 2_000_000


def _collect_split_thresholds(forest: NodeForest) -> BinEdges:
    splits = (
        forest.nodes.filter(is_finite_sql("split_at"))
        .select("feature", "split_at")
        .dropna()
        .distinct()
    )
    thresholds_by_feature = defaultdict(list)
    for feature, split_at in collect_bounded(splits, MAX_THRESHOLDS, "distinct splits"):
        thresholds_by_feature[feature].append(split_at)
    return {
        feature: np.unique(thresholds_by_feature[feature])
        for feature in forest.outline.features
    }


def _count_leaf_cooccurrences(
    cells: DataFrame, n_pairs: int, n_trees: int
) -> DataFrame:
    """Given `cell_no, n_points, leaves` rows, sum the intersection sizes of each cell's leaf pairs as `shared`."""
    repartitioned = cells.repartition(
        choose_partition_count(cells.sparkSession, n_pairs), "cell_no"
    )
    leaf_pairs = (
        repartitioned.selectExpr("*", "posexplode(leaves) AS (tree, leaf)")
        .selectExpr("*", f"explode(sequence(tree, {n_trees - 1})) AS other_tree")
        .selectExpr(
            "cell_no",
            "n_points",
            "tree",
            "other_tree",
            "leaf",
            "leaves[other_tree] AS other_leaf",
        )
    )
    join_keys = ["tree", "other_tree", "leaf", "other_leaf"]
    intersections = materialise(
        leaf_pairs.groupBy(*join_keys).agg(*aliased_columns(size="sum(n_points)"))
    )
    agg_exprs = aliased_columns(shared="sum(IF(tree = other_tree, size, 2 * size))")
    return (
        join_lookup(leaf_pairs, intersections, join_keys)
        .groupBy("cell_no")
        .agg(*agg_exprs)
    )


def score_proximity_outliers(points: DataFrame, forest: NodeForest) -> DataFrame:
    """Add `closeness`, `outlier_score` and `place` columns. All feature values must be finite.

    `closeness` is the sum of a point's squared proximities to all points, including itself, and `outlier_score` is the
    point count divided by it. `place` is the rank: 1 plus the number of points with lower closeness, compared exactly.
    Points that no split separates are grouped into one cell, so the cost is O(cells * trees^2).
    """
    if forest.outline.n_trees == 0:
        raise ValueError("The forest has no trees")
    bin_edges = _collect_split_thresholds(forest)
    n_trees = forest.outline.n_trees
    binned = with_bins(points, bin_edges).withColumn("_bin", lit(0))
    bin_cols = bin_column_names(bin_edges) or ["_bin"]
    cell_points = binned.groupBy(*bin_cols).agg(
        *aliased_columns(n_points="count(*)"),
        *(F.min(name).alias(name) for name in bin_edges),
    )
    cell_leaves = forest.with_leaves(cell_points).selectExpr(
        f"struct({list_sql(bin_cols)}) AS bins",
        "n_points",
        "leaves",
        "monotonically_increasing_id() AS cell_no",
    )
    cells = materialise(cell_leaves)
    cooccurrences = _count_leaf_cooccurrences(
        cells, cells.count() * math.comb(n_trees + 1, 2), n_trees
    )
    cell_stats = materialise(cells.drop("leaves").join(cooccurrences, "cell_no"))

    tie_counts = cell_stats.groupBy("shared").agg(
        *aliased_columns(n_tied="sum(n_points)")
    )
    ranked = with_exclusive_cumsum(tie_counts, ["shared"], "n_tied", "n_lower")
    (n_points,) = cell_stats.selectExpr("coalesce(sum(n_points), 0)").first()
    closeness = f"shared / {n_trees**2}"
    scores = cell_stats.join(ranked, "shared").selectExpr(
        "bins.*",
        f"{closeness} AS closeness",
        f"{n_points}L / ({closeness}) AS outlier_score",
        "n_lower + 1 AS place",
    )
    return join_lookup(binned, materialise(scores), bin_cols).select(
        *points.columns, *scores.columns[len(bin_cols) :]
    )
