"""Forests over arbitrary features, stored as node tables. Small ones are evaluated in the JVM, large ones in bundles.

Traversal starts at node 1. From node n it moves to 2n if the feature is at most `split_at`, and to 2n + 1 otherwise.
It stops at n if the feature, the split or that child is missing.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from cdrwatch.functions.sql import double_sql, list_sql, aliased_columns, quote_columns
from cdrwatch.operators.bundles import Bundles
from cdrwatch.operators.contrast import ANOMALY_CUTOFF
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.mllib import MAX_TREES, write_mllib_forest
from cdrwatch.sources.scratch import collect_bounded, materialise, temporary_folder

# A forest with this many nodes takes about 400 MB per JVM. Larger forests stay in a table and are scored with joins.
MAX_BROADCAST_NODES = 2_000_000
# Loading and serialising a forest takes several times that memory, so a small heap lowers the limit.
HEAP_BYTES_PER_NODE = 1_500
# Packed nodes are compact, so one tree may have this multiple of MAX_BROADCAST_NODES. Larger trees are joined by level.
PACKED_TREE_FACTOR = 2
LEVELS_PER_STEP = 8
# When broadcast, a point and its result use about as much memory as this many nodes.
NODES_PER_POINT = 20
# Votes are rounded to this many decimals to remove floating-point noise from summing leaf values.
VOTE_DECIMALS = 9


def _min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes in bytes. Spark reads a unitless value as MiB."""
    context = spark.sparkContext
    roles = (
        ["driver"]
        if re.fullmatch(r"local(\[.*])?", context.master)
        else ["driver", "executor"]
    )
    sizes = (
        re.match(
            r"\s*(\d+)(.?)", context.getConf().get(f"spark.{role}.memory", "1g").lower()
        )
        for role in roles
    )
    return min(
        int(size[1]) * 1024 ** "bkmgtp".index(size[2].strip() or "m") for size in sizes
    )


class ForestMetadata(NamedTuple):
    n_trees: int
    n_nodes: int
    depth: int
    features: list[str]


@dataclass(frozen=True, eq=False)
class NodeForest:
    """A forest stored as `tree_no, node_no, feature, split_at, vote` rows.

    If a `share_0` column is present, each tree gives that fraction of its vote to class 0 (soft voting).
    Otherwise it gives all or none of it (hard voting).
    """

    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NodeForest":
        return cls(spark.read.parquet(folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the forest to `folder`, which must not already exist."""
        self.nodes.write.parquet(folder)

    @cached_property
    def outline(self) -> ForestMetadata:
        """The forest's size and the sorted names of its split features."""
        agg_exprs = (
            "count_if(node_no = 1)",
            "count(*)",
            "coalesce(max(node_no), 1)",
            "sort_array(collect_set(feature))",
        )
        n_trees, n_nodes, max_node_no, features = self.nodes.selectExpr(
            *agg_exprs
        ).first()
        return ForestMetadata(n_trees, n_nodes, max_node_no.bit_length() - 1, features)

    @property
    def fits_in_memory(self) -> bool:
        node_capacity = _min_heap_bytes(self.nodes.sparkSession) // HEAP_BYTES_PER_NODE
        return self.outline.n_nodes <= min(MAX_BROADCAST_NODES, node_capacity)

    def score(self, points: DataFrame, cutoff: float = ANOMALY_CUTOFF) -> DataFrame:
        """Add `votes_0`, its vote fraction `score`, and `prediction`: 0 (anomaly) if `score >= cutoff`, else 1.

        All three are null if a point has a null feature or the forest has no trees. If the forest `fits_in_memory`,
        scoring needs no shuffle and supports streaming DataFrames. Larger forests must score streams per micro-batch.
        """
        scale = double_sql(10**VOTE_DECIMALS)
        return (
            self._walk(points, with_leaves=False)
            .selectExpr(
                *quote_columns(points.columns),
                f"rint(_votes_0 * {scale}) / {scale} AS votes_0",
            )
            .selectExpr("*", f"try_divide(votes_0, {self.outline.n_trees}) AS score")
            .selectExpr("*", f"int(score < {double_sql(cutoff)}) AS prediction")
        )

    def with_leaves(self, points: DataFrame) -> DataFrame:
        """Add `leaves`: one id per tree, equal for two points if and only if they end at the same node."""
        return self._walk(points, with_leaves=True).selectExpr(
            *quote_columns(points.columns), "_leaves AS leaves"
        )

    def importances(self) -> dict[str, float]:
        """Return each split feature's share of a trained tree's impurity decrease, averaged over the trees."""
        gains = (
            self.nodes.filter("feature IS NOT NULL")
            .groupBy("tree_no", "feature")
            .agg(*aliased_columns(gain="sum(gain)"))
        )
        shares = gains.selectExpr(
            "feature", "gain / sum(gain) OVER (PARTITION BY tree_no) AS share"
        )
        totals = dict(shares.groupBy("feature").sum("share").collect())
        return {
            feature: share / sum(totals.values()) for feature, share in totals.items()
        }

    def _walk(self, points: DataFrame, with_leaves: bool) -> DataFrame:
        """Traverse the trees, adding `_votes_0`, `_leaves` if requested, and other temporary columns."""
        if self.outline.n_trees == 0:
            return points.selectExpr(
                "*",
                "double(NULL) AS _votes_0",
                "cast(NULL AS array<bigint>) AS _leaves",
            )
        # Append a dummy feature so the vector is non-empty even when no tree has a split.
        feature_exprs = [
            f"double({name})" for name in quote_columns(self.outline.features)
        ] + ["0D"]
        assembled = points.selectExpr(
            "*",
            f"array({list_sql(f'coalesce({expr}, 0)' for expr in feature_exprs)}) AS _point",
        )
        traverse = self._walk_in_memory if self.fits_in_memory else self._walk_by_joins
        has_all_features = F.expr(
            " AND ".join(f"{expr} IS NOT NULL" for expr in feature_exprs)
        )
        output_cols = ["_votes_0", "_leaves"][: 1 + with_leaves]
        return traverse(assembled, with_leaves).withColumns(
            {name: when(has_all_features, col(name)) for name in output_cols}
        )

    @cached_property
    def _numbered_nodes(self) -> DataFrame:
        """The nodes as `tree_no, node_no, axis, split_at, value`, where `axis` indexes the feature vector."""
        axis = (
            array_position(
                lit(self.outline.features).cast("array<string>"), col("feature")
            )
            - 1
        )
        value = F.expr(
            "share_0" if "share_0" in self.nodes.columns else "double(vote = 0)"
        )
        return self.nodes.select(
            "tree_no",
            "node_no",
            axis.cast("int").alias("axis"),
            "split_at",
            value.alias("value"),
        )

    @cached_property
    def _in_mllib(self) -> RandomForestRegressionModel:
        with temporary_folder(self.nodes.sparkSession, "forest") as folder:
            write_mllib_forest(
                self._numbered_nodes, len(self.outline.features) + 1, f"{folder}/model"
            )
            return RandomForestRegressionModel.load(f"{folder}/model").setFeaturesCol(
                "_vector"
            )

    def _walk_in_memory(self, assembled: DataFrame, with_leaves: bool) -> DataFrame:
        """Traverse with MLlib, whose compiled JVM trees are many times faster than a looping SQL expression."""
        model = self._in_mllib.setPredictionCol("_share_0").setLeafCol(
            "_leaves" * with_leaves
        )
        predictions = model.transform(
            assembled.withColumn("_vector", array_to_vector("_point"))
        )
        if with_leaves:
            predictions = predictions.withColumn(
                "_leaves", vector_to_array("_leaves").cast("array<bigint>")
            )
        return predictions.withColumn(
            "_votes_0", col("_share_0") * self.outline.n_trees
        )

    @cached_property
    def _bundles(self) -> Bundles | None:
        """The packed trees, or None if any tree is too large for a single task."""
        tree_sizes = dict(
            sorted(
                collect_bounded(
                    self.nodes.groupBy("tree_no").count(), MAX_TREES, "trees"
                )
            )
        )
        if max(tree_sizes.values()) > PACKED_TREE_FACTOR * MAX_BROADCAST_NODES:
            return None
        return Bundles.store(self._numbered_nodes, tree_sizes)

    def _walk_by_joins(self, assembled: DataFrame, with_leaves: bool) -> DataFrame:
        """Traverse the trees once per distinct point, then join the results back to the input rows."""
        points = assembled.select("_point")
        if with_leaves or self._bundles is None:
            predictions = self._walk_by_levels(points, with_leaves)
        else:
            with temporary_folder(points.sparkSession, "points") as scratch_dir:
                predictions = materialise(
                    self._bundles.votes(
                        points, len(self.outline.features) + 1, scratch_dir
                    )
                )
        return join_lookup(
            assembled,
            predictions,
            ["_point"],
            max_broadcast_rows=MAX_BROADCAST_NODES // NODES_PER_POINT,
        )

    def _walk_by_levels(self, points: DataFrame, with_leaves: bool) -> DataFrame:
        """Traverse all trees at once for each distinct point, with one join per level. Skewed node keys are salted."""
        nodes = materialise(self._numbered_nodes.sortWithinPartitions("node_no"))
        tree_nos = [row.tree_no for row in nodes.filter("node_no = 1").collect()]
        frontier = points.distinct().selectExpr(
            "_point",
            f"explode(array({list_sql(tree_nos)})) AS tree_no",
            "1L AS node_no",
            "0L AS last",
            "0D AS vote",
        )
        # Split the broadcast budget across levels, since their broadcasts may all be in memory at once.
        max_broadcast_rows = MAX_BROADCAST_NODES // (self.outline.depth + 1)
        for depth in range(self.outline.depth + 1):
            level_nodes = nodes.filter(
                f"node_no >= {2**depth}L AND node_no <= {2 ** (depth + 1) - 1}L"
            )
            frontier = join_lookup(
                frontier,
                level_nodes,
                ["tree_no", "node_no"],
                "left",
                max_broadcast_rows,
            ).selectExpr(
                "_point",
                "tree_no",
                "2 * node_no + int(_point[axis] > split_at) AS node_no",
                "IF(value IS NULL, last, node_no) AS last",
                "coalesce(value, vote) AS vote",
            )
            if (depth + 1) % LEVELS_PER_STEP == 0:
                frontier = materialise(frontier)
        agg_exprs = aliased_columns(
            _votes_0="sum(vote)",
            _leaves="sort_array(collect_list(struct(tree_no, last))).last",
        )
        return materialise(
            frontier.groupBy("_point").agg(*agg_exprs[: 1 + with_leaves])
        )
