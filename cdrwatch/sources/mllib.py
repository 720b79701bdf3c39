"""Read and write k-means and random forest models in MLlib's persistence formats."""

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cdrwatch.functions.sql import array_sql, struct_sql
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import collect_bounded, create_local_df

MAX_CENTRES = 1_000_000
MODEL_CLASS = "org.apache.spark.ml.clustering.KMeansModel"
MAX_TREES = 100_000
TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
FOREST_CLASS = "org.apache.spark.ml.regression.RandomForestRegressionModel"


def _metadata(spark: SparkSession, model_class: str, **extra: object) -> str:
    uid = f"{model_class.rpartition('.')[2].removesuffix('Model')}_exported"
    header = {
        "class": model_class,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps({**header, "paramMap": {}, "defaultParamMap": {}, **extra})


def _write_metadata(
    spark: SparkSession, folder: str, model_class: str, **extra: object
) -> None:
    Files(spark).write_text(
        f"{folder}/metadata/part-00000", _metadata(spark, model_class, **extra)
    )


def read_mllib_centres(spark: SparkSession, folder: str) -> list[list[float]]:
    """Return the centres ordered by cluster number. Supports both the `spark.ml` and the older RDD API formats."""
    centres_df = spark.read.parquet(f"{folder}/data").toDF("cluster_no", "centre")
    rows = collect_bounded(
        centres_df.select("cluster_no", vector_to_array("centre")),
        MAX_CENTRES,
        "centres",
    )
    return [centre for _, centre in sorted(rows)]


def write_mllib_model(spark: SparkSession, model: DistanceModel, folder: str) -> None:
    """Export the model to a new folder for `pyspark.ml.clustering.KMeansModel.load`, numbering the centres from 0.

    MLlib's format has no fields for the threshold, feature names or scaling. These are saved alongside it
    in `model.json`, which also lets this library's own commands load the folder as a model.
    """
    if not len(model.centres):
        raise ValueError("A model without centres can't be exported")
    centres_df = create_local_df(
        spark, enumerate(model.centres.tolist()), "clusterIdx int, centre array<double>"
    )
    vectors_df = centres_df.select(
        "clusterIdx", array_to_vector("centre").alias("clusterCenter")
    )
    vectors_df.coalesce(1).write.parquet(f"{folder}/data")
    defaults = {
        "featuresCol": "features",
        "predictionCol": "prediction",
        "distanceMeasure": "euclidean",
    }
    _write_metadata(
        spark,
        folder,
        MODEL_CLASS,
        paramMap={"k": max(len(model.centres), 2)},
        defaultParamMap=defaults,
    )
    model.save(spark, folder)


def _assign_node_ids(tree: pa.Table) -> pa.Table:
    """Assign each node a zero-based id and its child ids (-1 for leaves). Children come after their parents.

    MLlib requires zero or two children per node, so a missing sibling is added as a leaf with its parent's value.
    """
    tree = tree.sort_by("node_no")
    node_nos = tree["node_no"].to_numpy()
    child_nos = 2 * node_nos + np.array([[0], [1]])
    child_ids = node_nos.searchsorted(child_nos)
    has_child = node_nos.take(child_ids, mode="clip") == child_nos
    is_split = (
        has_child.any(axis=0)
        & tree["axis"].is_valid().to_numpy()
        & tree["split_at"].is_valid().to_numpy()
    )
    sides, parent_ids = np.nonzero(is_split & ~has_child)
    child_ids[sides, parent_ids] = len(node_nos) + np.arange(len(parent_ids))
    left, right = np.pad(
        np.where(is_split, child_ids, -1),
        [(0, 0), (0, len(parent_ids))],
        constant_values=-1,
    )
    full_tree = pa.concat_tables([tree, tree.take(parent_ids)]).drop_columns("node_no")
    for name, values in {
        "id": np.arange(len(full_tree)),
        "left": left,
        "right": right,
    }.items():
        full_tree = full_tree.append_column(name, pa.array(values, pa.int32()))
    return full_tree


def write_mllib_forest(nodes_df: DataFrame, n_features: int, folder: str) -> None:
    """Export a forest to a new folder for `RandomForestRegressionModel.load`. It predicts the mean leaf `value`.

    The input columns are `tree_no, node_no, axis, split_at, value`, where node n has children 2n and 2n + 1. Each
    tree is processed in a single task. This adds no size limit, as MLlib loads the whole forest into each JVM anyway.
    """
    spark = nodes_df.sparkSession
    tree_nos = sorted(
        row.tree_no
        for row in collect_bounded(nodes_df.filter("node_no = 1"), MAX_TREES, "trees")
    )
    tree_id = f"int(array_position({array_sql(tree_nos, 'int')}, tree_no)) - 1"
    indexed = nodes_df.selectExpr(
        f"{tree_id} AS treeID", "node_no", "axis", "split_at", "value"
    ).filter("treeID >= 0")
    by_tree = indexed.repartition(
        min(len(tree_nos), spark.sparkContext.defaultParallelism), "treeID"
    ).groupBy("treeID")
    # Spark orders NaN above every number, so all points go left at a NaN split.
    threshold_sql = "array(nanvl(coalesce(split_at, 0), double('inf')))"
    node_sql = struct_sql(
        id="id",
        prediction="value",
        impurity="0D",
        impurityStats="array(0D, 0D, 0D)",
        rawCount="0L",
        gain="0D",
        leftChild="left",
        rightChild="right",
        split=struct_sql(
            featureIndex="coalesce(axis, -1)",
            leftCategoriesOrThreshold=threshold_sql,
            numCategories=-1,
        ),
    )
    schema = "treeID int, axis int, split_at double, value double, id int, left int, right int"
    node_data_df = by_tree.applyInArrow(_assign_node_ids, schema).selectExpr(
        "treeID", f"{node_sql} AS nodeData"
    )
    node_data_df.write.parquet(f"{folder}/data")
    metadata_rows = (
        (index, _metadata(spark, TREE_CLASS), 1.0) for index in range(len(tree_nos))
    )
    tree_metadata_df = create_local_df(
        spark, metadata_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    counts = {"numFeatures": n_features, "numTrees": len(tree_nos)}
    _write_metadata(
        spark,
        folder,
        FOREST_CLASS,
        paramMap={"impurity": "variance", "numTrees": len(tree_nos)},
        **counts,
    )
