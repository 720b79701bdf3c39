"""Test that node-table forests on arbitrary features match a reference tree traversal and give exact proximities."""

import random

import numpy as np
import pytest
from pyspark import SparkConf

from cdrwatch.cli import main
from cdrwatch.operators import bundles, joins, trees
from cdrwatch.operators.numbering import with_exclusive_cumsum
from cdrwatch.operators.proximity import score_proximity_outliers
from cdrwatch.operators.trees import NodeForest
from cdrwatch.plans import live
from cdrwatch.plans.common_sql import MESSAGES_CTE, RECORDS_CTE, forest_predict_cte
from cdrwatch.plans.inputs import Inputs
from cdrwatch.schema import CHANNEL_FEATURES
from cdrwatch.sources.scratch import create_local_df
from cdrwatch.sources.warehouse import SCHEMAS
from cdrwatch.streaming.runs import Run, await_queries
from cdrwatch.streaming.scoring import messages_to_points
from cdrwatch.streaming.topics import Topic
from tests.helpers import (
    assert_same_rows,
    expected_rows,
    run_sql,
    session_settings,
    write_tables,
)
from tests.odd_tables import build


def random_nodes(records, n_trees: int, depth: int) -> list[tuple]:
    """Generate nodes for random trees with split thresholds sampled from the records.

    The trees include missing children, null thresholds, null features and orphan nodes.
    """
    rng, nodes = random.Random(1), []
    for tree_no in range(3, 3 + 2 * n_trees, 2):
        for node_no in range(1, 2 ** (depth + 1)):
            feature = rng.choice(CHANNEL_FEATURES)
            split = [feature, float(rng.choice(records[feature]))]
            if node_no > 3 and rng.random() < 0.1:
                split[rng.randrange(2)] = None
            if node_no == 1 or rng.random() < 0.9:
                nodes.append((tree_no, node_no, *split, rng.randrange(2)))
    return nodes


def reference_traverse_trees(
    nodes: list[tuple], records
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terminal node number and its vote for each record in each tree."""
    nodes_by_key = {(tree_no, node_no): fields for tree_no, node_no, *fields in nodes}

    def find_leaf(tree_no, point, node_no=1):
        feature, threshold, vote = nodes_by_key[tree_no, node_no]
        child_no = (
            feature
            and threshold is not None
            and 2 * node_no + (point[feature] > threshold)
        )
        return (
            find_leaf(tree_no, point, child_no)
            if (tree_no, child_no) in nodes_by_key
            else (node_no, vote)
        )

    tree_nos = sorted({tree_no for tree_no, _ in nodes_by_key})
    return np.array(
        [
            [find_leaf(tree_no, point) for tree_no in tree_nos]
            for point in records.to_dict("records")
        ]
    ).transpose(2, 0, 1)


@pytest.fixture(scope="module")
def records(odd_folder):
    return expected_rows("records", odd_folder)


@pytest.fixture(scope="module")
def wide(spark, records, tmp_path_factory):
    """Return the edge-case tables with a stored forest of thousands of splits on six features."""
    tables = {**build(), "forest_nodes": random_nodes(records, 6, 9)}
    return Inputs(spark, write_tables(tmp_path_factory.mktemp("wide"), tables))


def classified(folder: str, source_cte: str, points_table: str, columns: str):
    predict_cte = forest_predict_cte(
        "classified", points_table, ", ".join(CHANNEL_FEATURES)
    )
    return run_sql(
        f"WITH RECURSIVE {source_cte}, {predict_cte} SELECT {columns} FROM classified",
        folder,
    )


def test_streaming_scores_match_reference_sql(spark, wide, tmp_path):
    expected = classified(wide.folder, MESSAGES_CTE, "messages", "message_id, score")
    topic = Topic("parquet", f"{tmp_path}/results")
    assert_same_rows(
        live.stream_forest_score(spark, wide.folder).select("message_id", "score"),
        expected,
    )
    stream = wide.forest().score(messages_to_points(wide.stream("cdr_messages")))
    await_queries(
        [
            topic.publish_stream(
                stream, Run(f"{tmp_path}/checkpoint", until_caught_up=True), "scores"
            )
        ]
    )
    assert_same_rows(topic.published(spark, "message_id", "score"), expected)


def test_exported_forest_classifies_archive(spark, wide, tmp_path):
    main(["export-forest", wide.folder, f"{tmp_path}/forest"])
    main(
        [
            "classify-archive",
            wide.folder,
            f"{tmp_path}/forest",
            f"{tmp_path}/classified",
        ]
    )
    scores_df = spark.read.parquet(f"{tmp_path}/classified").select(
        "record_id", "score"
    )
    assert_same_rows(
        scores_df, classified(wide.folder, RECORDS_CTE, "records", "record_id, score")
    )


def test_forest_too_large_to_broadcast_is_traversed_with_salted_joins(
    spark, odd, records, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(trees, "LEVELS_PER_STEP", 2)
    monkeypatch.setattr(joins.join_lookup, "__defaults__", ("inner", 10))
    nodes = random_nodes(records, 4, 3)
    forest, (expected_leaves, votes) = NodeForest(
        create_local_df(spark, nodes, SCHEMAS["forest_nodes"])
    ), reference_traverse_trees(nodes, records)
    assert forest.score(odd.points()).orderBy(
        "record_id"
    ).toPandas().votes_0.tolist() == list((votes == 0).sum(axis=1))
    leaves = forest.with_leaves(odd.points()).orderBy("record_id").toPandas().leaves
    np.testing.assert_array_equal(np.stack(leaves), expected_leaves)


@pytest.fixture
def bundled(monkeypatch):
    """Force bundled scoring: every forest is too large to broadcast, but each tree fits in a bundle."""
    monkeypatch.setattr(NodeForest, "fits_in_memory", False)
    monkeypatch.setattr(bundles, "BUNDLE_NODES", 1_500)
    monkeypatch.setattr(bundles, "TASK_NODES", 3_000)
    monkeypatch.setattr(bundles, "BLOCK_VALUES", 2_000)


def test_large_forest_scores_in_one_pass_regardless_of_depth(
    spark, odd, records, bundled, monkeypatch
):
    recorded_join_keys = []

    def spy_join_lookup(df, lookup_df, keys, *args, **kwargs):
        recorded_join_keys.append(keys)
        return joins.join_lookup(df, lookup_df, keys, *args, **kwargs)

    monkeypatch.setattr(trees, "join_lookup", spy_join_lookup)
    nodes = random_nodes(records, 6, 9)
    forest, (_, votes) = NodeForest(
        create_local_df(spark, nodes, SCHEMAS["forest_nodes"])
    ), reference_traverse_trees(nodes, records)
    assert forest.score(odd.points()).orderBy(
        "record_id"
    ).toPandas().votes_0.tolist() == list((votes == 0).sum(axis=1))
    assert recorded_join_keys == [["_point"]]
    assert forest.score(odd.points().limit(0)).collect() == []


def test_bundled_scoring_matches_jvm_on_edge_case_points_and_splits(spark, request):
    splits = [
        (tree_no, 1, "x", threshold, 1)
        for tree_no, threshold in enumerate([0.0, np.inf, -np.inf, np.nan])
    ]
    leaves = [
        (tree_no, child_no, None, None, child_no - 2)
        for tree_no in range(4)
        for child_no in (2, 3)
    ]
    nodes_df = create_local_df(
        spark, [*splits, *leaves, (7, 2, None, None, 0)], SCHEMAS["forest_nodes"]
    )
    points_df = create_local_df(
        spark,
        enumerate([-0.0, 0.0, 1e-300, 1e-300, None, np.inf, -np.inf]),
        "id int, x double",
    )
    jvm_scores = sorted(NodeForest(nodes_df).score(points_df).collect())
    request.getfixturevalue("bundled")
    assert sorted(NodeForest(nodes_df).score(points_df).collect()) == jvm_scores


@pytest.mark.parametrize(
    ("heap", "fits"), [("750m", False), ("750", False), ("1G", False), ("4gb", True)]
)
def test_forest_is_broadcast_only_if_it_fits_in_driver_memory(
    spark, monkeypatch, heap, fits
):
    monkeypatch.setattr(
        spark.sparkContext,
        "getConf",
        lambda: SparkConf(False).set("spark.driver.memory", heap),
    )
    nodes_df = spark.range(1_900_000).selectExpr(
        "int(id % 50) AS tree_no", "id div 50 + 1 AS node_no", "'x' AS feature"
    )
    assert NodeForest(nodes_df).fits_in_memory == fits


def test_scoring_handles_edge_case_points_and_splits(spark):
    splits = [
        (tree_no, 1, "x", threshold, 1)
        for tree_no, threshold in enumerate([0.0, np.inf, -np.inf, np.nan])
    ]
    leaves = [
        (tree_no, child_no, None, None, child_no - 2)
        for tree_no in range(4)
        for child_no in (2, 3)
    ]
    forest = NodeForest(
        create_local_df(spark, [*splits, *leaves], SCHEMAS["forest_nodes"])
    )
    points_df = create_local_df(
        spark, [(x, "mine") for x in (-0.0, 1e-300, None)], "x double, features string"
    )
    assert [row[1:] for row in forest.score(points_df).collect()] == [
        ("mine", 3, 0.75, 0),
        ("mine", 2, 0.5, 0),
        ("mine", None, None, None),
    ]


def test_proximities_match_brute_force_pairwise_comparison(wide, records):
    leaves, _ = reference_traverse_trees(random_nodes(records, 6, 9), records)
    squared_match_sums = np.array(
        [((leaves == record_leaves).sum(axis=1) ** 2).sum() for record_leaves in leaves]
    )
    actual = (
        score_proximity_outliers(wide.points(), wide.forest())
        .orderBy("record_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual[["closeness", "outlier_score"]].T,
        [squared_match_sums / 36, len(leaves) / (squared_match_sums / 36)],
    )
    assert actual.place.tolist() == [
        1 + (squared_match_sums < record_sum).sum() for record_sum in squared_match_sums
    ]


def test_exclusive_cumsum_spans_range_partitions(spark):
    df = spark.range(5_000).selectExpr("-id AS id", "id % 7 AS n")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cumsum_df = with_exclusive_cumsum(df, ["id"], "n", "before")
    assert len(cumsum_df.inputFiles()) == 8
    assert_same_rows(
        cumsum_df, df.selectExpr("*", "sum(n) OVER (ORDER BY id) - n AS before")
    )
