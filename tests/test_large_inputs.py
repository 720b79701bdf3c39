"""Test the code paths for large or skewed inputs by forcing them on small datasets."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import asc_nulls_last, spark_partition_id
from cdrwatch.operators import components
from cdrwatch.operators.components import connected_components
from cdrwatch.operators.hotspots import find_hotspots
from cdrwatch.operators.joins import join_lookup
from cdrwatch.operators.numbering import number_rows
from cdrwatch.operators.quantiles import exact_quantiles
from cdrwatch.plans import live, live_sql, review_sql
from cdrwatch.sources.scratch import collect_bounded, materialise
from cdrwatch.streaming import feed
from tests.helpers import assert_same_rows, run_sql, session_settings

MANY_SMALL_TASKS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, how):
    key_expr = "CASE id % 6 WHEN 0 THEN 13 WHEN 1 THEN 13 WHEN 2 THEN NULL WHEN 3 THEN -1 ELSE id % 1000 END AS key"
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr("id", key_expr)
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    with session_settings(spark, MANY_SMALL_TASKS_CONF):
        joined_df = join_lookup(
            skewed_df, lookup_df, ["key"], how, max_broadcast_rows=10
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        n_hot_key_partitions = (
            joined_df.select("key", spark_partition_id())
            .where("key IN (13, -1)")
            .distinct()
            .count()
        )
    assert n_hot_key_partitions >= 4


def test_row_numbering_splits_skewed_value_across_partitions(spark):
    skewed_df = spark.range(20_000, numPartitions=5).selectExpr(
        "-id AS id", "IF(id % 10 = 0, NULL, IF(id % 3 = 0, id, 7)) AS time"
    )
    with session_settings(spark, MANY_SMALL_TASKS_CONF):
        numbered_df, n_rows = number_rows(
            skewed_df, [asc_nulls_last("time"), "id"], start=100
        )
    assert len(numbered_df.inputFiles()) == 8 and n_rows == 20_000
    expected_df = skewed_df.selectExpr(
        "*", "row_number() OVER (ORDER BY time NULLS LAST, id) + 99L AS row_no"
    )
    assert_same_rows(numbered_df, expected_df)


def test_deduplicates_batches_too_large_to_broadcast(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(feed, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        live.stream_drop_repeats(spark, odd_folder),
        run_sql(live_sql.STREAM_DROP_REPEATS, odd_folder),
    )


def test_quantiles_are_exact_for_closely_spaced_and_duplicate_values(spark):
    rng = np.random.default_rng(1)
    groups = {
        0: 1_000 + rng.random(60_000) * 1e-3,
        1: np.concatenate([np.zeros(9_000), rng.lognormal(0, 8, 11_000)]),
        2: np.concatenate(
            [np.full(20_000, 5.0), 5 + rng.random(9_000) * 1e-12, [5.01]]
        ),
        3: np.array([-2.0]),
        4: -rng.lognormal(0, 2, 999),
    }
    table = pa.table(
        {
            "group": np.repeat(list(groups), list(map(len, groups.values()))),
            "x": np.concatenate(list(groups.values())),
        }
    )
    levels = [1, 5_000, 9_900, 10_000]
    expected = {}
    for group_id, values in groups.items():
        for level in levels:
            quantile = np.sort(values)[math.ceil(len(values) * level / 10_000) - 1]
            expected[group_id, level] = (
                quantile,
                len(values),
                (values > quantile).sum(),
            )
    assert (
        exact_quantiles(spark.createDataFrame(table), "x", levels, "group") == expected
    )


def test_connected_components_of_chain_star_and_pairs(spark):
    node_ids = np.random.default_rng(2).permutation(1_000)
    chain = node_ids[:600]
    star = node_ids[600:900]
    pairs = node_ids[900:].reshape(-1, 2)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *pairs,
        *pairs[:, ::-1],
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip(["source", "target"], np.array(edges).T)))
    )
    actual = (
        connected_components(edges_df)
        .toPandas()
        .groupby("component")
        .node.apply(sorted)
    )
    assert sorted(actual) == sorted(
        sorted(members) for members in [chain, star, *pairs]
    )


def test_connected_components_avoids_single_partition_and_arrow_udfs(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_materialise(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df)

    monkeypatch.setattr(components, "materialise", capture_plan_and_materialise)
    labels_df = capture_plan_and_materialise(
        connected_components(
            spark.range(40).selectExpr("id AS source", "id div 4 AS target")
        )
    )
    assert (
        labels_df.count() == 40
        and labels_df.select("component").distinct().count() == 1
    )
    assert not any("SinglePartition" in plan or "InArrow" in plan for plan in plans)


def test_hotspots_from_tiling_and_graph_contraction_match_sql(odd, odd_folder):
    hotspots_df = find_hotspots(odd.scored(), odd.table("grid_squares"))
    assert_same_rows(hotspots_df, run_sql(review_sql.ANOMALY_HOTSPOTS, odd_folder))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="More than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")
