"""Metrics for evaluating and comparing saved detectors."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, count, expr, get, lit

from cdrwatch.functions.sql import list_sql, aliased_columns, struct_sql
from cdrwatch.kernels.centres import squared_distances
from cdrwatch.operators.distance import DistanceModel, with_model_scores
from cdrwatch.operators.features import with_point_features
from cdrwatch.operators.forest import ForestModel
from cdrwatch.schema import POINT_FEATURES
from cdrwatch.sources.scratch import create_local_df

SPIKE_BOOSTS = (256, 1_024, 4_096, 65_536)
SPIKE_ONE_IN = 97


def compute_model_costs(
    points: DataFrame, models: Mapping[str, DistanceModel]
) -> DataFrame:
    """Compute each model's total error (WSSSE), highest-error record and flagged row count in a single pass."""
    models_by_no = dict(enumerate(models.values()))
    summaries = [
        struct_sql(
            n_centres=len(model.centres),
            n_records="count(*)",
            wssse=f"sum(error_{model_no})",
            max_error=f"max(error_{model_no})",
            worst_record_id=f"min(struct(-error_{model_no}, record_id)).record_id",
            n_flagged=f"count_if(is_anomaly_{model_no})",
        )
        for model_no, model in models_by_no.items()
    ]
    return (
        with_model_scores(points.select("record_id", *POINT_FEATURES), models_by_no)
        .selectExpr(f"array({list_sql(summaries)}) AS summaries")
        .selectExpr("posexplode(summaries) AS (number, summary)")
        .select(get(lit(list(models)), "number").alias("model_name"), "summary.*")
    )


def compare_models(
    points: DataFrame, v1: DistanceModel, v2: DistanceModel
) -> DataFrame:
    """Cross-tabulate two models' cluster assignments, with row counts, anomaly counts and costs for each pair."""
    return (
        with_model_scores(points.select(*POINT_FEATURES), {"v1": v1, "v2": v2})
        .groupBy(
            *aliased_columns(cluster_v1="cluster_no_v1", cluster_v2="cluster_no_v2")
        )
        .agg(
            *aliased_columns(
                n_records="count(*)",
                n_both="count_if(is_anomaly_v1 AND is_anomaly_v2)",
                n_v1_only="count_if(is_anomaly_v1 AND NOT is_anomaly_v2)",
                n_v2_only="count_if(is_anomaly_v2 AND NOT is_anomaly_v1)",
                cost_v1="sum(error_v1)",
                cost_v2="sum(error_v2)",
            )
        )
    )


def compute_detector_agreement(
    points: DataFrame, model: DistanceModel, forest: ForestModel
) -> DataFrame:
    """Count the rows flagged by both detectors, only one, or neither, for each hour of the day."""
    return (
        forest.score(model.score(points.select(*POINT_FEATURES)))
        .groupBy("utc_hour")
        .agg(
            *aliased_columns(
                n_records="count(*)",
                n_both="count_if(is_anomaly AND prediction = 0)",
                n_distance_only="count_if(is_anomaly AND prediction = 1)",
                n_forest_only="count_if(NOT is_anomaly AND prediction = 0)",
                n_neither="count_if(NOT is_anomaly AND prediction = 1)",
            )
        )
    )


def daily_class_counts(predictions: DataFrame) -> DataFrame:
    """Count rows by date and `prediction`, with each count's share of the daily total."""
    return (
        predictions.groupBy("utc_date", "prediction")
        .agg(*aliased_columns(n_records="count(*)"))
        .selectExpr("*", "sum(n_records) OVER (PARTITION BY utc_date) AS n_scored")
        .selectExpr("*", "n_records / n_scored AS share")
    )


def profile_clusters(scored_df: DataFrame, model: DistanceModel) -> DataFrame:
    """Summarise each cluster, including empty ones: size, distinct squares, feature means, errors and top country.

    Grouping sets aggregate each record by square and by country in a single pass. This doubles both sums
    and counts, so the means aren't affected.
    """
    grouping_sets = [["cluster_no", "square_id"], ["cluster_no", "country"]]
    partial_aggs = scored_df.groupingSets(
        grouping_sets, "cluster_no", "square_id", "country"
    ).agg(
        *aliased_columns(
            by_country="grouping(country) = 0",
            n="count(*)",
            totals="sum(total)",
            hours="sum(utc_hour)",
            errors="sum(error)",
            max_error="max(error)",
        )
    )
    profiles = partial_aggs.groupBy("cluster_no").agg(
        *aliased_columns(
            n_records="sum(IF(by_country, n, 0))",
            n_squares="count_if(NOT by_country)",
            mean_total="sum(totals) / sum(n)",
            mean_hour="sum(hours) / sum(n)",
            mean_error="sum(errors) / sum(n)",
            max_error="max(max_error)",
            top_country="min(IF(by_country, struct(-n, country), NULL)).country",
        )
    )
    all_clusters = create_local_df(
        scored_df.sparkSession, zip(model.cluster_nos.tolist()), "cluster_no int"
    )
    return all_clusters.join(profiles, "cluster_no", "left").fillna(
        0, ["n_records", "n_squares"]
    )


def compute_cluster_drift(history_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between each live date's cluster distribution and the historical one.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of the positive
    differences, and only clusters seen on that date contribute.
    """
    cluster_sizes = dict(history_df.groupBy("cluster_no").count().collect())
    n_history = sum(cluster_sizes.values())
    baseline_shares = [
        (cluster_no, size / n_history) for cluster_no, size in cluster_sizes.items()
    ]
    baseline_df = create_local_df(
        live_df.sparkSession, baseline_shares, "cluster_no int, usual_share double"
    )
    drift_sql = (
        "least(sum(greatest(share - coalesce(usual_share, 0), 0)), 1)"
        if cluster_sizes
        else "double(NULL)"
    )
    return (
        live_df.groupBy("utc_date", "cluster_no")
        .agg(*aliased_columns(n="count(*)", cost="sum(error)"))
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY utc_date) AS share")
        .join(broadcast(baseline_df), "cluster_no", "left")
        .groupBy("utc_date")
        .agg(
            *aliased_columns(
                n_messages="sum(n)", mean_error="sum(cost) / sum(n)", drift=drift_sql
            )
        )
    )


def compute_silhouette(scored_df: DataFrame) -> DataFrame:
    """Compute the mean silhouette score, using squared distances, for each non-empty cluster and `overall`.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
    cluster's variance, so two passes replace a pairwise comparison. Each pass collects one row per cluster.
    """
    moments = aliased_columns(
        size="count(*)",
        variance="var_pop(total) + var_pop(utc_hour)",
        total="avg(total)",
        hour="avg(utc_hour)",
    )
    cluster_stats = (
        scored_df.groupBy("cluster_no").agg(*moments).toArrow().sort_by("cluster_no")
    )
    cluster_nos, sizes, variances, *feature_means = (
        column.to_numpy() for column in cluster_stats.columns
    )
    means = np.column_stack(feature_means)

    @arrow_udf("double")
    def silhouette_score(
        cluster_no: pa.Array, total: pa.Array, hour: pa.Array
    ) -> pa.Array:
        row_idx = np.arange(len(cluster_no))
        cluster_idx = cluster_nos.searchsorted(cluster_no.to_numpy())
        distances = (
            squared_distances(
                np.column_stack([total.to_numpy(), hour.to_numpy()]), means
            )
            + variances
        )
        intra_dist = (
            distances[row_idx, cluster_idx]
            * sizes[cluster_idx]
            / np.maximum(sizes[cluster_idx] - 1, 1)
        )
        distances[row_idx, cluster_idx] = np.inf
        inter_dist = distances.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[cluster_idx] > 1) & np.isfinite(inter_dist) & (max_dist > 0)
        return pa.array(
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(cluster_idx)),
                where=is_defined,
            )
        )

    scores = (
        scored_df.groupBy("cluster_no")
        .agg(count("*"), avg(silhouette_score("cluster_no", *POINT_FEATURES)))
        .collect()
    )
    overall = sum(size * mean for _, size, mean in scores) / max(sizes.sum(), 1)
    schema = "cluster_no int, n_records bigint, silhouette double, overall double"
    return create_local_df(
        scored_df.sparkSession, [(*row, overall) for row in scores], schema
    )


def evaluate_spike_recall(
    records: DataFrame,
    model: DistanceModel,
    boosts: Sequence[int] = SPIKE_BOOSTS,
    id_modulus: int = SPIKE_ONE_IN,
) -> DataFrame:
    """Measure recall on synthetic spikes, adding each boost to `internet` where `record_id` is divisible by `id_modulus`.

    All records are scored; the unmodified ones give the false positive count to compare with the recall.
    """
    boost_sql = f"explode(IF(record_id % {id_modulus} = 0, array({list_sql(boosts)}), array(NULL)))"
    spiked_df = records.withColumn("boost", expr(boost_sql)).withColumn(
        "internet", expr("internet + coalesce(boost, 0)")
    )
    metrics = [
        struct_sql(
            boost=boost,
            n_planted=f"count_if(boost = {boost})",
            n_caught=f"count_if(boost = {boost} AND is_anomaly)",
            recall=f"avg(IF(boost = {boost}, int(is_anomaly), NULL))",
            n_others="count_if(boost IS NULL)",
            n_others_flagged="count_if(boost IS NULL AND is_anomaly)",
        )
        for boost in boosts
    ]
    scored_df = model.score(with_point_features(spiked_df))
    return scored_df.selectExpr(f"array({list_sql(metrics)}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
