"""Queries for evaluating the stored models and tuning their thresholds."""

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.jobs import exports
from cdrwatch.operators import evaluation, thresholds
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs


def model_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's WSSSE on the archive and its maximum error as a candidate threshold."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_model_costs(inputs.points(), inputs.registry.models)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster assignments and alerts between the production and candidate models."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_models(inputs.points(), inputs.model, inputs.candidate)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, feature means and spread of each cluster in the production model."""
    inputs = Inputs(spark, data_dir)
    return evaluation.profile_clusters(inputs.scored(), inputs.model)


def model_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's silhouette scores on the archive."""
    return evaluation.compute_silhouette(Inputs(spark, data_dir).scored())


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of the live cluster distribution from the archive's, as a signal for retraining."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_cluster_drift(inputs.scored(), inputs.live_scored())


def planted_spike_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the production model's recall on synthetic spikes of four sizes injected into the holdout period."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate_spike_recall(
        inputs.records().filter(f"time_ms >= {inputs.holdout_start_ms}"), inputs.model
    )


def flag_live_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live messages whose error exceeds the archive's maximum error."""
    inputs = Inputs(spark, data_dir)
    flagged = thresholds.filter_above_historical_max(
        inputs.scored(), inputs.live_scored()
    )
    return flagged.select(
        "message_id", "square_id", "time_ms", "total", "error", "threshold"
    )


def square_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid live messages using each square's historical maximum error as its threshold."""
    inputs = Inputs(spark, data_dir)
    threshold_table = exports.write_square_thresholds(
        inputs.table("cdr_records"), inputs.model, Outputs(spark).table
    )
    flagged = thresholds.flag_by_square(inputs.live_scored(), threshold_table)
    return flagged.select(
        "message_id", "square_id", "error", "threshold", "own_history", "is_anomaly"
    )


def cluster_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's 99th percentile error on the archive and count the live messages that exceed it."""
    inputs = Inputs(spark, data_dir)
    return thresholds.compute_cluster_thresholds(
        inputs.scored(), inputs.live_scored(), inputs.model
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts at thresholds ranging from the archive's 90th percentile error to its maximum."""
    inputs = Inputs(spark, data_dir)
    return thresholds.sweep_thresholds(inputs.scored(), inputs.live_scored())


def rolling_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily thresholds on the archive using 1-day and 7-day lookback windows."""
    return thresholds.rolling_backtest(Inputs(spark, data_dir).scored())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate error percentiles by hour of day as candidate hourly thresholds."""
    return thresholds.compute_hourly_quantiles(Inputs(spark, data_dir).scored())
