"""Queries that decode published results, reconcile them with the archive and format them for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.jobs import exports
from cdrwatch.operators import published
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the result topic into a typed table with one row per result, normalizing key names and number formats."""
    return exports.append_new_results(
        Inputs(spark, data_dir).table("result_messages"), Outputs(spark).table
    )


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the archived records to their latest published score."""
    inputs = Inputs(spark, data_dir)
    joined_df = published.join_scores(inputs.records(), inputs.results())
    return joined_df.select(
        "record_id", "square_id", "time_ms", "n_results", "result_id", "error"
    )


def reconcile_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpublished archive records and surplus published results per date."""
    inputs = Inputs(spark, data_dir)
    return published.reconcile(inputs.records(), inputs.results())


def activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table: time of day, and SMS, call and internet activity to three significant digits."""
    messages = Inputs(spark, data_dir).table("result_messages")
    return exports.write_activity_report(messages, Outputs(spark).table)


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export published results as GeoJSON points at their squares' coordinates, red for anomalies, otherwise blue."""
    inputs = Inputs(spark, data_dir)
    out = Outputs(spark)
    return exports.export_map_features(
        inputs.table("result_messages"), inputs.table("grid_squares"), out.table
    )
