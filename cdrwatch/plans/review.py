"""Queries that score the archive with the production model and analyse the flagged anomalies."""

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.jobs import exports
from cdrwatch.operators import anomalies
from cdrwatch.operators.hotspots import find_hotspots
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each usable record's cluster, error and anomaly flag, partitioned by UTC date, and read them back."""
    inputs = Inputs(spark, data_dir)
    return exports.score_archive(
        inputs.table("cdr_records"), inputs.model, Outputs(spark).table
    )


def top_anomalies_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty records with the highest error per date, whether or not they are flagged."""
    top_df = anomalies.top_per_day(Inputs(spark, data_dir).scored())
    return top_df.select(
        "utc_date",
        "place",
        "record_id",
        "square_id",
        "time_ms",
        "total",
        "error",
        "is_anomaly",
    )


def anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and anomalies by date, hour and country, with subtotals."""
    return anomalies.rollup(Inputs(spark, data_dir).scored())


def square_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the squares within each district by anomaly count."""
    inputs = Inputs(spark, data_dir)
    return anomalies.rank_squares(inputs.scored(), inputs.table("grid_squares"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each square's anomalies in consecutive 10-minute slots into episodes."""
    return anomalies.find_episodes(Inputs(spark, data_dir).scored())


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies adjacent in space and time into hotspots, so that a spreading surge appears as one event."""
    inputs = Inputs(spark, data_dir)
    return find_hotspots(inputs.scored(), inputs.table("grid_squares"))


def anomaly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and anomalies per map tile at three zoom levels."""
    inputs = Inputs(spark, data_dir)
    return anomalies.build_heatmap(inputs.scored(), inputs.table("grid_squares"))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anomaly to a channel by comparing it with the baseline for its square and hour."""
    return anomalies.explain(Inputs(spark, data_dir).scored())


def approx_distinct_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and anomalous squares per date and trailing week."""
    return anomalies.estimate_distinct_counts(Inputs(spark, data_dir).scored())


def bootstrap_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly rates with 95% bootstrap confidence intervals, to distinguish real change from noise."""
    return anomalies.bootstrap_daily_rates(Inputs(spark, data_dir).scored())
