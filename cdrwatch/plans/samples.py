"""Queries that sample the archive and generate synthetic training rows for the contrast detectors."""

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.jobs import exports
from cdrwatch.operators import sampling
from cdrwatch.operators.contrast import build_contrast_set
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs
from cdrwatch.schema import CHANNEL_FEATURES, POINT_FEATURES


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived row's draw count in a bootstrap sample (with replacement) of roughly the archive's size."""
    records = Inputs(spark, data_dir).table("cdr_records")
    return exports.write_bootstrap_sample(records, Outputs(spark).table).select(
        "record_id", "copies"
    )


def marginal_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic record per real record, sampling each channel and the hour independently."""
    return sampling.marginal_resample(
        Inputs(spark, data_dir).points(), CHANNEL_FEATURES, ["record_id"]
    )


def contrast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all real points (label 1) and an equal number of synthetic points (label 0), with source record lineage."""
    labelled = build_contrast_set(Inputs(spark, data_dir).points(), trace=True).rows
    return labelled.selectExpr(
        "label", *POINT_FEATURES, "total_from", "utc_hour_from AS hour_from"
    )
