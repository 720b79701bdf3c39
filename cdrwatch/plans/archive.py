"""Queries that ingest, clean and aggregate the raw records ahead of anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from cdrwatch.jobs import exports, intake
from cdrwatch.operators import quality
from cdrwatch.operators.features import feature_array
from cdrwatch.operators.numbering import number_rows
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs
from cdrwatch.schema import FIELDS, POINT_FEATURES


def load_cdr_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily files' valid lines into a typed table partitioned by UTC date, and read it back."""
    outputs = Outputs(spark)
    loaded = intake.load_files(
        Inputs(spark, data_dir).table("cdr_lines"), outputs.table, outputs.rejects
    )
    return loaded.select("line_id", "file_name", *FIELDS, "utc_date")


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines, rejected lines by reason, and duplicates in each daily file."""
    return quality.compute_file_quality(Inputs(spark, data_dir).table("cdr_lines"))


def merge_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files, including late-arriving lines and corrections, into a copy of the archive."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark)
    intake.merge_archive(inputs.table("cdr_records"), outputs.table)
    return intake.merge_files(inputs.table("cdr_lines"), outputs.table, outputs.rejects)


def drop_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, reporting how many times each record was loaded as `copies`."""
    return exports.deduplicate_archive(
        Inputs(spark, data_dir).table("cdr_records"), Outputs(spark).table
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract total activity and UTC hour, the two features both detectors use, from each valid record."""
    points = Inputs(spark, data_dir).points()
    return points.select(
        "record_id",
        "square_id",
        "country",
        *POINT_FEATURES,
        feature_array().alias("features")
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the first three valid records, to preview the data before training."""
    first_rows = (
        Inputs(spark, data_dir)
        .points()
        .select("record_id", *POINT_FEATURES)
        .orderBy("record_id")
        .limit(3)
    )
    return first_rows.selectExpr(
        "row_number() OVER (ORDER BY record_id) - 1 AS row_no", "*"
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to archived records, ordered by time (nulls last) and then by record id."""
    records = (
        Inputs(spark, data_dir).table("cdr_records").select("record_id", "time_ms")
    )
    return number_rows(records, [asc_nulls_last("time_ms"), "record_id"]).rows


def square_slot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum activity across countries per square and 10-minute slot, write it partitioned by date, and read it back."""
    records = Inputs(spark, data_dir).table("cdr_records")
    return exports.aggregate_by_slot(records, Outputs(spark).table).drop("utc_date")


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of twelve hours or more in each square's records, which neither detector can flag."""
    return quality.coverage_gaps(Inputs(spark, data_dir).table("cdr_records"))


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (square, country) pairs with at least 0.1% of all records, which dominate training."""
    return quality.find_heavy_hitters(Inputs(spark, data_dir).records())
