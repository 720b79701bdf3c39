"""Jobs that build and write derived tables.

Date-partitioned outputs overwrite only the partitions that a run covers. Other exports require a path that
doesn't exist yet, so no job here overwrites an arbitrary directory passed as its output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cdrwatch.operators import dashboard, quality, sampling, thresholds
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.features import filter_usable_records, with_point_features
from cdrwatch.operators.forest import ForestModel
from cdrwatch.operators.trees import NodeForest
from cdrwatch.schema import DEFAULT_SEED, POINT_FEATURES
from cdrwatch.sources.results import deduplicate_results
from cdrwatch.sources.scratch import materialise
from cdrwatch.sources.table import Table


def _write_partitioned_by_date(df: DataFrame, path: str) -> DataFrame:
    table = Table.like(df, path, "utc_date")
    table.replace_partitions(df.hint("rebalance", "utc_date"))
    return table.read()


def score_archive(records: DataFrame, model: DistanceModel, path: str) -> DataFrame:
    """Score the usable records into a table partitioned by UTC date, and return that table."""
    scored = model.score(with_point_features(filter_usable_records(records)))
    columns = (
        "record_id",
        "utc_date",
        *POINT_FEATURES,
        "cluster_no",
        "error",
        "is_anomaly",
    )
    return _write_partitioned_by_date(scored.select(*columns), path).select(*columns)


def classify_archive(
    records: DataFrame, forest: ForestModel | NodeForest, path: str
) -> DataFrame:
    """Classify the usable records into a table partitioned by UTC date, and return it. Class 0 is an anomaly."""
    classified = forest.score(with_point_features(filter_usable_records(records)))
    return _write_partitioned_by_date(
        classified.select(
            "record_id", *POINT_FEATURES, "score", "prediction", "utc_date"
        ),
        path,
    )


def aggregate_by_slot(records: DataFrame, path: str) -> DataFrame:
    """Sum the usable records by square and time slot into a table partitioned by UTC date, and return that table."""
    return _write_partitioned_by_date(
        quality.aggregate_slot_activity(filter_usable_records(records)), path
    )


def deduplicate_archive(records: DataFrame, path: str) -> DataFrame:
    """Deduplicate the records and write them to `path`."""
    return materialise(quality.drop_repeats(records), path)


def write_bootstrap_sample(
    records: DataFrame, path: str, fraction: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a sample drawn with replacement, and return all input records with their sample count in `copies`."""
    records_with_copies = sampling.with_copies(records, "record_id", fraction, seed)
    sampling.repeat_copies(records_with_copies).write.parquet(path)
    return records_with_copies


def write_square_thresholds(
    records: DataFrame, model: DistanceModel, path: str
) -> DataFrame:
    """Write the model's maximum error for each square, as `square_id, threshold`."""
    return materialise(
        thresholds.compute_square_thresholds(
            model.score(with_point_features(filter_usable_records(records)))
        ),
        path,
    )


def append_new_results(messages: DataFrame, path: str) -> DataFrame:
    """Append the result messages that aren't in the typed table yet, and return that table."""
    results = deduplicate_results(messages).drop("whole")
    table = Table.like(results, path)
    min_id, max_id = messages.selectExpr("min(result_id)", "max(result_id)").first()
    existing_ids = (
        table.read()
        .filter(col("result_id").between(min_id, max_id))
        .select("result_id")
    )
    table.append(results.join(existing_ids, "result_id", "left_anti"))
    return table.read()


def write_activity_report(
    messages: DataFrame, path: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write the dashboard's activity table for the published results."""
    report = dashboard.build_activity_table(deduplicate_results(messages), time_zone)
    return materialise(
        report.select(
            "result_id", "clock", "sms", "calls", "internet", "is_anomaly", "highlight"
        ),
        path,
    )


def export_map_features(messages: DataFrame, grid: DataFrame, path: str) -> DataFrame:
    """Write the published results as GeoJSON features, one per line, and return the full feature DataFrame."""
    features = materialise(
        dashboard.build_geojson_features(deduplicate_results(messages), grid)
    )
    features.select("feature").write.text(path)
    return features
