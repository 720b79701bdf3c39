"""Standalone queries for each step of the detector pipelines, used to inspect intermediate results."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, desc

from cdrwatch.functions import activity, clock, numbers
from cdrwatch.functions.messages import result_json
from cdrwatch.functions.sql import array_sql, double_sql, aliased_columns
from cdrwatch.ml.contrast import ContrastDetector
from cdrwatch.ml.forest import ForestDetector
from cdrwatch.operators import dashboard, features, kmeans, lloyd, sampling
from cdrwatch.operators.contrast import build_contrast_set
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.numbering import number_rows
from cdrwatch.plans.clustering import CENTRE_COLUMNS
from cdrwatch.plans.inputs import Inputs
from cdrwatch.plans.outputs import Outputs
from cdrwatch.schema import CHANNEL_FEATURES, DEFAULT_SEED, FIELDS, POINT_FEATURES
from cdrwatch.sources.coordinates import parse_coordinates
from cdrwatch.sources.lines import first_line_sql, split_fields_sql
from cdrwatch.sources.results import decode_results
from cdrwatch.streaming import scoring
from cdrwatch.streaming.feed import MAP_ROWS
from cdrwatch.streaming.runs import await_queries
from cdrwatch.streaming.topics import Topic

# Daylight saving time starts in this time zone on the archive's last day.
VIEWER_TIME_ZONE = "Europe/Berlin"


def split_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the first line of each live message on tabs into an array of strings."""
    messages = Inputs(spark, data_dir).table("cdr_messages")
    return messages.selectExpr(
        "message_id", f"{split_fields_sql(first_line_sql('payload'))} AS fields"
    )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid live messages into typed records, filling empty fields with 0."""
    return scoring.messages_to_points(
        Inputs(spark, data_dir).table("cdr_messages")
    ).select("message_id", *FIELDS)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived rows with null square, country and activity values filled with 0."""
    return features.fill_missing(Inputs(spark, data_dir).table("cdr_records"))


def utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of day for each archived row, or null if its timestamp is missing."""
    records = Inputs(spark, data_dir).table("cdr_records")
    return records.select("record_id", "time_ms", clock.utc_hour().alias("utc_hour"))


def total_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five activity columns for each valid record."""
    return (
        Inputs(spark, data_dir)
        .records()
        .select("record_id", activity.total_activity().alias("total"))
    )


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid lines of the daily files to the training features."""
    return scoring.lines_to_points(Inputs(spark, data_dir).table("cdr_lines")).select(
        "line_id", *POINT_FEATURES
    )


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's `spark.ml` feature vector (channels and hour) as an array."""
    vectors = features.with_feature_vector(
        Inputs(spark, data_dir).points(), CHANNEL_FEATURES
    )
    return vectors.select("record_id", vector_to_array("features").alias("features"))


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid record's squared distance to the mean, for both the point and channel features."""
    points = (
        Inputs(spark, data_dir)
        .points()
        .withColumn("channels", features.feature_array(CHANNEL_FEATURES))
    )
    means = [
        value or 0.0
        for value in points.agg(*map(avg, POINT_FEATURES + CHANNEL_FEATURES)).first()
    ]
    mean_point = list(map(double_sql, means[: len(POINT_FEATURES)]))
    mean_channels = array_sql(means[len(POINT_FEATURES) :], "double")
    return points.selectExpr(
        "record_id",
        f"{numbers.squared_distance_sql(POINT_FEATURES, mean_point)} AS squared_distance",
        f"{numbers.array_distance_sql('channels', mean_channels)} AS channel_distance",
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=100) on the full archive and return each centroid with its cluster size and cost."""
    fit_result = kmeans.fit_kmeans(Inputs(spark, data_dir).points())
    return fit_result.clusters(spark).selectExpr(
        *CENTRE_COLUMNS, "n_records", "cost", "max_error"
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid record to its nearest centroid in the production model."""
    return Inputs(spark, data_dir).scored().select("record_id", "cluster_no")


def kmeans_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's squared distance to its nearest centroid in the production model."""
    return Inputs(spark, data_dir).scored().select("record_id", "error")


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's within-set sum of squared errors (WSSSE) on the archive."""
    return (
        Inputs(spark, data_dir)
        .scored()
        .selectExpr("count(*) AS n_records", "sum(error) AS wssse")
    )


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's maximum error, which is the lowest threshold that flags no archived record."""
    return Inputs(spark, data_dir).scored().selectExpr("max(error) AS threshold")


def attach_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight parsed fields and the error for each valid live message."""
    return Inputs(spark, data_dir).live_scored().select("message_id", *FIELDS, "error")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each valid live message whose error exceeds the production model's threshold."""
    return (
        Inputs(spark, data_dir)
        .live_scored()
        .select("message_id", "error", "threshold", "is_anomaly")
    )


def _save_calibrated_model(inputs: Inputs) -> str:
    model_dir = Outputs(inputs.spark).model
    lloyd.measure(inputs.points(), inputs.model).detector().save(
        inputs.spark, model_dir
    )
    return model_dir


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the production centroids with the archive's maximum error as the threshold and return the saved data."""
    model_dir = _save_calibrated_model(Inputs(spark, data_dir))
    model_df = spark.read.schema(
        "threshold double, cluster_nos array<int>, centres array<array<double>>"
    ).json(model_dir)
    centres = model_df.selectExpr(
        "inline(arrays_zip(cluster_nos, centres)) AS (cluster_no, centre)", "threshold"
    )
    return centres.selectExpr(*CENTRE_COLUMNS, "threshold")


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model calibrated to the archive's maximum error, then score the daily files' valid lines."""
    inputs = Inputs(spark, data_dir)
    model = DistanceModel.load(spark, _save_calibrated_model(inputs))
    scored = model.score(scoring.lines_to_points(inputs.table("cdr_lines")))
    return scored.select("line_id", "cluster_no", "error", "is_anomaly")


def join_sampled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic points by sampling totals and hours independently and joining them into rows."""
    return sampling.marginal_resample(
        Inputs(spark, data_dir).points(), POINT_FEATURES, ["record_id"]
    )


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's channel features (label 1) and an equal number of synthetic rows (label 0, null record ID)."""
    return build_contrast_set(
        Inputs(spark, data_dir).points(), CHANNEL_FEATURES
    ).rows.select("record_id", "label", *CHANNEL_FEATURES)


def union_real_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the combined training set by label and hour. Only real activity depends on the hour."""
    labelled = build_contrast_set(Inputs(spark, data_dir).points()).rows
    return labelled.groupBy("label", "utc_hour").agg(
        *aliased_columns(n_rows="count(*)", mean_total="avg(total)")
    )


def contrast_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive with a saved and reloaded pipeline whose classifier was trained on unbinned labelled rows."""
    points = Inputs(spark, data_dir).points().select("record_id", *POINT_FEATURES)
    model_dir = Outputs(spark).model
    tree = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=25, seed=DEFAULT_SEED)
    Pipeline(stages=[ContrastDetector(tree)]).fit(points).save(model_dir)
    return PipelineModel.load(model_dir).transform(points)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 trees of depth 30 on the archive's channels (10,000 bins each) and hour, and return their nodes."""
    return (
        ForestDetector(CHANNEL_FEATURES)
        .fit(Inputs(spark, data_dir).points())
        .forest.nodes
    )


def count_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived records scored by the stored forest and those classified as anomalies."""
    inputs = Inputs(spark, data_dir)
    predictions = inputs.forest().score(inputs.points())
    return predictions.selectExpr(
        "count(prediction) AS n_scored", "count_if(prediction = 0) AS n_anomalies"
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each valid record to the JSON payload used for publishing."""
    return (
        Inputs(spark, data_dir)
        .scored()
        .select("record_id", result_json().alias("payload"))
    )


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's SMS, call and internet totals, combining inbound and outbound activity."""
    records = Inputs(spark, data_dir).records()
    return records.withColumns(activity.channel_totals()).select(
        "record_id", "sms", "calls", "internet"
    )


def round_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each valid record's total to three significant digits, as displayed on the dashboard."""
    points = Inputs(spark, data_dir).points()
    return points.select(
        "record_id", "total", numbers.round_significant("total").alias("shown")
    )


def clock_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each archived row's time of day for the dashboard, in UTC and in the viewer's time zone."""
    time_columns = {
        "utc_clock": clock.format_hour_minute(),
        "local_clock": clock.format_hour_minute(time_zone=VIEWER_TIME_ZONE),
    }
    return (
        Inputs(spark, data_dir)
        .table("cdr_records")
        .withColumns(time_columns)
        .select("record_id", *time_columns)
    )


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the scored archive to GeoJSON point features at the grid squares' coordinates."""
    inputs = Inputs(spark, data_dir)
    return dashboard.build_geojson_features(
        inputs.scored(), inputs.table("grid_squares"), "record_id"
    )


def enrich_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the archived rows in load order and enrich each with its square's placeholder coordinates."""
    inputs = Inputs(spark, data_dir)
    numbered = number_rows(
        inputs.table("cdr_records").select("record_id", "square_id"),
        ["record_id"],
        "seq",
    ).rows
    return dashboard.Placeholders.load(
        parse_coordinates(inputs.table("coordinate_lines"))
    ).locate(numbered)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 latest valid records by event time, breaking ties by descending load order."""
    return (
        Inputs(spark, data_dir)
        .records()
        .orderBy(desc("time_ms"), desc("record_id"))
        .limit(MAP_ROWS)
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and payload of each live message as read by the streaming jobs, without the message key."""
    messages = Inputs(spark, data_dir).stream("cdr_messages")
    outputs = Outputs(spark)
    await_queries(
        [
            outputs.results.publish_stream(
                messages.drop("message_key"), outputs.run, "copy"
            )
        ]
    )
    return outputs.published("message_id", "payload")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features, cluster and error of each valid live message in a streaming query."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark)
    scored = inputs.model.score(
        scoring.messages_to_points(inputs.stream("cdr_messages"))
    )
    await_queries([outputs.results.publish_stream(scored, outputs.run, "scores")])
    return outputs.published("message_id", *POINT_FEATURES, "cluster_no", "error")


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live topic, publish the results as JSON lines and decode them as a subscriber would."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark)
    topic = Topic("text", outputs.table)
    await_queries(
        scoring.score_live(
            inputs.stream("cdr_messages"),
            inputs.model,
            topic,
            outputs.rejects,
            outputs.run,
        )
    )
    return decode_results(topic.published(spark, "payload")).select(
        *FIELDS, "error", "is_anomaly"
    )
