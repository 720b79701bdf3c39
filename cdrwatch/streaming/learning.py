"""Train detectors for a stream, and update or retrain the distance detector while the stream runs."""

from dataclasses import replace
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.clock import floor_time
from cdrwatch.functions.messages import result_json
from cdrwatch.jobs.training import train_distance_detector, train_feature_forest
from cdrwatch.kernels.centres import move_to_means
from cdrwatch.ml.forest import ForestDetectorModel
from cdrwatch.ml.stages import read_metadata
from cdrwatch.operators.distance import SCORE_COLUMNS, DistanceModel
from cdrwatch.operators.kmeans import fit_kmeans
from cdrwatch.operators.lloyd import measure
from cdrwatch.schema import (
    DEFAULT_SEED,
    HOUR_MS,
    HOURS_PER_DAY,
    POINT_FEATURES,
    schema_ddl,
)
from cdrwatch.sources.files import Files
from cdrwatch.sources.lines import (
    collect_file_names,
    first_line_sql,
    find_invalid_lines,
)
from cdrwatch.sources.scratch import cached, create_local_df
from cdrwatch.sources.table import Table
from cdrwatch.streaming.identity import foreach_batch_with_ids
from cdrwatch.streaming.runs import Run
from cdrwatch.streaming.scoring import (
    lines_to_points,
    messages_to_points,
    score_live,
    score_live_with_forest,
)
from cdrwatch.streaming.topics import Topic

INITIAL_MODEL = "initial"


def centres_table(spark: SparkSession, path: str) -> Table:
    schema = schema_ddl(
        "file_name", "cluster_no", "centre_total", "centre_hour", "weight", "batch_id"
    )
    return Table(spark, path, schema, ("batch_id",))


def retrained_scores_table(spark: SparkSession, folder: str) -> Table:
    schema = schema_ddl(
        "message_id",
        *POINT_FEATURES,
        "model_name",
        *SCORE_COLUMNS,
        "payload",
        "start_ms",
        "batch_id",
    )
    return Table(spark, f"{folder}/scores", schema, ("start_ms", "batch_id"))


def train_and_score(
    lines: DataFrame,
    messages: DataFrame,
    model_path: str,
    results: Topic,
    rejects_folder: str,
    run: Run,
) -> list[StreamingQuery]:
    """Train a distance detector on `lines` unless a saved model exists, then score the stream with it."""
    spark = messages.sparkSession
    if not DistanceModel.is_saved(spark, model_path):
        train_distance_detector(lines, model_path, f"{rejects_folder}/lines")
    return score_live(
        messages,
        DistanceModel.load(spark, model_path),
        results,
        f"{rejects_folder}/messages",
        run,
    )


def train_forest_and_score(
    lines: DataFrame,
    messages: DataFrame,
    model_path: str,
    results: Topic,
    rejects_folder: str,
    run: Run,
) -> list[StreamingQuery]:
    """Like `train_and_score`, with a forest on all channels and the hour. Starts no queries if no lines were valid."""
    spark = messages.sparkSession
    if not read_metadata(spark, model_path):
        train_feature_forest(lines, model_path, f"{rejects_folder}/lines")
    model = ForestDetectorModel.load(model_path)
    if model.n_real == 0:
        return []
    return score_live_with_forest(
        messages, model.forest, results, f"{rejects_folder}/messages", run
    )


def _load_previous_centres(
    table: Table, batch_id: int, start: DistanceModel
) -> tuple[DistanceModel, np.ndarray]:
    """Load the latest centres and weights saved before `batch_id`, falling back to `start` with weights of 1."""
    rows = (
        table.read_last_before(batch_id)
        .orderBy(desc("file_name"), "cluster_no")
        .take(len(start.centres))
    )
    if not rows:
        return start, np.ones(len(start.centres), dtype=np.int64)
    centres = np.array([(row.centre_total, row.centre_hour) for row in rows])
    return replace(start, centres=centres), np.array([row.weight for row in rows])


def update_centres(
    lines: DataFrame, start: DistanceModel, table_path: str, run: Run
) -> list[StreamingQuery]:
    """Incrementally update the centres with each new file, saving a snapshot per file. Weights start at 1.

    A centre moves to the weighted mean of its current position and its newly assigned points,
    so earlier files are never reread. Each batch starts from the state saved by earlier batches,
    which makes replays idempotent.
    """
    table = centres_table(lines.sparkSession, table_path)
    run.claim(table.spark, centres=[table_path])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model, weights = _load_previous_centres(table, batch_id, start)
        rows = []
        for file_name in collect_file_names(batch_df):
            stats = measure(
                lines_to_points(batch_df.filter(col("file_name") == file_name)), model
            )
            sums = weights[:, None] * model.centres + stats.sums
            weights = weights + stats.sizes
            model = replace(
                model,
                centres=move_to_means(
                    model.centres, np.where(stats.sizes, weights, 0), sums
                ),
            )
            clusters = zip(
                model.cluster_nos.tolist(), model.centres.tolist(), weights.tolist()
            )
            rows += [
                (file_name, cluster_no, *centre, weight, batch_id)
                for cluster_no, centre, weight in clusters
            ]
        table.replace_partitions(
            create_local_df(table.spark, rows, table.schema).coalesce(1)
        )

    return [
        run.each_batch("centres", lines.select("file_name", "line_text"), process_batch)
    ]


def retrain_and_swap(
    messages: DataFrame,
    initial: DistanceModel,
    folder: str,
    run: Run,
    period_ms: int = HOUR_MS,
    history_periods: int = HOURS_PER_DAY,
    topic: Topic | None = None,
    seed: int = DEFAULT_SEED,
) -> list[StreamingQuery]:
    """Score each valid message once, using a model trained on the messages that arrived in the preceding periods.

    By default, the model is retrained hourly on the last day. The schedule depends only on arrival times, so
    batch sizes and boundaries don't affect scores. New messages wait in the source during training.
    Each model is saved under `folder/models` before its first use, so a batch replayed after a restart is scored
    with the same model. If there are fewer recent messages than centres, the current model stays in use.
    Scores are written to `folder/scores`, and to `topic` if given.
    """
    spark = messages.sparkSession
    table = retrained_scores_table(spark, folder)
    models_path = f"{folder}/models"
    rejects = Topic("parquet", f"{folder}/rejects")
    run.claim(
        spark,
        scores=[
            table.path,
            models_path,
            rejects.location,
            *(topic.folders if topic else ()),
        ],
    )
    k = len(initial.centres)

    @lru_cache(maxsize=2)
    def get_or_train_model(start_ms: int) -> tuple[str, DistanceModel]:
        model_name = f"from-{start_ms:015d}"
        if not DistanceModel.is_saved(spark, f"{models_path}/{model_name}"):
            training_df = table.read_partitions(
                range(start_ms - history_periods * period_ms, start_ms, period_ms)
            )
            if (fit := fit_kmeans(training_df, k, seed=seed)).n_rows >= k:
                fit.detector().save(spark, f"{models_path}/{model_name}")
        for saved_name in reversed(Files(spark).names(models_path)):
            if "from-" < saved_name <= model_name and DistanceModel.is_saved(
                spark, f"{models_path}/{saved_name}"
            ):
                return saved_name, DistanceModel.load(
                    spark, f"{models_path}/{saved_name}"
                )
        return INITIAL_MODEL, initial

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects.publish_batch(
            find_invalid_lines(batch_df, first_line_sql("payload")), batch_id
        )
        period_start = floor_time("unix_millis(arrived_at)", period_ms)
        with cached(
            messages_to_points(batch_df).withColumn("start_ms", period_start)
        ) as points_df:
            periods = sorted(map(int, table.partitions_of(points_df)))
            for start_ms in periods:
                model_name, model = get_or_train_model(start_ms)
                scored_df = model.score(points_df.filter(col("start_ms") == start_ms))
                scored_df = scored_df.withColumns(
                    {"model_name": lit(model_name), "batch_id": lit(batch_id)}
                )
                scored_df = scored_df.withColumn(
                    "payload", result_json("error", "is_anomaly", "model_name")
                )
                table.replace_partitions(scored_df.select(*table.columns))
        if topic:
            topic.publish_batch(
                table.read_partitions((start_ms, batch_id) for start_ms in periods),
                batch_id,
            )

    return [foreach_batch_with_ids(run, "scores", messages, score_batch)]
