"""Score live messages and archived files as they arrive. These jobs are stateless and don't shuffle a batch.

Each job subscribes once and parses each line once. Results and rejects come from the same batch and share a single
commit, so each message is written to exactly one of them regardless of when the job stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.functions.messages import result_json
from cdrwatch.operators.contrast import ANOMALY_CUTOFF
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.features import (
    fill_missing,
    filter_valid_records,
    with_point_features,
)
from cdrwatch.operators.forest import ForestModel
from cdrwatch.operators.registry import Registry
from cdrwatch.operators.trees import NodeForest
from cdrwatch.schema import FIELDS
from cdrwatch.sources.lines import (
    BLOCK_COLUMNS,
    first_line_sql,
    find_invalid_lines,
    number_file_lines,
    parse_lines,
    parse_messages,
)
from cdrwatch.sources.scratch import temporary_folder
from cdrwatch.streaming.commits import commit_outputs
from cdrwatch.streaming.identity import foreach_batch_with_ids
from cdrwatch.streaming.runs import BatchHandler, Run
from cdrwatch.streaming.topics import PREVIEW_ROWS, Topic

Transform = Callable[[DataFrame], DataFrame]


def messages_to_points(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into valid records, with missing values filled and point features added."""
    return with_point_features(
        filter_valid_records(parse_messages(messages).drop("payload", "message_key"))
    )


def lines_to_points(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming lines into valid records, with missing values filled and point features added."""
    return with_point_features(
        filter_valid_records(parse_lines(lines).drop("line_text"))
    )


def quarantine(
    messages: DataFrame, rejects_path: str, run: Run
) -> list[StreamingQuery]:
    """Append each invalid message in full to a rejects table, along with `reason` and `n_fields`."""
    run.claim(messages.sparkSession, rejects=[rejects_path])
    rejects_df = find_invalid_lines(
        messages.drop(*BLOCK_COLUMNS), first_line_sql("payload")
    )
    return [
        run.start(
            "rejects",
            rejects_df.writeStream.format("parquet").option("path", rejects_path),
        )
    ]


def _make_json_serializer(*result_columns: str) -> Transform:
    return lambda scored_df: scored_df.withColumn(
        "payload", result_json(*result_columns)
    )


def _publish_or_reject(
    source_df: DataFrame,
    text_column: str,
    stream_transform: Transform,
    batch_transform: Transform,
    results: Topic,
    rejects_path: str,
    run: Run,
) -> list[StreamingQuery]:
    """Score and publish the first line of each row's `text_column`, routing invalid rows unchanged to the rejects table.

    `stream_transform` is planned once and receives all rows, with invalid ones as empty records. `batch_transform` is
    planned for each batch and receives only valid rows.
    """
    run.claim(source_df.sparkSession, scores=[*results.folders, rejects_path])
    parsed_df = parse_lines(source_df, first_line_sql(text_column))
    masked_fields = {name: expr(f"IF(reason IS NULL, {name}, NULL)") for name in FIELDS}
    points_df = with_point_features(
        fill_missing(
            parsed_df.withColumns(
                {
                    **masked_fields,
                    text_column: expr(f"IF(reason IS NULL, NULL, {text_column})"),
                }
            )
        )
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_columns = [
            name
            for name in batch_df.columns
            if name in (*source_df.columns, "message_id")
        ]
        rejects_df = batch_df.filter("reason IS NOT NULL").select(
            *source_columns, "reason", "n_fields"
        )
        scored_df = batch_transform(
            batch_df.filter("reason IS NULL").drop(
                text_column, "message_key", "reason", "n_fields"
            )
        )
        commit_outputs(
            [(Topic("parquet", rejects_path), rejects_df), (results, scored_df)],
            batch_id,
        )

    return [
        foreach_batch_with_ids(run, "scores", stream_transform(points_df), route_batch)
    ]


def score_live(
    messages: DataFrame,
    model: DistanceModel,
    results: Topic,
    rejects_path: str,
    run: Run,
    with_ids: bool = False,
) -> list[StreamingQuery]:
    """Publish every valid message, anomalous or not, as JSON with its error, anomaly flag and, if `with_ids`, its id."""
    serialize = _make_json_serializer("error", "is_anomaly", *["message_id"] * with_ids)
    return _publish_or_reject(
        messages, "payload", model.score, serialize, results, rejects_path, run
    )


def score_live_with_forest(
    messages: DataFrame,
    forest: ForestModel | NodeForest,
    results: Topic,
    rejects_path: str,
    run: Run,
) -> list[StreamingQuery]:
    """Publish every valid message as JSON with the forest's score and anomaly flag.

    The forest is broadcast once. If it is too large to broadcast, each batch is joined to it instead.
    """
    requires_join = isinstance(forest, NodeForest) and not forest.fits_in_memory

    def flag_and_serialize(points_df: DataFrame) -> DataFrame:
        scored_df = forest.score(points_df) if requires_join else points_df
        return _make_json_serializer("score", "is_anomaly")(
            scored_df.withColumn("is_anomaly", col("score") >= ANOMALY_CUTOFF)
        )

    stream_transform = (lambda df: df) if requires_join else forest.score
    return _publish_or_reject(
        messages,
        "payload",
        stream_transform,
        flag_and_serialize,
        results,
        rejects_path,
        run,
    )


def score_live_with_rollover(
    messages: DataFrame,
    load_registry: Callable[[], Registry],
    results: Topic,
    rejects_path: str,
    run: Run,
) -> list[StreamingQuery]:
    """Score each message with the model active at its arrival time, and publish the result with the model's name.

    The registry is reloaded for every batch, so newly registered models take effect without a restart.
    """

    def score_and_serialize(points_df: DataFrame) -> DataFrame:
        return _make_json_serializer("error", "is_anomaly", "model_name")(
            load_registry().score_in_force(points_df)
        )

    return _publish_or_reject(
        messages,
        "payload",
        lambda df: df,
        score_and_serialize,
        results,
        rejects_path,
        run,
    )


def backfill(
    lines: DataFrame, model: DistanceModel, results: Topic, rejects_path: str, run: Run
) -> list[StreamingQuery]:
    """Score a stream of archived files in the same way as live messages. The checkpoint tracks processed files."""
    source_df = lines.drop(*BLOCK_COLUMNS)
    return _publish_or_reject(
        source_df,
        "line_text",
        model.score,
        _make_json_serializer(),
        results,
        rejects_path,
        run,
    )


def preview(
    lines: DataFrame,
    model: DistanceModel,
    handler: BatchHandler,
    run: Run,
    n_rows: int = PREVIEW_ROWS,
) -> list[StreamingQuery]:
    """Pass each batch's first `n_rows` valid lines, scored and numbered by `row_no`, to `handler`."""

    def preview_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(batch_df.sparkSession, "preview") as temp_dir:
            numbered_df = (
                batch_df
                if "line_id" in batch_df.columns
                else number_file_lines(batch_df, f"{temp_dir}/blocks")
            )
            head_df = (
                lines_to_points(numbered_df)
                .orderBy("file_name", "line_id")
                .limit(n_rows)
            )
            ranked_df = head_df.selectExpr(
                "row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_no", "*"
            )
            handler(model.score(ranked_df), batch_id)

    return [run.each_batch("preview", lines, preview_batch)]
