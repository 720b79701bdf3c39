"""Commit a micro-batch to multiple outputs, and persist state between batches."""

import json
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.sources.files import Files
from cdrwatch.streaming.topics import Topic

COMMIT_FILE = "_commit"
# Metadata log of Spark's file sink. If a folder contains it, readers see only the files listed in the log.
FILE_SINK_LOG = "_spark_metadata"

Output = tuple[Topic, DataFrame]


def _batch_folder(topic: Topic, batch_id: int) -> str:
    return f"{topic.location}/batch_id={batch_id}"


def _stage_outputs(fs: Files, outputs: Sequence[Output], batch_id: int) -> str:
    """Stage each file output in a hidden folder. Return the first folder, which holds a manifest of them all."""
    staging_names = []
    with ExitStack() as rollback:
        for topic, df in outputs:
            if not topic.folders:
                topic.publish_batch(df, batch_id)
                continue
            if fs.exists(f"{topic.location}/{FILE_SINK_LOG}"):
                raise FileExistsError(
                    f"{topic.location} belongs to a file sink; write to a new folder"
                )
            staging_folder = fs.new_folder(topic.location, "_staged")
            rollback.callback(staging_folder.remove)
            topic.write_files(df, staging_folder.path)
            staging_names.append(staging_folder.path.rpartition("/")[2])
        primary_path = f"{outputs[0][0].location}/{staging_names[0]}"
        fs.write_text(f"{primary_path}/{COMMIT_FILE}", json.dumps(staging_names))
        rollback.pop_all()
    return primary_path


def commit_outputs(outputs: Sequence[Output], batch_id: int) -> None:
    """Write a batch to each output exactly once. The first output must be a folder.

    No files are visible until all outputs are staged. Renaming the first output's folder is the commit point; the
    others are renamed afterwards. After a failure before the commit, the batch is rewritten. After a later failure,
    only the remaining renames run and nothing is recomputed. Published files are immutable, so another stream can
    use any of the folders as its source.

    Requires a file system with atomic renames. Kafka outputs are at-least-once: they are written before the commit,
    and again if the job stops in between.
    """
    fs, (primary_topic, _) = Files(outputs[0][1].sparkSession), outputs[0]
    commit_path = f"{_batch_folder(primary_topic, batch_id)}/{COMMIT_FILE}"
    if not fs.exists(commit_path):
        fs.move(
            _stage_outputs(fs, outputs, batch_id),
            _batch_folder(primary_topic, batch_id),
        )
    for topic, name in zip(
        (topic for topic, _ in outputs if topic.folders),
        json.loads(fs.read_text(commit_path)),
    ):
        if not fs.exists(_batch_folder(topic, batch_id)):
            fs.move(f"{topic.location}/{name}", _batch_folder(topic, batch_id))


@dataclass(frozen=True)
class BatchStateStore:
    """Store a small JSON state per batch. Each batch starts from the previous one's, so replays are deterministic."""

    spark: SparkSession
    folder: str

    def before(self, batch_id: int, initial_state: object) -> object:
        if batch_id == 0:
            return initial_state
        fs = Files(self.spark)
        state_path = f"{self.folder}/{batch_id - 1}.json"
        if not fs.exists(state_path):
            raise FileNotFoundError(
                f"{state_path} is missing, so the job can't tell where batch {batch_id} starts"
            )
        return json.loads(fs.read_text(state_path))

    def record(self, batch_id: int, state: object) -> object:
        """Save the state after a batch unless an earlier attempt already did, and return the stored state."""
        return json.loads(
            Files(self.spark).pin_text(
                f"{self.folder}/{batch_id}.json", json.dumps(state)
            )
        )
