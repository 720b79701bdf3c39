"""Helpers for starting streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cdrwatch.sources.files import Files

POLL_SECONDS = 1
WRITER_FILE = "_writer"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Run:
    """Starts queries with a checkpoint location and a trigger: every `interval` until stopped, or only `until_caught_up`.

    Restarting a job with the same checkpoint and outputs resumes it without losing or duplicating rows.
    """

    checkpoint: str
    until_caught_up: bool = False
    interval: str = "5 seconds"

    def claim(self, spark: SparkSession, **outputs: Sequence[str]) -> None:
        """Mark each named query's output folders as owned by its checkpoint. Call this before starting any query.

        Batch ids restart at 0 under a new checkpoint, so reusing a folder written under another checkpoint
        would lose rows. In that case, raise `FileExistsError` and leave the folder unchanged.
        """
        fs, markers = Files(spark), {}
        for name, folders in outputs.items():
            writer_id = fs.pin_text(
                f"{self.checkpoint}/{name}/{WRITER_FILE}", uuid.uuid4().hex
            )
            for folder in folders:
                markers[marker_path := f"{folder}/{WRITER_FILE}"] = writer_id
                if fs.exists(marker_path):
                    is_owner = fs.read_text(marker_path) == writer_id
                else:
                    is_owner = fs.exists(
                        f"{self.checkpoint}/{name}/offsets"
                    ) or not fs.names(folder)
                if not is_owner:
                    raise FileExistsError(
                        f"{folder} wasn't written under the checkpoint {self.checkpoint}. "
                        "Resume with the checkpoint that wrote it, or write to a new folder."
                    )
        for marker_path, writer_id in markers.items():
            fs.pin_text(marker_path, writer_id)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_caught_up
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler(batch_df, batch_id)` for each micro-batch. The last batch may be replayed after a restart."""
        return self.start(
            name, stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
        )


@dataclass(frozen=True)
class DownstreamQuery:
    """A query that consumes the output of the upstream `leader`. Once that terminates, it drains its input and stops."""

    query: StreamingQuery
    leader: StreamingQuery

    def awaitTermination(self, timeout: float) -> bool:
        if not self.leader.isActive:
            self.query.processAllAvailable()
            self.query.stop()
        return self.query.awaitTermination(timeout)

    def stop(self) -> None:
        self.query.stop()


def await_queries(queries: Sequence[StreamingQuery | DownstreamQuery]) -> None:
    """Block until all of a job's queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
