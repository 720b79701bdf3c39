"""Message sources and sinks: a Kafka topic, a folder of text or Parquet files, or the console."""

from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cdrwatch.schema import schema_ddl
from cdrwatch.sources.lines import BLOCK_SQL
from cdrwatch.sources.table import Table
from cdrwatch.streaming.runs import Run

PREFIXES = ("text", "parquet", "console")
KAFKA_PARTITION_BITS = 12
PREVIEW_ROWS = 10


def kafka_records_to_messages(
    records: DataFrame, id_column: str = "message_id"
) -> DataFrame:
    """Convert Kafka records to messages. Keys are dropped; ids are unique and increase within each partition."""
    return records.selectExpr(
        f"shiftleft(offset, {KAFKA_PARTITION_BITS}) + partition AS {id_column}",
        "timestamp AS arrived_at",
        "string(value) AS payload",
        "partition AS partition_no",
    )


@dataclass(frozen=True)
class Topic:
    """A source or sink of messages, each with a text `payload`.

    Kafka and text folders store only the payload. Parquet folders also store the other columns.
    File sinks are exactly-once; Kafka is at-least-once and may receive a batch again after a failure.
    The console sink prints the first few payloads of each batch.
    """

    format: str
    location: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, address: str) -> "Topic":
        """Parse `kafka://host:port/topic?option=value`, `console:`, `parquet:<folder>` or `[text:]<folder>`."""
        if address.startswith("kafka://"):
            url = urlsplit(address)
            options = {
                "kafka.bootstrap.servers": url.netloc,
                **dict(parse_qsl(url.query)),
            }
            return cls("kafka", url.path.strip("/"), options)
        prefix, separator, folder = address.partition(":")
        return (
            cls(prefix, folder)
            if separator and prefix in PREFIXES
            else cls("text", address)
        )

    @property
    def folders(self) -> list[str]:
        """The topic's storage folder as a list, which is empty for Kafka and the console."""
        return [] if self.format in ("kafka", "console") else [self.location]

    def from_start(self) -> "Topic":
        """Return a copy that defaults to the earliest offset rather than Kafka's latest. Folders are always read in full."""
        offset_options = (
            {"startingOffsets": "earliest"} if self.format == "kafka" else {}
        )
        return replace(self, options=offset_options | self.options)

    def read(self, spark: SparkSession, id_column: str = "message_id") -> DataFrame:
        """Return a stream of `id_column, arrived_at, payload, partition_no`. Folders are read recursively.

        Text lines have no partition or id. They carry the block columns from which `streaming.identity` derives ids.
        """
        reader = spark.readStream.format(self.format)
        if self.format == "kafka":
            return kafka_records_to_messages(
                reader.load(**self.options, subscribe=self.location), id_column
            )
        reader = reader.option("recursiveFileLookup", True).options(**self.options)
        if self.format == "text":
            lines = reader.load(self.location)
            return lines.selectExpr(
                "_metadata.file_modification_time AS arrived_at",
                "value AS payload",
                *BLOCK_SQL,
            )
        schema = f"{id_column} bigint, arrived_at timestamp, payload string, partition_no int"
        return reader.schema(schema).load(self.location)

    def publish_stream(
        self, messages: DataFrame, run: Run, name: str
    ) -> StreamingQuery:
        """Start publishing a stream that has a `payload` column."""
        if self.format == "console":
            # Spark's built-in console sink would collect each entire batch to the driver just to show a few rows.
            return run.each_batch(name, messages, self.publish_batch)
        sink_options = {"topic" if self.format == "kafka" else "path": self.location}
        writer = self._carried(messages).writeStream.format(self.format)
        return run.start(name, writer.options(**self.options, **sink_options))

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one batch. File sinks are idempotent: a replayed batch overwrites its own partition."""
        output_df = self._carried(messages)
        if self.format == "console":
            output_df.show(PREVIEW_ROWS, truncate=False)
        elif self.format == "kafka":
            output_df.write.format("kafka").options(
                **self.options, topic=self.location
            ).save()
        else:
            writer = output_df.withColumn("batch_id", lit(batch_id)).write.partitionBy(
                "batch_id"
            )
            writer.save(
                self.location,
                self.format,
                "overwrite",
                partitionOverwriteMode="dynamic",
                **self.options,
            )

    def write_files(self, messages: DataFrame, folder: str) -> None:
        """Append the messages to `folder` in this topic's file format."""
        self._carried(messages).write.save(
            folder, self.format, "append", **self.options
        )

    def published(self, spark: SparkSession, *columns: str) -> DataFrame:
        """Read the given columns of all messages published to a file sink. Text files have only `payload`."""
        if self.format == "text":
            return (
                spark.read.text(self.location)
                .selectExpr("value AS payload")
                .select(*columns)
            )
        return Table(spark, self.location, schema_ddl(*columns)).read().select(*columns)

    def _carried(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.format == "parquet"
            else messages.selectExpr("payload AS value")
        )
