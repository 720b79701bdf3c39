"""Schemas and readers for the warehouse tables, stored in a single folder as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.schema import FIELDS, schema_ddl

SCHEMAS = {
    "cdr_records": schema_ddl("record_id", *FIELDS),
    "cdr_lines": "line_id bigint, file_name string, line_text string",
    "cdr_messages": "message_id bigint, arrived_at timestamp, message_key string, payload string",
    "result_messages": "result_id bigint, published_at timestamp, payload string",
    "grid_squares": "square_id bigint, grid_x int, grid_y int, lat double, lon double, district string",
    "coordinate_lines": "pool string, line_no int, line_text string",
    "kmeans_models": "model_name string, valid_from timestamp, threshold double",
    "model_centres": "model_name string, cluster_no int, centre_total double, centre_hour double",
    "forest_nodes": "tree_no int, node_no bigint, feature string, split_at double, vote int",
}

MAX_BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables, each stored as a single Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with only its declared columns, dropping any extra data or partition columns."""
        columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self.path(name))
            .selectExpr(*columns)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with size-limited micro-batches. File order is not guaranteed."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
        )
        # The file source requires a folder or a glob pattern; this glob also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
