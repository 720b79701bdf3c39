"""Partitioned Parquet tables with idempotent writes, so jobs can rerun without losing or duplicating rows."""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import cached, collect_bounded

MAX_TOUCHED_PARTITIONS = 100_000
# Spark's encoding of partition values in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A single-writer table stored as a plain Parquet folder, readable by any Parquet reader.

    Merges operate on the first partition column, which must hold dates or integers. They look up
    partitions by path instead of listing the table, so their cost doesn't grow with its history.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, df: DataFrame, path: str, *partition_by: str) -> "Table":
        """Return a table at `path` with the same schema as `df`."""
        return cls(df.sparkSession, path, df.schema, partition_by)

    @property
    def columns(self) -> list[str]:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).names

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table doesn't exist yet."""
        return self._read([self.path] if Files(self.spark).exists(self.path) else [])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read partitions by value of the first partition column, or by tuple of the leading partition columns."""
        return self._read(self._stored_folders(values))

    def read_last_before(self, upper_bound: int) -> DataFrame:
        """Read the highest partition below `upper_bound`. Assumes partitions are numbered from 0."""
        candidates = (
            self._stored_folders([partition])
            for partition in reversed(range(upper_bound))
        )
        return self._read(next(filter(None, candidates), []))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct values of the first partition column in `df`, as strings."""
        values_df = df.selectExpr(f"string({self.partition_by[0]})").distinct()
        return [
            row[0]
            for row in collect_bounded(
                values_df, MAX_TOUCHED_PARTITIONS, "partitions to change"
            )
        ]

    def has_partitions(self) -> bool:
        """Finish any interrupted merge, then return whether the table has any partitions."""
        self._finish_interrupted_merge()
        return any(
            name.startswith(f"{self.partition_by[0]}=")
            for name in Files(self.spark).names(self.path)
        )

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def replace_owned(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `df`. The columns of `keys_df` must be partition columns.

        Matching partitions that have no rows in `df` are truncated first.
        """
        if Files(self.spark).exists(self.path):
            matched = (
                self.read()
                .select(*self.partition_by)
                .distinct()
                .join(keys_df.distinct(), keys_df.columns, "semi")
            )
            stale = matched.select(*self.partition_by).subtract(
                df.select(*self.partition_by)
            )
            self._empty(
                map(
                    tuple,
                    collect_bounded(
                        stale, MAX_TOUCHED_PARTITIONS, "partitions to empty"
                    ),
                )
            )
        self.replace_partitions(df)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        *,
        from_cache: bool = False,
    ) -> list[str | None]:
        """Rewrite the affected partitions as `merge_fn(existing_df, changes_df)` and return their partition values.

        Spark overwrites a partition by deleting it and moving the new one in, which isn't atomic. The merged
        rows are therefore staged first, and an interrupted merge is finished by the next one.
        `changes_df` is read several times, so it is cached unless `from_cache` indicates that it already is.
        """
        self._finish_interrupted_merge()
        with nullcontext() if from_cache else cached(changes_df):
            affected_partitions = self.partitions_of(changes_df)
            if existing_folders := self._stored_folders(affected_partitions):
                self._stage_and_publish(
                    merge_fn(self._read(existing_folders), changes_df)
                )
            elif affected_partitions:
                self.replace_partitions(merge_fn(self._read([]), changes_df))
        return affected_partitions

    def rework_batch(
        self, partitions: Sequence[str | None], batch_id: int, transform_fn: Callable
    ) -> None:
        """Rewrite the given partitions with `transform_fn` exactly once per batch. Rows may move between them."""
        self._finish_interrupted_merge()
        existing_df = self.read_partitions(partitions)
        if existing_df.filter(f"batch_id >= {batch_id}").isEmpty():
            updated_df = transform_fn(existing_df.drop("batch_id")).withColumn(
                "batch_id", expr(f"{batch_id}L")
            )
            self._stage_and_publish(self._in_few_files(updated_df), partitions)

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the changes, replacing existing rows with the same keys. This operation is idempotent."""

        def replace_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self._in_few_files(
                existing_df.join(new_df, list(keys), "left_anti").unionByName(new_df)
            )

        self.merge(changes_df, replace_rows)

    def merge_batch(
        self, changes_df: DataFrame, batch_id: int, merge_fn: MergeFunction
    ) -> list[str | None]:
        """Merge a micro-batch exactly once, for a `merge_fn` that accumulates into the existing rows.

        The table's `batch_id` column records the last batch merged into each partition, so a replayed
        batch skips the partitions that it has already updated.
        """
        partition_col = self.partition_by[0]

        def merge_once(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            # Safe to broadcast: at most one row per affected partition, and that count has been checked.
            applied_df = (
                existing_df.filter(f"batch_id >= {batch_id}")
                .select(partition_col)
                .distinct()
            )
            pending_df = new_df.join(broadcast(applied_df), partition_col, "left_anti")
            merged_df = merge_fn(existing_df.drop("batch_id"), pending_df)
            return self._in_few_files(
                merged_df.withColumn("batch_id", expr(f"{batch_id}L"))
            )

        return self.merge(changes_df, merge_once)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition so tasks don't each write a file to every partition. Large partitions are split."""
        return df.hint("rebalance", *self.partition_by)

    def _stored_folders(self, values: Iterable[object]) -> list[str]:
        def format_folder_name(column: str, value: object) -> str:
            text = NULL_PARTITION if value in (None, "") else str(value)
            return f"{column}={PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', text)}"

        partition_keys = (
            value if isinstance(value, tuple) else (value,) for value in values
        )
        folders = {
            "/".join([self.path, *map(format_folder_name, self.partition_by, key)])
            for key in partition_keys
        }
        return sorted(filter(Files(self.spark).exists, folders))

    def _empty(self, values: Iterable[object]) -> None:
        """Truncate the given partitions, which the dynamic overwrite in `replace_partitions` can't do."""
        for folder in self._stored_folders(values):
            self._read([]).drop(*self.partition_by).write.parquet(folder, "overwrite")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*folders)

    def _stage_and_publish(
        self, df: DataFrame, source_partitions: Sequence[str | None] = ()
    ) -> None:
        fs = Files(self.spark)
        staging_folder = fs.new_folder(f"{self.path}/_staged", "merge")
        df.write.parquet(f"{staging_folder.path}/rows")
        fs.write_text(f"{staging_folder.path}/ready", json.dumps(source_partitions))
        self._publish(fs, staging_folder.path)
        staging_folder.remove()

    def _publish(self, fs: Files, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        self.replace_partitions(staged_df)
        if source_partitions := json.loads(
            fs.read_text(f"{staging_path}/ready") or "[]"
        ):
            self._empty(set(source_partitions) - set(self.partitions_of(staged_df)))
        fs.write_text(f"{staging_path}/published", "")

    def _finish_interrupted_merge(self) -> None:
        fs = Files(self.spark)
        for name in fs.names(f"{self.path}/_staged"):
            staging_path = f"{self.path}/_staged/{name}"
            markers = fs.names(staging_path)
            if "ready" in markers and "published" not in markers:
                self._publish(fs, staging_path)
