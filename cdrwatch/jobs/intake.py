"""Ingestion jobs that validate raw lines and load them into the archive."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cdrwatch.functions.clock import utc_date
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.features import (
    fill_missing,
    filter_usable_records,
    with_point_features,
)
from cdrwatch.operators.numbering import number_rows
from cdrwatch.operators.quality import keep_latest_source
from cdrwatch.schema import FIELDS, schema_ddl
from cdrwatch.sources.files import Files
from cdrwatch.sources.lines import collect_file_names, parse_lines, read_line_files
from cdrwatch.sources.scratch import cached, create_local_df
from cdrwatch.sources.table import Table

LINE_KEY = ("file_name", "line_id")


@contextmanager
def accepted_lines(
    parsed: DataFrame, columns: Sequence[str], rejects_path: str
) -> Iterator[DataFrame]:
    """Write invalid lines to a rejects table, and yield the line key and `columns` of the valid lines.

    The input is cached so lines are parsed only once. Rejects are partitioned by file, so a rerun replaces
    a file's previous rejects, or clears them if it no longer has any.
    """
    projected = parsed.selectExpr(
        *LINE_KEY,
        *columns,
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )
    with cached(projected):
        rejects = projected.filter("reason IS NOT NULL").select(
            "line_id", "line_text", "reason", "file_name"
        )
        Table.like(rejects, rejects_path, "file_name").replace_owned(
            rejects, projected.select("file_name")
        )
        yield projected.filter("reason IS NULL").select(*LINE_KEY, *columns)


def read_source_files(spark: SparkSession, pattern: str, table_path: str) -> DataFrame:
    """Read the lines of text files to be loaded into a table, and record their paths in its manifest.

    The table identifies files by name only, so the same name at a different path raises `ValueError`: one file
    would overwrite or be mistaken for the other. A corrected file can be read again from the same path.
    """
    manifest = Table(
        spark, f"{table_path}/_files/paths", "file_name string, path string"
    )
    paths = spark.read.text(pattern).inputFiles()
    incoming = create_local_df(
        spark,
        ((unquote(path.rpartition("/")[2]), path) for path in paths),
        manifest.schema,
    )
    by_name = (
        incoming.union(manifest.read())
        .groupBy("file_name")
        .agg(*aliased_columns(first="min(path)", last="max(path)"))
    )
    if conflict := by_name.filter("first != last").first():
        raise ValueError(
            f"{conflict.first} and {conflict.last} have the same name; rename one of them"
        )
    manifest.append(incoming.subtract(manifest.read()).coalesce(1))
    return read_line_files(spark, pattern)


def parse_line_points(lines: DataFrame) -> DataFrame:
    """Parse lines, fill missing values and add point features to the valid ones. Invalid lines are retained."""
    return with_point_features(fill_missing(parse_lines(lines)))


def load_files(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Load the valid lines into a typed table partitioned by UTC date and file, and return that table.

    Empty fields stay null. Reloading a file, changed or not, replaces all its rows and rejects.
    """
    with accepted_lines(parse_lines(lines), FIELDS, rejects_path) as valid:
        records = valid.withColumn("utc_date", utc_date())
        table = Table.like(records, table_path, "utc_date", "file_name")
        table.replace_owned(records, lines.select("file_name"))
    return table.read()


def archive_files(lines: DataFrame, archive_path: str, rejects_path: str) -> int:
    """Append the valid lines that aren't in the archive yet, and return the number added.

    Record ids continue from the archive's maximum, ordered by file name and line.
    """
    table = Table(
        lines.sparkSession, archive_path, schema_ddl("record_id", *FIELDS, *LINE_KEY)
    )
    (next_id,) = table.read().selectExpr("coalesce(max(record_id) + 1, 0)").first()
    with accepted_lines(parse_lines(lines), FIELDS, rejects_path) as valid:
        loaded = table.read().filter(col("file_name").isin(collect_file_names(valid)))
        records, n_added = number_rows(
            valid.join(loaded, list(LINE_KEY), "left_anti"),
            LINE_KEY,
            "record_id",
            next_id,
        )
    table.append(records.select(*table.columns))
    return n_added


def get_merged_table(spark: SparkSession, path: str) -> Table:
    """Return the table that combines the archive with merged files. Archived rows have a null `file_name`."""
    return Table(
        spark,
        path,
        schema_ddl("file_name", "origin_id", *FIELDS, "utc_date"),
        ("utc_date",),
    )


def merge_archive(records: DataFrame, table_path: str) -> None:
    """Merge the usable archived records into the table as its oldest source, unless an earlier run has done so."""
    spark = records.sparkSession
    fs = Files(spark)
    marker_path = f"{table_path}/_archive_stored"
    if not fs.exists(marker_path):
        usable = filter_usable_records(records).selectExpr(
            "string(NULL) AS file_name", "record_id AS origin_id", *FIELDS
        )
        table = get_merged_table(spark, table_path)
        incoming = usable.withColumn("utc_date", utc_date())
        if table.has_partitions():
            table.merge(
                incoming,
                lambda target, source: keep_latest_source(
                    target.filter("file_name IS NOT NULL").unionByName(source)
                ),
            )
        else:
            # The table is empty, so no newer rows can supersede the archive and it can be written without a merge.
            table.replace_partitions(incoming)
        fs.write_text(marker_path, "")


def merge_files(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Upsert daily files into the table, rewriting only the affected date partitions, and return the table.

    Each (square, time, country) key keeps all rows from its latest source: the greatest file name, or the
    archive if no file contains the key. Merges are idempotent and order-independent.
    """
    table = get_merged_table(lines.sparkSession, table_path)
    with accepted_lines(
        fill_missing(parse_lines(lines)), FIELDS, rejects_path
    ) as valid:
        incoming = valid.withColumnRenamed("line_id", "origin_id").withColumn(
            "utc_date", utc_date()
        )
        from_other_source = isnull("file_name") | ~col("file_name").isin(
            collect_file_names(valid)
        )
        table.merge(
            incoming,
            lambda target, source: keep_latest_source(
                target.filter(from_other_source).unionByName(source)
            ),
            from_cache=True,
        )
    return table.read().selectExpr(
        "coalesce(file_name, 'archive') AS origin", "origin_id", *FIELDS
    )
