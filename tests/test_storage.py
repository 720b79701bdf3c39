"""Test that jobs are idempotent, order-independent and recoverable, and leave unrelated data intact."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cdrwatch.jobs import exports, intake
from cdrwatch.operators import quality
from cdrwatch.operators.joins import join_lookup
from cdrwatch.plans import archive, archive_sql, results_sql
from cdrwatch.schema import DAY_MS, KEY_FIELDS, schema_ddl
from cdrwatch.sources.scratch import (
    create_local_df,
    get_shared_folder,
    temporary_folder,
)
from cdrwatch.sources.table import Table
from cdrwatch.sources.warehouse import SCHEMAS
from tests.helpers import assert_same_rows, run_sql

COUNTS_SCHEMA = "key int, n bigint, batch_id bigint, part int"


def add(stored, new):
    return stored.unionByName(new).groupBy("key", "part").agg(F.sum("n").alias("n"))


def make_counts_df(spark, *keys):
    return create_local_df(
        spark, [(key, 1, key % 2) for key in keys], "key int, n bigint, part int"
    )


def test_merge_recovers_from_interrupted_partition_replacement(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, ("part",))
    table.merge_batch(make_counts_df(spark, 1, 2, 3), 0, add)

    def clear_partition_and_interrupt(self, df):
        for file in Path(self.path, "part=1").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace_partitions", clear_partition_and_interrupt)
        table.merge_batch(make_counts_df(spark, 1, 2), 1, add)
    table.merge_batch(make_counts_df(spark, 1, 2), 1, add)
    table.merge_batch(make_counts_df(spark, 2), 2, add)
    assert dict(table.read().select("key", "n").collect()) == {1: 2, 2: 3, 3: 1}


def test_replayed_batch_skips_already_merged_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, ("part",))
    table.merge_batch(make_counts_df(spark, 1), 0, add)
    table.merge_batch(make_counts_df(spark, 1, 2), 0, add)
    assert dict(table.read().select("key", "n").collect()) == {1: 1, 2: 1}


def test_merge_and_upsert_write_one_file_per_small_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, ("part",))
    for batch_id in range(2):
        table.merge_batch(make_counts_df(spark, *range(100)), batch_id, add)
    assert len(table.read().inputFiles()) == 2
    table.upsert(
        make_counts_df(spark, *range(50)).withColumn("batch_id", expr("2L")), ["key"]
    )
    assert len(table.read().inputFiles()) == 2
    assert dict(table.read().groupBy("n").count().collect()) == {1: 50, 2: 50}


def test_load_files_is_idempotent(spark, odd, tmp_path):
    lines_df = odd.table("cdr_lines")
    table_path = f"{tmp_path}/table"
    rejects_path = f"{tmp_path}/rejects"
    intake.load_files(
        lines_df.where("line_id % 2 = 0 AND file_name LIKE '%01.txt'"),
        table_path,
        rejects_path,
    )
    for _ in range(2):
        loaded_df = intake.load_files(lines_df, table_path, rejects_path)
    expected = run_sql(archive_sql.LOAD_CDR_FILES, odd.folder)
    assert_same_rows(loaded_df.select(*expected.column_names), expected)
    assert len(list(Path(table_path).glob("utc_date=*"))) == len(
        expected["utc_date"].unique()
    )
    rejected_df = (
        spark.read.parquet(rejects_path)
        .where("reason IS NOT NULL")
        .select(*lines_df.columns)
    )
    assert_same_rows(rejected_df, lines_df.join(loaded_df, "line_id", "left_anti"))


def test_merge_files_is_order_independent_and_idempotent(odd, tmp_path):
    lines_df = odd.table("cdr_lines")
    table_path = f"{tmp_path}/table"
    for day in ("03", "01", "02", "03", "01"):
        intake.merge_archive(odd.table("cdr_records"), table_path)
        merged_df = intake.merge_files(
            lines_df.where(f"file_name LIKE 'cdr-2024-04-{day}%'"),
            table_path,
            f"{tmp_path}/rejects",
        )
    assert_same_rows(merged_df, run_sql(archive_sql.MERGE_CORRECTED_FILES, odd.folder))


def test_corrected_file_replaces_all_its_rows_and_rejects(spark, tmp_path):
    def load_file(file_name, *timestamps):
        lines = [
            (line_id, file_name, f"1\t{time_ms}\t1\t\t\t\t\t")
            for line_id, time_ms in enumerate(timestamps)
        ]
        loaded_df = intake.load_files(
            create_local_df(spark, lines, SCHEMAS["cdr_lines"]),
            f"{tmp_path}/table",
            rejects_path,
        )
        return sorted(loaded_df.select("file_name", "line_id", "time_ms").collect())

    rejects_path = f"{tmp_path}/rejects"
    load_file("other", DAY_MS, "bad")
    load_file("a: 100%", 0, "bad", DAY_MS)
    assert load_file("a: 100%", 0, 1, 2) == [
        *(("a: 100%", i, i) for i in range(3)),
        ("other", 0, DAY_MS),
    ]
    assert spark.read.parquet(rejects_path).select(
        "file_name", "line_id"
    ).collect() == [("other", 1)]


def test_duplicate_file_name_from_another_folder_is_rejected(spark, tmp_path):
    for folder in ("north", "south"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "cdr.txt").write_text("1\t0\t1\t\t\t\t\t\n")
    for _ in range(2):
        assert (
            intake.read_source_files(
                spark, f"{tmp_path}/north", f"{tmp_path}/table"
            ).count()
            == 1
        )
    for source_glob, table_name in (("south", "table"), ("*th", "new")):
        with pytest.raises(ValueError, match="same name"):
            intake.read_source_files(
                spark, f"{tmp_path}/{source_glob}", f"{tmp_path}/{table_name}"
            )


def test_archive_can_be_merged_after_files(spark, odd, tmp_path):
    lines_df = odd.table("cdr_lines")
    table_path = f"{tmp_path}/table"
    intake.merge_files(lines_df, table_path, f"{tmp_path}/rejects")
    intake.merge_archive(odd.table("cdr_records"), table_path)
    merged_df = intake.merge_files(lines_df.limit(0), table_path, f"{tmp_path}/rejects")
    assert_same_rows(merged_df, run_sql(archive_sql.MERGE_CORRECTED_FILES, odd.folder))


def test_merge_into_new_table_caches_only_parsed_lines(spark, odd, monkeypatch):
    df_class = type(spark.range(0))
    cached_columns = []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: cached_columns.append(df.columns) or original_persist(df),
    )
    merged_df = archive.merge_corrected_files(spark, odd.folder)
    assert_same_rows(merged_df, run_sql(archive_sql.MERGE_CORRECTED_FILES, odd.folder))
    assert len(cached_columns) == 1 and "reason" in cached_columns[0]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_lookup_contains_only_keys_with_multiple_sources(
    spark, monkeypatch, max_broadcast_rows
):
    def spy_join_lookup(df, lookup_df, keys, how):
        lookup_square_ids.extend(row.square_id for row in lookup_df.collect())
        return join_lookup(df, lookup_df, keys, how, max_broadcast_rows)

    lookup_square_ids = []
    monkeypatch.setattr(quality, "join_lookup", spy_join_lookup)
    latest_rows = [
        (None, 1),
        (None, 1),
        ("a", 2),
        ("a", 2),
        ("", 3),
        ("b", 4),
        ("b", 4),
        ("b", 5),
    ]
    superseded_rows = [(None, 3), ("a", 4), (None, 5), ("a", 5)]
    df = create_local_df(
        spark,
        [(*row, 0, 39) for row in latest_rows + superseded_rows],
        schema_ddl("file_name", *KEY_FIELDS),
    )
    assert (
        quality.keep_latest_source(df)
        .orderBy("square_id")
        .select("file_name", "square_id")
        .collect()
        == latest_rows
    )
    assert sorted(lookup_square_ids) == [3, 4, 5]


def test_null_key_rows_are_dropped_unless_from_archive(spark):
    keys = [(None, 0, 39), (1, None, 39), (1, 0, None)] * 2
    df = create_local_df(
        spark,
        [(name, *key) for name in (None, "a", "b") for key in keys],
        schema_ddl("file_name", *KEY_FIELDS),
    )
    assert_same_rows(quality.keep_latest_source(df), df.where("file_name IS NULL"))
    assert quality.keep_latest_source(df.where("file_name = 'a'")).isEmpty()
    assert quality.keep_latest_source(df.limit(0)).isEmpty()


def test_has_partitions_includes_staged_data_once_ready(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, ("part",))
    make_counts_df(spark, 1).write.parquet(f"{tmp_path}/_staged/merge/rows")
    assert not table.has_partitions()
    (tmp_path / "_staged/merge/ready").write_text("[]")
    assert table.has_partitions() and table.read().count() == 1


def test_rescoring_overwrites_only_the_affected_date_partition(odd, tmp_path):
    records_df = odd.table("cdr_records")
    path = f"{tmp_path}/scored"
    before = exports.score_archive(records_df, odd.model, path).toPandas()
    one_day_df = records_df.where("time_ms div 86400000 = unix_date(DATE '2024-03-23')")
    after = exports.score_archive(
        one_day_df, odd.model.with_threshold(-1.0), path
    ).toPandas()
    assert sorted(after.record_id) == sorted(before.record_id)
    expected_anomaly_mask = before.is_anomaly | (
        before.utc_date.astype(str) == "2024-03-23"
    )
    assert set(after.record_id[after.is_anomaly]) == set(
        before.record_id[expected_anomaly_mask]
    )


def test_append_new_results_skips_existing_results(odd, tmp_path):
    messages_df = odd.table("result_messages")
    path = f"{tmp_path}/results"
    for batch_df in (messages_df.where("result_id < 300"), messages_df, messages_df):
        stored_df = exports.append_new_results(batch_df, path)
    assert_same_rows(stored_df, run_sql(results_sql.DECODE_RESULTS, odd.folder))


def test_map_features_are_written_one_per_line(spark, odd, tmp_path):
    features_df = exports.export_map_features(
        odd.table("result_messages"), odd.table("grid_squares"), f"{tmp_path}/map"
    )
    assert_same_rows(
        spark.read.text(f"{tmp_path}/map").toDF("feature"),
        features_df.select("feature"),
    )


def test_existing_output_folder_is_not_overwritten(odd, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        exports.deduplicate_archive(odd.table("cdr_records"), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_temporary_folder_is_created_in_shared_folder_and_cleanup_keeps_parent(spark):
    with temporary_folder(spark, "test") as folder:
        local_path = Path(folder.removeprefix("file:"))
        assert folder.startswith(get_shared_folder(spark)) and local_path.is_dir()
    assert not local_path.exists() and local_path.parent.is_dir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
