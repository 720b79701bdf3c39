"""Tests that results are unchanged when failed tasks are retried and broadcast joins are disabled."""

import subprocess
import sys
from pathlib import Path

import pytest

import cdrwatch
from cdrwatch.llm import queries
from cdrwatch.llm.__main__ import QUERIES, main
from cdrwatch.operators import joins
from tests.helpers import assert_same_rows, session_settings
from tests.test_lost_tasks import with_task_failures


@pytest.fixture(scope="module")
def crowded_folder(spark, sample_folder, tmp_path_factory):
    """Write skewed versions of the smallest sample tables, where a third of the rows duplicate one row under new IDs."""
    folder = tmp_path_factory.mktemp("crowded")
    for name in ("documents", "pages", "embeddings", "conversations"):
        df = queries.read_table(spark, sample_folder, name)
        id_col, *other_cols = df.columns
        duplicates_df = (
            df.orderBy(id_col)
            .limit(1)
            .selectExpr(f"explode(sequence(-{df.count() // 2}L, -1L))", *other_cols)
        )
        df.union(duplicates_df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def normalize_for_comparison(df):
    """Explode whitened vectors and shift them away from 0, so summation order causes only a small relative error."""
    if "whitened" not in df.columns:
        return df
    return df.selectExpr("vec_id", "posexplode(transform(whitened, x -> x + 100))")


@pytest.mark.parametrize("name", QUERIES)
def test_task_retries_and_salted_joins_preserve_results(
    spark, crowded_folder, name, monkeypatch
):
    baseline = normalize_for_comparison(QUERIES[name](spark, crowded_folder)).toArrow()
    read_table = queries.read_table
    monkeypatch.setattr(
        queries, "read_table", lambda *args: with_task_failures(read_table(*args))
    )
    monkeypatch.setattr(joins.join_lookup, "__defaults__", ("inner", -1))
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            normalize_for_comparison(QUERIES[name](spark, crowded_folder)), baseline
        )


def test_cli_writes_query_output(spark, sample_folder, tmp_path):
    main(["scan_licenses", sample_folder, f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        queries.scan_licenses(spark, sample_folder),
    )


def test_workers_do_not_need_package_installed(sample_folder, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(cdrwatch.__file__).parents[1])!r})
from cdrwatch.llm import queries
from cdrwatch.session import build_session
spark = build_session()
spark.conf.set("spark.sql.shuffle.partitions", 2)
for query in (queries.scan_licenses, queries.group_similar_texts):
    query(spark, {sample_folder!r}).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        check=True,
        capture_output=True,
        timeout=600,
    )
