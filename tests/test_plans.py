"""Test the physical plan properties that the jobs rely on at scale."""

import pytest

from cdrwatch.plans.catalog import discover_queries

QUERIES = discover_queries()


def get_query_plan(spark, folder, name, capsys) -> str:
    QUERIES[name](spark, folder).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["kmeans_score", "attach_error", "encode_json", "parse_records"]
)
def test_scoring_avoids_shuffles_python_udfs_and_cross_joins(
    spark, sample_folder, name, capsys
):
    plan = get_query_plan(spark, sample_folder, name, capsys)
    assert not any(
        node in plan for node in (") Exchange", "EvalPython", "NestedLoop", "Cartesian")
    )


def test_each_line_is_split_once(spark, sample_folder, capsys):
    assert (
        get_query_plan(spark, sample_folder, "flag_anomalies", capsys).count("split(")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder, capsys):
    pruned_schema = "ReadSchema: struct<square_id:bigint,time_ms:bigint>"
    assert pruned_schema in get_query_plan(
        spark, sample_folder, "coverage_gaps", capsys
    )
    assert "GreaterThanOrEqual(time_ms" in get_query_plan(
        spark, sample_folder, "planted_spike_recall", capsys
    )
    assert "LessThanOrEqual(time_ms" in get_query_plan(
        spark, sample_folder, "join_scores", capsys
    )


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, sample_folder, capsys):
    assert "row_number(), 20, Partial" in get_query_plan(
        spark, sample_folder, "top_anomalies_per_day", capsys
    )
