"""Compare every query that has a reference SQL implementation with its result in DuckDB."""

import importlib
import importlib.util

import pytest

from cdrwatch.plans.catalog import discover_queries
from tests.helpers import assert_same_rows, run_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_folder, name):
    expected = run_sql(get_reference_sql(name), odd_folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_folder), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_folder, name):
    assert_same_rows(
        QUERIES[name](spark, sample_folder),
        run_sql(get_reference_sql(name), sample_folder),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input(spark, empty_folder, name):
    actual = QUERIES[name](spark, empty_folder).toArrow()
    if get_reference_sql(name):
        assert_same_rows(actual, run_sql(get_reference_sql(name), empty_folder))
    else:
        n_centres = run_sql("SELECT * FROM model_centres", empty_folder).num_rows
        assert actual.num_rows == {
            "kmeans_elbow": 5,
            "export_kmeans_models": n_centres,
        }.get(name, 0)
