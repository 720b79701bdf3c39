"""Tests for result JSON payloads, GeoJSON features and placeholder coordinates."""

import json

import numpy as np
import pandas as pd
import pytest

from cdrwatch.functions.numbers import round_significant
from cdrwatch.operators.dashboard import Placeholders
from cdrwatch.plans import live, results, steps
from cdrwatch.schema import ACTIVITIES, FIELDS
from cdrwatch.sources.scratch import create_local_df
from tests.helpers import expected_rows, run_sql


def to_result_dicts(scored: pd.DataFrame) -> list[dict]:
    return (
        scored[[*FIELDS, "error", "is_anomaly"]]
        .rename(columns={"time_ms": "time"})
        .to_dict("records")
    )


def test_live_scores_and_json_payloads(spark, odd_folder):
    expected = expected_rows("live", odd_folder)
    actual = (
        live.score_live_stream(spark, odd_folder).toPandas().sort_values("message_id")
    )
    assert actual.message_id.tolist() == expected.message_id.tolist()
    assert (
        to_result_dicts(actual)
        == [json.loads(payload) for payload in actual.result_json]
        == to_result_dicts(expected)
    )


def test_archive_json_payloads(spark, odd_folder):
    rows = steps.encode_json(spark, odd_folder).orderBy("record_id").collect()
    assert [json.loads(row.payload) for row in rows] == to_result_dicts(
        expected_rows("scored", odd_folder)
    )


@pytest.mark.parametrize(
    ("query", "source", "key"),
    [
        (results.map_features, "results", "result_id"),
        (steps.geojson_features, "scored", "record_id"),
    ],
)
def test_geojson_features(spark, odd_folder, query, source, key):
    grid = run_sql(
        "SELECT * FROM grid_squares WHERE isfinite(lat) AND isfinite(lon)", odd_folder
    ).to_pandas()
    expected = (
        expected_rows(source, odd_folder).merge(grid, on="square_id").sort_values(key)
    )
    rows = query(spark, odd_folder).orderBy(key).collect()
    colors = np.where(expected.is_anomaly, "#ef0404", "#007cbf")
    assert [row[:5] for row in rows] == list(
        zip(expected[key], expected.square_id, expected.lat, expected.lon, colors)
    )
    for row in rows:
        assert json.loads(row.feature) == {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [row.lon, row.lat]},
            "properties": {key: row[key], "color": row.color},
        }


def assert_valid_coordinates(actual: pd.DataFrame):
    coordinates_by_pool = {
        "wide": {(-30.5 - n, 140.25 + n) for n in range(4)},
        "city": {(float(f"-33.{n}"), float(f"151.{n}")) for n in range(1, 6)},
    }
    assert actual.seq.tolist() == list(range(len(actual)))
    assert actual.pool.tolist() == ["wide"] * 39 + ["city"] * (len(actual) - 39)
    assert all(
        (row.lat, row.lon) in coordinates_by_pool[row.pool]
        for row in actual.itertuples()
    )
    assert actual.groupby(["pool", "square_id"], dropna=False).lat.nunique().max() == 1


def test_dashboard_feed(spark, odd_folder):
    messages = run_sql(
        "SELECT result_id FROM result_messages ORDER BY result_id", odd_folder
    ).to_pandas()
    columns = ["result_id", "square_id", "time_ms", *ACTIVITIES, "is_anomaly"]
    actual = (
        live.dashboard_feed(spark, odd_folder)
        .toPandas()
        .sort_values("seq", ignore_index=True)
    )
    assert list(actual) == ["seq", *columns, "pool", "lat", "lon"]
    pd.testing.assert_frame_equal(
        actual[columns], messages.merge(expected_rows("results", odd_folder))[columns]
    )
    assert_valid_coordinates(actual)


def test_archive_placeholder_coordinates(spark, odd_folder):
    actual = (
        steps.enrich_location(spark, odd_folder).toPandas().sort_values("record_id")
    )
    assert_valid_coordinates(actual)


def test_placeholders_are_uniformly_distributed_and_null_for_empty_pool(spark):
    coordinates_df = spark.range(10).selectExpr(
        "'city' AS pool", "3 * id AS line_no", "double(id) AS lat", "0D AS lon"
    )
    located_df = Placeholders.load(coordinates_df).locate(
        spark.range(20_039).selectExpr("id AS seq", "10 * id AS square_id")
    )
    counts = dict(located_df.groupBy("lat").count().collect())
    assert counts.pop(None) == 39
    assert list(counts.values()) == pytest.approx([2_000] * 10, rel=0.1)


def test_rounds_to_three_significant_digits(spark):
    cases = {
        0.3125: 0.313,
        -0.3125: -0.313,
        1245.0: 1250.0,
        0.0: 0.0,
        1.005: 1.01,
        999.5: 1000.0,
        1.2349e-300: 1.23e-300,
        None: None,
    }
    rounded_df = create_local_df(spark, zip(cases), "x double").select(
        "x", round_significant("x")
    )
    assert dict(rounded_df.collect()) == cases
