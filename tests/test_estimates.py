"""Tests that approximate aggregations stay within tolerance of the exact values."""

import math

import numpy as np
import pandas as pd
import pytest

from cdrwatch.operators import anomalies
from cdrwatch.plans import review, tuning
from tests.helpers import assert_same_rows, expected_rows


@pytest.fixture(params=["odd_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_hourly_error_quantiles(spark, folder):
    errors_by_hour = dict(
        list(expected_rows("scored", folder).groupby("utc_hour").error)
    )
    rows = tuning.approx_error_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (hour, level_bp)
        for hour in errors_by_hour
        for level_bp in (5_000, 9_000, 9_900, 9_990)
    ]
    for hour, level_bp, n_records, estimate in rows:
        errors = errors_by_hour[hour]
        quantile = level_bp / 10_000
        assert n_records == len(errors)
        assert (errors < estimate).sum() <= (quantile + 0.0002) * n_records + 1
        assert (errors <= estimate).sum() >= (quantile - 0.0002) * n_records - 1


def test_distinct_counts_are_exact_at_low_cardinality(spark, folder):
    scored = expected_rows("scored", folder)
    flagged = scored[scored.is_anomaly]
    expected = [
        (
            date,
            len(group),
            group.square_id.nunique(),
            len(group.groupby(["square_id", "country"])),
            group[group.is_anomaly].square_id.nunique(),
            flagged[
                flagged.utc_date.between(date - pd.Timedelta(days=6), date)
            ].square_id.nunique(),
        )
        for date, group in scored.groupby("utc_date")
    ]
    assert (
        sorted(map(tuple, review.approx_distinct_squares(spark, folder).collect()))
        == expected
    )


def test_distinct_counts_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    columns = (
        "date_add(DATE '2024-03-01', int(id % 2)) AS utc_date",
        "id AS square_id",
        "28 AS country",
        "true AS is_anomaly",
    )
    scored_df = spark.range(400_000).selectExpr(*columns)
    estimates_df = anomalies.estimate_distinct_counts(scored_df).drop("n_records")
    second_day = estimates_df.where("utc_date = '2024-03-02'").first()
    assert second_day[1:] == pytest.approx(
        (200_000, 200_000, 200_000, 400_000), rel=0.03
    )
    duplicated_df = scored_df.union(scored_df.where("square_id % 3 = 0")).repartition(3)
    assert_same_rows(
        anomalies.estimate_distinct_counts(duplicated_df).drop("n_records"),
        estimates_df,
    )


def test_bootstrap_intervals_match_normal_approximation(spark, folder):
    daily_counts = (
        expected_rows("scored", folder)
        .groupby("utc_date")
        .is_anomaly.agg(["size", "sum"])
    )
    intervals_df = review.bootstrap_anomaly_rate(spark, folder)
    actual = intervals_df.toPandas().sort_values("utc_date")
    np.testing.assert_array_equal(actual[["n_records", "n_flagged"]], daily_counts)
    for row in actual.itertuples():
        std_error = math.sqrt(row.flag_rate * (1 - row.flag_rate) / row.n_records)
        expected = (row.flag_rate - 1.96 * std_error, row.flag_rate + 1.96 * std_error)
        assert (row.rate_low, row.rate_high) == pytest.approx(
            expected, abs=std_error + 2 / row.n_records
        )
        assert row.n_flagged or row.rate_high == 0
    assert_same_rows(review.bootstrap_anomaly_rate(spark, folder), intervals_df)
