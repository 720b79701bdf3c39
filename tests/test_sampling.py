"""Test that samples follow the expected distributions and are deterministic for a given seed."""

import math

import numpy as np
import pandas as pd
import pytest

from cdrwatch.jobs import exports
from cdrwatch.plans import samples, steps
from cdrwatch.schema import CHANNEL_FEATURES, POINT_FEATURES
from tests.helpers import assert_same_rows, expected_rows


@pytest.fixture(params=["odd_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_resampled(synthetic: pd.DataFrame, real: pd.DataFrame, features):
    """Assert that each feature keeps its real values and marginal distribution, and that columns are uncorrelated."""
    tolerance = 1 / math.sqrt(len(real))
    assert len(synthetic) == len(real)
    for feature in features:
        sampled_values = np.sort(synthetic[feature])
        real_values = np.sort(real[feature])
        assert np.isin(sampled_values, real_values).all()
        rank_shifts = sampled_values.searchsorted(
            real_values, "right"
        ) - real_values.searchsorted(real_values, "right")
        assert np.abs(rank_shifts).max() / len(real) <= 2 * tolerance
    correlations = synthetic.rank().corr().to_numpy()
    assert np.abs(correlations - np.eye(len(correlations))).max() <= 4 * tolerance


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (samples.marginal_resample, CHANNEL_FEATURES),
        (steps.join_sampled_columns, POINT_FEATURES),
    ],
)
def test_marginal_resample(spark, folder, query, features):
    synthetic = query(spark, folder).toPandas()
    assert list(synthetic) == ["row_no", *features] and sorted(
        synthetic.row_no
    ) == list(range(len(synthetic)))
    assert_resampled(synthetic, expected_rows("records", folder), features)


def test_contrast_training_set(spark, folder):
    records = expected_rows("records", folder).set_index("record_id")
    training_set = samples.contrast_training_set(spark, folder).toPandas()
    np.testing.assert_array_equal(
        training_set.total, records.total[training_set.total_from]
    )
    np.testing.assert_array_equal(
        training_set.utc_hour, records.utc_hour[training_set.hour_from]
    )
    real = training_set[training_set.label == 1]
    synthetic = training_set[training_set.label == 0]
    assert (
        sorted(real.total_from) == records.index.tolist()
        and (real.total_from == real.hour_from).all()
    )
    assert_resampled(synthetic[list(POINT_FEATURES)], records, POINT_FEATURES)
    for source_column in ("total_from", "hour_from"):
        assert abs(
            synthetic[source_column].nunique() - (1 - 1 / math.e) * len(records)
        ) <= 1.5 * math.sqrt(len(records))


def test_labelled_channels(spark, odd_folder):
    records = expected_rows("records", odd_folder)
    labelled = steps.label_rows(spark, odd_folder).toPandas()
    columns = ["record_id", *CHANNEL_FEATURES]
    np.testing.assert_array_equal(
        labelled[labelled.label == 1].sort_values("record_id")[columns],
        records[columns],
    )
    assert_resampled(
        labelled[labelled.label == 0][list(CHANNEL_FEATURES)], records, CHANNEL_FEATURES
    )


def test_only_real_activity_varies_by_hour(spark, larger_folder):
    by_label = (
        steps.union_real_synthetic(spark, larger_folder).toPandas().groupby("label")
    )
    assert by_label.n_rows.sum().nunique() == 1
    assert by_label.mean_total.std()[1] > 3 * by_label.mean_total.std()[0]


def test_bootstrap_sample(spark, folder):
    copies = samples.bootstrap_sample(spark, folder).toPandas().copies
    assert abs(copies.sum() - len(copies)) <= 4 * math.sqrt(len(copies))
    for count in range(4):
        poisson_probability = 1 / math.e / math.factorial(count)
        assert (copies == count).mean() == pytest.approx(
            poisson_probability, abs=2 / math.sqrt(len(copies))
        )


def test_written_sample_matches_bootstrap_counts(spark, odd, tmp_path):
    sample_df = exports.write_bootstrap_sample(
        odd.table("cdr_records"), f"{tmp_path}/sample", fraction=1.5, seed=3
    )
    written_df = spark.read.parquet(f"{tmp_path}/sample")
    assert written_df.columns == odd.table("cdr_records").columns
    expected_df = sample_df.where("copies > 0").selectExpr(
        "record_id", "bigint(copies) AS count"
    )
    assert_same_rows(written_df.groupBy("record_id").count(), expected_df)
