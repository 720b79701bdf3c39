"""Tests that DistanceModel scores match a brute-force nearest-centre search."""

import numpy as np
import pyarrow as pa
import pytest

from cdrwatch.functions.numbers import array_distance_sql
from cdrwatch.operators.distance import DistanceModel, score_by_model
from cdrwatch.operators.features import with_point_features
from cdrwatch.schema import CHANNEL_FEATURES
from cdrwatch.sources.scratch import create_local_df
from cdrwatch.streaming import scoring
from cdrwatch.streaming.runs import Run, await_queries
from cdrwatch.streaming.topics import Topic
from tests.helpers import brute_force_nearest, expected_rows

RNG = np.random.default_rng(5)
CENTRES = {
    "typical": np.column_stack([RNG.lognormal(4, 1.5, 100), RNG.uniform(0, 23, 100)]),
    "lattice with ties": RNG.integers(0, 12, (60, 2)) * 2.0,
    "one": [(3.0, 4.0)],
    "all alike": [(3.0, 4.0)] * 40,
    "one column": [(8.0, hour) for hour in range(24)],
    "far and crowded": np.column_stack(
        [1e9 + RNG.integers(0, 50, 80), RNG.integers(0, 24, 80)]
    ),
    "negative and huge": [(-4e9, 0.0), (-1.0, 30.0), (0.0, -5.0), (1e12, 12.0)],
    "too many for a shortlist": np.column_stack(
        [RNG.uniform(0, 500, 4_500), RNG.uniform(0, 23, 4_500)]
    ),
}


def make_boundary_points(centres) -> np.ndarray:
    """Return points for every hour at the centres' totals, their midpoints, adjacent values and extremes."""
    totals = np.asarray(centres, dtype=float)[:120, 0]
    midpoints = (totals + np.roll(totals, 1)) / 2
    totals = np.unique(
        [
            *totals,
            *midpoints,
            *(totals + 1),
            *np.nextafter(midpoints, np.inf),
            0.0,
            -5e9,
            5e9,
        ]
    )
    return np.array([(total, hour) for total in [*totals, -0.0] for hour in range(24)])


def make_points_df(spark, points, **extra_columns):
    data = {
        "place": np.arange(len(points)),
        "total": points[:, 0],
        "utc_hour": points[:, 1].astype(np.int32),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(data))


@pytest.mark.parametrize("name", CENTRES)
def test_scores_match_brute_force(spark, name):
    points = make_boundary_points(CENTRES[name])
    scored = (
        DistanceModel.from_centres(CENTRES[name])
        .score(make_points_df(spark, points))
        .toPandas()
        .sort_values("place")
    )
    cluster_nos, errors = brute_force_nearest(points, CENTRES[name])
    np.testing.assert_array_equal(scored.cluster_no, cluster_nos)
    np.testing.assert_array_equal(scored.error, errors)


@pytest.mark.parametrize("n_models", [3, 70])
def test_scores_each_row_with_its_assigned_model(spark, n_models):
    models = {
        3 * n
        - 2: DistanceModel.from_centres(
            RNG.integers(0, 24, (2 + n % 5, 2)), threshold=n
        )
        for n in range(n_models)
    }
    points = RNG.integers(0, 24, (2_000, 2)).astype(float)
    model_nos = pa.array([*RNG.choice(list(models), 1_998), 999, None], pa.int64())
    rows = score_by_model(
        make_points_df(spark, points, model_no=model_nos), models
    ).collect()
    assert len(rows) == len(points)
    for row in rows:
        expected = (None, None, None, False)
        if model := models.get(row.model_no):
            (cluster_no,), (error,) = brute_force_nearest(
                [points[row.place]], model.centres
            )
            expected = (cluster_no, error, model.threshold, error > model.threshold)
        assert (row.cluster_no, row.error, row.threshold, row.is_anomaly) == expected


HIGH_DIM_CENTRES = {
    "heavy tails": RNG.lognormal(0, 2, (100, 6)),
    "lattice with ties": RNG.integers(0, 3, (120, 4)) * 2.0,
    "more than the tree has leaves": RNG.normal(size=(700, 3)),
    "all alike": np.ones((40, 5)),
    "one feature": np.array([[4.0], [0.0], [2.0]]),
    "compared as arrays": RNG.integers(0, 2, (20, 24)) * 2.0,
}


@pytest.mark.parametrize("name", HIGH_DIM_CENTRES)
def test_arbitrary_features_score_exactly_without_python_udf_or_shuffle(
    spark, name, capsys
):
    centres = HIGH_DIM_CENTRES[name]
    centres_and_midpoints = [
        centres,
        *((centres + np.roll(centres, shift, axis=0)) / 2 for shift in range(1, 6)),
    ]
    points = np.vstack(
        [
            *centres_and_midpoints,
            centres + RNG.integers(-2, 3, centres.shape) / 4,
            -1e6 * centres[:9],
        ]
    )
    features = [f"x{axis}" for axis in range(centres.shape[1])]
    df = spark.createDataFrame(
        pa.table({"place": np.arange(len(points)), **dict(zip(features, points.T))})
    )
    scored_df = DistanceModel.from_centres(centres, features=features).score(df)
    actual = scored_df.toPandas().sort_values("place")
    np.testing.assert_array_equal(
        actual[["cluster_no", "error"]].T, brute_force_nearest(points, centres)
    )
    scored_df.where("error > 0").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not any(node in plan for node in (") Exchange", "Python", "NestedLoop"))
        and len(plan) < 30_000
    )


def test_null_nan_and_extreme_features_yield_one_row_each(spark):
    model = DistanceModel.from_centres(RNG.normal(size=(50, 2)), 9.0, ("x", "y"))
    df = create_local_df(
        spark, [(x, 0.0) for x in (None, np.nan, np.inf, 1e200)], "x double, y double"
    )
    scores = [row[2:] for row in model.score(df).collect()]
    assert scores == [(None, None, None, False)] * 2 + [(0, np.inf, 9, True)] * 2


def test_channel_feature_model_scores_stream(spark, odd, tmp_path):
    messages = expected_rows("messages", odd.folder)
    topic = Topic("parquet", f"{tmp_path}/results")
    model = DistanceModel.from_centres(
        messages[list(CHANNEL_FEATURES)].to_numpy()[::9] + 0.5,
        features=CHANNEL_FEATURES,
    )
    runner = Run(f"{tmp_path}/checkpoint", until_caught_up=True)
    await_queries(
        scoring.score_live(
            odd.stream("cdr_messages"), model, topic, f"{tmp_path}/rejects", runner
        )
    )
    actual = (
        topic.published(spark, "message_id", "cluster_no", "error")
        .orderBy("message_id")
        .toPandas()
    )
    np.testing.assert_array_equal(
        actual.T[1:],
        brute_force_nearest(messages[list(CHANNEL_FEATURES)], model.centres),
    )


def test_squared_distance_between_high_dimensional_arrays(spark):
    a, b = RNG.normal(size=(2, 20, 256)).astype(np.float32).astype(float)
    edge_cases = [
        (None, [1.0]),
        ([1.0], None),
        ([1.0, None], [1.0, 2.0]),
        ([1.0, 2.0], [1.0]),
        ([], [0.0]),
        ([], []),
    ]
    df = create_local_df(
        spark,
        [*zip(a.tolist(), b.tolist()), *edge_cases],
        "a array<float>, b array<float>",
    )
    actual = [row[0] for row in df.selectExpr(array_distance_sql("a", "b")).collect()]
    assert actual[:20] == pytest.approx(
        ((a - b) ** 2).sum(axis=1), rel=1e-13
    ) and actual[20:] == [None] * 5 + [0]


@pytest.mark.parametrize(("width", "k"), [(3, 40), (256, 4), (256, 40)])
def test_scores_array_feature_column(spark, tmp_path, width, k):
    centres = RNG.normal(size=(k, width))
    points = RNG.normal(size=(30, width))
    DistanceModel.from_centres(centres, 1e9, ["point"]).save(spark, str(tmp_path))
    invalid_points = [
        None,
        [],
        [0.0] * (width - 1),
        [0.0] * (width + 1),
        [None, *[0.0] * (width - 1)],
    ]
    df = create_local_df(
        spark,
        enumerate([*points.tolist(), *invalid_points]),
        "place int, point array<double>",
    )
    actual = (
        DistanceModel.load(spark, str(tmp_path))
        .score(df)
        .toPandas()
        .sort_values("place")
    )
    np.testing.assert_allclose(
        actual[["cluster_no", "error"]][:30].T,
        brute_force_nearest(points, centres),
        rtol=1e-13,
    )
    assert (
        len(actual) == 35
        and actual.error[30:].isna().all()
        and not actual.is_anomaly.any()
    )


def test_error_equal_to_threshold_is_not_anomalous(spark):
    model = DistanceModel.from_centres([(0, 0), (10, 0), (100, 12)], threshold=25)
    points = np.array([(0.0, 0), (5, 0), (9, 2), (100, 17), (110, 12)])
    rows = (
        model.score(make_points_df(spark, points))
        .orderBy("place")
        .select("cluster_no", "error", "is_anomaly")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (0, 0, False),
        (0, 25, False),
        (1, 5, False),
        (2, 25, False),
        (2, 100, True),
    ]


def test_hours_and_dates_are_utc(spark):
    ddl = "time_ms bigint, sms_in double, sms_out double, call_in double, call_out double, internet double"
    records_df = create_local_df(
        spark,
        [(time_ms, 0.1, 0.2, 0.3, 0.0, 0.0) for time_ms in (-1, 0, 1_386_115_199_999)],
        ddl,
    )
    rows = (
        with_point_features(records_df)
        .selectExpr("string(utc_date)", "utc_hour", "total")
        .collect()
    )
    total = 0.1 + 0.2 + 0.3
    assert list(map(tuple, rows)) == [
        ("1969-12-31", 23, total),
        ("1970-01-01", 0, total),
        ("2013-12-03", 23, total),
    ]


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    scaling = ((0.1, 2.0), (5.0, 0.0), (1 / 3, 1e-9))
    model = DistanceModel(
        RNG.normal(size=(3, 3)),
        np.array([0, 4, 9]),
        1 / 7,
        ("sms_in", "internet", "utc_hour"),
        scaling,
    )
    model.save(spark, str(tmp_path))
    loaded = DistanceModel.load(spark, str(tmp_path))
    assert (loaded.threshold, loaded.features, loaded.scaling) == (
        model.threshold,
        model.features,
        scaling,
    )
    assert (loaded.centres.tolist(), loaded.cluster_nos.tolist()) == (
        model.centres.tolist(),
        [0, 4, 9],
    )
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_unknown_model_raises_key_error_with_model_name(odd):
    with pytest.raises(KeyError, match="v9"):
        odd.registry["v9"]
