"""Test k-means fit quality against a k-means++ baseline, and reported metrics against the full dataset."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from cdrwatch.jobs import promotion, training
from cdrwatch.operators import districts, kmeans, lloyd
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.neighbourhoods import Neighbourhoods
from cdrwatch.plans import clustering, clustering_sql, live, steps
from cdrwatch.plans.inputs import Inputs
from cdrwatch.schema import CHANNEL_FEATURES, POINT_FEATURES
from cdrwatch.sources.mllib import write_mllib_model
from cdrwatch.sources.scratch import create_local_df
from cdrwatch.sources.table import Table
from tests.helpers import (
    HOLDOUT_START_MS,
    assert_same_rows,
    brute_force_nearest,
    expected_rows,
    reference_kmeans_cost,
    run_sql,
    write_tables,
)
from tests.odd_tables import build

POINT = list(POINT)
ALLOWED_COST_RATIO = 1.25


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_good_fit(points, centres, k):
    assert 0 < len(centres) <= k
    assert (
        brute_force_nearest(points, centres)[1].sum()
        <= ALLOWED_COST_RATIO * reference_kmeans_cost(points, k) + 1e-9
    )


def assert_cluster_stats_match(points, centres, clusters, size_column):
    assignments, errors = brute_force_nearest(points, centres)
    expected = pd.Series(errors).groupby(assignments).agg(["size", "sum", "max"])
    expected = expected.reindex(range(len(centres)), fill_value=0)
    assert clusters.cluster_no.tolist() == list(range(len(centres)))
    np.testing.assert_allclose(
        clusters[[size_column, "cost", "max_error"]], expected, rtol=1e-9, atol=1e-12
    )


def test_training_on_daily_files(spark, folder):
    points = expected_rows("lines", folder)[POINT]
    clusters = (
        clustering.train_kmeans_detector(spark, folder)
        .toPandas()
        .sort_values("cluster_no")
    )
    centres = clusters[["centre_total", "centre_hour"]]
    assert_good_fit(points, centres, 100)
    assert_cluster_stats_match(points, centres, clusters, "n_lines")
    summary = [clusters.cost.sum(), clusters.max_error.max(), len(points)]
    np.testing.assert_allclose(
        clusters[["wssse", "threshold", "n_valid"]], [summary] * len(clusters)
    )


def test_fit_on_archived_records(spark, folder):
    points = expected_rows("records", folder)[POINT]
    clusters = steps.kmeans_fit(spark, folder).toPandas().sort_values("cluster_no")
    assert_good_fit(points, clusters[["centre_total", "centre_hour"]], 100)
    assert_cluster_stats_match(
        points, clusters[["centre_total", "centre_hour"]], clusters, "n_records"
    )


def test_end_to_end(spark, folder):
    lines, messages = (expected_rows(name, folder) for name in ("lines", "messages"))
    scored = live.detect_end_to_end(spark, folder).toPandas().sort_values("message_id")
    np.testing.assert_array_equal(
        scored[["message_id", *POINT]], messages[["message_id", *POINT]]
    )
    centres = scored[["centre_total", "centre_hour"]].to_numpy()
    np.testing.assert_array_equal(
        scored.error, ((scored[POINT].to_numpy() - centres) ** 2).sum(axis=1)
    )
    np.testing.assert_array_equal(
        scored.error, brute_force_nearest(scored[POINT], np.unique(centres, axis=0))[1]
    )
    assert (
        scored.threshold.nunique() == 1
        and (scored.is_anomaly == (scored.error > scored.threshold)).all()
    )
    assert not scored.merge(lines[POINT]).is_anomaly.any()


def test_elbow(spark, folder):
    points = expected_rows("records", folder)[POINT]
    rows = clustering.kmeans_elbow(spark, folder).orderBy("k").collect()
    assert [row.k for row in rows] == [10, 25, 50, 100, 200]
    for previous, row in zip([None, *rows], rows):
        errors = brute_force_nearest(points, row.centres)[1]
        assert_good_fit(points, row.centres, row.k)
        assert (row.n_records, row.wssse, row.max_error) == pytest.approx(
            (len(points), errors.sum(), errors.max())
        )
        assert row.gain == (previous and previous.wssse - row.wssse)


def test_novel_records(spark, folder):
    records = expected_rows("records", folder)
    train = records[records.time_ms < HOLDOUT_START_MS]
    holdout = records[records.time_ms >= HOLDOUT_START_MS]
    rows = clustering.novel_records_top(spark, folder).orderBy("place").collect()
    assert_good_fit(train[POINT], rows[0].centres, 100)
    threshold = brute_force_nearest(train[POINT], rows[0].centres)[1].max()
    ranked = sorted(
        zip(-brute_force_nearest(holdout[POINT], rows[0].centres)[1], holdout.record_id)
    )[:20]
    assert [
        (row.place, row.record_id, row.error, row.threshold, row.is_anomaly)
        for row in rows
    ] == [
        (rank, record_id, -neg_error, threshold, -neg_error > threshold)
        for rank, (neg_error, record_id) in enumerate(ranked, 1)
    ]


def test_daily_models(spark, folder):
    points_by_date = dict(
        list(expected_rows("records", folder).groupby("utc_date")[POINT])
    )
    rows = clustering.kmeans_daily_models(spark, folder).collect()
    assert sorted(row.utc_date for row in rows) == sorted(points_by_date)
    for row in rows:
        points, next_points = points_by_date[row.utc_date], points_by_date.get(
            row.utc_date + pd.Timedelta(days=1), np.empty((0, 2))
        )
        errors, next_errors = (
            brute_force_nearest(day_points, row.centres)[1]
            for day_points in (points, next_points)
        )
        assert_good_fit(points, row.centres, 100)
        assert (row.n_records, row.wssse, row.threshold) == (
            len(points),
            pytest.approx(errors.sum()),
            errors.max(),
        )
        assert (row.n_next, row.n_next_flagged) == (
            len(next_points),
            (next_errors > row.threshold).sum(),
        )


def test_rerun_skips_dates_with_existing_model(spark, odd, tmp_path):
    existing_model = DistanceModel.from_centres([(1.0, 2.0)], threshold=3.0)
    existing_model.save(spark, f"{tmp_path}/utc_date=2024-03-23")
    first_run = training.train_daily_detectors(
        odd.points(), str(tmp_path), k=5
    ).toArrow()
    assert first_run["centres"].to_pylist()[1] == [[1.0, 2.0]]
    assert len(list(tmp_path.glob("utc_date=*/model.json"))) == first_run.num_rows
    assert_same_rows(
        training.train_daily_detectors(odd.points(), str(tmp_path), k=9), first_run
    )


def test_channel_detector(spark, folder):
    values = expected_rows("records", folder)[list(CHANNEL_FEATURES)]
    scaled = (values - values.mean()) / values.std(ddof=0)
    clusters = (
        clustering.kmeans_channel_detector(spark, folder)
        .toPandas()
        .sort_values("cluster_no")
    )
    centres = np.stack(clusters.centre)
    assert_good_fit(scaled, centres, 100)
    assert_cluster_stats_match(scaled, centres, clusters, "n_records")
    assert set(zip(clusters.threshold, clusters.n_total)) == {
        (clusters.max_error.max(), len(values))
    }


def test_saved_channel_model_flags_no_training_rows(spark, odd, tmp_path):
    points_df = odd.points().drop("call_in").selectExpr("*", "0.1D AS call_in")
    fit = training.train_channel_detector(points_df, str(tmp_path), k=6)
    model = DistanceModel.load(spark, str(tmp_path))
    assert (
        model.features == CHANNEL_FEATURES
        and not model.centres[:, CHANNEL_FEATURES.index("call_in")].any()
    )
    assert tuple(
        model.score(points_df).selectExpr("max(error)", "count_if(is_anomaly)").first()
    ) == (fit.max_error, 0)


def test_square_profiles(spark, folder):
    records = expected_rows("records", folder)
    hourly_totals = records.pivot_table(
        "total", "square_id", "utc_hour", "sum", fill_value=0
    )
    hourly_totals = hourly_totals.reindex(columns=range(24), fill_value=0)
    profiles = hourly_totals[hourly_totals.sum(axis=1) > 0].apply(
        lambda row: row / row.sum(), axis=1
    )
    actual = (
        clustering.square_profile_clusters(spark, folder)
        .toPandas()
        .sort_values("square_id")
    )
    assert (
        actual.square_id.tolist() == profiles.index.tolist()
        and actual.cluster_no.between(0, 7).all()
    )
    np.testing.assert_allclose(np.stack(actual.profile), profiles)
    centres = np.stack(actual.centre)
    np.testing.assert_allclose(
        actual.error, ((profiles - centres) ** 2).sum(axis=1), atol=1e-15
    )
    np.testing.assert_allclose(
        actual.error, brute_force_nearest(profiles, centres)[1], atol=1e-15
    )
    means = profiles.groupby(actual.cluster_no.to_numpy()).transform("mean")
    assert ((profiles - means) ** 2).to_numpy().sum() >= 0.99 * actual.error.sum()
    assert_good_fit(profiles, np.unique(centres, axis=0), 8)


@pytest.mark.parametrize(
    "totals", ["1e6 + id % 101", "1e-6 * (id % 101)", "IF(id = 0, -1e9, id % 101)"]
)
def test_fit_quality_is_independent_of_total_scale(spark, totals):
    points_df = spark.range(2_000).selectExpr(
        f"double({totals}) AS total", "int(id % 2) AS utc_hour"
    )
    assert_good_fit(
        points_df.toPandas(), kmeans.fit_kmeans(points_df, 12).model.centres, 12
    )


def test_centre_count_is_capped_by_distinct_points(spark):
    fit = kmeans.fit_kmeans(
        spark.range(90).selectExpr("double(id % 3) AS total", "7 AS utc_hour")
    )
    assert (fit.model.centres.tolist(), fit.sizes.tolist(), fit.cost) == (
        [[0, 7], [1, 7], [2, 7]],
        [30] * 3,
        0,
    )


def test_centres_are_independent_of_partitioning(odd):
    first, second = (
        kmeans.fit_kmeans(odd.points().repartition(n), 20).model.centres for n in (1, 7)
    )
    np.testing.assert_allclose(first, second)


def test_refinement_resumes_from_last_checkpoint(spark, odd, tmp_path, monkeypatch):
    uninterrupted_fit = training.refine_detector(
        odd.points(), odd.model, f"{tmp_path}/whole", iterations=4
    )
    measure_calls = []

    def measure_with_interrupt(points, model):
        measure_calls.append(model)
        if len(measure_calls) == 3:
            raise KeyboardInterrupt
        return lloyd.measure(points, model)

    monkeypatch.setattr(training, "measure", measure_with_interrupt)
    with pytest.raises(KeyboardInterrupt):
        training.refine_detector(
            odd.points(), odd.model, f"{tmp_path}/stopped", iterations=4
        )
    training.refine_detector(
        odd.points(), odd.model, f"{tmp_path}/stopped", iterations=4
    )
    resumed_model = DistanceModel.load(spark, f"{tmp_path}/stopped/model")
    assert len(measure_calls) == 3 + 3
    assert (resumed_model.centres.tolist(), resumed_model.threshold) == (
        uninterrupted_fit.model.centres.tolist(),
        uninterrupted_fit.max_error,
    )


@pytest.mark.parametrize("max_task_points", [0, 100])
def test_distributed_fit_of_large_districts_matches_sql(
    odd, odd_folder, max_task_points
):
    actual_df = districts.fit_per_district(
        odd.points(), odd.table("grid_squares"), max_task_points=max_task_points
    )
    assert_same_rows(actual_df, run_sql(clustering_sql.KMEANS_PER_DISTRICT, odd_folder))


def test_six_feature_fit_uses_all_rows_and_is_independent_of_partitioning(
    spark, largest_folder
):
    values = expected_rows("records", largest_folder)[list(CHANNEL_FEATURES)]
    scaled = (values - values.mean()) / values.std(ddof=0)
    points_df = Inputs(spark, largest_folder).points()
    fit, refit = (
        kmeans.fit_kmeans(
            points_df.repartition(n), 12, CHANNEL_FEATURES, standardise=True
        )
        for n in (4, 7)
    )
    assert fit.n_rows == len(values) > 100_000 and fit.has_settled(
        kmeans.TIGHT_ROWS_TOLERANCE
    )
    assert_good_fit(scaled, fit.model.centres, 12)
    np.testing.assert_allclose(refit.model.centres, fit.model.centres, atol=1e-6)


def test_fit_converges_on_raw_rows_when_grid_cannot_be_refined(odd, monkeypatch):
    monkeypatch.setattr(kmeans, "GRID_BINS_PER_E", 1)
    monkeypatch.setattr(kmeans, "MAX_GRID_CELLS", 1)
    assert kmeans.fit_kmeans(odd.points(), 20).has_settled(kmeans.TIGHT_ROWS_TOLERANCE)


def test_candidate_is_evaluated_on_latest_file_only(spark, sample_folder):
    lines = expected_rows("lines", sample_folder)
    is_holdout = lines.file_name == lines.file_name.max()
    evaluations = (
        clustering.promote_retrained_model(spark, sample_folder)
        .toPandas()
        .set_index("role")
    )
    for evaluation in evaluations.itertuples():
        errors = brute_force_nearest(
            lines[is_holdout][POINT], np.stack(evaluation.centres)
        )[1]
        assert (evaluation.n_holdout, evaluation.n_flagged) == (
            is_holdout.sum(),
            (errors > evaluation.threshold).sum(),
        )
        assert evaluation.holdout_cost == pytest.approx(errors.sum())
        assert evaluation.chosen == (
            evaluation.Index == evaluations.holdout_cost.idxmin()
        )
    centres = np.stack(evaluations.centres["candidate"])
    assert_good_fit(lines[~is_holdout][POINT], centres, 100)
    assert (
        evaluations.threshold["candidate"]
        == brute_force_nearest(lines[~is_holdout][POINT], centres)[1].max()
    )


def test_promotion_is_idempotent_and_registers_only_better_candidates(spark, tmp_path):
    tables = build()
    tables["model_centres"] = [
        (name, centre_no, total + 1e4, hour)
        for name, centre_no, total, hour in tables["model_centres"]
    ]
    inputs = Inputs(spark, write_tables(tmp_path, tables))
    initial_models = set(inputs.load_registry().models)

    def promote(k):
        return promotion.promote_if_better(
            inputs.table("cdr_lines"), inputs, f"{tmp_path}/rejects", k
        )[1]

    better = promote(20)
    repeated = promote(20)
    worse = promote(1)
    assert (better.chosen, repeated.chosen, worse.chosen) == (True, False, False)
    registry = inputs.load_registry()
    assert (
        set(registry.models) == initial_models | {better.name}
        and registry.newest_first()[0] == better.name
    )
    assert registry[better.name].threshold == better.model.threshold


def run_promotion(
    inputs: Inputs, train_total: float, holdout_total: float
) -> list[promotion.ModelEvaluation]:
    """Run promotion on a training file and a holdout file whose totals start at the given values."""
    totals_by_file = {"a.txt": train_total, "b.txt": holdout_total}
    rows = [
        (i, name, f"1\t0\t1\t\t\t\t\t{total + i}")
        for name, total in totals_by_file.items()
        for i in range(30)
    ]
    lines_df = create_local_df(
        inputs.spark, rows, "line_id bigint, file_name string, line_text string"
    )
    return promotion.promote_if_better(
        lines_df, inputs, f"{inputs.folder}/rejects", k=2
    )


def test_empty_registry_accepts_first_candidate_and_corrected_file_creates_new_model(
    spark, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    (first,), (current, retrained) = run_promotion(inputs, 5e5, 9e5), run_promotion(
        inputs, 9e5, 9e5
    )
    assert (
        first.chosen
        and retrained.chosen
        and current.name == first.name != retrained.name
    )
    assert retrained.model.centres[
        :, 0
    ].min() >= 9e5 and inputs.registry.newest_first() == [retrained.name, first.name]


def test_promotion_recovers_from_failure_between_appends(spark, tmp_path, monkeypatch):
    inputs = Inputs(spark, str(tmp_path))
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "append",
            lambda table, df: 1 / ("centres" in table.path)
            and original_append(table, df),
        )
        run_promotion(inputs, 10, 10)
    assert not inputs.table("model_centres").isEmpty()
    (candidate,) = run_promotion(inputs, 10, 10)
    assert inputs.registry[candidate.name].threshold == candidate.model.threshold
    assert inputs.table("model_centres").count() == 2


def test_fit_on_array_column_matches_reference_and_skips_invalid_rows(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 3)) + 50 * np.eye(3)[rng.integers(0, 3, 300)]
    invalid_points = [
        None,
        [],
        [1e6, 0.0],
        [1e6, 0.0, 0.0, 0.0],
        [None, 1e6, 0.0],
        [np.nan, 0.0, 0.0],
    ]
    df = create_local_df(
        spark,
        ((point,) for point in [*points.tolist(), *invalid_points]),
        "point array<double>",
    )
    fit = kmeans.fit_kmeans(df, 3, ["point"])
    assert fit.n_rows == 300 and fit.cost == pytest.approx(
        reference_kmeans_cost(points, 3)
    )


def test_mllib_loads_exported_models(spark, odd, tmp_path):
    write_mllib_model(spark, odd.model, f"{tmp_path}/exported")
    np.testing.assert_array_equal(
        KMeansModel.load(f"{tmp_path}/exported").clusterCenters(), odd.model.centres
    )
    points = expected_rows("records", odd.folder)[POINT]
    for name, exported in (
        clustering.export_kmeans_models(spark, odd.folder)
        .toPandas()
        .groupby("model_name")
    ):
        stored_model = odd.registry[name]
        np.testing.assert_array_equal(
            exported.sort_values("centre_no")[["centre_total", "centre_hour"]],
            stored_model.centres,
        )
        assert exported.n_assigned.sum() == exported.n_records.max() == len(points)
        assert set(exported.threshold) == {stored_model.threshold}
        assert exported.wssse.unique() == pytest.approx(
            [brute_force_nearest(points, stored_model.centres)[1].sum()]
        )


def test_fit_on_custom_features_builds_search_index_once_and_flags_no_training_rows(
    spark, monkeypatch
):
    build_calls = []
    original_build = Neighbourhoods.build
    monkeypatch.setattr(
        Neighbourhoods,
        "build",
        lambda models: build_calls.append(models) or original_build(models),
    )
    values = np.random.default_rng(11).lognormal(size=(400, 3))
    points_df = create_local_df(spark, values.tolist(), "a double, b double, c double")
    fit = kmeans.fit_kmeans(points_df, 6, points_df.columns)
    assert len(build_calls) == 1

    assignments, errors = brute_force_nearest(values, fit.model.centres)
    assert fit.sizes.tolist() == np.bincount(
        assignments
    ).tolist() and fit.cost == pytest.approx(errors.sum())
    assert (
        fit.has_settled(kmeans.TIGHT_ROWS_TOLERANCE)
        and fit.detector().score(points_df).where("is_anomaly").isEmpty()
    )
