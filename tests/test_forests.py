"""Tests for the contrast detectors, which classify rows as real or synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from cdrwatch.kernels.trees import fit_tree_surface
from cdrwatch.operators.contrast import build_weighted_contrast_set
from cdrwatch.operators.forest import ForestModel, ForestSettings, train_forest
from cdrwatch.operators.intervals import compute_quantile_cuts
from cdrwatch.plans import live, steps
from cdrwatch.plans.inputs import Inputs
from cdrwatch.schema import CHANNEL_FEATURES
from cdrwatch.sources.scratch import create_local_df
from tests.helpers import assert_same_rows, expected_rows


def fit_reference_tree(cells, counts, bounds, depth, min_leaf_rows, surface):
    """Fit a Gini tree by exhaustive split search and write each leaf's synthetic fraction to `surface`."""

    def impurity(mask):
        synthetic, total = counts[:, mask].sum(axis=1)
        return 2 * synthetic * (total - synthetic) / total

    in_node = np.all(
        [
            (low <= values) & (values < high)
            for values, (low, high) in zip(cells, bounds)
        ],
        axis=0,
    )
    best_gain, best_split = 1e-9, None
    for axis in (0, 1) if depth else ():
        values = np.unique(cells[axis][in_node])
        for boundary in (values[:-1] + values[1:]) // 2 + 1:
            left = cells[axis] < boundary
            gain = (
                impurity(in_node) - impurity(in_node & left) - impurity(in_node & ~left)
            )
            min_child_rows = min(
                counts[1, in_node & left].sum(), counts[1, in_node & ~left].sum()
            )
            if gain > best_gain + 1e-9 and min_child_rows >= min_leaf_rows:
                best_gain, best_split = gain, (axis, boundary)
    if best_split is None:
        surface[slice(*bounds[0]), slice(*bounds[1])] = (
            counts[0, in_node].sum() / counts[1, in_node].sum()
        )
        return
    axis, boundary = best_split
    for child_range in [(bounds[axis][0], boundary), (boundary, bounds[axis][1])]:
        fit_reference_tree(
            cells,
            counts,
            [*bounds[:axis], child_range, *bounds[axis + 1 :]],
            depth - 1,
            min_leaf_rows,
            surface,
        )


@pytest.mark.parametrize(
    ("max_depth", "min_leaf_rows"), [(0, 1), (1, 1), (4, 1), (30, 1), (30, 20)]
)
@pytest.mark.parametrize("seed", range(3))
def test_tree_matches_exhaustive_split_search(seed, max_depth, min_leaf_rows):
    rng, shape = np.random.default_rng(seed), (40, 24)
    cells = np.array(
        np.unravel_index(np.sort(rng.choice(40 * 24, 150, replace=False)), shape)
    )
    row_counts = rng.integers(1, 6, 150)
    counts = np.array([rng.binomial(row_counts, 0.5), row_counts], dtype=float)
    expected = np.zeros(shape)
    fit_reference_tree(
        cells, counts, [(0, 40), (0, 24)], max_depth, min_leaf_rows, expected
    )
    synthetic, real = np.zeros((2, *shape))
    synthetic[*cells], real[*cells] = counts[0], counts[1] - counts[0]
    np.testing.assert_allclose(
        fit_tree_surface(synthetic, real, max_depth, min_leaf_rows),
        expected,
        atol=1e-12,
    )


def assert_rare_combinations_score_higher(scored: pd.DataFrame):
    assert scored.score.between(0, 1).all() and scored.score.mean() < 0.5
    assert scored.groupby(["total", "utc_hour"]).score.nunique().max() == 1
    decile = pd.qcut(scored.total.rank(method="first"), 10, labels=False)
    expected_size = scored.groupby("utc_hour").score.transform("size") / 10
    relative_density = (
        scored.groupby([decile, "utc_hour"]).score.transform("size") / expected_size
    )
    assert (
        scored.score[relative_density < 0.5].mean()
        >= 1.25 * scored.score[relative_density >= 0.5].mean()
    )


def test_high_activity_at_night_scores_as_synthetic(spark, odd, tmp_path):
    forest = train_forest(
        odd.points(), ForestSettings(trees=20, max_depth=8, max_bins=64)
    )
    forest.save(spark, f"{tmp_path}/forest")
    test_df = create_local_df(
        spark, [(80.0, 3), (10.0, 3), (80.0, 14)], "total double, utc_hour int"
    )
    scored_df = forest.score(test_df)
    busy_night_score, quiet_night_score, busy_day_score = (
        row.score for row in scored_df.collect()
    )
    assert busy_night_score > 0.9 and max(quiet_night_score, busy_day_score) < 0.6
    assert_same_rows(
        ForestModel.load(spark, f"{tmp_path}/forest").score(test_df), scored_df
    )


def test_forest_is_deterministic_for_a_given_seed(odd):
    def compute_votes(n_partitions, seed):
        return train_forest(
            odd.points().repartition(n_partitions), ForestSettings(trees=5), seed
        ).votes_0

    np.testing.assert_allclose(compute_votes(1, seed=1), compute_votes(5, seed=1))
    assert not np.allclose(compute_votes(1, seed=1), compute_votes(1, seed=2))


def test_forest_with_thousands_of_splits_assigns_ties_to_left_interval(spark):
    upper_totals = np.append(np.arange(3_000.0), np.inf)
    forest = ForestModel(
        upper_totals, np.arange(3_001.0)[:, None].repeat(24, axis=1), n_trees=3_000
    )
    points_df = create_local_df(
        spark,
        [(total, 5) for total in (-1.0, 0.0, 7.0, 7.001, 1e9)],
        "total double, utc_hour int",
    )
    assert [
        row.votes_0 for row in forest.score(points_df).orderBy("total").collect()
    ] == [0, 0, 7, 8, 3_000]


def test_forest_intervals_from_archived_records(spark, odd):
    intervals = (
        train_forest(odd.points()).intervals(spark).orderBy("interval_no").toPandas()
    )
    votes = np.stack(intervals.hourly_votes_0)
    assert intervals.upper_total.is_monotonic_increasing and set(intervals.n_trees) == {
        50
    }
    high_activity_votes = votes[intervals.upper_total.between(40, 120)]
    assert (
        high_activity_votes[:, :7].mean() > 45 > 25 > high_activity_votes[:, 7:].mean()
    )


def test_detector_on_unbinned_rows(spark, sample_folder):
    scored = steps.contrast_detector(spark, sample_folder).toPandas()
    assert (
        sorted(scored.record_id)
        == expected_rows("records", sample_folder).record_id.tolist()
    )
    assert_rare_combinations_score_higher(scored)


@pytest.mark.parametrize("bins", [4, 100, 2_000])
def test_synthetic_cells_preserve_marginals_with_independent_features(spark, bins):
    n_rows = 60_000
    df = spark.range(n_rows).selectExpr(
        "greatest(id, 20000) AS a", "int(id < 15000) AS b"
    )
    cells_df, n_real = build_weighted_contrast_set(
        df, compute_quantile_cuts(df, ["a", "b"], bins)
    )
    counts = cells_df.toPandas().pivot_table(
        "weight", "a_bin", ["label", "b_bin"], "sum", fill_value=0
    )
    assert n_real == counts[0].to_numpy().sum() == counts[1].to_numpy().sum() == n_rows
    independent_counts = np.outer(counts[1].sum(axis=1), counts[1].sum(axis=0)) / n_rows
    assert np.abs((counts[0] - independent_counts).cumsum()).max(
        axis=None
    ) < 2 * np.sqrt(n_rows)


def test_large_forest_is_independent_of_partitioning(spark, largest_folder):
    points_df = Inputs(spark, largest_folder).points()
    first, second = (
        train_forest(points_df.repartition(n), ForestSettings(trees=2)) for n in (3, 8)
    )
    np.testing.assert_array_equal(first.upper_totals, second.upper_totals)
    np.testing.assert_allclose(first.votes_0, second.votes_0)


def test_fraction_controls_synthetic_row_count(odd):
    points_df = odd.points()
    cells_df, n_real = build_weighted_contrast_set(
        points_df, compute_quantile_cuts(points_df, CHANNEL_FEATURES, 3), fraction=0.5
    )
    assert dict(cells_df.groupBy("label").sum("weight").collect()) == {
        1: n_real,
        0: round(n_real / 2),
    }


def test_saved_channel_forest_flags_high_activity_without_internet(
    spark, larger_folder
):
    scored = (
        live.forest_detect_end_to_end(spark, larger_folder)
        .toPandas()
        .sort_values("message_id")
    )
    columns = ["message_id", *CHANNEL_FEATURES]
    np.testing.assert_array_equal(
        scored[columns], expected_rows("messages", larger_folder)[columns]
    )
    assert set(scored.n_trained) == {len(expected_rows("lines", larger_folder))}
    assert (
        scored.is_anomaly == (scored.score >= 0.5)
    ).all() and scored.score.mean() < 0.4
    is_outlier = (scored.internet == 0) & (
        scored[list(CHANNEL_FEATURES[:4])].sum(axis=1) > 20
    )
    assert (
        is_outlier.sum() >= 20
        and scored.score[is_outlier].mean() >= 1.8 * scored.score[~is_outlier].mean()
    )
