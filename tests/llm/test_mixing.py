"""Tests that source mixing meets its targets using exponentially tilted sampling rates and integer copy counts."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from cdrwatch.llm import mixing, queries, queries_sql
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_id,
    documents,
    run_sql,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {"hot": 3_000, "Z": 400, "a": 40, "é": 700, "tiny": 2, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        (
            (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
            for doc_id, source in enumerate(sources)
        ),
    )


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert mixing.allocate_capped_targets([1000, 10, 100, 0], [1, 2, 3, 1], 3) == [
        780,
        30,
        300,
        0,
    ]
    assert mixing.allocate_capped_targets([50, 50], [1, 0], 3, share=0.5) == [50, 0]
    assert mixing.allocate_capped_targets([], [], 3) == []


def test_sources_meet_targets_with_tilted_rates(docs):
    plan = mixing.plan_mix(docs, queries.MIXER).toPandas().fillna({"source": "none"})
    sizes = plan.groupby("source")["size"].sum()[["Z", "a", "hot", "tiny", "é", "none"]]
    for source, target in zip(
        sizes.index, mixing.allocate_capped_targets(sizes.tolist(), [1, 2, 3] * 2, 3)
    ):
        rows = plan[plan.source == source]
        assert set(rows.target) == {target} and set(rows.source_size) == {sizes[source]}
        assert rows.taken.sum() == pytest.approx(target, rel=1e-3)
        assert (rows.rate * rows["size"]).sum() == pytest.approx(target, rel=2e-4)
        uncapped = rows[rows.rate.between(1e-200, 2.999) & (rows["size"] > 0)]
        assert uncapped.empty or np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-9
    assert (plan.taken == plan.copies * plan["size"]).all() and plan.copies.between(
        0, 3
    ).all()
    assert (plan.copies - np.floor(plan.rate)).isin([0, 1]).all()


def test_targets_and_rates_match_bisection(docs):
    def solve_by_bisection(increasing_fn, target_sum, low, high):
        for _ in range(100):
            mid = (low + high) / 2
            low, high = (
                (mid, high) if increasing_fn(mid).sum() < target_sum else (low, mid)
            )
        return increasing_fn(high)

    plan = (
        mixing.plan_mix(docs, queries.MIXER).toPandas().fillna({"source": "\U0010ffff"})
    )
    sizes = plan.groupby("source")["size"].sum()
    targets = solve_by_bisection(
        lambda scale: np.minimum(3 * sizes, scale * np.array([1, 2, 3] * 2)),
        sizes.sum(),
        0,
        sizes.sum(),
    )
    for source, rows in plan[plan["size"] > 0].groupby("source"):
        doc_sizes = rows["size"].to_numpy()
        expected_words = solve_by_bisection(
            lambda tilt: doc_sizes * np.exp(np.minimum(tilt * doc_sizes, np.log(3))),
            targets[source],
            -50,
            2,
        )
        np.testing.assert_allclose(rows.target, targets[source])
        np.testing.assert_allclose(rows.rate, expected_words / doc_sizes, atol=2e-3)


def test_raises_when_tilts_do_not_converge(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="miss their targets"):
        mixing.plan_mix(docs, queries.MIXER)


def test_copy_counts_match_plan_after_repartitioning(docs):
    planned_copies = {
        doc_id: row.copies
        for doc_id, row in collect_by_id(mixing.plan_mix(docs, queries.MIXER)).items()
        if row.copies
    }
    mixed_df = mixing.mix_documents(
        with_conflicting_columns(docs).repartition(7), queries.MIXER
    )
    assert mixed_df.columns == with_conflicting_columns(docs).columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_rate_is_uniform_per_source_without_length_tilt(docs):
    plan = mixing.plan_mix(docs, replace(queries.MIXER, length_power=0.0))
    assert plan.select("source", "rate").distinct().count() == 6


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "b"),
        (3, "x y", "b"),
        (None, "z " * 100_000, None),
    ]
    plan = mixing.plan_mix(
        with_conflicting_columns(documents(spark, rows)), queries.MIXER
    )
    assert sorted(plan.select("size", "source_size", "target", "taken").collect()) == [
        *[(0, 0, 0.0, 0)] * 2,
        *[(2, 4, 12.0, 6)] * 2,
        (100_000, 100_000, 99_992.0, 100_000),
    ]
    assert mixing.mix_documents(documents(spark, []), queries.MIXER).collect() == []


def test_query_matches_sql_and_meets_targets_within_tolerance(spark, larger_folder):
    mixed_df = queries.mix_sources(spark, larger_folder)
    expected = run_sql(queries_sql.SOURCE_SIZES, larger_folder)
    assert_same_rows(mixed_df.select(*expected.column_names), expected)
    for _, target, sampled_size in (
        mixed_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.01)
