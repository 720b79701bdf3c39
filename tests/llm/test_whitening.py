"""Tests that block-matrix whitening matches a NumPy reference computed on the full dataset."""

import numpy as np
import pytest

from cdrwatch.llm import queries, row_blocks
from cdrwatch.llm.whitening import max_covariance_error, whiten
from tests.helpers import wait_until, session_settings, get_shuffle_ids_on_disk
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

RNG = np.random.default_rng(3)


def vectors(spark, values):
    rows = (
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in enumerate(values)
    )
    return table(spark, rows, "vec_id bigint, embedding array<double>")


def in_order(df) -> np.ndarray:
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


def reference_whitening(
    values: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows and explained variance ratios, computed by SVD rather than from the covariance matrix."""
    left_vectors, singular_values, _ = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    return (
        left_vectors[:, :n_components] * np.sqrt(len(values)),
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


def assert_equal_up_to_signs(actual: np.ndarray, expected: np.ndarray):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )


@pytest.mark.parametrize(
    ("block_entries", "matrix_blocks"), [(2**17, 100), (70, 100), (70, 11)]
)
def test_matches_numpy_across_block_sizes_with_large_mean(
    spark, monkeypatch, block_entries, matrix_blocks
):
    monkeypatch.setattr(row_blocks, "MAX_MATRIX_BLOCKS", matrix_blocks)
    values = 1e8 + RNG.normal(size=(203, 7)) @ RNG.normal(size=(7, 7))
    values[:70] = values[0]
    model, whitened_df = whiten(vectors(spark, values), 4, block_entries=block_entries)
    expected, explained_ratios = reference_whitening(values, 4)
    assert_equal_up_to_signs(in_order(whitened_df), expected)
    np.testing.assert_allclose(model.explained, explained_ratios, rtol=1e-9)
    assert model.n_rows == 203 and max_covariance_error(
        whitened_df, 4
    ) < 1e-9 < max_covariance_error(whitened_df, 4, "embedding")


def test_multiply_and_sum_tasks_respect_blocks_per_task_limit(spark, monkeypatch):
    products = []
    original_entries = row_blocks._entries
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 4)
    monkeypatch.setattr(
        row_blocks,
        "_entries",
        lambda product: products.append(product) or original_entries(product),
    )
    # Force one partition per file, as happens with full-size blocks.
    with session_settings(spark, {"spark.sql.files.openCostInBytes": 2**30}):
        whiten(vectors(spark, RNG.normal(size=(200, 3))), block_entries=6)
    for product in products:
        assert (
            product._java_matrix_wrapper._java_model.blocks()
            .toDebugString()
            .count("(25) MapPartitionsRDD")
            >= 1
        )
    partition_ids = (
        original_entries(products[0]).selectExpr("spark_partition_id()").collect()
    )
    assert len(set(partition_ids)) == len(partition_ids) == 5


def test_materialised_product_leaves_no_shuffle_files(spark):
    values = RNG.normal(size=(20, 3))
    factor = RNG.normal(size=(3, 2))
    blocks = row_blocks.RowBlocks.centred(
        vectors(spark, values).toDF("row_no", "vector"), 20, np.zeros(3), 6
    )
    initial_shuffle_ids = get_shuffle_ids_on_disk(spark)
    product = blocks.times(factor)
    assert wait_until(lambda: get_shuffle_ids_on_disk(spark) <= initial_shuffle_ids)
    np.testing.assert_allclose(
        [row.product for row in sorted(product.collect())], values @ factor, atol=1e-12
    )


def test_invalid_vectors_yield_null_and_are_excluded_from_fit(spark):
    values = RNG.normal(size=(20, 3))
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [np.nan, 0.0, 0.0],
        [np.inf, 0.0, 0.0],
        [1e300, 0.0, 0.0],
        [1.0, 2.0],
    ]
    _, whitened_df = whiten(
        with_conflicting_columns(
            vectors(spark, [*values, *invalid_vectors])
        ).selectExpr("*", "0 AS whitened", "1 AS row_no")
    )
    assert whitened_df.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "row_no",
        "whitened",
    ]
    rows_by_id = collect_by_id(whitened_df, "vec_id")
    assert_equal_up_to_signs(
        np.array([rows_by_id[vec_id].whitened for vec_id in range(20)]),
        reference_whitening(values, 3)[0],
    )
    assert [rows_by_id[vec_id].whitened for vec_id in range(20, 27)] == [None] * 7 and {
        row.row_no for row in rows_by_id.values()
    } == {1}


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[1.0, 2.0, 5.0], [3.0, 6.0, 5.0]], [[-1], [1]]),
    ],
    ids=["no rows", "no vectors", "equal vectors", "collinear vectors"],
)
def test_drops_zero_variance_components(spark, values, expected):
    _, whitened_df = whiten(vectors(spark, values), 8)
    actual = [
        row.whitened and np.round(row.whitened, 9).tolist()
        for row in whitened_df.orderBy("vec_id").collect()
    ]
    assert actual == expected


def test_fitted_model_transforms_unseen_rows(spark):
    model, _ = whiten(vectors(spark, RNG.normal(size=(50, 300))), 5)
    unseen_values = RNG.normal(size=(9, 300))
    np.testing.assert_allclose(
        in_order(model.apply(vectors(spark, unseen_values))),
        (unseen_values - model.mean) @ model.matrix,
        atol=1e-9,
    )


def test_query_matches_numpy_on_stored_embeddings(spark, sample_folder):
    stored_rows = sorted(
        read_stored_rows(sample_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    values = np.array([row["embedding"] for row in stored_rows])
    expected, _ = reference_whitening(values, values.shape[1])
    assert_equal_up_to_signs(
        in_order(queries.whiten_embeddings(spark, sample_folder)), expected
    )
