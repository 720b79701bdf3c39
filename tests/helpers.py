"""Test helpers for comparing DataFrames with DuckDB results and building small tables."""

import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cdrwatch.plans import common_sql
from cdrwatch.sources.warehouse import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
HOLDOUT_START_MS = int(pd.Timestamp("2024-03-25", tz="UTC").timestamp()) * 1000
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def get_shuffle_ids_on_disk(spark) -> set[int]:
    """Return the IDs of the shuffles that still have files on disk in a local session."""
    blocks = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllBlocks()
        .mkString(" ")
    )
    return {
        int(name.split("_")[1])
        for name in blocks.split()
        if name.startswith("shuffle_")
    }


def wait_until(condition, timeout_seconds: float = 20) -> bool:
    """Poll `condition` to wait for asynchronous Spark work, and return whether it was met before the timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not (is_met := condition()) and time.monotonic() < deadline:
        time.sleep(0.1)
    return is_met


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the named warehouse table."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of three Parquet files, distributing its rows round-robin."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table(name, rows[part::3]),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected_rows(name: str, folder: str) -> pd.DataFrame:
    """Compute the expected `records`, `lines`, `messages`, `scored`, `live` or `results` for a folder with DuckDB."""
    ctes = [
        common_sql.SCORED_RECORDS_CTE,
        common_sql.LINES_CTE,
        common_sql.SCORED_MESSAGES_CTE,
        common_sql.RESULTS_CTE,
    ]
    return run_sql(
        f"WITH {', '.join(ctes)} SELECT * FROM {name} ORDER BY 1", folder
    ).to_pandas()


def brute_force_nearest(points, centroids) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance by exhaustive search. Ties go to the first."""
    points, centroids = np.asarray(points, dtype=float), np.asarray(
        centroids, dtype=float
    )
    distances = np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_kmeans_cost(points, k: int) -> float:
    """Return the cost of standard k-means++ initialization followed by Lloyd's algorithm run to convergence."""
    points = np.asarray(points, dtype=float)
    rng = np.random.default_rng(0)
    centroids = [points[rng.integers(len(points))]]
    errors = ((points - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < k and errors.sum() > 0:
        centroids.append(points[rng.choice(len(points), p=errors / errors.sum())])
        errors = np.minimum(errors, ((points - centroids[-1]) ** 2).sum(axis=1))
    previous = None
    while not np.array_equal(
        assignments := brute_force_nearest(points, centroids)[0], previous
    ):
        centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
        previous = assignments
    return brute_force_nearest(points, centroids)[1].sum()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that floating-point noise can't change the order."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in table.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error from summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_for_comparison(actual).columns,
        _sort_for_comparison(expected).columns,
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                RELATIVE_TOLERANCE,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
