"""Compute quantile cut points and assign values to buckets."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cdrwatch.functions.numbers import log_bin
from cdrwatch.functions.sql import double_sql, list_sql, aliased_columns

MAX_INLINE_CUTS = 32
# Log histogram resolution: bins per factor of e (per requested bucket, with a minimum) and smallest resolved magnitude.
BINS_PER_INTERVAL = 0.5
MIN_BINS_PER_E = 256
MIN_HISTOGRAM_VALUE = 1e-3


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> dict[str, np.ndarray]:
    """Return observed values that split each column into at most `n_buckets` roughly equal-frequency buckets.

    The cuts come from a logarithmic histogram whose size doesn't depend on the row or task count, and are independent
    of partitioning. A column with at most `n_buckets` distinct values, such as the hour, gets one bucket per value.
    """
    values_df = df.selectExpr(
        f"posexplode(array({list_sql(f'double({name})' for name in columns)})) AS (place, value)"
    )
    bin_col = log_bin(
        "value",
        max(MIN_BINS_PER_E, int(BINS_PER_INTERVAL * n_buckets)),
        MIN_HISTOGRAM_VALUE,
    )
    histogram_df = (
        values_df.dropna()
        .groupBy("place", bin_col.alias("bin"))
        .agg(*aliased_columns(high="max(value)", n="count(*)"))
    )
    col_indices, bin_maxima, counts = (
        c.to_numpy() for c in histogram_df.drop("bin").toArrow().sort_by("high").columns
    )

    def compute_cuts(col_index: int) -> np.ndarray:
        bounds = bin_maxima[col_indices == col_index]
        cum_counts = counts[col_indices == col_index].cumsum()
        if len(bounds) > n_buckets:
            bounds = np.unique(
                bounds[
                    cum_counts.searchsorted(
                        cum_counts[-1] * np.arange(1, n_buckets + 1) / n_buckets
                    )
                ]
            )
        return bounds[:-1]

    return {name: compute_cuts(col_index) for col_index, name in enumerate(columns)}


def _build_bucketizer(input_col: str, cuts: np.ndarray) -> Bucketizer:
    """Build a `Bucketizer`, passing all splits to the JVM as one JSON string.

    PySpark would make one JVM call per split, which takes seconds for thousands of splits.
    """
    bucketizer = Bucketizer(inputCol=input_col, outputCol="_bucket")
    splits_json = json.dumps(["-Inf", *np.nextafter(cuts, np.inf).tolist(), "Inf"])
    bucketizer._java_obj.setSplits(
        bucketizer._java_obj.splits().jsonDecode(splits_json)
    )
    return bucketizer


def with_bucket_index(
    df: DataFrame, input_col: str, cuts: np.ndarray, output_col: str
) -> DataFrame:
    """Add `output_col`, the bucket index of `input_col`: the number of `cuts` strictly below the value.

    `cuts` must be finite, distinct and ascending. Buckets include their upper bound.
    """
    if len(cuts) <= MAX_INLINE_CUTS:
        return df.withColumn(
            output_col,
            expr(
                " + ".join(
                    ["0", *(f"int({input_col} > {double_sql(cut)})" for cut in cuts)]
                )
            ),
        )
    bucketed_df = _build_bucketizer(input_col, cuts).transform(df)
    return bucketed_df.withColumn(output_col, expr("int(_bucket)")).drop("_bucket")
