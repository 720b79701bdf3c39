"""Unsupervised anomaly detection with a supervised classifier (Shi and Horvath, 2006).

Synthetic rows preserve each feature's marginal distribution but remove the dependence between features.
A classifier trained to separate them from real rows predicts a real row as synthetic when its combination
of values is rare, such as a daytime load at night.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cdrwatch.functions.draws import random_index
from cdrwatch.functions.sql import list_sql
from cdrwatch.operators.intervals import with_bucket_index
from cdrwatch.operators.numbering import number_rows
from cdrwatch.operators.partitions import choose_partition_count
from cdrwatch.operators.sampling import resample_columns
from cdrwatch.schema import DEFAULT_SEED, POINT_FEATURES
from cdrwatch.sources.scratch import materialise

REAL = 1
SYNTHETIC = 0
ANOMALY_CUTOFF = 0.5

BinEdges = Mapping[str, np.ndarray]


class ContrastDataset(NamedTuple):
    rows: DataFrame
    n_real: int


def with_label(df: DataFrame, label: int) -> DataFrame:
    return df.withColumn("label", lit(label))


def build_contrast_set(
    df: DataFrame,
    features: Sequence[str] = POINT_FEATURES,
    key_cols: Sequence[str] = ("record_id",),
    seed: int = DEFAULT_SEED,
    trace: bool = False,
    fraction: float = 1.0,
) -> ContrastDataset:
    """Union all real rows (`label` 1) with `fraction` times as many synthetic rows (`label` 0, null key).

    `key_cols` must uniquely identify a row. If `trace` is set, `<feature>_from` holds the last key column
    of the row that each value was sampled from.
    """
    numbered = number_rows(df.select(*key_cols, *features), key_cols)
    real_df = numbered.rows
    if trace:
        real_df = real_df.selectExpr(
            "*", *(f"{key_cols[-1]} AS {feature}_from" for feature in features)
        )
    synthetic_df = resample_columns(
        numbered, features, fraction, seed, key_cols[-1] if trace else None
    )
    combined_df = with_label(real_df, REAL).unionByName(
        with_label(synthetic_df, SYNTHETIC), allowMissingColumns=True
    )
    return ContrastDataset(combined_df.drop("row_no"), numbered.n_rows)


def bin_column_names(bin_edges: BinEdges) -> list[str]:
    return [f"{feature}_bin" for feature in bin_edges]


def with_bins(df: DataFrame, bin_edges: BinEdges) -> DataFrame:
    """Add a `<feature>_bin` column with the bin index of each feature."""
    for feature, bin_col in zip(bin_edges, bin_column_names(bin_edges)):
        df = with_bucket_index(df, feature, bin_edges[feature], bin_col)
    return df


def _sample_synthetic_bins(
    bin_counts: DataFrame, bin_edges: BinEdges, seed: int, fraction: float
) -> ContrastDataset:
    """Sample binned synthetic rows from real row counts given as `<feature>_bin..., weight`.

    Each feature is still sampled independently. Only the sampled row's bin is needed, and that follows from the
    bin sizes, so no join is required. The bin edges must be observed values of their features, as quantiles are.
    """
    spark = bin_counts.sparkSession
    bin_cols = bin_column_names(bin_edges)
    marginals = (
        bin_counts.selectExpr(f"posexplode(array({list_sql(bin_cols)}))", "weight")
        .groupBy("pos", "col")
        .sum("weight")
    )
    feature_indices, _, bin_sizes = (
        column.to_numpy() for column in marginals.toArrow().sort_by("col").columns
    )
    n_real = int(bin_sizes[feature_indices == 0].sum())

    n_synthetic = round(n_real * fraction)
    samples_df = spark.range(
        n_synthetic, numPartitions=choose_partition_count(spark, n_synthetic)
    )
    samples_df = samples_df.withColumns(
        {
            feature: random_index("id", max(n_real, 1), seed, feature)
            for feature in bin_edges
        }
    )
    rank_edges = {
        feature: bin_sizes[feature_indices == i].cumsum()[:-1] - 1.0
        for i, feature in enumerate(bin_edges)
    }
    return ContrastDataset(
        with_label(with_bins(samples_df, rank_edges).select(*bin_cols), SYNTHETIC),
        n_real,
    )


def build_weighted_contrast_set(
    df: DataFrame, bin_edges: BinEdges, seed: int = DEFAULT_SEED, fraction: float = 1.0
) -> ContrastDataset:
    """Build a binned contrast set as `<feature>_bin..., weight, label`, with one row per bin combination and label."""
    bin_cols = bin_column_names(bin_edges)
    weight = expr("count(*) AS weight")
    real_df = materialise(
        with_bins(df.select(*bin_edges), bin_edges).groupBy(*bin_cols).agg(weight)
    )
    synthetic_df, n_real = _sample_synthetic_bins(real_df, bin_edges, seed, fraction)
    return ContrastDataset(
        with_label(real_df, REAL).unionByName(
            synthetic_df.groupBy(*bin_cols, "label").agg(weight)
        ),
        n_real,
    )


def build_binned_contrast_set(
    df: DataFrame, bin_edges: BinEdges, seed: int = DEFAULT_SEED, fraction: float = 1.0
) -> ContrastDataset:
    """Build an unaggregated contrast set as `<feature>_bin..., label`, for classifiers that do their own row sampling."""
    real_df = materialise(
        with_bins(df.select(*bin_edges), bin_edges).select(*bin_column_names(bin_edges))
    )
    synthetic_df, n_real = _sample_synthetic_bins(
        real_df.withColumn("weight", lit(1)), bin_edges, seed, fraction
    )
    return ContrastDataset(with_label(real_df, REAL).unionByName(synthetic_df), n_real)
