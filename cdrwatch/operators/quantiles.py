"""Exact quantiles for groups of any size, computed by iterative histogram refinement instead of sorting."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from cdrwatch.functions.numbers import log_bin
from cdrwatch.functions.sql import list_sql, aliased_columns
from cdrwatch.sources.scratch import collect_bounded

BASIS_POINT_SCALE = 10_000
COARSE_BINS_PER_E = 64
FINE_BINS = 4_096
MAX_QUANTILES = 100_000


class Quantile(NamedTuple):
    value: float
    n_values: int
    n_above: int


def _find_quantile_bins(histogram: DataFrame) -> list[Row]:
    """Return the bin containing each quantile's rank, with `n_below` updated to count all values below that bin."""
    cumulative_count = "sum(n) OVER (PARTITION BY group_no, basis_points ORDER BY bin)"
    target_bins = (
        histogram.withColumn("n_below", expr(f"n_below + {cumulative_count} - n"))
        .withColumn(
            "rank",
            expr(
                f"greatest((n_values * basis_points + {BASIS_POINT_SCALE - 1}) div {BASIS_POINT_SCALE}, 1)"
            ),
        )
        .filter("n_below < rank AND rank <= n_below + n")
        .select(
            "group_no",
            "basis_points",
            "n_values",
            "n_below",
            "n",
            "low",
            "high",
            "coarse_bin",
        )
    )
    return collect_bounded(target_bins, MAX_QUANTILES, "quantiles")


def exact_quantiles(
    df: DataFrame, value_expr: str, basis_points: Sequence[int], group_expr: str = "0"
) -> dict[tuple[int, int], Quantile]:
    """Map each (group number, basis points) to the group's k-th smallest value, where k = ceil(n * bp / 10000).

    The first pass counts values in logarithmic bins. Each later pass subdivides only the bin containing the target
    rank, until one distinct value remains. This takes two passes for millions of rows and four for trillions.
    Only histograms are shuffled. The values must be finite, and `df` should be cached.
    """
    values = df.selectExpr(
        f"bigint({group_expr}) AS group_no", f"{value_expr} AS value"
    )
    values = values.withColumn("coarse_bin", log_bin("value", COARSE_BINS_PER_E))
    agg_exprs = aliased_columns(n="count(*)", low="min(value)", high="max(value)")
    bins = _find_quantile_bins(
        values.groupBy("group_no", "coarse_bin")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "coarse_bin AS bin",
            "0L AS n_below",
            "sum(n) OVER (PARTITION BY group_no) AS n_values",
        )
        .selectExpr("*", f"explode(array({list_sql(basis_points)})) AS basis_points")
    )
    quantiles = {}
    while True:
        for row in bins:
            if row.low == row.high:
                n_above = row.n_values - row.n_below - row.n
                quantiles[row.group_no, row.basis_points] = Quantile(
                    row.low, row.n_values, n_above
                )
        pending = [row.asDict() for row in bins if row.low < row.high]
        if not pending:
            return quantiles
        ranges = df.sparkSession.createDataFrame(pa.Table.from_pylist(pending))
        fine_bin = f"IF(n <= {FINE_BINS}, value, floor((value - low) / (high - low) * {FINE_BINS}))"
        bins = _find_quantile_bins(
            values.join(broadcast(ranges), ["group_no", "coarse_bin"])
            .filter("value BETWEEN low AND high")
            .groupBy(
                "group_no",
                "basis_points",
                "coarse_bin",
                "n_values",
                "n_below",
                *aliased_columns(bin=fine_bin),
            )
            .agg(*agg_exprs)
        )
