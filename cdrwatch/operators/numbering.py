"""Consecutive row numbers and cumulative sums without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from cdrwatch.functions.sql import array_sql
from cdrwatch.sources.scratch import materialise

# monotonically_increasing_id() is documented to store a row's index within its partition in these low bits.
PLACE_BITS = 33
_RANGE_NO = f"int(shiftright(_place, {PLACE_BITS}))"


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], path: str | None = None
) -> DataFrame:
    ordered_df = rows.orderBy(*order) if order else rows
    return materialise(
        ordered_df.withColumn("_place", monotonically_increasing_id()), path
    )


def _compute_partition_offsets(ordered_df: DataFrame, value_sql: str) -> list[int]:
    """Return, for each partition, the sum of `value_sql` over all preceding partitions, followed by the grand total."""
    partition_sums = dict(
        ordered_df.groupBy(expr(_RANGE_NO)).agg(expr(f"sum({value_sql})")).collect()
    )
    return list(
        accumulate(
            (
                partition_sums.get(i, 0)
                for i in range(max(partition_sums, default=-1) + 1)
            ),
            initial=0,
        )
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    start: int = 0,
    path: str | None = None,
) -> NumberedRows:
    """Add column `name` with consecutive row numbers from `start`. `order` should have no ties between distinct rows.

    The rows are range-partitioned, sorted and materialised once, to `path` or a scratch directory, so that later
    reads see the same partition boundaries. Each partition is then offset by the row count of the preceding ones.
    If `order` is empty, the rows are numbered in their existing order without a shuffle.
    """
    ordered_df = _range_partition(rows, order, path)
    offsets = _compute_partition_offsets(ordered_df, "1L")
    id_shifts = [
        start + offset - (partition_id << PLACE_BITS)
        for partition_id, offset in enumerate(offsets)
    ]
    numbered_df = ordered_df.withColumn(
        name, expr(f"_place + {array_sql(id_shifts, 'bigint')}[{_RANGE_NO}]")
    )
    return NumberedRows(numbered_df.drop("_place"), offsets[-1])


def with_exclusive_cumsum(
    rows: DataFrame, order: Sequence[Column | str], value_sql: str, name: str
) -> DataFrame:
    """Add column `name`, the sum of the integer `value_sql` over all preceding rows. Each window spans one partition."""
    ordered_df = _range_partition(rows, order)
    offset_sql = f"{array_sql(_compute_partition_offsets(ordered_df, value_sql), 'bigint')}[{_RANGE_NO}]"
    local_cumsum_sql = f"sum({value_sql}) OVER (PARTITION BY {_RANGE_NO} ORDER BY _place) - {value_sql}"
    return ordered_df.withColumn(name, expr(f"{offset_sql} + {local_cumsum_sql}")).drop(
        "_place"
    )
