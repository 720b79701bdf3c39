"""A tall matrix stored as materialized row blocks, with two matrix products computed by MLlib's `BlockMatrix`.

Conversion between DataFrames and MLlib stays inside the JVM. `BlockMatrix.multiply` shuffles all input blocks for an
output partition to a single task, so each product uses a block layout that minimizes the blocks per task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    flatten,
    from_json,
    lit,
    posexplode,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from cdrwatch.functions.sql import aliased_columns, struct_sql
from cdrwatch.sources.scratch import create_local_df, create_scratch_folder

BLOCKS_PER_TASK = 32
# MLlib collects a matrix's block indices on the driver, so larger tables are split into multiple matrices.
MAX_MATRIX_BLOCKS = 65_536


def _materialize_blocks(blocks: DataFrame, width: int) -> DataFrame:
    """Write `block_no, entries` rows in MLlib's dense matrix format and read them back as `block_no, matrix`."""
    matrix_sql = struct_sql(
        type="1Y",
        numRows=f"int(size(entries) div {width})",
        numCols=width,
        colPtrs="cast(NULL AS array<int>)",
        rowIndices="cast(NULL AS array<int>)",
        values="entries",
        isTransposed="true",
    )
    spark = blocks.sparkSession
    path = f"{create_scratch_folder(spark, 'blocks')}/rows"
    writer = blocks.selectExpr("block_no", f"{matrix_sql} AS matrix").write
    writer.option("maxRecordsPerFile", BLOCKS_PER_TASK).parquet(path)
    return spark.read.schema(
        StructType().add("block_no", "long").add("matrix", MatrixUDT())
    ).parquet(path)


def _block_matrix(
    blocks: DataFrame, index_sql: str, grid: tuple[int, int], shape: tuple[int, int]
) -> BlockMatrix:
    """Build a `BlockMatrix` from a `grid` of blocks of size `shape`. `index_sql` gives each block's row and column."""
    indexed_blocks = blocks.selectExpr(f"struct({index_sql})", "matrix")
    matrix_shape = (count * length for count, length in zip(grid, shape))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *shape, *matrix_shape),
        *shape,
    )


def _java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _entries(product: BlockMatrix) -> DataFrame:
    """Return the product's blocks as `row, col, n_rows, entries`, with entries in column-major order."""
    blocks = callMLlibFunc("getMatrixBlocks", _java_matrix(product)).toDF(
        "position", "matrix"
    )
    unwrapped = blocks.select("position.*", unwrap_udt("matrix")).toDF(
        "row", "col", "matrix"
    )
    return unwrapped.selectExpr(
        "row", "col", "matrix.numRows AS n_rows", "matrix.values AS entries"
    )


def _cleanup_shuffles(product: BlockMatrix) -> None:
    """Delete a consumed product's shuffle files, which Spark would otherwise keep until the next driver GC."""
    _java_matrix(product).blocks().cleanShuffleDependencies(False)


@dataclass(frozen=True)
class RowBlocks:
    """A mean-centred `n_rows` x `width` matrix, stored in blocks of `height` consecutive rows."""

    blocks: DataFrame
    n_rows: int
    height: int
    width: int

    @classmethod
    def centred(
        cls, indexed_df: DataFrame, n_rows: int, mean: np.ndarray, height: int
    ) -> "RowBlocks":
        """Build mean-centred blocks from `row_no, vector` rows. `row_no` must be contiguous and start at 0."""
        grouped = indexed_df.groupBy(
            *aliased_columns(block_no=f"row_no div {height}")
        ).agg(
            *aliased_columns(
                vectors="sort_array(collect_list(struct(row_no, vector))).vector"
            )
        )
        mean_col = from_json(lit(str(mean.tolist())), "array<double>")
        entries = transform(
            flatten("vectors"), lambda x, i: x - mean_col[i % len(mean)]
        )
        return cls(
            _materialize_blocks(grouped.withColumn("entries", entries), len(mean)),
            n_rows,
            height,
            len(mean),
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `X.T @ X`, splitting the long inner dimension across tasks.

        A single task sums all partial results for an output block, which for high-dimensional vectors is as much data
        as the input. To avoid this bottleneck, the left operand uses a block-diagonal layout: each group of rows
        produces its own partial scatter matrix, and these few matrices are then summed element-wise.
        """
        total = np.zeros(self.width**2)
        shape = (self.height, self.width)
        for _, n_blocks, blocks in self._parts():
            tall = _block_matrix(blocks, "block_no, 0L", (n_blocks, 1), shape)
            n_tasks = self._tasks(n_blocks)
            # MLlib's parallelism for a single block column is only the square root of the operands' partition count.
            n_groups = math.isqrt(
                min(n_tasks, _java_matrix(tall).blocks().getNumPartitions())
            )
            index_sql = f"block_no, block_no * {n_groups} div {n_blocks}"
            diagonal = _block_matrix(blocks, index_sql, (n_blocks, n_groups), shape)
            # Only the JVM `multiply` accepts the number of inner-dimension splits.
            stacked = _java_matrix(diagonal.transpose()).multiply(
                _java_matrix(tall), math.ceil(n_tasks / n_groups)
            )
            product = BlockMatrix(stacked, self.width, self.width)
            summed = (
                _entries(product)
                .select(posexplode("entries"))
                .groupBy("pos")
                .sum("col")
            )
            indices, sums = (values.to_numpy() for values in summed.toArrow().columns)
            total[indices] += sums
            _cleanup_shuffles(product)
        return total.reshape(self.width, self.width)

    def times(self, factor: np.ndarray) -> DataFrame:
        """Multiply each row by a small matrix and return `row_no, product` rows.

        MLlib would use only the square root of the task count for a tall product. The blocks are therefore reshaped
        into a square grid and multiplied by a block-diagonal matrix with a copy of `factor` in each diagonal block.
        """
        spark = self.blocks.sparkSession
        n_columns = factor.shape[1]
        path = f"{create_scratch_folder(spark, 'product')}/rows"
        factor_df = _materialize_blocks(
            create_local_df(
                spark, [(0, factor.ravel())], "block_no bigint, entries array<double>"
            ),
            n_columns,
        )
        row_sql = (
            f"transform(sequence(0, {n_columns - 1}), c -> entries[c * n_rows + r])"
        )
        for start, n_blocks, blocks in self._parts():
            side = math.isqrt(n_blocks - 1) + 1
            copies = factor_df.selectExpr(
                f"explode(sequence(0L, {side - 1}L)) AS no", "matrix"
            )
            diagonal = _block_matrix(
                copies.repartition(self._tasks(n_blocks)),
                "no, no",
                (side, side),
                factor.shape,
            )
            index_sql = f"block_no div {side}, block_no % {side}"
            reshaped = _block_matrix(
                blocks, index_sql, (side, side), (self.height, self.width)
            )
            product = reshaped.multiply(diagonal)
            rows = _entries(product).selectExpr(
                f"({start}L + row * {side} + col) * {self.height} AS first_row_no",
                f"posexplode(transform(sequence(0, n_rows - 1), r -> {row_sql})) AS (place, product)",
            )
            rows.selectExpr("first_row_no + place AS row_no", "product").write.parquet(
                path, "append"
            )
            _cleanup_shuffles(product)
        return spark.read.schema("row_no bigint, product array<double>").parquet(path)

    def _parts(self) -> Iterator[tuple[int, int, DataFrame]]:
        """Yield the first block number, block count and blocks (renumbered from 0) of each submatrix."""
        n_blocks = math.ceil(self.n_rows / self.height)
        for start in range(0, n_blocks, MAX_MATRIX_BLOCKS):
            size = min(MAX_MATRIX_BLOCKS, n_blocks - start)
            chunk = self.blocks.filter(col("block_no").between(start, start + size - 1))
            yield start, size, chunk.withColumn("block_no", col("block_no") - start)

    def _tasks(self, n_blocks: int) -> int:
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(min(parallelism, n_blocks), math.ceil(n_blocks / BLOCKS_PER_TASK))
