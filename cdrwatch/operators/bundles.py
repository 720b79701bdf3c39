"""Score points with a forest too large for one JVM by cross joining blocks of points with bundles of trees.

Both sides are stored as rows of flat arrays, so a tree traversal produces no intermediate rows. Each task processes
one (block, bundle) pair at a time, and only its partial vote sums are shuffled. Votes are summed as fixed-point
integers, so a point's score doesn't depend on the other points or on the partitioning.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cdrwatch.functions.sql import array_sql
from cdrwatch.kernels.walks import FlatForest, link, sum_tree_votes
from cdrwatch.operators.partitions import choose_partition_count
from cdrwatch.sources.scratch import create_scratch_folder

# A node takes 25 bytes and a value takes 8. A bundle may exceed its limit by up to one tree.
BUNDLE_NODES = 500_000
BLOCK_VALUES = 2_000_000
TASK_NODES = 8_000_000


def _serialize_arrays(*arrays: np.ndarray) -> pa.Array:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return pa.array([stream.getvalue()])


def _deserialize_arrays(data: pa.Scalar) -> Iterator[np.ndarray]:
    stream = io.BytesIO(data.as_py())
    while stream.tell() < data.as_buffer().size:
        yield np.load(stream)


def _write_file_per_row(rows: DataFrame, path: str) -> DataFrame:
    """Write one file per row and read the result back, since Parquet writers and readers buffer many rows per file."""
    rows.write.options(
        maxRecordsPerFile=1, **{"parquet.enable.dictionary": "false"}
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_point_blocks(points: DataFrame, width: int, path: str) -> DataFrame:
    """Write the distinct `_point` arrays as `block_no, points` rows, with enough blocks to keep all cores busy."""
    n_points = points.count()
    n_blocks = max(
        choose_partition_count(points.sparkSession, n_points),
        math.ceil(n_points * width / BLOCK_VALUES),
    )

    def serialize_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        values = pc.list_flatten(block["_point"]).to_numpy().reshape(-1, width)
        return pa.table(
            {"block_no": pa.array(key), "points": _serialize_arrays(values)}
        )

    keyed_df = points.distinct().withColumn(
        "block_no", expr(f"int(pmod(xxhash64(_point), {n_blocks}))")
    )
    blocks = keyed_df.repartitionById(n_blocks, "block_no").groupBy("block_no")
    return _write_file_per_row(
        blocks.applyInArrow(serialize_block, "block_no int, points binary"), path
    )


@dataclass(frozen=True)
class Bundles:
    """Stored bundles of complete trees, one per row, split across `n_tasks`. `unit` is the fixed-point scale of a vote."""

    rows: DataFrame
    n_tasks: int
    unit: int

    @classmethod
    def store(cls, nodes: DataFrame, tree_sizes: Mapping[int, int]) -> "Bundles":
        """Write `tree_no, node_no, axis, split_at, value` rows as bundles, given the node count of each tree."""
        *offsets, n_nodes = accumulate(tree_sizes.values(), initial=0)
        _, bundle_nos = np.unique(
            np.array(offsets) // BUNDLE_NODES, return_inverse=True
        )
        scale = 2 ** (62 - len(tree_sizes).bit_length())

        def serialize(bundle: pa.Table) -> pa.Table:
            ordered = bundle.drop_columns("bundle_no").sort_by(
                [("tree_no", "ascending"), ("node_no", "ascending")]
            )
            return pa.table(
                {
                    "trees": _serialize_arrays(
                        *link(*(column.to_numpy() for column in ordered.columns))
                    )
                }
            )

        tree_index_sql = f"int(array_position({array_sql(list(tree_sizes), 'int')}, int(tree_no))) - 1"
        keyed_df = nodes.selectExpr(
            f"{array_sql(bundle_nos.tolist(), 'int')}[{tree_index_sql}] AS bundle_no",
            "tree_no",
            "bigint(node_no)",
            "IF(split_at IS NULL, -1, coalesce(axis, -1)) AS axis",
            "coalesce(split_at, 0D) AS split_at",
            f"bigint(rint(value * {scale}L)) AS vote",
        )
        bundles = keyed_df.repartitionById(
            int(bundle_nos[-1]) + 1, "bundle_no"
        ).groupBy("bundle_no")
        path = f"{create_scratch_folder(nodes.sparkSession, 'forest')}/bundles"
        return cls(
            _write_file_per_row(bundles.applyInArrow(serialize, "trees binary"), path),
            math.ceil(n_nodes / TASK_NODES),
            scale,
        )

    def votes(self, points: DataFrame, width: int, scratch_dir: str) -> DataFrame:
        """Return `_point, _votes_0` for each distinct `_point` array. The result is valid only while `scratch_dir` exists."""
        blocks = _write_point_blocks(points, width, f"{scratch_dir}/blocks")
        scale = self.unit

        def compute_partial_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in batches:
                for trees, block_no, block in zip(*batch.columns):
                    sums[block_no.as_py()] += sum_tree_votes(
                        FlatForest(*_deserialize_arrays(trees)),
                        *_deserialize_arrays(block),
                    )
            for block_no, votes in sums.items():
                yield pa.record_batch(
                    {
                        "block_no": pa.array([block_no], pa.int32()),
                        "votes": _serialize_arrays(votes),
                    }
                )

        def merge_partial_votes(block: pa.Table, partials: pa.Table) -> pa.Table:
            (values,) = _deserialize_arrays(block["points"][0])
            votes = sum(
                next(_deserialize_arrays(partial)) for partial in partials["votes"]
            )
            arrays = pa.ListArray.from_arrays(
                np.arange(len(values) + 1, dtype=np.int32) * width, values.ravel()
            )
            return pa.table({"_point": arrays, "_votes_0": votes / scale})

        # Each task buffers its partition of the right side and streams its partition of the left.
        pairs_df = self.rows.coalesce(self.n_tasks).crossJoin(
            blocks.hint("shuffle_replicate_nl")
        )
        partial_votes_df = pairs_df.mapInArrow(
            compute_partial_votes, "block_no int, votes binary"
        )
        reloaded_blocks = blocks.sparkSession.read.schema(blocks.schema).parquet(
            f"{scratch_dir}/blocks"
        )
        by_block = reloaded_blocks.groupBy("block_no").cogroup(
            partial_votes_df.groupBy("block_no")
        )
        return by_block.applyInArrow(
            merge_partial_votes, "_point array<double>, _votes_0 double"
        )
