"""Exact all-pairs comparison within buckets of any size.

Large buckets are hash-partitioned into blocks, and each pair of blocks forms a tile. Every pair of members shares a
tile, each tile holds at most two blocks, and a bucket's tiles are distributed across all tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col

from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise

TILE_KEY = ("bucket", "low_block", "high_block")

TileComparator = Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]]


def _tile_bounds(rows: pa.Table) -> np.ndarray:
    """Return the start offset of each tile, followed by the total row count."""
    keys = np.column_stack([rows[name].to_numpy() for name in TILE_KEY])
    return np.concatenate(
        [[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]]
    )


def _compare_whole_tiles(
    batches: Iterator[pa.RecordBatch], compare: TileComparator
) -> Iterator[pa.RecordBatch]:
    """Run `compare` on complete tiles. A batch may end mid-tile, so its last tile is buffered until the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch]).combine_chunks()
        bounds = _tile_bounds(rows)[:-1]
        if bounds[-1]:
            yield from compare(rows.slice(0, bounds[-1]), bounds)
        buffered = rows.slice(bounds[-1]).to_batches()
    if buffered:
        rows = pa.Table.from_batches(buffered)
        yield from compare(rows, np.array([0, len(rows)]))


def compare_in_tiles(
    members: DataFrame, compare: TileComparator, schema: str, block_rows: int
) -> DataFrame:
    """Run `compare(rows, bounds)` on batches of complete tiles. `members` needs bigint `bucket` and `node` columns.

    Adds `block` and the tile's `low_block` and `high_block` to each row. Tile `i` of a batch is
    `rows[bounds[i]:bounds[i + 1]]`. `members` is scanned twice, first to compute the bucket sizes.
    """
    oversized = members.groupBy("bucket").count().filter(col("count") > block_rows)
    block_counts = materialise(
        oversized.select(
            "bucket", ceil(col("count") / block_rows).cast("int").alias("n_blocks")
        )
    )
    joined = join_lookup(members, block_counts, ["bucket"], "left").fillna(
        {"n_blocks": 1}
    )
    replicated = joined.selectExpr(
        "*",
        "int(pmod(xxhash64(node), n_blocks)) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other_block",
    )
    tiled = replicated.selectExpr(
        "* EXCEPT (n_blocks, other_block)",
        "least(block, other_block) AS low_block",
        "greatest(block, other_block) AS high_block",
    )
    sorted_tiles = tiled.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    return sorted_tiles.mapInArrow(
        lambda batches: _compare_whole_tiles(batches, compare), schema
    )
