"""Detect near-duplicate embeddings with a forest of random-projection spill trees.

Similar vectors land in the same leaf of some tree, where all pairwise cosine similarities are computed exactly. Each
pair is counted only in the lowest-numbered leaf it shares. The edges from all leaves are merged into connected
components without materialising the full edge list.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from cdrwatch.functions.sql import aliased_columns
from cdrwatch.llm.columns import column, pack_columns
from cdrwatch.llm.components import assign_component_ids
from cdrwatch.llm.graphs import connected_components
from cdrwatch.llm.spill_trees import SpillForest, normalize_rows
from cdrwatch.llm.tiles import compare_in_tiles
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise


def _shares_earlier_leaf(leaves: pa.Array) -> np.ndarray:
    """Return a boolean matrix of the vector pairs that share a lower-numbered leaf and are counted there instead."""
    vector_indices = pc.list_parent_indices(leaves).to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    unique_leaves, leaf_indices = np.unique(leaf_ids, return_inverse=True)
    membership = np.zeros((len(unique_leaves), len(leaves)), bool)
    membership[leaf_indices, vector_indices] = True
    shared_bits = np.zeros((len(leaves), (len(leaves) + 7) // 8), np.uint8)
    if len(vector_indices):
        rows, starts = np.unique(vector_indices, return_index=True)
        shared_bits[rows] = np.bitwise_or.reduceat(
            np.packbits(membership, axis=1)[leaf_indices], starts
        )
    return np.unpackbits(shared_bits, axis=1, count=len(leaves)).view(bool)


def _link_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield the edge count and local component root of each vector that has new edges in this tile."""
    unit_vectors = normalize_rows(tile["vector"])
    blocks = tile["block"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if tile["low_block"][0] != tile["high_block"][0]:
        adjacency &= blocks[:, None] != blocks
    if not len(
        matched_indices := np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    ):
        return
    tile = tile.take(matched_indices)
    adjacency = adjacency[np.ix_(matched_indices, matched_indices)]
    adjacency = (adjacency | adjacency.T) & ~_shares_earlier_leaf(tile["lower_leaves"])
    indices, roots = connected_components(*np.nonzero(np.triu(adjacency)))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.einsum("ij,j->i", adjacency[indices], copies)
    yield pa.record_batch(
        {"source": nodes[indices], "target": nodes[roots], "n_links": n_links}
    )


def _build_similarity_edges(
    vectors: DataFrame, threshold: float, forest: SpillForest
) -> DataFrame:
    """Return star edges with the similarity graph's connectivity, counting each pair in one tile of one leaf."""

    def compare_tiles(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, stop in zip(bounds, bounds[1:]):
            yield from _link_tile(
                table[start:stop].combine_chunks().to_batches()[0], threshold
            )

    leaves_df = (
        forest.leaves(vectors, threshold)
        .groupBy("node")
        .agg(*aliased_columns(leaves="sort_array(collect_list(bucket))"))
    )
    with_leaves_df = materialise(
        vectors.select("node", "copies", "vector").join(leaves_df, "node")
    )
    leaf_members_df = with_leaves_df.selectExpr(
        "*", "posexplode(leaves) AS (n_lower, bucket)"
    ).selectExpr(
        "bucket",
        "node",
        "copies",
        "vector",
        "slice(leaves, 1, n_lower) AS lower_leaves",
    )
    return compare_in_tiles(
        leaf_members_df,
        compare_tiles,
        "source bigint, target bigint, n_links bigint",
        forest.max_leaf_rows,
    )


def _dedup_key(group: Column, vector: Column) -> Column:
    """128 bits that equal vectors of a group share; null for a vector that can link with nothing."""
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = group.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    return when(
        is_valid,
        struct(
            *(
                xxhash64(lit(half), group, vector).alias(half)
                for half in ("high", "low")
            )
        ),
    )


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    forest: SpillForest = SpillForest(),
    vector: str = "embedding",
    group: str | None = "label",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Return one row per input row with its id, `n_links`, `component_id` and `kept`.

    Two vectors with the same `group` and dimension are linked if they share a leaf and their cosine similarity, in
    double precision, is at least `threshold`. `n_links` is a vector's degree, `component_id` is the smallest id in its
    connected component, and `kept` is true for the row with that id. Identical vectors, including duplicate rows, are
    deduplicated before the search and are always linked. A vector is never linked if it is null, empty or zero,
    contains a null or non-finite value, or has a null group. Rows with null ids are included, but `component_id` is
    null only if the component has no other id. With `group=None`, all vectors are compared.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies from -1 to 1, not at {threshold}")
    group_col = column(group) if group else lit(0)
    vector_col = column(vector)
    keyed_df = pack_columns(
        df,
        id=column(vec_id),
        key=_dedup_key(group_col, vector_col),
        space=xxhash64(group_col, size(vector_col)),
        vector=vector_col,
    )
    dedup_aggs = aliased_columns(
        copies="count(*)",
        first_id="min(id)",
        space="first(space)",
        vector="first(vector)",
    )
    distinct_df = keyed_df.filter("key IS NOT NULL").groupBy("key").agg(*dedup_aggs)
    # The node ids are non-deterministic, so materialise them once to keep task retries from changing them later.
    vectors_df = materialise(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    edges_df = materialise(_build_similarity_edges(vectors_df, threshold, forest))
    degrees_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = assign_component_ids(
        vectors_df.drop("space", "vector"), edges_df
    ).join(degrees_df, "node", "left")
    lookup_df = components_df.selectExpr(
        "key", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    joined_df = join_lookup(
        keyed_df.select("id", "key"), materialise(lookup_df), ["key"], "left"
    )
    component_id = coalesce("component_id", "id")
    return joined_df.select(
        col("id").alias(vec_id),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
