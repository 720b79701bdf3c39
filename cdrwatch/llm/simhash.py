"""SimHash near-duplicate detection using the general pigeonhole principle (Qin et al., ICDE 2018).

The 64 bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
`max_distance - m + 1`, two fingerprints within Hamming distance `max_distance` meet the threshold in some partition.
Any such allocation finds every neighbour, so each fingerprint uses the one with the fewest estimated candidates.
Correlated bits share a partition, which concentrates the skew where a threshold of -1 can skip it.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lower,
    lpad,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from cdrwatch.llm.batches import objects, slices_by_size, make_text_udf
from cdrwatch.llm.columns import column, pack_columns, sanitize_text
from cdrwatch.llm.components import assign_component_ids
from cdrwatch.llm.graphs import connected_components
from cdrwatch.llm.sparse_join import join_few
from cdrwatch.llm.tiles import compare_in_tiles
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42
HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
BLOCK_ROWS = 2_048
PAIRS_PER_BATCH = 2**20


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shingles = zip(
        *(tokens[start:] for start in range(min(shingle_words, len(tokens))))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        "<u8",
    )
    majority = _unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [_fingerprint(value, shingle_words) for value in objects(texts)]

    return make_text_udf(lambda: fingerprint_batch, "bigint")(text.cast("binary"))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for uniform fingerprints. It affects performance, not results."""

    def estimate_cost(count: int) -> float:
        radii = [
            len(budget) - 1 for budget in np.array_split(range(max_distance + 1), count)
        ]
        n_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // count, radius) for radius in radii
        )
        return n_probes * (
            PROBE_COST + n_fingerprints / 2 ** (FINGERPRINT_BITS // count)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _bit_correlations(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    """Compute the absolute correlation between each pair of bits across all fingerprints."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = _unpack_bits(batch["node"].to_numpy()).astype(float)
            counts += bits.T @ bits
        yield pa.record_batch(
            {
                "cell": np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS),
                "n": counts.ravel().astype(np.int64),
            }
        )

    sums = (
        nodes.select("node")
        .mapInArrow(count_pairs, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    joint_probs = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS)
    for cell, n in sums:
        joint_probs[cell] = n / n_nodes
    joint_probs = joint_probs.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    bit_probs = joint_probs.diagonal()
    stddevs = np.sqrt(np.maximum(bit_probs * (1 - bit_probs), 1e-12))
    return np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddevs, stddevs
    )


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Group bits into equal-width partitions, greedily adding the unassigned bit most correlated with each one."""
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(range(FINGERPRINT_BITS), n_partitions):
        selected = []
        for _ in slots:
            affinity = correlations[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(selected)
    return partitions


def _split_partition(partition: list[int]) -> list[list[int]]:
    """Split a bit partition into segments narrow enough for a full histogram."""
    return [
        segment.tolist()
        for segment in np.array_split(
            partition, math.ceil(len(partition) / HISTOGRAM_BITS)
        )
    ]


def _distance_distributions(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each segment value."""
    distributions = np.vstack(
        [frequencies, np.zeros((max_distance, len(frequencies)))]
    ).astype(np.float32)
    for bit in range(width):
        distributions[1:] += distributions[
            :-1, np.arange(len(frequencies)) ^ (1 << bit)
        ]
    return distributions


@dataclass(frozen=True)
class CandidateEstimates:
    """Fingerprint histograms for estimating candidate counts. Their size depends on the bit width, not the corpus."""

    partitions: list[list[int]]
    shells: list[list[np.ndarray]]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def gather(
        cls, nodes: DataFrame, max_distance: int, n_partitions: int | None = None
    ) -> "CandidateEstimates":
        n_nodes = max(nodes.count(), 1)
        partition_count = n_partitions or choose_partition_count(n_nodes, max_distance)
        partitions = group_bits(_bit_correlations(nodes, n_nodes), partition_count)
        segments = [
            segment
            for partition in partitions
            for segment in _split_partition(partition)
        ]
        exprs = [
            " + ".join(
                f"shiftleft(int(getbit(node, {b})), {k})" for k, b in enumerate(s)
            )
            for s in segments
        ]
        cells = nodes.selectExpr(
            f"posexplode(array({', '.join(exprs)})) AS (piece, value)"
        )
        segment_ids, values, counts = (
            c.to_numpy()
            for c in cells.groupBy("piece", "value").count().toArrow().columns
        )
        distributions = (
            _distance_distributions(
                np.bincount(values, counts * (segment_ids == k), 2**HISTOGRAM_BITS)
                / n_nodes,
                len(segment),
                max_distance,
            )
            for k, segment in enumerate(segments)
        )
        return cls(
            partitions,
            [[next(distributions) for _ in _split_partition(p)] for p in partitions],
            n_nodes,
            max_distance,
        )

    def costs(self, nodes: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate cost by `[partition, threshold + 1, node]`, assuming independent segments."""
        bits = _unpack_bits(nodes)
        radii = range(self.max_distance + 1)
        costs = np.zeros((len(self.partitions), self.max_distance + 2, len(nodes)))
        for cost, partition, tables in zip(costs, self.partitions, self.shells):
            distance_pmf = [1.0] + [0.0] * self.max_distance
            for segment, table in zip(_split_partition(partition), tables):
                segment_pmf = table[
                    :, bits[:, segment] @ (1 << np.arange(len(segment)))
                ]
                distance_pmf = [
                    sum(distance_pmf[d - e] * segment_pmf[e] for e in range(d + 1))
                    for d in radii
                ]
            n_probes = np.array(
                [[_hamming_ball_size(len(partition), radius)] for radius in radii]
            )
            cost[1:] = (
                self.n_fingerprints * np.cumsum(distance_pmf, axis=0)
                + PROBE_COST * n_probes
            )
        return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds by `[partition, node]`, using dynamic programming over the partitions.

    A threshold t uses t + 1 of a total budget of `max_distance + 1`, and the whole budget must be allocated.
    """
    n_partitions, n_budgets, n_nodes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(n_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocated = np.zeros((n_partitions, n_nodes), int)
    remaining = np.full(n_nodes, n_budgets - 1)
    for i in range(n_partitions - 1, 0, -1):
        allocated[i] = choices[i - 1][remaining, np.arange(n_nodes)]
        remaining -= allocated[i]
    allocated[0] = remaining
    return allocated - 1


def _bit_masks(bit_sets) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _entries(
    nodes: np.ndarray, estimates: CandidateEstimates
) -> Iterator[pa.RecordBatch]:
    """For each bit partition, index every node in its own bucket and probe the buckets within its threshold."""

    def make_batch(
        buckets: np.ndarray, fingerprints: np.ndarray, indexed: bool, probes: np.ndarray
    ) -> pa.RecordBatch:
        flags = {"listed": np.full(len(fingerprints), indexed), "probes": probes}
        return pa.record_batch({"bucket": buckets, "node": fingerprints, **flags})

    for partition, thresholds in zip(
        estimates.partitions, allocate_thresholds(estimates.costs(nodes))
    ):
        index_buckets = nodes & _bit_masks([partition])
        yield make_batch(index_buckets, nodes, True, thresholds >= 0)
        for distance in range(1, thresholds.max() + 1):
            masks = _bit_masks(itertools.combinations(partition, distance))
            probe_idx = np.flatnonzero(thresholds >= distance)
            for chunk in slices_by_size(
                np.full(len(probe_idx), len(masks)), PAIRS_PER_BATCH
            ):
                buckets = (index_buckets[probe_idx[chunk], None] ^ masks).ravel()
                yield make_batch(
                    buckets,
                    nodes[probe_idx[chunk]].repeat(len(masks)),
                    False,
                    np.ones(len(buckets), bool),
                )


def _verify(
    rows: pa.Table, bounds: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the nodes indexed in its tile, and emit one star graph per connected component."""
    nodes = rows["node"].to_numpy()
    indexed, probes = (
        np.flatnonzero(rows[name].to_numpy()) for name in ("listed", "probes")
    )
    tile_ids = np.searchsorted(bounds, probes, side="right") - 1
    tile_offsets = np.searchsorted(indexed, bounds)
    starts = tile_offsets[tile_ids]
    counts = np.diff(tile_offsets)[tile_ids]
    edges = np.empty((2, 0), np.int64)
    for chunk in slices_by_size(counts, PAIRS_PER_BATCH):
        n = counts[chunk]
        queries = nodes[probes[chunk]].repeat(n)
        candidates = nodes[
            indexed[np.arange(n.sum()) + (starts[chunk] - n.cumsum() + n).repeat(n)]
        ]
        is_match = (queries > candidates) & (
            np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
        )
        edges = np.array(
            connected_components(
                *np.hstack([edges, [queries[is_match], candidates[is_match]]])
            )
        )
    yield pa.record_batch(
        dict(zip(("source", "target"), edges[:, edges[0] != edges[1]].copy(order="C")))
    )


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = 3,
    n_partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `source, target` edges with the same connected components as the full near-duplicate graph.

    `nodes` must be materialized and hold distinct fingerprints in its `node` column.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )
    estimates = CandidateEstimates.gather(nodes, max_distance, n_partitions)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _entries(batch["node"].to_numpy(), estimates)

    entries = nodes.select("node").mapInArrow(
        generate_entries, "bucket bigint, node bigint, listed boolean, probes boolean"
    )
    return compare_in_tiles(
        entries,
        lambda rows, bounds: _verify(rows, bounds, max_distance),
        "source bigint, target bigint",
        block_rows,
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, **search_options
) -> DataFrame:
    """Add `component_id` to `id, node, ...` rows. Identical fingerprints are first deduplicated to a single node."""
    fingerprints = materialise(fingerprints)
    nodes = materialise(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = assign_component_ids(
        nodes, link_fingerprints(nodes, max_distance, **search_options)
    )
    # For most rows the component id is the row's own id, so they can be left out of the lookup table.
    lookup = materialise(
        components.filter("copies > 1 OR NOT component_id <=> first_id").select(
            "node", "component_id"
        )
    )
    return join_lookup(fingerprints, lookup, ["node"], "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the id, `fingerprint` (16 hex digits) and `component_id` of each input row.

    Fingerprints match when their Hamming distance is at most `max_distance`, and `component_id` is the smallest id in
    the connected component. Null and empty texts have fingerprint 0 and are matched normally. Rows with null ids are
    matched too, but `component_id` is null only if every id in the component is null. Duplicate rows get the same
    result.
    """
    fingerprints = docs.select(
        column(doc_id).alias("id"),
        fingerprint(sanitize_text(text), shingle_words).alias("node"),
    )
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    grouped = group_fingerprints(fingerprints, max_distance)
    return grouped.select(
        col("id").alias(doc_id), hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicate_groups` group, preserving the input columns.

    Ties on id are broken by a hash of the text, and rows with the same id and text are deduplicated to one. Only
    texts that are candidates for removal are shuffled.
    """
    doc_key = struct(
        column(doc_id).isNull().alias("unnamed"),
        column(doc_id),
        xxhash64(sanitize_text(text)),
    )
    fingerprints = docs.select(
        doc_key.alias("id"),
        fingerprint(sanitize_text(text), shingle_words).alias("node"),
    )
    id_counts = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy("id", expr("id = component_id AS leads"))
        .count()
    )
    duplicate_ids = materialise(
        id_counts.filter("count > 1 OR NOT leads").drop("count")
    )
    joined = join_few(pack_columns(docs, id=doc_key), duplicate_ids, "id")
    unique_docs = joined.filter("leads IS NULL").select("row.*")
    if duplicate_ids.filter("leads").isEmpty():
        return unique_docs
    # Spark applies a map-side limit of one row per id before this window's shuffle.
    row_num = row_number().over(
        Window.partitionBy("id").orderBy(xxhash64(to_json("row")))
    )
    return unique_docs.union(
        joined.filter("leads")
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
    )
