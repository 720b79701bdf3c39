"""A forest of random-projection spill trees (Liu et al., 2004) that assigns similar vectors to the same leaves.

Each tree recursively splits a group's vectors at the median of the random projection with the largest spread, out of a
few candidates. A vector near a split point also spills a copy to the other side. Spilled copies never spill again, so
each level adds a bounded fraction of the *vector* count instead of multiplying the row count, and the number of copies
of a vector per tree is only logarithmic in the group size.

Spark builds all trees together, one branch (a subtree of several levels) per step. For each oversized node, a branch is
fitted to a sample of at most about `MAX_SAMPLE_ROWS` vectors. All of the node's vectors are then routed through the
branch and counted, so an unrepresentative sample costs an extra step but never drops rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cdrwatch.functions.sql import double_sql, aliased_columns
from cdrwatch.llm.batches import flatten_bytes
from cdrwatch.operators.joins import join_lookup
from cdrwatch.schema import DEFAULT_SEED
from cdrwatch.sources.scratch import materialise

BRANCH_LEVELS = 6
DIRECTIONS_TRIED = 8
MIN_SAMPLE_ROWS = 256
SAMPLE_ROWS_PER_LEAF = 128
MAX_SAMPLE_ROWS = 4_096
MAX_SPILLED_SHARE = 0.1
# If the projections' standard deviation is below this fraction of a pair's distance, a split separates that pair
# almost as often as a random pair.
MIN_SPREAD = 5 / 6
# Sizes are estimated from a sample, so a leaf may exceed its target by this factor without being split again.
LEAF_SLACK = 1.25
# A serialized branch is about 1 KB.
MAX_BROADCAST_BRANCHES = 20_000

# A branch is an array of splits in heap order: the root is at index 1 and the children of n are at 2n and 2n + 1.
# `unparted` is the probability that a pair at the threshold lands on the same side. `rescued` is the probability that
# the pair is separated but one of its vectors spills, divided by `unparted`.
SPLIT = np.dtype(
    [
        ("direction", "i1"),
        ("cut", "f4"),
        ("margin", "f4"),
        ("unparted", "f4"),
        ("rescued", "f4"),
    ]
)
NO_SPLIT = np.array((-1, 0, 0, 1, 0), SPLIT)

_NORMAL = NormalDist()
_PLACED = (
    "node bigint, space bigint, tree bigint, bucket bigint, place bigint, at_home boolean, unparted double, "
    "rescued double"
)


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_probabilities(
    spread: float, margin: float, distance: float
) -> tuple[float, float]:
    """Return the `unparted` and `rescued` values of a median split for a pair of vectors `distance` apart.

    Projections are modelled as normal with standard deviation `spread`, and the difference between the pair's
    projections as normal with standard deviation `distance`. Neither vector of a separated pair spills if both
    are more than `margin` from the split point.
    """
    p_separated = 2 / math.pi * math.asin(distance / (2 * spread))
    gap = 2 * margin / distance
    p_no_spill = (_NORMAL.pdf(gap) - gap * _NORMAL.cdf(-gap)) / _NORMAL.pdf(0)
    return 1 - p_separated, p_separated * (1 - p_no_spill) / (1 - p_separated)


def _route_rows(rows: pa.RecordBatch, projections: np.ndarray) -> pa.RecordBatch:
    """Route each row through its `branch`, record its final position as `place`, and append any spilled copies."""
    n_rows = len(rows)
    is_primary = rows["at_home"].to_numpy(zero_copy_only=False)
    branches = flatten_bytes(rows["branch"])[0].view(SPLIT).reshape(n_rows, -1)
    unparted = rows["unparted"].to_numpy()
    rescued = rows["rescued"].to_numpy()
    row_idx, positions = np.arange(n_rows), np.ones(n_rows, np.int64)
    for _ in range(BRANCH_LEVELS):
        splits = branches[row_idx, positions]
        offsets = projections[row_idx, splits["direction"]] - splits["cut"]
        positions = np.where(
            splits["direction"] < 0, positions, 2 * positions + (offsets > 0)
        )
        input_splits = splits[:n_rows]
        unparted = unparted * input_splits["unparted"]
        rescued = rescued + input_splits["rescued"]
        spill_idx = np.flatnonzero(
            is_primary & (np.abs(offsets[:n_rows]) < input_splits["margin"])
        )
        row_idx, positions = np.append(row_idx, spill_idx), np.append(
            positions, positions[spill_idx] ^ 1
        )
    keys = {
        name: rows[name].take(row_idx) for name in ("node", "space", "tree", "bucket")
    }
    probs = {"unparted": unparted[row_idx], "rescued": rescued[row_idx]}
    return pa.record_batch(
        {
            **keys,
            "place": positions,
            "at_home": np.pad(is_primary, (0, len(row_idx) - n_rows)),
            **probs,
        }
    )


@dataclass(frozen=True)
class SpillForest:
    """A spill tree forest that adds trees until it reaches a target recall.

    `spill` is the maximum margin on each side of a split, as a fraction of the distance of a pair at the threshold.

    Each group starts with one tree. More are added until such a pair shares a leaf with probability `recall`, averaged
    over the group's vectors. Probabilities are estimated at each split, and closer pairs have higher recall. Uniformly
    distributed vectors need few trees. If all pairs are near the threshold, the tree count grows with the group size.
    """

    leaf_rows: int = 1_024
    spill: float = 1 / 3
    seed: int = DEFAULT_SEED
    recall: float = 0.999

    def __post_init__(self):
        if not 0 < self.recall < 1:
            raise ValueError(f"The recall lies between 0 and 1, not at {self.recall}")
        if self.leaf_rows < 1:
            raise ValueError(f"Leaves can't have {self.leaf_rows} rows")

    @property
    def max_leaf_rows(self) -> int:
        """Maximum leaf size, exceeded only by nodes too tightly clustered to split."""
        return math.ceil(LEAF_SLACK * self.leaf_rows)

    def _project(self, vectors: pa.Array, tree: int, step: int) -> np.ndarray:
        """Project vectors onto the candidate split directions for this tree and step, `DIRECTIONS_TRIED` per level."""
        unit_vectors = normalize_rows(vectors)
        rng = np.random.default_rng([self.seed, tree, step])
        return unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], BRANCH_LEVELS * DIRECTIONS_TRIED)
        )

    def _fit_branch(self, sample: pa.Table, step: int, distance: float) -> np.ndarray:
        """Fit the splits below a node of size `n_rows` from a sample of its rows."""
        projections = self._project(
            sample["vector"].combine_chunks(), sample["tree"][0].as_py(), step
        )
        is_primary = sample["at_home"].to_numpy()
        samples_per_leaf = len(sample) * self.leaf_rows / sample["n_rows"][0].as_py()
        branch = np.full(2**BRANCH_LEVELS, NO_SPLIT)
        stack = [(1, np.arange(len(sample)))]
        while stack:
            position, members = stack.pop()
            if position >= len(branch) or len(members) <= samples_per_leaf:
                continue
            start = (position.bit_length() - 1) * DIRECTIONS_TRIED
            candidates = projections[members, start : start + DIRECTIONS_TRIED]
            # Outliers inflate the standard deviation and can mask a cluster at the median, so also use the nearer quartile.
            q1, medians, q3 = np.quantile(candidates, [0.25, 0.5, 0.75], axis=0)
            spreads = np.minimum(
                candidates.std(axis=0),
                np.minimum(medians - q1, q3 - medians) / _NORMAL.inv_cdf(0.75),
            )
            if spreads[best := spreads.argmax()] < MIN_SPREAD * distance:
                continue
            offsets = candidates[:, best] - medians[best]
            margin = min(
                self.spill * distance, np.quantile(np.abs(offsets), MAX_SPILLED_SHARE)
            )
            branch[position] = (
                start + best,
                medians[best],
                margin,
                *split_probabilities(spreads[best], margin, distance),
            )
            spill_mask = is_primary[members] & (np.abs(offsets) < margin)
            stack += [
                (2 * position + side, members[((offsets > 0) == side) | spill_mask])
                for side in (0, 1)
            ]
        return branch

    def _branches(
        self, oversized_rows: DataFrame, step: int, distance: float
    ) -> DataFrame:
        """Fit one `bucket, branch` row per tree node. Sampling is by vector hash, so reruns are deterministic."""

        def fit(sample: pa.Table) -> pa.Table:
            branch = self._fit_branch(sample, step, distance)
            return pa.table(
                {"bucket": sample["bucket"][:1], "branch": [branch.tobytes()]}
            )

        size_sql = f"greatest({MIN_SAMPLE_ROWS}, {SAMPLE_ROWS_PER_LEAF} * n_rows div {self.leaf_rows})"
        sample = oversized_rows.filter(
            f"pmod(xxhash64(bucket, vector), n_rows) < least({size_sql}, {MAX_SAMPLE_ROWS})"
        )
        by_bucket = sample.select(
            "bucket", "tree", "n_rows", "at_home", "vector"
        ).groupBy("bucket")
        return materialise(by_bucket.applyInArrow(fit, "bucket bigint, branch binary"))

    def _route(
        self, batches: Iterator[pa.RecordBatch], step: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            trees = batch["tree"].to_numpy()
            for dim, tree in set(zip(dims.tolist(), trees.tolist())):
                rows = batch.filter((dims == dim) & (trees == tree))
                yield _route_rows(rows, self._project(rows["vector"], tree, step))

    def _grow(self, roots: DataFrame, vectors: DataFrame, distance: float) -> DataFrame:
        """Route `node, space, tree` rows to their leaves. Materialized intermediate results exclude the vectors."""
        initial_cols = aliased_columns(
            bucket="xxhash64(space, tree)", at_home="true", unparted="1D", rescued="0D"
        )
        active = roots.select("node", "space", "tree", *initial_cols)
        finished = []
        for step in count():
            sizes = active.groupBy("bucket").agg(F.count("*").alias("n_rows"))
            oversized = materialise(sizes.filter(col("n_rows") > self.max_leaf_rows))
            if not (n_oversized := oversized.count()):
                return reduce(DataFrame.unionByName, finished, active)
            finished.append(
                join_lookup(
                    active, oversized, ["bucket"], "left_anti", at_most=n_oversized
                )
            )
            oversized_rows = join_lookup(
                active, oversized, ["bucket"], at_most=n_oversized
            ).join(vectors, "node")
            branches = self._branches(oversized_rows, step, distance)
            joined = join_lookup(
                oversized_rows,
                branches,
                ["bucket"],
                "inner",
                MAX_BROADCAST_BRANCHES,
                at_most=n_oversized,
            )
            routed = materialise(
                joined.mapInArrow(partial(self._route, step=step), _PLACED)
            )
            finished.append(routed.filter("place = 1").drop("place"))
            active = (
                routed.filter("place > 1")
                .withColumn("bucket", xxhash64("bucket", "place"))
                .drop("place")
            )

    def _trees_wanted(self, members: DataFrame) -> DataFrame:
        """Return `space, n_trees, n_wanted` for groups whose estimated recall is below the target.

        A tree counts as finding a pair if no split separates it, or if exactly one does and either vector spills.
        """
        aggs = aliased_columns(
            n_trees="count(*)",
            missed="exp(sum(ln(greatest(1 - unparted * (1 + rescued), 1E-300))))",
        )
        by_vector = members.filter("at_home").groupBy("space", "node").agg(*aggs)
        groups = by_vector.groupBy("space").agg(
            *aliased_columns(n_trees="max(n_trees)", missed="avg(missed)")
        )
        max_miss_rate = double_sql(1 - self.recall)
        n_trees_sql = f"floor(n_trees * log(missed, {max_miss_rate})) + 1 AS n_wanted"
        return materialise(
            groups.filter(f"missed > {max_miss_rate}").selectExpr(
                "space", "n_trees", n_trees_sql
            )
        )

    def leaves(self, vectors: DataFrame, threshold: float) -> DataFrame:
        """Return `node, tree, bucket` leaf assignments in all trees for materialized `node, space, vector` rows.

        Vectors must be distinct within a space because sampling is hash-based. A tree node too tightly clustered
        to split remains a leaf regardless of size, and should be compared in tiles.
        """
        # Split points are stored as float32 and must not separate vectors that differ only by rounding error.
        distance = max(math.sqrt(2 - 2 * threshold), 1e-4)
        build_trees = partial(
            self._grow, vectors=vectors.select("node", "vector"), distance=distance
        )
        nodes = vectors.select("node", "space")
        members = build_trees(nodes.selectExpr("*", "0L AS tree"))
        while n_groups := (low_recall_groups := self._trees_wanted(members)).count():
            low_recall_nodes = join_lookup(
                nodes, low_recall_groups, ["space"], at_most=n_groups
            )
            roots = low_recall_nodes.selectExpr(
                "*", "explode(sequence(n_trees, n_wanted - 1)) AS tree"
            )
            members = members.unionByName(build_trees(roots))
        return members.select("node", "tree", "bucket")
