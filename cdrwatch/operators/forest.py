"""Random forests that classify (total, hour) points as real or synthetic.

With two features, a forest is piecewise constant over the grid formed by its splits on the total and
the 24 hours. Scoring is therefore a single grid lookup instead of a traversal of each tree,
and training needs only the row count of each cell.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cdrwatch.functions.sql import double_sql, quote_columns
from cdrwatch.kernels.trees import fit_tree_surface, stored_tree_surface
from cdrwatch.operators.contrast import ANOMALY_CUTOFF, build_weighted_contrast_set
from cdrwatch.operators.intervals import compute_quantile_cuts, with_bucket_index
from cdrwatch.operators.trees import VOTE_DECIMALS, NodeForest
from cdrwatch.schema import DEFAULT_SEED, HOURS_PER_DAY, POINT_FEATURES
from cdrwatch.sources.scratch import collect_bounded

MAX_STORED_NODES = 2_000_000
MAX_BINS = 100_000
MAX_TRAINING_TASKS = 64
# Node numbers double with each level and must fit in a long.
MAX_DEPTH = 61


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The forest scores its own training rows, so single-row leaves would
    overfit, especially on rare rows, and classify them as normal; `min_leaf_rows` prevents that.

    `fraction` is the ratio of synthetic to real rows. The last two settings apply to forests on arbitrary features:
    `tried_features` is the number of features considered per node (default: the square root of the feature count), and
    `subtree_rows` caps the rows a task builds a subtree from, which bounds its memory without changing the trees.
    """

    trees: int = 50
    max_depth: int = 30
    max_bins: int = 10_000
    min_leaf_rows: int = 20
    fraction: float = 1.0
    tried_features: int = 0
    subtree_rows: int = 1_000_000

    def __post_init__(self):
        if (
            self.trees < 1
            or not 0 <= self.max_depth <= MAX_DEPTH
            or not 2 <= self.max_bins <= MAX_BINS
        ):
            raise ValueError(
                f"A forest needs trees, a depth to {MAX_DEPTH}, and 2 to {MAX_BINS:,} bins: {self}"
            )
        if (
            self.fraction <= 0
            or min(self.min_leaf_rows, self.subtree_rows) < 1
            or self.tried_features < 0
        ):
            raise ValueError(
                f"A forest needs synthetic rows, rows in its leaves and features to try: {self}"
            )

    def features_tried(self, n_features: int) -> int:
        return min(n_features, self.tried_features or math.ceil(math.sqrt(n_features)))


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A forest stored as a lookup grid.

    `votes_0[i, hour]` is the sum of class 0 votes for the interval ending at `upper_totals[i]`; the last bound is infinite.
    """

    upper_totals: np.ndarray
    votes_0: np.ndarray
    n_trees: int

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "ForestModel":
        """Build a model from `tree_no, node_no, feature, split_at, vote` rows; node n has children 2n and 2n + 1."""
        selected_df = nodes.select("tree_no", "node_no", "feature", "split_at", "vote")
        trees, splits = defaultdict(dict), set()
        for tree_no, node_no, feature, split_at, vote in collect_bounded(
            selected_df, MAX_STORED_NODES, "forest nodes"
        ):
            trees[tree_no][node_no] = (feature, split_at, vote)
            if feature == "total" and split_at is not None and np.isfinite(split_at):
                splits.add(split_at)
        if not trees:
            raise ValueError("The forest has no trees")
        upper_totals = np.array([*sorted(splits), np.inf])
        return cls(
            upper_totals,
            sum(stored_tree_surface(tree, upper_totals) for tree in trees.values()),
            len(trees),
        )

    def intervals(self, spark: SparkSession) -> DataFrame:
        """Return one row per interval of total: `interval_no, upper_total, hourly_votes_0, n_trees`."""
        offsets = np.arange(0, self.votes_0.size + 1, HOURS_PER_DAY, dtype=np.int32)
        columns = {
            "interval_no": np.arange(len(self.upper_totals), dtype=np.int32),
            "upper_total": self.upper_totals,
            "hourly_votes_0": pa.ListArray.from_arrays(offsets, self.votes_0.ravel()),
            "n_trees": np.full(len(self.upper_totals), self.n_trees, dtype=np.int32),
        }
        return spark.createDataFrame(pa.table(columns))

    def score(self, points: DataFrame, cutoff: float = ANOMALY_CUTOFF) -> DataFrame:
        """Add `votes_0`, `score` (the class 0 vote fraction) and `prediction`: 0 (anomaly) if score >= `cutoff`, else 1.

        Supports batch and streaming DataFrames. Avoids a shuffle unless the grid is too large to broadcast.
        """
        grid_df = self.intervals(points.sparkSession).selectExpr(
            "interval_no AS _interval", "hourly_votes_0"
        )
        if len(self.upper_totals) <= MAX_BINS:
            grid_df = broadcast(grid_df)
        return (
            with_bucket_index(points, "total", self.upper_totals[:-1], "_interval")
            .join(grid_df, "_interval", "left")
            .selectExpr(
                *quote_columns(points.columns), "hourly_votes_0[utc_hour] AS votes_0"
            )
            .selectExpr("*", f"votes_0 / {self.n_trees} AS score")
            .selectExpr("*", f"int(score < {double_sql(cutoff)}) AS prediction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to `path`, which must not already exist."""
        self.intervals(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        rows = sorted(
            collect_bounded(
                spark.read.parquet(path), MAX_STORED_NODES, "forest intervals"
            )
        )
        _, upper_totals, votes_0, n_trees = zip(*rows)
        return cls(np.array(upper_totals), np.array(votes_0), n_trees[0])


def build_forest_model(nodes: DataFrame) -> ForestModel | NodeForest:
    """Build the fastest scorer for a node table: a lookup grid if its features and size allow, else a `NodeForest`."""
    forest = NodeForest(nodes)
    supports_grid = (
        set(forest.outline.features) <= set(POINT_FEATURES)
        and forest.outline.n_nodes <= MAX_BINS
    )
    return ForestModel.from_nodes(nodes) if supports_grid else forest


def train_forest(
    points: DataFrame,
    settings: ForestSettings = ForestSettings(),
    seed: int = DEFAULT_SEED,
) -> ForestModel:
    """Train a random forest with Gini impurity to distinguish real points from synthetic ones.

    Spark aggregates both classes into a histogram of at most `max_bins` x 24 cells, and the trees are fitted
    to it in parallel tasks. Sampling Poisson(n) for a cell of n rows is equivalent to the usual bootstrap with
    a Poisson(1) weight per row, so this is equivalent to training on the raw rows. MLlib scans all rows for
    every tree level and doesn't finish at depth 30 with 10,000 bins; this approach takes seconds.
    """
    spark = points.sparkSession
    cuts = compute_quantile_cuts(points, POINT_FEATURES, settings.max_bins)
    shape = tuple(len(cuts[feature]) + 1 for feature in POINT_FEATURES)
    cells_df = build_weighted_contrast_set(points, cuts, seed, settings.fraction).rows
    *bins, weights, labels = (
        column.to_numpy() for column in cells_df.toArrow().columns
    )
    histogram = np.zeros((2, *shape), dtype=np.int64)
    histogram[labels, *bins] = weights
    histogram_bc = spark.sparkContext.broadcast(histogram)

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = np.zeros(shape)
        for tree_no in (
            tree_id for batch in batches for tree_id in batch["id"].to_pylist()
        ):
            synthetic_counts, real_counts = np.random.default_rng(
                [seed, tree_no]
            ).poisson(histogram_bc.value)
            votes += fit_tree_surface(
                synthetic_counts,
                real_counts,
                settings.max_depth,
                settings.min_leaf_rows,
            )
        yield pa.record_batch({"votes": [votes.tobytes()]})

    n_tasks = min(
        settings.trees, spark.sparkContext.defaultParallelism, MAX_TRAINING_TASKS
    )
    partial_votes = (
        spark.range(settings.trees, numPartitions=n_tasks)
        .mapInArrow(fit_trees, "votes binary")
        .toArrow()
    )
    histogram_bc.unpersist()
    votes_0 = sum(
        np.frombuffer(buffer).reshape(shape)
        for buffer in partial_votes["votes"].to_pylist()
    )
    hourly_votes = votes_0[:, cuts["utc_hour"].searchsorted(np.arange(HOURS_PER_DAY))]
    return ForestModel(
        np.append(cuts["total"], np.inf),
        np.abs(hourly_votes.round(VOTE_DECIMALS)),
        settings.trees,
    )
