"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The centred vectors form a distributed block matrix X. The scatter matrix X^T X is only d x d for d dimensions,
so it is eigendecomposed on the driver. A second block matrix multiplication then projects every row.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, expr, greatest, lit

from cdrwatch.llm.columns import column, pack_columns, unpack_columns
from cdrwatch.llm.row_blocks import RowBlocks
from cdrwatch.operators.numbering import number_rows

BLOCK_ENTRIES = 2**17
# At this many dimensions, the covariance matrix takes 128 MB on the driver.
MAX_DIMENSIONS = 4_096
# Larger values are treated as infinite, since their sums of squares could overflow.
MAX_ABS_VALUE = 1e140
# Components with a lower explained variance ratio are treated as floating-point noise.
MIN_EXPLAINED_VARIANCE = 1e-12

_IS_VALID_VECTOR = f"coalesce(size(vector) > 0 AND forall(vector, entry -> abs(double(entry)) < {MAX_ABS_VALUE}D), false)"


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening transform fitted to `n_rows` vectors.

    The columns of `components` are unit eigenvectors of the covariance matrix, `variances` are the eigenvalues in
    descending order, and `total_variance` is the trace. This is the population covariance (divided by `n_rows`).
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def from_scatter(
        cls,
        n_rows: int,
        mean: np.ndarray,
        scatter: np.ndarray,
        n_components: int | None,
    ) -> "Whitening":
        covariance = scatter / max(n_rows, 1)
        variances, components = (
            np.flip(array, -1) for array in np.linalg.eigh(covariance)
        )
        top_indices = np.flatnonzero(
            variances > MIN_EXPLAINED_VARIANCE * covariance.trace()
        )[:n_components]
        signs = [
            np.sign(max(component, key=abs)) for component in components.T[top_indices]
        ]
        return cls(
            n_rows,
            mean,
            components[:, top_indices] * signs,
            variances[top_indices],
            covariance.trace(),
        )

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred vectors."""
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self,
        df: DataFrame,
        vector: str = "embedding",
        block_entries: int = BLOCK_ENTRIES,
    ) -> DataFrame:
        """Add `whitened` to new rows, such as queries, using the transform that `whiten` applied to the training data."""
        return _Indexed.build(
            pack_columns(df, vector=column(vector)), self.mean, block_entries
        ).project(self.matrix)


@dataclass(frozen=True)
class _Indexed:
    """Packed rows split into valid (`usable`, indexed by `row_no` and centred in `blocks`) and invalid (`others`)."""

    usable: DataFrame
    blocks: RowBlocks | None
    others: DataFrame

    @classmethod
    def build(
        cls, packed_df: DataFrame, mean: np.ndarray, block_entries: int
    ) -> "_Indexed":
        is_valid = expr(f"{_IS_VALID_VECTOR} AND size(vector) = {len(mean)}")
        valid_df, n_rows = number_rows(packed_df.filter(is_valid), order=())
        blocks = (
            RowBlocks.centred(
                valid_df, n_rows, mean, max(1, block_entries // len(mean))
            )
            if n_rows
            else None
        )
        return cls(valid_df, blocks, packed_df.filter(~is_valid))

    def project(self, matrix: np.ndarray) -> DataFrame:
        if self.blocks and matrix.size:
            projected_df = self.usable.join(
                self.blocks.times(matrix), "row_no"
            ).selectExpr("row", "product AS whitened")
        else:
            projected_df = self.usable.selectExpr(
                "row", "cast(array() AS array<double>) AS whitened"
            )
        return unpack_columns(
            projected_df.unionByName(
                self.others.select("row"), allowMissingColumns=True
            ),
            "whitened",
        )


def _compute_mean_vector(packed_df: DataFrame) -> np.ndarray:
    """Compute the mean of the valid vectors of the most common length. The result is exact for constant dimensions."""
    valid_df = packed_df.filter(_IS_VALID_VECTOR).selectExpr(
        "vector", "size(vector) AS width"
    )
    (n_dims,) = valid_df.agg(expr("coalesce(mode(width, true), 0)")).first()
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of {n_dims:,} dimensions are too long; the limit is {MAX_DIMENSIONS:,}"
        )
    entries_df = valid_df.filter(col("width") == n_dims).selectExpr(
        "posexplode(cast(vector AS array<double>))"
    )
    means_df = entries_df.groupBy("pos").agg(
        expr("IF(min(col) = max(col), min(col), avg(col))")
    )
    return np.array([mean for _, mean in sorted(means_df.collect())])


def whiten(
    df: DataFrame,
    n_components: int | None = None,
    vector: str = "embedding",
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[Whitening, DataFrame]:
    """Fit a whitening transform and add `whitened`, each row's coordinates on the top `n_components` components.

    Vectors that are null or empty, contain a null or non-finite entry, or differ from the most common length (the
    shortest on ties) are excluded from the fit and get a null result. Duplicate rows are counted each time they occur.

    Zero-variance components are dropped, so too few or collinear vectors yield fewer coordinates, and identical vectors
    yield none. Each component's largest-magnitude entry is positive; the basis is arbitrary for repeated eigenvalues.
    Raises `ValueError` if the vectors have more than `MAX_DIMENSIONS` dimensions.
    """
    packed_df = pack_columns(df, vector=column(vector))
    mean = _compute_mean_vector(packed_df)
    indexed = _Indexed.build(packed_df, mean, block_entries)
    n_rows, scatter = (
        (indexed.blocks.n_rows, indexed.blocks.scatter())
        if indexed.blocks
        else (0, np.zeros((0, 0)))
    )
    whitening = Whitening.from_scatter(n_rows, mean, scatter, n_components)
    return whitening, indexed.project(whitening.matrix)


def max_covariance_error(
    df: DataFrame, n_components: int, vector: str = "whitened"
) -> float:
    """Return the maximum absolute deviation of the covariance matrix from the identity.

    Only the first `n_components` coordinates are checked. Returns 0 if there are none.
    """
    vector_col = column(vector)
    errors = [
        F.abs(covar_pop(vector_col[i], vector_col[j]) - int(i == j))
        for i in range(n_components)
        for j in range(i + 1)
    ]
    return df.agg(greatest(lit(0.0), *errors)).first()[0] if errors else 0.0
