"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

The covariance matrix is never materialized. Each task computes `X.T @ (X @ block)` for its centred vectors `X` and a
narrow block of columns. Spark sums the partial results, and `jacobi_davidson` finds the components from these products.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.arrays import to_list_array
from marketbook.llm.corpus import stored
from marketbook.llm.jacobi_davidson import largest_eigenpairs

# Variances below this fraction of the largest are dominated by rounding error, so whitening them would amplify noise.
MIN_VARIANCE_RATIO = 1e-10

_VECTOR = "CAST(embedding AS array<double>)"
# Any null, infinite or NaN element makes this predicate false or null.
_IS_FINITE = "forall(embedding, entry -> abs(double(entry)) < double('inf'))"
_ENTRIES_PER_BATCH = 1 << 20


class WhiteningModel(NamedTuple):
    """PCA fit on `n` vectors: per-dimension `sums`, `total_variance`, unit-norm `components` and their `variances`."""

    n: int
    sums: Sequence[float]
    total_variance: float
    variances: Sequence[float]
    components: Sequence[Sequence[float]]


def _iter_matrix_chunks(vectors: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    matrix = vectors.flatten().to_numpy().reshape(-1, dimension)
    chunk_size = _ENTRIES_PER_BATCH // dimension + 1
    return (
        matrix[start : start + chunk_size]
        for start in range(0, len(matrix), chunk_size)
    )


def _partial_sum(
    summand: Callable, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms = (
        summand(matrix)
        for batch in batches
        for matrix in _iter_matrix_chunks(batch["embedding"], dimension)
    )
    total = np.ravel(sum(terms, 0.0))
    yield pa.record_batch({"place": np.arange(len(total)), "value": total})


def _centred_product(
    mean: np.ndarray, block: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    centred = matrix - mean
    return centred.T @ (centred @ block)


def _centred_sum_of_squares(mean: np.ndarray, matrix: np.ndarray) -> float:
    return np.square(matrix - mean).sum()


class Covariance:
    """Matrix-free population covariance (divisor `n`) of `n` rows whose `embedding` has `dimension` finite doubles.

    Each method scans the input once, so the DataFrame must return the same rows on every evaluation.
    """

    def __init__(self, vectors: DataFrame, n: int, dimension: int):
        self._vectors = vectors.select("embedding")
        self._n = n
        self._dimension = dimension
        self.sums = self._total(partial(np.sum, axis=0), (dimension,))
        self._mean = self.sums / n

    def _total(
        self, summand: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        partial_sums = self._vectors.mapInArrow(
            partial(_partial_sum, summand, self._dimension),
            "place bigint, value double",
        )
        sums = (
            partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        total = np.zeros(shape)
        total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
        return total

    def times(self, block: np.ndarray) -> np.ndarray:
        """Multiply the covariance by `block`. Vectors are centred first to avoid precision loss from a large mean."""
        return (
            self._total(partial(_centred_product, self._mean, block), block.shape)
            / self._n
        )

    def trace(self) -> float:
        """Return the total variance across all dimensions."""
        return (
            float(self._total(partial(_centred_sum_of_squares, self._mean), (1,))[0])
            / self._n
        )


def fit_whitening(embeddings: DataFrame, components: int) -> WhiteningModel:
    """Fit the top principal `components` of the `embedding` column over all rows, to double precision.

    Vectors are excluded if they are null, empty, contain a null or non-finite element, or differ from the most common
    dimension (ties go to the larger dimension). Rows are not deduplicated, and other columns are ignored.

    Zero-variance directions cannot be whitened, so rank-deficient input can yield fewer components, and empty input
    yields none. Each component's sign is chosen so that its largest-magnitude element is positive. Components with
    equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("At least one component must be asked for.")
    valid_df = embeddings.filter(f"size(embedding) > 0 AND {_IS_FINITE}")
    vectors = stored(
        valid_df.selectExpr(f"{_VECTOR} AS embedding", "size(embedding) AS dimension"),
        "vectors",
    )
    shape = (
        vectors.groupBy("dimension")
        .count()
        .selectExpr("max((count, dimension))")
        .first()[0]
    )
    if shape is None:
        return WhiteningModel(0, [], 0.0, [], [])
    n, dimension = shape
    covariance = Covariance(
        vectors.filter(F.col("dimension") == dimension), n, dimension
    )
    if not np.isfinite(total_variance := covariance.trace()):
        raise ValueError("The variance of these vectors is too large for a double.")

    variances, eigenvectors = largest_eigenpairs(
        covariance.times, dimension, components
    )
    mean_rounding_error = np.square(
        4 * np.finfo(float).eps * covariance.sums / np.sqrt(n)
    ).sum()
    above_noise = variances > max(
        MIN_VARIANCE_RATIO * variances[0], mean_rounding_error
    )
    signed_components = [
        row * np.sign(row[np.abs(row).argmax()]) for row in eigenvectors.T[above_noise]
    ]
    return WhiteningModel(
        n,
        covariance.sums.tolist(),
        total_variance,
        variances[above_noise].tolist(),
        np.array(signed_components).tolist(),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Replace `embedding` with its whitened coordinates, preserving all other columns.

    Rows that the fit would exclude are dropped. The rest are transformed independently without a shuffle, so
    duplicates are preserved and empty input returns no rows.
    """
    dimension = len(model.sums)
    mean = np.array(model.sums) / max(model.n, 1)
    projection = np.reshape(
        model.components, (len(model.variances), dimension)
    ).T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        whitened = np.concatenate(
            [
                (matrix - mean) @ projection
                for matrix in _iter_matrix_chunks(vectors, dimension)
            ]
        )
        return to_list_array(
            whitened.ravel(), projection.shape[1] * np.arange(len(vectors) + 1)
        )

    valid_df = embeddings.filter(
        f"size(embedding) > 0 AND size(embedding) = {dimension} AND {_IS_FINITE}"
    )
    # Mark the UDF nondeterministic so Spark cannot inline it into downstream filters, where it could see invalid rows.
    return valid_df.withColumn(
        "embedding", whiten_vectors.asNondeterministic()(F.expr(_VECTOR))
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the `whitened` training rows' covariance and the identity."""
    if not model.variances:
        return 0.0
    identity = np.eye(len(model.variances))
    return float(
        np.abs(
            Covariance(whitened, model.n, len(identity)).times(identity) - identity
        ).max()
    )
