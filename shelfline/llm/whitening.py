"""PCA whitening of embeddings, using block Golub-Kahan-Lanczos bidiagonalization of the centered data matrix X.

Each iteration is one pass over the data. Each task multiplies its rows by a block of right vectors, u = Xv, and
then by the result, X^T u. Both sides are reorthogonalized against all previous vectors. U^T XV is then a small
block-bidiagonal matrix whose SVD gives the components and their standard deviations. No covariance matrix is
formed. The left vectors have one entry per row, so they are represented as U = XW and never materialized.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    forall,
    lit,
    posexplode,
    var_pop,
)

from shelfline.functions.columns import is_finite
from shelfline.llm.tasks import Ragged, limit_arrow_batch_size

COMPONENTS = 8
BLOCK_SIZE = 16

# Tolerances relative to the norm of X, for residual convergence and zero-variance directions respectively.
_CONVERGED, _NEGLIGIBLE = 1e-14, 1e-12
# A block is rescaled and multiplied again if the ratio between its products' norms falls below this threshold.
_WELL_CONDITIONED = 1e-2

# Maps a block w to X^T (Xw) and (Xw)^T (Xw).
Products = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class WhiteningModel(NamedTuple):
    """Unit-norm ``components`` as columns, ordered by descending ``variances``. All variances divide by ``n_rows``."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null and contains no null, NaN or infinite elements."""
    return coalesce(forall(vector.cast("array<double>"), is_finite), lit(False))


def fit_whitening(
    df: DataFrame,
    vector: Column,
    n_components: int = COMPONENTS,
    block_size: int = BLOCK_SIZE,
) -> WhiteningModel:
    """Fit the top principal components of all valid vectors. Duplicates are included and short vectors are zero-padded.

    Zero-variance directions cannot be whitened, so there may be fewer components than requested, and none for
    an empty input. Tied variances get an arbitrary orthonormal basis. Each component's largest-magnitude element
    is positive. The data collected and sent to tasks scales with the vector dimension times the block size.
    """
    limit_arrow_batch_size(df.sparkSession)
    vectors = df.select(vector.cast("array<double>").alias("vector"))
    n_rows, mean, total_variance = _compute_moments(vectors)
    if total_variance == 0:
        return WhiteningModel(n_rows, mean, np.zeros((len(mean), 0)), np.zeros(0), 0.0)
    compute_products = partial(_compute_gram_products, vectors, mean)
    norm = np.sqrt(total_variance * n_rows)
    bidiagonal, right_basis = bidiagonalize(
        compute_products, len(mean), norm, n_components, max(block_size, n_components)
    )
    _, singular_values, vt = np.linalg.svd(bidiagonal, full_matrices=False)
    rank = np.count_nonzero(singular_values[:n_components] > _NEGLIGIBLE * norm)
    components = right_basis @ vt[:rank].T
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(rank)]
    )
    return WhiteningModel(
        n_rows, mean, components, singular_values[:rank] ** 2 / n_rows, total_variance
    )


def apply_whitening(
    spark: SparkSession, model: WhiteningModel, vector: Column
) -> Column:
    """Center the vector, project it onto the components and scale to unit variance. Invalid vectors return null."""
    limit_arrow_batch_size(spark)
    mean, projection = model.mean, model.projection

    def project(vectors: pa.Array) -> pa.Array:
        centered, is_valid = _center_vectors(vectors, mean)
        whitened = centered @ projection
        lists = Ragged(
            whitened.ravel(), np.arange(len(whitened) + 1) * whitened.shape[1]
        ).as_lists()
        return lists.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return arrow_udf(project, "array<double>")(vector.cast("array<double>"))


def identity_error(df: DataFrame, vector: Column, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the training data's whitened covariance and the identity."""
    if not len(model.variances):
        return 0.0
    _, gram = _compute_gram_products(
        df.select(vector.cast("array<double>")), model.mean, model.projection
    )
    return float(np.abs(gram / model.n_rows - np.eye(len(gram))).max())


def bidiagonalize(
    compute_products: Products,
    n_features: int,
    norm: float,
    n_components: int,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return U^T XV and V, extending the bases until the leading singular triplets converge or V spans the space."""
    rng = np.random.default_rng(0)
    right_basis = weights = images = new_images = np.zeros((n_features, 0))
    while right_basis.shape[1] < n_features:
        block = _next_right_block(
            new_images,
            right_basis,
            min(block_size, n_features - right_basis.shape[1]),
            norm,
            rng,
        )
        new_weights, new_images = _next_left_block(
            compute_products, block, weights, images, norm
        )
        right_basis, weights, images = map(
            np.hstack,
            [(right_basis, block), (weights, new_weights), (images, new_images)],
        )
        u, singular_values, vt = np.linalg.svd(
            images.T @ right_basis, full_matrices=False
        )
        residuals = np.linalg.norm(
            images @ u - right_basis @ vt.T * singular_values, axis=0
        )[:n_components]
        if (residuals <= _CONVERGED * norm).all():
            break
    return images.T @ right_basis, right_basis


def _next_left_block(
    compute_products: Products,
    block: np.ndarray,
    weights: np.ndarray,
    images: np.ndarray,
    norm: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormalize ``X @ block`` against U. Return the weights w and images X^T u of the new vectors u = Xw."""
    block = block - weights @ (images.T @ block)
    while True:
        image, gram = compute_products(block)
        overlap = weights.T @ image
        eigenvalues, eigenvectors = np.linalg.eigh(gram - overlap.T @ overlap)
        frobenius_norm = np.sqrt(gram.trace())
        if frobenius_norm == 0:
            return block[:, :0], image[:, :0]
        # Rounding error masks the smallest norms until those products are rescaled and recomputed.
        norms = np.sqrt(np.maximum(eigenvalues, _CONVERGED * frobenius_norm**2))
        block = (block - weights @ overlap) @ eigenvectors / norms
        image = (image - images @ overlap) @ eigenvectors / norms
        has_variance = np.linalg.norm(block, axis=0) * _NEGLIGIBLE * norm < 1
        block = block[:, has_variance]
        image = image[:, has_variance]
        if (norms[has_variance] > _WELL_CONDITIONED * frobenius_norm).all():
            return block, image


def _next_right_block(
    images: np.ndarray,
    right_basis: np.ndarray,
    block_size: int,
    norm: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Orthonormalize the images against V, restarting with random vectors in place of linearly dependent ones."""
    basis = right_basis
    candidates = list(images.T / norm)
    while basis.shape[1] < right_basis.shape[1] + block_size:
        vector = candidates.pop() if candidates else rng.standard_normal(len(basis))
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
        if np.linalg.norm(vector) > _CONVERGED:
            basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis[:, right_basis.shape[1] :]


def _compute_moments(vectors: DataFrame) -> tuple[int, np.ndarray, float]:
    """Return the number of valid vectors, their mean and their total variance across all dimensions."""
    elements = vectors.filter(is_valid_vector(col("vector"))).select(
        posexplode(array_prepend("vector", 0.0))
    )
    stats = (
        elements.groupBy("pos").agg(count("col"), avg("col"), var_pop("col")).collect()
    )
    if not stats:
        return 0, np.zeros(0), 0.0
    (_, n_rows, _, _), *feature_stats = sorted(stats)
    _, counts, means, variances = np.array(feature_stats, float).reshape(-1, 4).T
    coverage = counts / n_rows
    return (
        n_rows,
        means * coverage,
        float(np.sum(coverage * (variances + (1 - coverage) * means**2))),
    )


def _compute_gram_products(
    vectors: DataFrame, mean: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X^T u and u^T u for u = Xw in one pass. Spark sums the per-partition results element-wise."""
    n_features, block_size = block.shape

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((n_features + block_size, block_size))
        for batch in batches:
            centered, _ = _center_vectors(batch[0], mean)
            left_block = centered @ block
            partial_sum += np.vstack(
                [centered.T @ left_block, left_block.T @ left_block]
            )
        yield pa.record_batch(
            {"entry": np.arange(partial_sum.size), "share": partial_sum.ravel()}
        )

    sums = (
        vectors.mapInArrow(multiply_partition, "entry long, share double")
        .groupBy("entry")
        .sum("share")
        .toArrow()
    )
    products = sums.sort_by("entry")[1].to_numpy().reshape(-1, block_size)
    return products[:n_features], products[n_features:]


def _center_vectors(
    vectors: pa.Array, mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centered valid vectors and a validity mask. Vectors longer than the mean are truncated."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=len(mean))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    is_valid = np.isfinite(matrix).all(axis=1) & vectors.is_valid().to_numpy(
        zero_copy_only=False
    )
    return matrix[is_valid, : len(mean)] - mean, is_valid
