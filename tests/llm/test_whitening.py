"""Compare whitening with a dense matrix decomposition. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from shelfline.llm import jobs
from shelfline.llm.whitening import (
    bidiagonalize,
    fit_whitening,
    identity_error,
    apply_whitening,
)
from tests.support.tables import Tables, collect_rows, collect_tuples

SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "v": pa.list_(pa.float64()),
        "vector": pa.string(),
        "pos": pa.string(),
    }
)
INVALID_VECTORS = [None, [1.0, None], [math.nan], [2.0, -math.inf]]


def make_matrix_with_spectrum(singular_values, n_rows=300, length=None) -> np.ndarray:
    """Build a mean-centred matrix with the given singular values and random singular vectors."""
    rng = np.random.default_rng(len(singular_values))
    rows = rng.standard_normal((n_rows, len(singular_values)))
    left, _ = np.linalg.qr(rows - rows.mean(axis=0))
    right, _ = np.linalg.qr(
        rng.standard_normal((length or len(singular_values), len(singular_values)))
    )
    return left * singular_values @ right.T


def run_bidiagonalization(
    matrix: np.ndarray, n_components: int, block_size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    passes = []

    def compute_products(block):
        passes.append(matrix @ block)
        return matrix.T @ passes[-1], passes[-1].T @ passes[-1]

    return *bidiagonalize(
        compute_products,
        matrix.shape[1],
        np.linalg.norm(matrix),
        n_components,
        block_size,
    ), len(passes)


def make_vector_df(as_table, vectors):
    return as_table(
        [
            {"vec_id": n, "v": vector, "vector": "other"}
            for n, vector in enumerate(vectors)
        ],
        SCHEMA,
    )


def test_block_size_one_produces_upper_bidiagonal_matrix():
    bidiagonal, right, _ = run_bidiagonalization(
        make_matrix_with_spectrum(np.linspace(1, 2, 20)), 1, 1
    )
    assert np.allclose(bidiagonal, np.triu(np.tril(bidiagonal, 1)), atol=1e-12)
    assert np.allclose(right.T @ right, np.eye(right.shape[1]), atol=1e-14)


@pytest.mark.parametrize(
    "deviations",
    [
        np.linspace(1, 1.01, 64),
        [3] * 8 + [1] * 40,
        [1] * 30,
        np.logspace(0, -9, 10),
        [1e7, *range(1, 50)],
        [5, 2],
    ],
    ids=["close", "tied", "all equal", "steep", "outlier", "rank two"],
)
def test_singular_values_are_accurate_for_edge_case_spectra(deviations):
    bidiagonal, _, _ = run_bidiagonalization(
        make_matrix_with_spectrum(deviations, length=70), 8, 8
    )
    assert np.allclose(
        np.linalg.svdvals(bidiagonal)[:8],
        sorted(deviations, reverse=True)[:8],
        rtol=1e-7,
        atol=0,
    )


def test_high_dimensional_input_converges_in_few_passes():
    singular_values = 1 / np.arange(1, 769)
    bidiagonal, right, n_passes = run_bidiagonalization(
        make_matrix_with_spectrum(singular_values, n_rows=1000), 8, 16
    )
    assert np.allclose(
        np.linalg.svdvals(bidiagonal)[:8], singular_values[:8], rtol=1e-12
    )
    assert n_passes <= 14 and right.shape[1] < len(singular_values) / 3


def test_fit_matches_dense_svd_and_whitens_training_data(spark, as_table):
    matrix = make_matrix_with_spectrum(np.linspace(1, 30, 40)) + 1e5
    matrix[:100], matrix[-1, 30:] = matrix[0], 0
    df = make_vector_df(
        as_table, [*matrix[:-1].tolist(), matrix[-1, :30].tolist(), *INVALID_VECTORS]
    )
    model = fit_whitening(df, col("v"))
    centred = matrix - matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred)
    assert model.n_rows == 300 and math.isclose(
        model.total_variance, matrix.var(axis=0).sum()
    )
    assert np.allclose(model.variances, singular_values[:8] ** 2 / 300, rtol=1e-9)
    assert np.allclose(np.abs(axes[:8] @ model.components), np.eye(8), atol=1e-8)

    whitened = [
        vector
        for _, vector in sorted(
            collect_tuples(df.select("vec_id", apply_whitening(spark, model, col("v"))))
        )
    ]
    assert whitened[300:] == [None] * len(INVALID_VECTORS)
    assert np.allclose(
        np.cov(whitened[:300], rowvar=False, bias=True), np.eye(8), atol=1e-8
    )
    assert identity_error(df, col("v"), model) < 1e-8


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[], []], 0),
        ([[0.1, 7.0]] * 3, 0),
        ([[1.0, 2.0, 4.0], [2.0, 4.0, 8.0], []], 1),
    ],
)
def test_zero_variance_components_are_dropped(spark, as_table, vectors, rank):
    df = make_vector_df(as_table, vectors)
    model = fit_whitening(df, col("v"))
    assert len(model.variances) == rank and identity_error(df, col("v"), model) < 1e-12
    sizes = collect_tuples(
        df.select(array_size(apply_whitening(spark, model, col("v"))))
    )
    assert sizes == [(None if vectors is INVALID_VECTORS else rank,)] * len(vectors)


def test_job_matches_exact_sums_and_covariance_eigendecomposition(
    spark, sample_dir, tmp_path
):
    invalid_rows = [
        {"vec_id": -n, "embedding": vector}
        for n, vector in enumerate(INVALID_VECTORS, 1)
    ]
    tables = Tables.extended(sample_dir, {"embeddings": invalid_rows}, tmp_path)
    valid_rows = tables.rows("embeddings")[: -len(invalid_rows)]
    x = np.array(
        [
            [math.floor(1024 * c) + 100_000 for c in row["embedding"]]
            for row in valid_rows
        ],
        object,
    )
    n = len(x)
    centred = (x - x.mean(axis=0)).astype(float)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, :-9:-1] / np.sqrt(variances[:-9:-1])

    rows = {
        (row["vec_id"], row["component"]): row
        for row in collect_rows(jobs.whitened_embeddings(spark, tables.path))
    }
    assert len(rows) == 8 * n

    def get_column(name):
        return np.array(
            [[rows[row["vec_id"], k][name] for k in range(1, 9)] for row in valid_rows]
        )

    assert np.allclose(
        get_column("whitened") * np.sign(get_column("whitened")[0] * expected[0]),
        expected,
        0,
        1e-10,
    )
    assert np.allclose(
        get_column("explained"), variances[:-9:-1] / variances.sum(), rtol=1e-10
    )
    assert (
        get_column("deviation").T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (get_column("n") == n).all() and (get_column("identity_error") < 1e-12).all()


def test_job_handles_empty_input_and_int64_overflow(spark, sample_dir, tmp_path):
    sample = Tables(sample_dir, ["embeddings"])
    assert jobs.whitened_embeddings(
        spark, sample.replaced({"embeddings": []}, tmp_path / "none").path
    ).isEmpty()
    overflow_tables = sample.replaced(
        {"embeddings": [{"embedding": [1e30]}, {"embedding": [0.5]}]}, tmp_path / "huge"
    )
    actual = collect_tuples(
        jobs.whitened_embeddings(spark, overflow_tables.path).select(
            "deviation", F.round("whitened", 9)
        )
    )
    assert set(actual) == {(None, 1.0), (None, -1.0)}
