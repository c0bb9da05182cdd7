"""Test the eigensolver and whitening against a dense eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbook.llm import jacobi_davidson, queries
from marketbook.llm.jacobi_davidson import largest_eigenpairs, minres
from marketbook.llm.whitening import fit_whitening, identity_error, whiten

SPECTRA = {
    "power law": 1 / np.arange(1, 601),
    "flat": np.linspace(1, 0.9, 600),
    "repeated": np.repeat([5.0, 3.0, 1.0], [3, 30, 567]),
    "low rank": np.r_[4.0, 2.0, 1.0, np.zeros(597)],
    "wide range": np.geomspace(1, 1e-30, 600) * np.r_[1e6, np.ones(599)],
    "tiny": np.array([2.0, 1.0]),
    "zero": np.zeros(40),
}


def make_symmetric_matrix(spectrum: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    matrix = (basis * spectrum) @ basis.T
    return (matrix + matrix.T) / 2


def make_embeddings_table(vectors: list, kind: pa.DataType = pa.float64()) -> pa.Table:
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(kind)),
        }
    )


def test_minres_solves_indefinite_systems_column_by_column():
    matrix = make_symmetric_matrix(np.r_[-3:-1:10j, 1:4:10j])
    rhs = np.random.default_rng(2).standard_normal((20, 3))
    rhs[:, 1] = 0
    assert minres(matrix.dot, rhs, 60, 1e-13) == pytest.approx(
        np.linalg.solve(matrix, rhs), abs=1e-11
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision_with_bounded_block_size(name):
    matrix = make_symmetric_matrix(SPECTRA[name])
    expected = SPECTRA[name][:8]
    block_sizes = []

    def multiply_block(block: np.ndarray) -> np.ndarray:
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors = largest_eigenpairs(multiply_block, len(matrix), 8)
    assert np.abs(eigenvalues - expected).max() <= 1e-13 * expected[0]
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvalues * eigenvectors, axis=0).max()
        <= 2e-13 * expected[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        max(block_sizes) <= 8 + jacobi_davidson.GUARD_PAIRS and len(block_sizes) < 150
    )


def test_eigensolver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(jacobi_davidson, "MAX_ROUNDS", 2)
    with pytest.raises(RuntimeError, match="settled"):
        largest_eigenpairs(make_symmetric_matrix(SPECTRA["flat"]).dot, 600, 8)


def check_query(spark, data_dir: str) -> None:
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    quantized = np.array(
        [
            [math.floor(1024 * entry) + 100_000 for entry in row["embedding"]]
            for row in rows
        ]
    )
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = (
        np.flip(part, -1) for part in np.linalg.eigh(centred.T @ centred / len(rows))
    )
    expected = centred @ eigenvectors[:, :8] / np.sqrt(eigenvalues[:8])

    result = (
        queries.embedding_whitening(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(rows), 8)
        for name in result.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in rows]).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(rows)).all() and actual["identity_error"].max() < 1e-12
    assert (
        actual["deviation"].T
        == np.square(len(rows) * quantized - quantized.sum(axis=0)).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-9
    )
    assert (
        np.abs(actual["explained"] / (eigenvalues[:8] / eigenvalues.sum()) - 1).max()
        < 1e-12
    )


def test_sample_whitening_matches_dense_decomposition(spark, sample_dir):
    check_query(spark, sample_dir)


def test_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid_vectors = np.random.default_rng(3).standard_normal((60, 12)).tolist()
    invalid_vectors = [
        None,
        [],
        *(
            [entry, *valid_vectors[0][1:]]
            for entry in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    pq.write_table(
        make_embeddings_table(
            valid_vectors + invalid_vectors + valid_vectors[:1] * 30, pa.float32()
        ),
        tmp_path / "embeddings.parquet",
    )
    check_query(spark, str(tmp_path))


def test_drops_zero_variance_components_and_wrong_dimension_vectors(spark):
    rng = np.random.default_rng(4)
    low_rank_vectors = 1e6 + rng.standard_normal((50, 2)) @ rng.standard_normal((2, 30))
    embeddings_df = spark.createDataFrame(
        make_embeddings_table([*low_rank_vectors.tolist(), [1.0] * 5000])
    ).withColumn("dimension", F.lit("extra"))
    model = fit_whitening(embeddings_df, 8)
    whitened_df = whiten(embeddings_df, model)
    assert (model.n, len(model.variances)) == (50, 2) and identity_error(
        whitened_df, model
    ) < 1e-9
    assert {(len(row.embedding), row.dimension) for row in whitened_df.collect()} == {
        (2, "extra")
    }


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7],
    ids=["none", "null", "one", "equal"],
)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    assert (
        fit_whitening(
            spark.createDataFrame(make_embeddings_table(vectors)), 8
        ).components
        == []
    )
    pq.write_table(
        make_embeddings_table(vectors, pa.float32()), tmp_path / "embeddings.parquet"
    )
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []
