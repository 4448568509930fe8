import numpy as np
import pyarrow.parquet as pq
import pytest

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs
from choicespark.llm.spectrum import compute_eigenpairs, pivoted_cholesky
from choicespark.llm.whitening import fit_whitening, whiten


def create_vectors_df(spark, vectors):
    df = create_local_dataframe(
        spark,
        [(i, vector) for i, vector in enumerate(vectors)],
        "vec_id long, embedding array<double>",
    )
    return df.repartition(3).selectExpr(
        "*", "'extra' AS whitened", "'extra' AS vector", "'extra' AS count"
    )


def whiten_with_numpy(vectors, n_components):
    centred = vectors - vectors.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    return (centred @ eigenvectors / np.sqrt(variances))[:, ::-1][:, :n_components]


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_sample_matches_dense_eigensolver(spark, larger_sample_dir):
    embeddings = pq.read_table(f"{larger_sample_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )
    actual = (
        jobs.embedding_whitening(spark, larger_sample_dir).toArrow().sort_by("vec_id")
    )
    expected = whiten_with_numpy(np.array(embeddings["embedding"].to_pylist()), 32)
    assert_equal_up_to_signs(np.array(actual["whitened"].to_pylist()), expected)


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (9, 9), (40, 7), (130, 130)]
)
def test_cholesky_factor_is_triangular_and_eigenpairs_are_valid(size, rank):
    random_matrix = np.random.default_rng(size).normal(size=(size, rank))
    scatter = random_matrix @ random_matrix.T
    factor = pivoted_cholesky(scatter)
    np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-10)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(size, size - rank, -1)
    )
    eigenvalues, eigenvectors = compute_eigenpairs(scatter)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.svd(random_matrix, compute_uv=False) ** 2, rtol=1e-8
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(
        scatter @ eigenvectors, eigenvectors * eigenvalues, atol=1e-10
    )


def test_whitens_ill_conditioned_data_with_large_mean(spark):
    rng = np.random.default_rng(0)
    scales = 10.0 ** np.array([-9, 6, 0, -4, 9, 3])
    vectors_df = create_vectors_df(
        spark,
        ((rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e7) * scales).tolist(),
    )
    model = fit_whitening(vectors_df)
    assert len(model.variances) == 6 and model.variances[0] / model.variances[-1] > 1e34
    assert model.identity_error(vectors_df) < 1e-9
    assert model.explained.sum() == pytest.approx(1)


def test_edge_case_rows(spark):
    valid_vectors = [
        [1.0, 0.0, 0.1, 2.0],
        [-1.0, 0.0, 0.1, -2.0],
        [0.0, 1.0, 0.1, 0.0],
        [0.0, -1.0, 0.1, 0.0],
    ] * 3
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0, 1.0, 1.0],
        [float("nan")] * 4,
        [1.0, 1.0, 1.0, float("-inf")],
    ]
    result = sorted(
        whiten(create_vectors_df(spark, valid_vectors + invalid_vectors)).collect()
    )
    assert [row.whitened for row in result[12:]] == [None] * 6
    assert {(row.vector, row["count"]) for row in result} == {("extra", "extra")}
    expected = np.sqrt(2) * np.array([[1, 0], [-1, 0], [0, 1], [0, -1]] * 3)
    np.testing.assert_allclose(
        [row.whitened for row in result[:12]], expected, atol=1e-12
    )


def test_tied_variances_and_high_dimensional_vectors(spark):
    vectors_df = create_vectors_df(
        spark, np.vstack([np.eye(3, 1500), -np.eye(3, 1500)]).tolist()
    )
    model = fit_whitening(vectors_df)
    assert (
        model.variances == pytest.approx([1 / 3] * 3)
        and model.identity_error(vectors_df) < 1e-12
    )


def test_tables_without_variance_have_no_components(spark):
    assert whiten(create_vectors_df(spark, [])).collect() == []
    assert [
        row.whitened for row in whiten(create_vectors_df(spark, [None, []])).collect()
    ] == [None, None]
    assert [
        row.whitened
        for row in whiten(create_vectors_df(spark, [[0.1, 7.0]] * 3)).collect()
    ] == [[]] * 3
