"""Tests for whitening against a dense eigendecomposition, using spectra that are hard to partition into intervals."""

import numpy as np
import pyarrow as pa
import pytest

from gleanery.errors import JobError
from gleanery.llm import feast, queries
from gleanery.llm.feast import (
    Inertia,
    Interval,
    contour_projector,
    eigenvectors_in_interval,
    leading_intervals,
)
from gleanery.llm.whitening import Whitening, fit_whitening, whiten
from tests.llm.support import CONFLICTING_COLUMNS, collect_sorted_tuples

SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "falling fast": 0.7 ** np.arange(64),
    "one giant": np.array([1e7, *np.linspace(1, 2, 63)]),
    "all equal": np.ones(64),
    "clusters": np.repeat([5, 5 + 1e-9, 3, 3 - 1e-5, 1], 20),
    "low rank": np.array([3, 2, 1, *[0] * 61]),
    "one dimension": np.array([4.0]),
    "wide": np.random.default_rng(3).lognormal(size=200),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * (eigenvalues / eigenvalues.sum()) @ rotation.T
    return (matrix + matrix.T) / 2


def embeddings(spark, vectors):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "vector", "whitened"],
        pa.nulls(len(vectors), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def dense_whitening(vectors, components):
    distinct = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return (
        (vectors - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(np.abs(eigenvalues))
    )[:, ::-1][:, :components]


def assert_equal_up_to_sign(actual, expected):
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("search_space", [4, feast.SEARCH_SPACE])
def test_intervals_recover_leading_eigenvalues_to_double_precision(
    monkeypatch, name, search_space
):
    monkeypatch.setattr(feast, "SEARCH_SPACE", search_space)
    for matrix in (
        make_matrix_with_spectrum(SPECTRA[name]),
        np.diag(SPECTRA[name] / SPECTRA[name].sum()),
    ):
        expected = np.linalg.eigvalsh(matrix)[::-1]
        eigenvectors = np.hstack(
            [
                eigenvectors_in_interval(matrix, interval)
                for interval in leading_intervals(Inertia(matrix), 50)
            ]
        )
        eigenvalues = np.einsum("ij,ij->j", eigenvectors, matrix @ eigenvectors)
        assert len(eigenvalues) >= min(
            50, (expected > 2 * feast.EIGENVALUE_TOLERANCE).sum()
        )
        assert np.sort(eigenvalues)[::-1] == pytest.approx(
            expected[: len(eigenvalues)], abs=1e-14
        )
        assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13


def test_inertia_counts_eigenvalues_and_projector_filters_to_interval():
    matrix = make_matrix_with_spectrum(np.arange(1.0, 11))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    shifts = np.linspace(-0.1, 0.3, 97)
    assert Inertia(matrix).above(shifts).tolist() == [
        (eigenvalues > shift).sum() for shift in shifts
    ]
    filter_response = np.diag(
        eigenvectors.T
        @ contour_projector(matrix, Interval(3.5 / 55, 5.5 / 55, 2, 4))
        @ eigenvectors
    )
    assert filter_response == pytest.approx([0, 0, 0, 1, 1, 0, 0, 0, 0, 0], abs=2e-3)


def test_missing_eigenvalue_raises_arithmetic_error():
    with pytest.raises(ArithmeticError, match="only"):
        eigenvectors_in_interval(
            make_matrix_with_spectrum(np.arange(1.0, 11)),
            Interval(2.5 / 55, 5.5 / 55, count=3, nearby=2),
        )


def test_query_matches_dense_whitening_on_sample_data(spark, sample_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    actual = np.array(
        [
            whitened
            for _, whitened in collect_sorted_tuples(
                queries.embedding_whitening(spark, sample_dir)
            )
        ]
    )
    assert_equal_up_to_sign(
        actual, dense_whitening(np.array([vector for _, vector in rows]), 16)
    )


def test_handles_invalid_vectors_duplicates_and_large_mean(spark):
    distinct_vectors = (
        np.random.default_rng(4).normal(size=(200, 5)) * [9, 5, 3, 2, 1] + 1e8
    )
    valid_vectors = np.vstack(
        [distinct_vectors, np.tile(distinct_vectors[0], (100, 1))]
    )
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *(
            [1.0, 2.0, 3.0, 4.0, value]
            for value in (None, np.nan, np.inf, -np.inf, 1e200)
        ),
    ]
    df = embeddings(spark, valid_vectors.tolist() + invalid_vectors)
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    actual = [
        vector for _, vector in collect_sorted_tuples(whitened_df, "vec_id", "whitened")
    ]
    assert whitened_df.columns == df.columns and actual[len(valid_vectors) :] == [
        None
    ] * len(invalid_vectors)
    assert_equal_up_to_sign(
        np.array(actual[: len(valid_vectors)]), dense_whitening(valid_vectors, 5)
    )
    assert (
        model.count == 200
        and model.explained.sum() == pytest.approx(1)
        and 0 < model.identity_error < 1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[1.0, 2.0]] * 2, [[], []]),
        ([[0.0, 0.0], [3.0, 4.0]], [[-1.0], [1.0]]),
    ],
    ids=["no rows", "no vectors", "one vector", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    actual = collect_sorted_tuples(
        whiten(df, fit_whitening(df, components=16)), "vec_id", "whitened"
    )
    assert [vector and np.round(vector, 9).tolist() for _, vector in actual] == expected


def test_repeated_eigenvalues_yield_orthonormal_basis(spark):
    model = fit_whitening(
        embeddings(spark, np.vstack([np.eye(6), -np.eye(6)]).tolist()), components=4
    )
    assert (
        model.explained == pytest.approx([1 / 6] * 4) and model.identity_error < 1e-12
    )
    with pytest.raises(JobError, match="at least one"):
        fit_whitening(embeddings(spark, []), components=0)


@pytest.mark.parametrize("fitted", [0, 1, 40])
def test_reloaded_model_projects_new_vectors_into_same_space(spark, out_dir, fitted):
    vectors = np.random.default_rng(5).normal(size=(50, 6)) * np.arange(1, 7)
    model = fit_whitening(embeddings(spark, vectors[:fitted].tolist()), components=4)
    model.save(spark, out_dir)
    loaded_model = Whitening.load(spark, out_dir)
    assert all(
        np.array_equal(value, vars(loaded_model)[name])
        for name, value in vars(model).items()
    )
    if fitted:
        actual = collect_sorted_tuples(
            whiten(embeddings(spark, vectors[fitted:].tolist()), loaded_model),
            "vec_id",
            "whitened",
        )
        assert np.array([whitened for _, whitened in actual]) == pytest.approx(
            model.project(vectors[fitted:])
        )
