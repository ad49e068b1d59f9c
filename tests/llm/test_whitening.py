"""Tests for the qd solver and whitening against LAPACK, including tied and near-zero values."""

import math

import numpy as np
import pytest

from ebbtide.llm import whitening
from ebbtide.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from ebbtide.llm.queries import build_whitening_report
from ebbtide.llm.whitening import (
    WhiteningStats,
    Whitening,
    fit_whitening,
    identity_error,
)
from tests.llm.corpora import table, with_colliding_columns
from tests.llm.plain import assert_whitening_report

SPECTRA = {
    "even": np.linspace(1, 2, 40),
    "graded": np.logspace(0, -12, 40),
    "all equal": np.ones(40),
    "equal in groups": np.repeat([3.0, 2.0, 1.0, 1e-6], 10),
    "nearly equal": 1 + np.arange(40) * 1e-15,
    "close": 1 + np.arange(40) * 1e-13,
    "low rank": np.append(np.arange(1.0, 6), np.zeros(35)),
    "single": np.array([2.0]),
}


def make_matrix_with_spectrum(singular_values, n_rows, seed=0):
    """Build a matrix with the given singular values. Tall matrices have zero-mean columns."""
    rng = np.random.default_rng(seed)
    left = rng.normal(size=(n_rows, len(singular_values)))
    left = np.linalg.qr(left - left.mean(axis=0) * (n_rows > len(singular_values))).Q
    return (
        left
        * singular_values
        @ np.linalg.qr(rng.normal(size=(len(singular_values),) * 2)).Q
    )


def make_embeddings_df(spark, vectors):
    rows = [
        (n or None, None if vector is None else list(vector))
        for n, vector in enumerate(vectors)
    ]
    return with_colliding_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def assert_valid_decomposition(matrix):
    bidiagonal, rotation = bidiagonalize(matrix)
    squares = squared_singular_values(bidiagonal)
    expected = np.linalg.svdvals(matrix)
    assert np.sqrt(squares) == pytest.approx(expected, rel=0, abs=2e-14 * expected[0])
    nonzero_squares = squares[expected > 1e-13]
    vectors = right_singular_vectors(bidiagonal, nonzero_squares) @ rotation.T
    assert vectors @ vectors.T == pytest.approx(np.eye(len(nonzero_squares)), abs=1e-13)
    residual = vectors @ matrix.T @ matrix - nonzero_squares[:, None] * vectors
    assert np.abs(residual).max(initial=0) <= 1e-12 * squares[0]


@pytest.mark.parametrize("name", SPECTRA)
def test_decomposition_handles_edge_case_spectra(name):
    for seed in range(5):
        assert_valid_decomposition(
            make_matrix_with_spectrum(SPECTRA[name], len(SPECTRA[name]), seed)
        )


def test_decomposition_handles_integer_matrices_with_zeros_and_ties():
    rng = np.random.default_rng(1)
    for size in rng.integers(1, 8, 1500):
        assert_valid_decomposition(rng.choice([0.0, 0, 0, 0, 1, -1, 2], (size, size)))


def test_smallest_singular_values_retain_relative_accuracy():
    diagonal = np.logspace(0, -60, 13)
    for entries in (diagonal, diagonal[::-1]):
        squares = squared_singular_values(Bidiagonal(entries, entries[1:] * 3))
        assert np.log(squares).sum() == pytest.approx(
            2 * np.log(diagonal).sum(), abs=1e-11
        )


def test_whitens_low_variance_components_with_large_mean(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_FACTORS_PER_MERGE", 2)
    stddevs = np.logspace(4, -5, 10)
    df = make_embeddings_df(
        spark, make_matrix_with_spectrum(stddevs * math.sqrt(500), 500) + 1000
    ).repartition(7)
    model = fit_whitening(df)
    assert np.sqrt(model.variances) == pytest.approx(stddevs, rel=1e-6, abs=0)
    assert identity_error(model.apply(df)) < 1e-6 < identity_error(df, "embedding")


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    valid_vectors = [[1.0, 0.0], [-1.0], [0.0, 1.0], [0.0, -1.0]] * 2 + [[]]
    df = make_embeddings_df(
        spark, [*valid_vectors, None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    )
    model = fit_whitening(df)
    assert model.n_vectors == 9 and model.variances == pytest.approx([4 / 9, 4 / 9])
    whitened_df = model.apply(df.union(make_embeddings_df(spark, [[1.0, 2.0, 3.0]])))
    assert (
        whitened_df.filter("whitened IS NULL").count() == 5
        and whitened_df.count() == 14
    )
    assert (
        whitened_df.columns == [*df.columns, "whitened"]
        and identity_error(whitened_df) < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [([], 0), ([None], 0), ([[]], 0), ([[1.0, 2.0]], 0), ([[0.1, 0.7]] * 30, 0)]
    + [([[0.1 * n + 1e5, 0.3 * n, 5.0] for n in range(30)], 1)],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, rank):
    df = make_embeddings_df(spark, vectors)
    fit_whitening(df).save(spark, str(tmp_path / "whitening.json"))
    whitened_rows = (
        Whitening.load(spark, str(tmp_path / "whitening.json")).apply(df).collect()
    )
    assert [len(row.whitened or []) for row in whitened_rows] == [rank] * len(vectors)


def test_rejects_vectors_exceeding_max_dimension(spark):
    with pytest.raises(ValueError, match="more than 4096"):
        fit_whitening(make_embeddings_df(spark, [[1.0] * 5000]))


def test_report_matches_covariance_eigenvectors(spark):
    matrix = np.random.default_rng(2).integers(99_000, 101_000, (300, 20))
    vectors = dict(enumerate(matrix.tolist()))
    df = with_colliding_columns(
        table(spark, "vec_id long, vector array<long>", vectors.items())
    )
    assert_whitening_report(build_whitening_report(df), vectors)
    assert build_whitening_report(df.limit(0)).count() == 0


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    magnitude = 10**9 + 1
    df = table(
        spark,
        "vec_id long, vector array<long>",
        enumerate([[magnitude], [magnitude], [-2 * magnitude]]),
    )
    actual = sorted(build_whitening_report(df).select("vec_id", "deviation").collect())
    assert actual == [(0, 9 * magnitude**2), (1, 9 * magnitude**2), (2, None)]


def test_incremental_update_of_saved_stats_matches_full_recompute(spark, tmp_path):
    def compute_stats(matrix):
        rows = [(vector,) for vector in matrix.tolist()]
        return WhiteningStats.of(table(spark, "embedding array<double>", rows))

    matrix = (
        np.random.default_rng(5).normal(size=(500, 6)) * np.logspace(0, -3, 6) + 1000
    )
    matrix[:200, :2] += 3
    matrix[:200, 5] = 0
    stats_path = str(tmp_path / "spread.json")
    compute_stats(matrix[:200, :5]).save(spark, stats_path)
    empty_stats = compute_stats(matrix[:0])
    model = (
        empty_stats
        + WhiteningStats.load(spark, stats_path)
        + empty_stats
        + compute_stats(matrix[200:])
    ).whitening()

    _, singular_values, directions = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    assert model.n_vectors == 500 and model.mean == pytest.approx(
        matrix.mean(axis=0), rel=1e-13
    )
    assert model.variances == pytest.approx(singular_values**2 / 500, rel=1e-9, abs=0)
    assert np.abs(model.directions @ directions.T) == pytest.approx(np.eye(6), abs=1e-8)
