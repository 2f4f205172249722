from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from lumbung.llm import whitening as module
from lumbung.llm.queries import embedding_whitening
from lumbung.llm.whitening import fit_whitening, compute_moments, whiten

SCHEMA = "vec_id bigint, embedding array<double>"


def correlated_vectors(num_rows, dim, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_rows, dim)) @ rng.normal(size=(dim, dim))


def assert_equals_brute_force(result_df, rows):
    rows = [
        row
        for row in rows
        if row[1] and all(c is not None and isfinite(c) for c in row[1])
    ]
    x = [[floor(1024 * c) + 100_000 for c in vector] for _, vector in rows]
    n, sums = len(x), list(map(sum, zip(*x)))
    deviations = [
        sum((n * c - total) ** 2 for c, total in zip(vector, sums)) for vector in x
    ]
    u, singular_values, _ = np.linalg.svd(
        np.array(x) - np.array(sums) / n, full_matrices=False
    )
    order = sorted(range(n), key=lambda i: (rows[i][0] or 0, deviations[i]))

    actual = sorted(
        result_df.collect(), key=lambda r: (r.component, r.vec_id or 0, r.deviation)
    )
    assert len(actual) == n * min(8, len(sums))
    for k in range(len(actual) // n):
        component_rows = actual[k * n : (k + 1) * n]
        assert [row[:4] for row in component_rows] == [
            (rows[i][0], k + 1, n, deviations[i]) for i in order
        ]
        whitened = np.array([row.whitened for row in component_rows])
        expected = u[order, k] * n**0.5
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-8
        )
        ((explained, error),) = {row[5:] for row in component_rows}
        assert (
            explained
            == pytest.approx(singular_values[k] ** 2 / (singular_values**2).sum())
            and error < 1e-10
        )


def test_sample_data_matches_brute_force(spark, sample_data, sample_rows):
    result_df = embedding_whitening(spark, sample_data())
    assert [t for _, t in result_df.dtypes] == "bigint int bigint bigint".split() + [
        "double"
    ] * 3
    assert_equals_brute_force(
        result_df, sample_rows("embeddings", ("vec_id", "embedding"))
    )


@pytest.mark.parametrize("length", [3, 12])
def test_edge_case_rows_match_brute_force(scattered, corpus_folder, length):
    vectors = correlated_vectors(40, length).astype(np.float32).tolist()
    invalid_vectors = [
        None,
        [],
        *([value] + vectors[0][1:] for value in (None, nan, inf, -inf)),
    ]
    rows = [
        *enumerate(vectors + invalid_vectors, 1),
        (1, vectors[0]),
        (None, vectors[1]),
    ]
    rows.append((99, [0.0] * length))
    assert_equals_brute_force(
        embedding_whitening(scattered, corpus_folder(embeddings=rows)), rows
    )


def test_multi_block_fit_is_numerically_stable_with_large_mean(frame, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_ENTRIES", 35)
    vectors = correlated_vectors(300, 5) + 1e7
    df = frame(SCHEMA, [*enumerate(vectors.tolist()), (-1, [1.0, 2.0])]).repartition(3)
    fitted = fit_whitening(df)
    assert fitted.moments.covariance == pytest.approx(
        np.cov(vectors.T, bias=True), rel=1e-7
    )
    whitened = np.array([row.whitened for row in sorted(whiten(df, fitted).collect())])
    assert whitened == pytest.approx((vectors - fitted.moments.mean) @ fitted.matrix)
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-7)


def test_fitted_model_whitens_held_out_rows(frame):
    vectors = correlated_vectors(2_000, 4).tolist()
    fitted = fit_whitening(frame(SCHEMA, enumerate(vectors[:1_000])), components=2)
    held_out_df = whiten(frame(SCHEMA, enumerate(vectors[1_000:])), fitted)
    assert compute_moments(held_out_df, "whitened").covariance == pytest.approx(
        np.eye(2), abs=0.2
    )


def test_components_without_variance_are_zero(spark, corpus_folder):
    rows = [(1, [1.0, 5.0, 1.0]), (2, [3.0, 5.0, 3.0])]
    actual = sorted(
        embedding_whitening(spark, corpus_folder(embeddings=rows)).collect()
    )
    assert [row.whitened for row in actual] == pytest.approx([-1, 0, 0, 1, 0, 0])
    assert [row.explained for row in actual[:3]] == pytest.approx([1, 0, 0])
    single_vector_result = embedding_whitening(
        spark, corpus_folder(embeddings=rows[:1])
    ).collect()
    assert {row[2:] for row in single_vector_result} == {(1, 0, 0.0, 0.0, 1.0)}


def test_deviation_is_null_on_bigint_overflow(spark, corpus_folder):
    rows = [(1, [3e38]), (2, [-1e9])]
    actual = embedding_whitening(spark, corpus_folder(embeddings=rows)).collect()
    assert {(row.deviation, round(row.whitened)) for row in actual} == {
        (None, 1),
        (None, -1),
    }
