"""Whitening against NumPy's own decomposition, on small odd vectors."""

import numpy as np
import pytest

from gridlens.llm.whitening import count_above, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    c = (rng.normal(size=(500, 12)) * np.linspace(3, 0.1, 12) @ rng.normal(size=(12, 12))).astype(np.float32)
    odd = [None, [], [1.0] * 11, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v.tolist(), i, "x") for i, v in enumerate(c)] + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    rows.append((7, c[7].tolist(), 0, "repeated"))
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    x = (np.floor(1024 * np.vstack([c, c[7]]).astype(float)) + 100_000).astype(np.int64)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 8 * n and {r.vec_id for r in found} == set(range(500))
    for r in found:
        assert (r.n, int(r.deviation)) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_few_or_equal_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 1e9], 0, "") for i in range(3)], SCHEMA)).collect()
    assert [r.component for r in line] == [1, 1, 1] and line[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1, 1, 0, 0, 0], [9, 9 - 1e-9, 3, 1e-6, 1e-7, 0, 0, 0, 0], [1.0] * 9])
def test_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(9, 9)))[0]
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert count_above(matrix, 2.5) == sum(v > 2.5 for v in values)
    found, vectors = leading_eigenpairs(matrix)
    assert np.allclose(found, [v for v in values if v > 0][:8], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)
