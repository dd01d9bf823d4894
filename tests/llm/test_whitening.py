"""Embedding whitening against NumPy's eigenvalue routine. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from dcflow.llm.whitening import leading_components, positive_count, whiten, whitened_embeddings


def spectrum(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (q * values) @ q.T


def test_positive_eigenvalues_are_counted():
    rng = np.random.default_rng(2)
    for d in (1, 2, 9, 40):
        for _ in range(10):
            a = rng.standard_normal((d, d))
            a = a + a.T
            np.fill_diagonal(a, rng.choice([0, 1]) * a.diagonal())
            assert positive_count(a) == (np.linalg.eigvalsh(a) > 0).sum()


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 3, 64), np.geomspace(1e-6, 1e6, 30), np.array([5.0, 4, 4, 4, 4, 4, 1, 0, 0, 0, 0, 0]),
        np.append(np.full(20, 1.0), 1000), np.ones(12), np.array([2.0]), np.append(np.linspace(1, 1.0001, 50), [1.2, 7]),
    ],
)
def test_components_of_known_spectra(values):
    matrix = spectrum(values)
    found, columns = leading_components(matrix, 8)
    expected = np.sort(values)[::-1][:8]
    expected = expected[expected > 1e-12 * values.sum()]
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-13 * values.max())
    assert np.abs(matrix @ columns - columns * found).max() < 1e-12 * values.max()
    assert np.abs(columns.T @ columns - np.eye(len(found))).max() < 1e-12


def check(rows, found, count=8):
    """Compare with whole-number sums in Python and NumPy's eigenvectors."""
    x = np.array([[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for _, v in rows], object)
    n, total = len(x), x.sum(axis=0)
    z = (n * x - total).astype(float) / n
    values, columns = np.linalg.eigh(z.T @ z / n)
    values, columns = values[::-1][:count], columns[:, ::-1][:, :count]
    expected = z @ columns / np.sqrt(values)
    deviation = ((n * x - total) ** 2).sum(axis=1)
    own = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(own) == n * count
    for c in range(count):
        sign = np.sign(own[rows[0][0], c + 1].whitened * expected[0, c])
        for i, (name, _) in enumerate(rows):
            row = own[name, c + 1]
            assert (row.n, row.deviation) == (n, deviation[i])
            assert row.whitened == pytest.approx(sign * expected[i, c], abs=1e-8)
            assert row.explained == pytest.approx(values[c] / (z**2).sum() * n, rel=1e-9)
            assert row.identity_error < 1e-9


def test_whitening(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(12) * np.arange(1, 13)).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "'clash' as n", "1 as component")
    check(rows, whiten(table.repartition(5)).collect())


def test_few_rows_and_large_values(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).count() == 0
    found = whiten(spark.createDataFrame([(1, [1e9, 2.0]), (2, [-1e9, 2.0]), (None, [0.0, 2.0])], schema)).collect()
    assert sorted(r.deviation for r in found) == [0, (3 * 1024 * 10**9) ** 2, (3 * 1024 * 10**9) ** 2]
    assert {r.component for r in found} == {1}


def test_folder_of_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    check([(r.vec_id, r.embedding) for r in table.collect()], whitened_embeddings(spark, small_dir).collect())
