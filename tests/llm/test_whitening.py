"""Whitening of small made-up vectors against plain linear algebra."""

import math

import numpy as np
import pytest

from linkpulse.llm import whitening


def covariance(rng, values):
    q, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    m = (q * np.array(values)) @ q.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41.0), np.geomspace(1e-3, 1e6, 30), [5.0] * 6 + [1.0] * 3, [3.0, 3.0 + 1e-9, 3.0 + 2e-9, 1.0],
    [7.0] + [0.0] * 12, [2.0], [0.0, 0.0]])
def test_components_match_a_full_decomposition(values):
    matrix = covariance(np.random.default_rng(1), values)
    want = np.sort(values)[::-1][:32]
    want = want[want > 1e-11 * max(values)]
    got, axes = whitening.leading_components(matrix)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-10 * max(values))
    assert np.allclose(axes @ axes.T, np.eye(len(got)), atol=1e-10)
    assert np.abs(axes @ matrix - got[:, None] * axes).max(initial=0) <= 1e-12 * max(values) * len(values) + 1e-300


def test_counts_of_eigenvalues_below_a_shift():
    rng = np.random.default_rng(5)
    for _ in range(200):
        m = rng.integers(-2, 3, (7, 7)).astype(float)       # many zeros on the diagonal
        m = np.triu(m) + np.triu(m, 1).T
        shift = rng.normal()
        assert whitening.eigenvalues_below(m, shift) == (np.linalg.eigvalsh(m) < shift).sum()


SCHEMA = "vec_id long, embedding array<double>, n int, id string"


def test_whitened_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(500, 40)) * np.linspace(0.2, 3, 40)
    data[7] = data[8]
    odd = [None, [], [None] + [1.0] * 39, [math.nan] * 40, [math.inf] + [0.0] * 39, [1e300] * 40, [1.0, 2.0]]
    rows = [(i, [float(c) for c in v], 1, "x") for i, v in enumerate(data)]
    rows += [rows[3]] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()
    x = np.floor(64 * np.vstack([data, data[3]])).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    v = np.cov(x.T, bias=True)
    e, u = np.linalg.eigh(v)
    e, u = e[::-1][:32], u.T[::-1][:32]
    want = (x - total / n) @ u.T / np.sqrt(e)
    assert len(got) == n * 32 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(want[:500]), atol=1e-7)
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, e / np.trace(v), rtol=1e-9)
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total)) for i in range(500)}
    assert dict(zip(got.vec_id, got.deviation)) == deviation


def test_lengths_are_fitted_apart(spark):
    rows = [(i, [float(i), float(i * i % 5)], 1, "x") for i in range(10)] + [(100 + i, [float(i)], 1, "x") for i in range(4)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert got.groupby("n").component.max().to_dict() == {10: 2, 4: 1}


def test_equal_vectors_or_none_give_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "x")] * 3, SCHEMA)).collect() == []


def test_large_deviations_stay_exact():
    x = np.array([[10 ** 13], [10 ** 13 + 3]])
    assert whitening._deviations(x, 2, x.sum(axis=0)).to_pylist() == [9, 9]
    wide = np.array([[0], [2 ** 45]])
    assert whitening._deviations(wide, 2, wide.sum(axis=0)).to_pylist() == [None, None]
