"""Whitened vectors against a direct computation, on vectors made up for the test."""

import numpy as np
import pytest

from autoledger.llm import whitening


def direct(vectors, components):
    x = np.floor(np.array(vectors, np.float64) * 64).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    k = min(components, int((values > values[0] * 1e-11).sum()))
    places = (x - sums / n) @ directions[:, :k] / np.sqrt(values[:k])
    return n, ((n * x - sums) ** 2).sum(axis=1), places, values[:k] / values.sum()


@pytest.mark.parametrize(("width", "components"), [(20, 16), (5, 16), (1100, 3)])
def test_against_direct_computation(spark, width, components):
    rng = np.random.default_rng(width)
    n = 1500 if width < 100 else 60
    vectors = (rng.normal(size=(n, width)) * np.linspace(1, 4, width) + 3).astype(np.float32)
    vectors[: n // 3] = vectors[0]  # one vector in a third of the rows
    odd = [(-1, None), (-2, []), (-3, [1.0] * (width - 1) + [None]), (-4, [float("nan")] * width), (-5, [float("-inf")] + [0.0] * (width - 1)), (-6, [1.0] * (width + 1))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, row int, x string").repartition(5)
    found = {}
    for r in whitening.whiten(table, components=components).collect():
        found.setdefault((r.vec_id, r.component), []).append(r)
    total, deviation, places, explained = direct(vectors, components)
    k = len(explained)
    assert set(found) == {(i, c + 1) for i in range(n) for c in range(k)}
    assert len(found[7, 1]) == 2 and found[7, 1][0] == found[7, 1][1]
    result = np.array([[found[i, c + 1][0].whitened for c in range(k)] for i in range(n)])
    result *= np.sign((result * places).sum(axis=0))
    np.testing.assert_allclose(result, places, atol=1e-6)
    assert [found[i, 1][0].deviation for i in range(n)] == deviation.tolist()
    np.testing.assert_allclose([found[0, c + 1][0].explained for c in range(k)], explained, rtol=1e-6)
    assert found[0, 1][0].n == total and found[0, 1][0].identity_error < 1e-6


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
