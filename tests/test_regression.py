"""Gradient descent over sparse rows against plain steps over a dense table (random numbers)."""

import numpy as np
import pytest

from adweave.operators.regression import descend_sparse, lanczos_descent


def plain_descent(x, y, iterations, step):
    weights = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        weights -= step / np.sqrt(t) * x.T @ (x @ weights - y) / len(y)
    return weights


def test_few_passes_equal_a_thousand_steps(spark):
    rng = np.random.default_rng(4)
    x = (rng.random((300, 40)) < 0.2) * 1.0
    x[:, 39] = rng.integers(0, 24, 300)
    y = (rng.random(300) < 0.3) * 1.0
    rows = spark.createDataFrame([(float(label), [int(i) for i in np.flatnonzero(row)], [float(v) for v in row[row != 0]]) for row, label in zip(x, y)],
                                 "label double, indices array<int>, values array<double>")
    wanted = plain_descent(x, y, 1000, 1e-5)
    weights, count, error = descend_sparse(rows.repartition(3), 40, 1000, 1e-5)
    assert count == 300 and weights == pytest.approx(wanted, rel=1e-6, abs=1e-12)
    assert error == pytest.approx(np.mean((y - x @ wanted) ** 2), rel=1e-9)
    assert descend_sparse(rows.limit(0), 40)[1] == 0


def test_small_steps_need_few_passes():
    rng = np.random.default_rng(5)
    x = rng.random((200, 500))
    y = rng.random(200)
    passes = []

    def product(v):
        passes.append(1)
        return x.T @ (x @ v) / len(y)

    found = lanczos_descent(product, x.T @ y / len(y), 1000, 1e-8)
    assert found == pytest.approx(plain_descent(x, y, 1000, 1e-8), rel=1e-10)
    assert len(passes) <= 5
    assert not lanczos_descent(product, np.zeros(500), 10, 0.1).any()
