"""Kernel features against their kernels, and the epsilon-insensitive fit against a search of all lines."""

import numpy as np
import pytest

from shelfcast.operators import linear


def line_rows(spark, partitions):
    x = np.linspace(-2, 2, 60)
    y = 1.5 * x + 0.5 + 0.3 * np.sin(9 * x)
    y[::10] += 8  # a few points far off the line
    made = [(i % 3, float(b), float(a)) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(made, "block int, y double, x0 double").repartition(partitions)


def test_a_lasso_that_does_not_settle_is_an_error():
    z = np.random.default_rng(0).normal(size=(50, 6))
    with pytest.raises(ArithmeticError):
        linear.solve_lasso(z.T @ z, 1e-6, max_sweeps=1)
