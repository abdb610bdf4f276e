"""Linear fits from sums per store equal those from the whole Gram matrix."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import design as design_ops
from shelfcast.operators import level_sums, linear

ALPHAS = [0.001, 0.05]


@pytest.fixture(scope="module")
def both(spark):
    """The same rows' Gram matrices, whole and with sums per store; the first block lacks some stores."""
    rng = np.random.default_rng(5)
    n = 3_000
    store = rng.integers(0, 60, n)
    rows = pd.DataFrame({"a": rng.normal(size=n), "b": rng.normal(size=n) + store / 60, "same": 1.0})
    rows["store_id"] = [f"S{s:02d}" for s in store]
    rows["state_id"] = [f"T{s % 3}" for s in store]
    rows["block"] = np.where(store < 5, 1, rng.integers(0, 2, n)).astype("int32")
    rows["y"] = rows.a - 2 * rows.b + rng.normal(size=60)[store] + rng.normal(size=n) / 10
    frame = spark.createDataFrame(rows).repartition(4)
    design = design_ops.fit_design(frame, ["a", "b", "same"], ["store_id", "state_id"])
    whole = linear.block_grams(design.project(frame, ["block", "y"]), len(design.names()))
    return whole, level_sums.collect(level_sums.shared_grams(frame, design), level_sums.level_sums(frame, design), design)


def test_no_matrix_holds_the_stores(both):
    whole, parts = both
    assert whole[0].shape == (66, 66)
    assert parts[0].shared.shape == (7, 7) and parts[0].sums.shape == (59, 7)


@pytest.mark.parametrize("upto", [0, 1])
def test_fits_equal_those_of_the_whole_matrix(both, upto):
    whole, parts = (linear.prefix(g, upto) for g in both)
    pairs = [(linear.solve_ridge(whole, a), level_sums.solve_ridge(parts, a)) for a in (0.0, 0.001, 10.0)]
    one, other = linear.lasso_path(whole, ALPHAS), level_sums.lasso_path(parts, ALPHAS)
    for want, got in [*pairs, *((one[a], other[a]) for a in ALPHAS)]:
        assert np.allclose(want.weights(), got.weights(), rtol=1e-7, atol=1e-8)
        assert level_sums.rmse(both[1][1], got) == pytest.approx(linear.rmse(both[0][1], want), rel=1e-9)
