"""Ridge on products of inputs against the exact fit, and for a thousand stores."""

import numpy as np
import pytest

from shelfcast.operators import design as design_ops
from shelfcast.operators import linear, products


def sales(spark, stores, weeks, seed=4):
    """Series made up for the test: two nearly collinear numbers, and an effect of one of them that depends on the store."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(stores):
        slope, level = rng.normal(size=2)
        for w in range(weeks):
            a = float(rng.normal())
            b = a + 0.05 * float(rng.normal())
            rows.append((f"S{s:04d}", f"D{w % 3}", a, b, min(w * 6 // weeks, 5), float(level + slope * a + 0.3 * a * b + 0.1 * rng.normal())))
    return spark.createDataFrame(rows, "store_id string, dept_id string, a double, b double, block int, y double")


@pytest.mark.parametrize("interaction_only", [True, False])
def test_same_fit_as_the_normal_equations(spark, interaction_only):
    rows = sales(spark, 5, 60)
    d = design_ops.fit_design(rows, ["a", "b"], ["dept_id", "store_id"])
    p = len(d.names())
    pairs = design_ops.poly_pairs(p, interaction_only)
    dense = linear.block_grams(d.project(rows, ["block", "y"]), p, pairs)
    terms = products.Terms(d, interaction_only)
    assert terms.size == p + len(pairs)
    assert [int(terms.product(i, j)) for i, j in pairs] == list(range(p, terms.size))
    fits = products.fit_products(rows, terms, 0.5, [2, 5])
    for upto, fit in zip([2, 5], fits):
        exact = linear.solve_ridge(linear.prefix(dense, upto), 0.5)
        np.testing.assert_allclose(fit.weights(), exact.weights(), atol=1e-6)
    found = products.predict_products(rows, terms, fits[1], ["store_id", "y"]).toPandas()
    assert np.sqrt(np.mean((found["pred_log"] - found["y"]) ** 2)) == pytest.approx(linear.rmse(linear.prefix(dense, 5), fits[1]), rel=1e-6)


def test_a_thousand_stores(spark):
    rows = sales(spark, 1000, 12)
    d = design_ops.fit_design(rows, ["a", "b"], ["dept_id", "store_id"])
    terms = products.Terms(d, True)
    assert terms.size > 500_000
    fit = products.fit_products(rows, terms, 0.1, [5], tolerance=1e-6)[0]
    found = products.predict_products(rows, terms, fit, ["y"]).toPandas()
    assert np.sqrt(np.mean((found["pred_log"] - found["y"]) ** 2)) < 0.2


def test_passes_do_not_grow_with_the_fits(spark):
    rows = sales(spark, 60, 24)
    terms = products.Terms(design_ops.fit_design(rows, ["a", "b"], ["dept_id", "store_id"]), False)
    sc = spark.sparkContext
    sc.setJobGroup("fits", "fits of five folds")
    try:
        fits = products.fit_products(rows, terms, 0.1, [0, 1, 2, 3, 4])
        jobs = sc.statusTracker().getJobIdsForGroup("fits")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(fits) == 5 and len(jobs) < 20


@pytest.mark.parametrize("interaction_only", [True, False])
def test_errors_of_every_penalty_and_fold(spark, interaction_only):
    rows = sales(spark, 5, 60)
    d = design_ops.fit_design(rows.where("store_id != 'S0003'"), ["a", "b"], ["dept_id", "store_id"])
    # one store is not in the design, another has no name in some rows
    rows = rows.selectExpr("* except (store_id)", "CASE WHEN store_id = 'S0002' AND a > 1 THEN NULL ELSE store_id END AS store_id")
    dense = linear.block_grams(d.project(rows, ["block", "y"]), len(d.names()), design_ops.poly_pairs(len(d.names()), interaction_only))
    found = products.validated(rows, products.Terms(d, interaction_only), [0.1, 10.0], [0, 3, 5])
    for alpha, errors in zip([0.1, 10.0], found):
        want = [linear.rmse(dense[u + 1], linear.solve_ridge(linear.prefix(dense, u), alpha)) for u in (0, 3)]
        assert errors == pytest.approx([*want, np.nan], rel=1e-9, nan_ok=True)


def test_two_categories_of_many_levels(spark, monkeypatch):
    rows = sales(spark, 5, 60)
    terms = products.Terms(design_ops.fit_design(rows, ["a", "b"], ["dept_id", "store_id"]), True)
    direct = products.validated(rows, terms, [0.5], [2, 4])
    monkeypatch.setattr(products.elimination, "MOST_SHARED", 3)
    np.testing.assert_allclose(products.validated(rows, terms, [0.5], [2, 4]), direct, rtol=1e-6)


@pytest.mark.parametrize("interaction_only", [True, False])
def test_every_term_has_its_name(spark, interaction_only):
    d = design_ops.Design(["a", "b"], [0.0, 0.0], [1.0, 1.0], {"store_id": ["x", "y", "z"]})
    names = design_ops.poly_names(d.names(), interaction_only)
    fit = linear.Fit(9.0, np.arange(len(names), dtype=float))
    got = products.named_terms(spark, products.Terms(d, interaction_only), fit).collect()
    assert sorted(map(tuple, got)) == sorted([("(intercept)", 9.0), *zip(names, fit.coef.tolist())])
