"""Linear fits from distributed Gram matrices against brute-force NumPy on the raw rows."""

import json

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators.features import NUMERIC_INPUTS, TARGET
from shelfcast.plans import model_jobs, panel_jobs

KEYS = ["dept_id", "store_id", "week_start"]


@pytest.fixture(scope="module")
def frames(spark, sf001):
    roles = panel_jobs.feature_roles(spark, sf001).toPandas()
    train = roles[roles.role == "train"].reset_index(drop=True)
    hold = roles[roles.role == "holdout"].reset_index(drop=True)
    return train, hold


def design(train, df):
    cols = []
    for c in NUMERIC_INPUTS:
        m, s = train[c].astype(float).mean(), train[c].astype(float).std(ddof=0)
        cols.append((df[c].astype(float) - m) / (s if s > 0 else 1.0))
    for c in ["dept_id", "store_id", "state_id"]:
        for lv in sorted(train[c].unique())[1:]:
            cols.append((df[c] == lv).astype(float))
    return np.column_stack(cols)


def ridge(x, y, alpha):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    if alpha == 0:
        w = np.linalg.lstsq(xc, yc, rcond=None)[0]
    else:
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ w, w


def preds(df, spark_df):
    got = spark_df.toPandas().sort_values(KEYS).reset_index(drop=True)
    return got, df.sort_values(KEYS).reset_index(drop=True)


def test_ols_predictions(spark, sf001, frames):
    train, hold = frames
    x, y = design(train, train), train[TARGET].to_numpy()
    b, w = ridge(x, y, 0.0)
    got, h = preds(hold, model_jobs.fit_ols(spark, sf001))
    exp = b + design(train, h) @ w
    assert np.allclose(got.pred_log.to_numpy(), exp, rtol=1e-6, atol=1e-6)


def test_ridge_choice_and_predictions(spark, sf001, frames):
    train, hold = frames
    x, y = design(train, train), train[TARGET].to_numpy()
    weeks = np.sort(train.week_start.unique())
    n, k = len(weeks), 5
    t = n // (k + 1)
    scores = {}
    for a in model_jobs.RIDGE_GRID:
        fold = []
        for i in range(k):
            s = n - (k - i) * t
            tr = train.week_start.isin(weeks[:s]).to_numpy()
            va = train.week_start.isin(weeks[s : s + t]).to_numpy()
            b, w = ridge(x[tr], y[tr], a)
            fold.append(np.sqrt(np.mean((y[va] - b - x[va] @ w) ** 2)))
        scores[a] = np.mean(fold)
    best = min(model_jobs.RIDGE_GRID, key=lambda a: (scores[a], model_jobs.RIDGE_GRID.index(a)))
    r = model_jobs.model_fit(spark, sf001, "ridge").toPandas()
    for _, row in r.iterrows():
        a = json.loads(row.params_json)["alpha"]
        assert abs(row.mean_rmse - scores[a]) < 1e-9
    got = model_jobs.tune_ridge(spark, sf001).toPandas()
    assert got.alpha.iloc[0] == best
    b, w = ridge(x, y, best)
    got, h = preds(hold, model_jobs.tune_ridge(spark, sf001))
    assert np.allclose(got.pred_log.to_numpy(), b + design(train, h) @ w, rtol=1e-8, atol=1e-8)


def test_lasso_optimality(spark, sf001, frames):
    train, _ = frames
    x, y = design(train, train), train[TARGET].to_numpy()
    params, fit = model_jobs.chosen(spark, sf001, "lasso")
    alpha = params["alpha"]
    r = y - fit.intercept - x @ fit.coef
    grad = (x - x.mean(0)).T @ r / len(y)
    nz = np.abs(fit.coef) > 0
    assert np.all(np.abs(grad) <= alpha * (1 + 1e-6) + 1e-9)
    assert np.allclose(grad[nz], alpha * np.sign(fit.coef[nz]), rtol=1e-5, atol=1e-8)


def test_poly_ridge_predictions(spark, sf001, frames):
    train, hold = frames
    params, _ = model_jobs.chosen(spark, sf001, "poly_ridge")

    def expand(x):
        p = x.shape[1]
        cols = [x]
        for i in range(p):
            for j in range(i, p):
                if params["interaction_only"] and i == j:
                    continue
                cols.append((x[:, i] * x[:, j])[:, None])
        return np.hstack(cols)

    x = expand(design(train, train))
    b, w = ridge(x, train[TARGET].to_numpy(), params["alpha"])
    got, h = preds(hold, model_jobs.tune_poly_ridge(spark, sf001))
    assert np.allclose(got.pred_log.to_numpy(), b + expand(design(train, h)) @ w, rtol=1e-6, atol=1e-6)


def test_design_tables(spark, sf001, frames):
    train, _ = frames
    sc = model_jobs.scaler_stats(spark, sf001).toPandas()
    assert list(sc.feature) == NUMERIC_INPUTS
    for _, r in sc.iterrows():
        assert abs(r["mean"] - train[r.feature].astype(float).mean()) < 1e-9
    lv = model_jobs.dummy_levels(spark, sf001).toPandas()
    kept = lv[~lv.dropped].sort_values("position")
    assert list(kept.position) == list(range(18, 18 + len(kept)))
    terms = model_jobs.polynomial_terms(spark, sf001).toPandas()
    p = 17 + len(kept)
    assert (terms.interaction_only).sum() == p + p * (p - 1) // 2
    assert (~terms.interaction_only).sum() == p + p * (p + 1) // 2
