"""Reports on splits and fitted models against SQL and NumPy."""

import numpy as np
import pytest

from shelfcast.operators import features, splits
from shelfcast.operators.panel import panel_sql
from shelfcast.operators.sales import SALES_LONG_SQL
from shelfcast.plans import model_jobs, panel_jobs

from tests.oracle import assert_same, duck

KEYS = ["dept_id", "store_id", "week_start"]
ROLES = splits.roles_sql(features.feature_table_sql(panel_sql()))


def test_long_sales(spark, sf0001):
    found = panel_jobs.ingest_sales_wide(spark, sf0001)
    assert_same(found, duck(sf0001, SALES_LONG_SQL), ["item_id", "store_id", "date"])


@pytest.mark.parametrize(
    "job, sql, keys",
    [
        (panel_jobs.split_train_holdout, f"SELECT dept_id, store_id, week_start, role FROM ({ROLES})", KEYS),
        (panel_jobs.recent_tuning_window, splits.recent_window_sql(ROLES), KEYS),
        (panel_jobs.split_summary, splits.split_summary_sql(ROLES, splits.folds_sql(ROLES)), ["part", "role"]),
        (model_jobs.persistence_forecast, f"SELECT dept_id, store_id, week_start, log_unit_sales_lag1 AS pred_log, unit_sales_lag1 AS pred_units, unit_sales AS actual_units FROM ({ROLES}) WHERE role = 'holdout'", KEYS),
    ],
)
def test_splits_and_naive_forecast(spark, sf0001, job, sql, keys):
    assert_same(job(spark, sf0001), duck(sf0001, sql), keys)


def test_window_leaves_out_its_edge(spark):
    rows = spark.sql("SELECT date_add(DATE'2016-01-05', cast(7 * id AS int)) AS week_start FROM range(10)")
    assert sorted(str(r[0]) for r in splits.recent_window(rows, 2).collect()) == ["2016-03-01", "2016-03-08"]


def test_coefficient_reports(spark, sf0001):
    names = model_jobs.fitted_design(spark, sf0001).names()
    ridge = dict(zip(names, model_jobs.chosen(spark, sf0001, "ridge")[1].coef))
    top = model_jobs.top_coefficients(spark, sf0001, 5).orderBy("rank").collect()
    assert [(r["rank"], r["feature"], r["coefficient"]) for r in top] == [
        (i, c, pytest.approx(v)) for i, (c, v) in enumerate(sorted(ridge.items(), key=lambda t: (-abs(t[1]), t[0]))[:5], 1)
    ]
    ols = dict(zip(names, model_jobs.chosen(spark, sf0001, "ols")[1].coef))
    train = panel_jobs.training_rows(spark, sf0001).toPandas()
    lift = model_jobs.implied_lift(spark, sf0001).toPandas().set_index("feature")
    assert sorted(lift.index) == ["promo_share", "sales_weighted_discount_depth"]
    for c, r in lift.iterrows():
        want = [ols[c], np.exp(ols[c]), 100 * (np.exp(ols[c]) - 1), train[c].astype(float).std()]
        assert r[["beta", "multiplier", "lift_pct", "feature_std"]].tolist() == pytest.approx(want)
