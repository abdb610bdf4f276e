import numpy as np

from shelfcast.operators.backtest import backtest_sql, item_promo_lift_sql
from shelfcast.operators.panel import item_week_sales_sql, panel_sql
from shelfcast.operators.sales import FULL_HISTORY_ITEMS_SQL, SALES_LONG_SQL
from shelfcast.plans import report_jobs

from tests.oracle import assert_same, duck


def test_rolling_origin_backtest(spark, sf001):
    assert_same(report_jobs.rolling_origin_backtest(spark, sf001), duck(sf001, backtest_sql(panel_sql())), ["method", "horizon"])


def test_item_promo_lift(spark, sf001):
    sql = item_promo_lift_sql(item_week_sales_sql(), FULL_HISTORY_ITEMS_SQL)
    assert_same(report_jobs.item_promo_lift(spark, sf001), duck(sf001, sql), ["dept_id"])


def _rank_ok(values: np.ndarray, v: float, p: float, tol: float) -> bool:
    n = len(values)
    lo = np.searchsorted(values, v, "left")
    hi = np.searchsorted(values, v, "right")
    target = p * n
    return (lo - tol * n - 1) <= target <= (hi + tol * n + 1) and v in set(values.tolist())


def test_approx_price_quantiles(spark, sf001):
    got = report_jobs.approx_price_quantiles(spark, sf001).toPandas()
    exact = duck(
        sf001,
        "SELECT DISTINCT p.* FROM prices p WHERE sell_price IS NOT NULL",
    ).merge(duck(sf001, "SELECT DISTINCT item_id, dept_id FROM sales_wide"), on="item_id")
    for _, r in got.iterrows():
        vals = np.sort(exact[exact.dept_id == r.dept_id].sell_price.to_numpy())
        assert r.n == len(vals)
        assert _rank_ok(vals, r.price, r.probability, 0.01)


def test_approx_item_sales_quantiles_and_distinct(spark, sf001):
    got = report_jobs.approx_item_sales_quantiles(spark, sf001).toPandas()
    long = duck(sf001, SALES_LONG_SQL)
    long = long[long.sales.notna()]
    for _, r in got.iterrows():
        vals = np.sort(long[long.dept_id == r.dept_id].sales.to_numpy())
        assert r.n == len(vals)
        assert _rank_ok(vals, r.units, r.probability, 0.001)
    d = report_jobs.approx_distinct_counts(spark, sf001).toPandas()
    exact = duck(
        sf001,
        f"SELECT state_id, date, count(*) AS rows, count(DISTINCT item_id) FILTER (WHERE sales > 0) AS items, "
        f"count(DISTINCT (item_id, store_id)) FILTER (WHERE sales > 0) AS pairs FROM ({SALES_LONG_SQL}) GROUP BY 1, 2",
    )
    d["date"] = d["date"].astype(str).str[:10]
    exact["date"] = exact["date"].astype(str).str[:10]
    m = d.merge(exact, on=["state_id", "date"])
    assert len(m) == len(exact) == len(d)
    assert (m["rows_x"] == m["rows_y"]).all()
    for got_c, ex_c in (("items_selling", "items"), ("pairs_selling", "pairs")):
        err = (m[got_c] - m[ex_c]).abs()
        ok = np.where(m[ex_c] < 50, err <= 2, err <= 0.03 * m[ex_c])
        assert ok.all()
