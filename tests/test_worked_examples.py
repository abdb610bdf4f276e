"""Small hand-built rows for each core rule, including NULL and edge rows."""

import datetime as dt

import pytest

from shelfcast.functions.columns import week_start
from shelfcast.operators import features, panel, pricing, splits

D = dt.date


def test_week_start_is_tuesday_on_or_before(spark):
    df = spark.createDataFrame([(D(2011, 1, 29),), (D(2011, 1, 31),), (D(2011, 2, 1),), (None,)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [D(2011, 1, 25), D(2011, 1, 25), D(2011, 2, 1), None]


def test_regular_price_and_promotion(spark):
    prices = [10, 10, 8, 10, 9.6, 12, 6]
    base = D(2011, 2, 1)
    cal = spark.createDataFrame(
        [(base + dt.timedelta(days=i), 100 + i // 7, f"d_{i + 1}", None, None, 0, 0, 0) for i in range(7 * 7)],
        "date date, wm_yr_wk int, d string, event_name_1 string, event_name_2 string, snap_CA int, snap_TX int, snap_WI int",
    )
    rows = [("S", "I", 100 + k, float(p)) for k, p in enumerate(prices)]
    rows += [("S", "I", 100, 10.0), ("S", "I", 101, None), ("S", "I", 102, 8.5)]  # a repeat, a NULL, a higher conflict
    p = spark.createDataFrame(rows, "store_id string, item_id string, wm_yr_wk int, sell_price double")
    got = pricing.item_prices(p, cal).orderBy("week_start").collect()
    assert [r.sell_price for r in got] == [10, 10, 8, 10, 9.6, 12, 6]
    assert [r.regular_price for r in got] == [10, 10, 10, 10, 10, 9.8, 9.8]
    assert [round(r.discount_depth, 6) for r in got] == [0, 0, 0.2, 0, 0.04, 0, 0.387755]
    assert [r.is_promotion for r in got] == [0, 0, 1, 0, 0, 0, 1]
    q = pricing.price_quality(p).first()
    assert (q.rows, q.repeated_rows, q.null_prices, q.conflicting_keys) == (10, 1, 1, 1)


def test_threshold_is_strict(spark):
    cal = spark.createDataFrame(
        [(D(2011, 2, 1) + dt.timedelta(days=i), 1 + i // 7, f"d_{i + 1}", None, None, 0, 0, 0) for i in range(14)],
        "date date, wm_yr_wk int, d string, event_name_1 string, event_name_2 string, snap_CA int, snap_TX int, snap_WI int",
    )
    p = spark.createDataFrame([("S", "I", 1, 100.0), ("S", "I", 2, 95.0)], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    got = pricing.item_prices(p, cal).orderBy("week_start").collect()
    assert got[1].discount_depth == pytest.approx(0.05) and got[1].is_promotion == 0


def test_rollup_example(spark):
    rows = [
        ("D", "C", "S", "CA", D(2011, 2, 1), "a", 10.0, 8.0, 0.2, 1),
        ("D", "C", "S", "CA", D(2011, 2, 1), "b", 30.0, 5.0, 0.0, 0),
        ("D", "C", "S", "CA", D(2011, 2, 8), "a", 0.0, 8.0, 0.2, 1),
        ("D", "C", "S", "CA", D(2011, 2, 8), "b", None, 5.0, 0.0, 0),
    ]
    df = spark.createDataFrame(
        rows,
        "dept_id string, cat_id string, store_id string, state_id string, week_start date, item_id string, "
        "sales double, sell_price double, discount_depth double, is_promotion int",
    )
    got = {r.week_start: r for r in panel.rollup_panel(df).collect()}
    r = got[D(2011, 2, 1)]
    assert (r.unit_sales, r.revenue, r.n_items_priced, r.n_items_on_promo) == (40, 230, 2, 1)
    assert r.mean_discount_depth == pytest.approx(0.1) and r.mean_sell_price == pytest.approx(6.5)
    assert r.sales_weighted_discount_depth == pytest.approx(0.05)
    assert got[D(2011, 2, 8)].sales_weighted_discount_depth is None


def test_lags_and_rolling_means(spark):
    weeks = [D(2011, 2, 1) + dt.timedelta(days=7 * k) for k in range(8)]
    rows = [("D", "C", "S", "CA", w, 10.0 * (k + 1), 0.0, 1, 0, 0.0, 0.0, 1.0, 0.0, 0, 0) for k, w in enumerate(weeks)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(panel.PANEL_COLUMNS, [
        "string", "string", "string", "string", "date", "double", "double", "long", "long", "double", "double", "double",
        "double", "long", "long"])))
    got = features.feature_table(df).orderBy("week_start").collect()
    assert [(r.unit_sales_lag1, r.unit_sales_lag2, r.unit_sales_lag4, r.unit_sales_roll4, r.unit_sales_roll12) for r in got] == [
        (60, 50, 30, 45, 35),
        (70, 60, 40, 55, 40),
    ]


def test_fold_sizes(spark):
    weeks = [(D(2011, 2, 1) + dt.timedelta(days=7 * k),) for k in range(20)]
    train = spark.createDataFrame(weeks, "week_start date")
    f = splits.expanding_folds(train).groupBy("fold", "role").count().collect()
    sizes = {(r.fold, r.role): r["count"] for r in f}
    assert [sizes[(i, "train")] for i in range(5)] == [5, 8, 11, 14, 17]
    assert all(sizes[(i, "validate")] == 3 for i in range(5))


@pytest.mark.parametrize("fiscal_map, expected", [("one_per_week", [3, 7, 4]), ("fanout", [3, 14, 4])])
def test_fanout_example(spark, fiscal_map, expected):
    from shelfcast.operators import calendar as cal_ops
    from shelfcast.operators import sales

    start = D(2011, 1, 29)  # a Saturday: two fiscal weeks of 7 days
    cal = spark.createDataFrame(
        [(start + dt.timedelta(days=i), 1 + i // 7, f"d_{i + 1}", None, None, 0, 0, 0) for i in range(14)],
        "date date, wm_yr_wk int, d string, event_name_1 string, event_name_2 string, snap_CA int, snap_TX int, snap_WI int",
    )
    cols = ["id string", "item_id string", "dept_id string", "cat_id string", "store_id string", "state_id string"]
    wide = spark.createDataFrame(
        [("I_S", "I", "D", "C", "S", "CA") + tuple([1] * 14)], ", ".join(cols + [f"d_{i + 1} int" for i in range(14)])
    )
    prices = spark.createDataFrame([("S", "I", 1, 2.0), ("S", "I", 2, 2.0)], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    weeks = sales.weekly_cells(wide, cal_ops.day_week_map(cal))
    priced = pricing.item_prices(prices, cal, fiscal_map=fiscal_map)
    got = panel.build_panel(weeks, priced, cal, fanout=(fiscal_map == "fanout")).orderBy("week_start").collect()
    assert [r.unit_sales for r in got] == expected
    assert all(r.n_items_priced == 1 for r in got)
