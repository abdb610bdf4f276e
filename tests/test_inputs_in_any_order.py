"""Inputs whose files or columns come in another order than usual give the same tables."""

import datetime as dt

import numpy as np
import pytest

from shelfcast.operators import profile
from shelfcast.plans import report_jobs
from shelfcast.plans.panel_jobs import build_weekly_panel
from shelfcast.sources.tables import read_table

from tests.oracle import assert_same, duck


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("note,item_id,sell_price,wm_yr_wk,store_id\nx,A_1,2.5,11101,CA_1\n")
    (tmp_path / "sales_wide.csv").write_text(
        "d_2,id,extra,item_id,dept_id,cat_id,store_id,state_id,d_1\n7,A_1_CA_1_evaluation,?,A_1,A,A,CA_1,CA,3\n"
    )
    price = read_table(spark, str(tmp_path), "prices").first()
    assert (price.store_id, price.item_id, price.wm_yr_wk, price.sell_price) == ("CA_1", "A_1", 11101, 2.5)
    sales = read_table(spark, str(tmp_path), "sales_wide").first()
    assert (sales.d_1, sales.d_2, sales.store_id) == (3, 7, "CA_1")


def test_hierarchy_counts(spark, sf0001):
    assert_same(report_jobs.hierarchy_counts(spark, sf0001), duck(sf0001, profile.HIERARCHY_COUNTS_SQL), ["level", "value"])


def test_price_elasticity_against_dummy_regression(spark, sf0001):
    got = {r.dept_id: r for r in report_jobs.price_elasticity(spark, sf0001).collect()}
    panel = build_weekly_panel(spark, sf0001).where("unit_sales > -1 and mean_sell_price > 0").toPandas()
    for dept, rows in panel.groupby("dept_id"):
        stores = rows["store_id"].to_numpy()
        x = np.column_stack([np.log(rows["mean_sell_price"]), *[stores == s for s in np.unique(stores)]]).astype(float)
        slope = np.linalg.lstsq(x, np.log1p(rows["unit_sales"].to_numpy(float)), rcond=None)[0][0]
        assert got[dept].elasticity == pytest.approx(slope, rel=1e-5, abs=1e-7)
        assert got[dept].n == len(rows)


def test_constant_prices_have_no_elasticity(spark):
    rows = [("A", "CA_1", 5.0, 2.0), ("A", "CA_1", 9.0, 2.0), ("A", "TX_1", 4.0, 3.0)]
    got = profile.price_elasticity(spark.createDataFrame(rows, "dept_id string, store_id string, unit_sales double, mean_sell_price double")).first()
    assert (got.n, got.series, got.elasticity, got.lift_15_pct) == (3, 2, None, None)
