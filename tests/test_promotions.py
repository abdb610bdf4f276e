"""Promotion reports on hand-made rows and against SQL; the replay of past plans."""

import datetime

import numpy as np
import pytest

from shelfcast.operators import products, promotions
from shelfcast.operators.panel import item_week_sales_sql
from shelfcast.operators.sales import FULL_HISTORY_ITEMS_SQL

WEEK = lambda w: datetime.date(2015, 1, 6) + datetime.timedelta(7 * w)


def item_rows(spark, rows):
    made = [(s, i, "D", WEEK(w), None if u is None else float(u), p) for s, i, w, u, p in rows]
    return spark.createDataFrame(made, "store_id string, item_id string, dept_id string, week_start date, sales double, is_promotion int")


def test_spells(spark):
    rows = [("S", "new", w, 0, 1) for w in range(3)]  # not launched yet
    rows += [("S", "a", w, u, p) for w, (u, p) in enumerate([(9, 0), (1, 0), (2, 0), (3, 0), (6, 0), (0, 0), (None, 1), (0, 1), (5, 0), (0, 0)])]
    rows += [("S", "gap", w, u, p) for w, u, p in [(0, 4, 0), (1, 0, 1), (2, 7, None), (3, 0, 1), (5, 0, 1)]]  # weeks 2 and 4 have no price
    found = promotions.suspected_stockouts(item_rows(spark, rows)).orderBy("item_id", "first_week").collect()
    got = [(r["item_id"], r["first_week"], r["last_week"], r["weeks"], r["promo_weeks"], r["usual_units"], r["lost_units"]) for r in found]
    assert got == [
        ("a", WEEK(5), WEEK(7), 3, 2, 3.0, 9.0),
        ("gap", WEEK(1), WEEK(1), 1, 1, 4.0, 4.0),
        ("gap", WEEK(3), WEEK(3), 1, 1, 2.0, 2.0),
        ("gap", WEEK(5), WEEK(5), 1, 1, pytest.approx(4 / 3), pytest.approx(4 / 3)),
    ]


def test_usual_sales_are_carried_past_promotions(spark):
    own = [10, 20, 30, 40, 50, 99, 99, 7]
    rows = [("S", "a", w, u, int(u == 99)) for w, u in enumerate(own)] + [("S", "b", 7, 1, 1), ("S", "c", 7, 3, 0), ("T", "a", 7, 1, 0)]
    kept = spark.createDataFrame([("a",), ("b",), ("c",)], "item_id string")
    found = promotions.promo_cannibalisation(item_rows(spark, rows), kept).collect()
    # c has no earlier row, and nothing is on promotion in store T
    assert [tuple(r) for r in found] == [("D", WEEK(7), 1, 7.0, 35.0, -28.0, -80.0)]
