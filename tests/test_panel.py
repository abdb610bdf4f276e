from shelfcast.operators.calendar import CALENDAR_PROFILE_SQL, ENRICHED_CALENDAR_SQL, WEEKLY_CALENDAR_SQL
from shelfcast.operators.panel import item_week_sales_sql, panel_sql
from shelfcast.operators.pricing import PRICE_PROFILE_SQL, item_prices_sql
from shelfcast.operators.sales import FULL_HISTORY_ITEMS_SQL
from shelfcast.plans import panel_jobs as jobs

from tests.oracle import assert_same, duck


def test_calendar_jobs(spark, sf001):
    assert_same(jobs.ingest_calendar(spark, sf001), duck(sf001, ENRICHED_CALENDAR_SQL), ["date"])
    assert_same(jobs.weekly_calendar(spark, sf001), duck(sf001, WEEKLY_CALENDAR_SQL), ["week_start"])
    assert_same(jobs.calendar_profile(spark, sf001), duck(sf001, CALENDAR_PROFILE_SQL), ["n_days"])


def test_item_prices(spark, sf001):
    assert_same(
        jobs.ingest_prices(spark, sf001),
        duck(sf001, item_prices_sql()),
        ["store_id", "item_id", "week_start"],
    )
    assert_same(jobs.price_profile(spark, sf001), duck(sf001, PRICE_PROFILE_SQL), ["rows"])


def test_full_history_items(spark, sf001):
    assert_same(jobs.full_history_items(spark, sf001), duck(sf001, FULL_HISTORY_ITEMS_SQL), ["item_id"])


def test_panel_matches_sql(spark, sf001):
    keys = ["dept_id", "store_id", "week_start"]
    assert_same(jobs.build_weekly_panel(spark, sf001), duck(sf001, panel_sql()), keys)


def test_panel_fanout_matches_sql(spark, sf001):
    keys = ["dept_id", "store_id", "week_start"]
    assert_same(jobs.build_weekly_panel_fanout(spark, sf001), duck(sf001, panel_sql("fanout")), keys)


def test_item_week_sales(spark, sf001):
    assert_same(
        jobs.item_week_sales(spark, sf001),
        duck(sf001, item_week_sales_sql()),
        ["store_id", "item_id", "week_start"],
    )


def test_odd_tables_prices_and_panel(spark, odd):
    """The odd tables carry NULL prices and cells, repeated rows and repeated keys."""
    assert_same(jobs.ingest_prices(spark, odd), duck(odd, item_prices_sql()), ["store_id", "item_id", "week_start"])
    assert_same(jobs.build_weekly_panel(spark, odd), duck(odd, panel_sql()), ["dept_id", "store_id", "week_start"])
    assert_same(jobs.price_profile(spark, odd), duck(odd, PRICE_PROFILE_SQL), ["rows"])


def test_weeks_of_an_item_are_brought_together_once(spark, sf0001):
    from shelfcast.operators import pricing
    from shelfcast.plans.inputs import Inputs

    inp = Inputs(spark, sf0001)
    for found in (pricing.item_prices(inp.prices, inp.calendar), pricing.price_quality(inp.prices)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(store_id") == 1


def test_wide_rows_are_unpivoted_in_small_ranges_of_stores(spark, monkeypatch):
    from pyspark.sql import functions as F

    from shelfcast.sources import tables

    monkeypatch.setattr(tables, "LONG_ROWS", 100)
    rows = [(f"i{i:03d}", f"s{s}", 1, 2) for i in range(200) for s in range(5)]
    wide = spark.createDataFrame(rows, "item_id string, store_id string, d_1 int, d_2 int").coalesce(1)
    found = tables.spread_by_store(wide)
    assert sorted(map(tuple, found.collect())) == sorted(rows)
    task = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count_distinct("store_id").alias("stores")).collect()
    # 2,000 long rows in tasks of about 100, each with one store or two neighbours
    assert len(task) >= 15 and max(t["n"] for t in task) <= 150 and max(t["stores"] for t in task) <= 2
