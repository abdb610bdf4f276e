"""The department x store x week panel: item-week sales joined to prices and rolled up.

Plan shape (default mode): stored item-weeks -> semi join to kept items -> join to stored item
prices on (store, item, week) -> one aggregate per panel cell -> broadcast join of the weekly
calendar. The item-week grain is unique, so distinct item counts are plain counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip_low, safe_div
from shelfcast.operators.calendar import SNAP_STATES, weekly_calendar
from shelfcast.operators.sales import DEFAULT_HISTORY_CUTOFF, full_history_items

PANEL_KEYS = ["dept_id", "cat_id", "store_id", "state_id", "week_start"]

PANEL_COLUMNS = [
    "dept_id",
    "cat_id",
    "store_id",
    "state_id",
    "week_start",
    "unit_sales",
    "revenue",
    "n_items_priced",
    "n_items_on_promo",
    "promo_share",
    "mean_discount_depth",
    "mean_sell_price",
    "sales_weighted_discount_depth",
    "has_event_days",
    "snap_days_in_week",
]


def item_week_sales(item_weeks: DataFrame, priced: DataFrame) -> DataFrame:
    """Item-week sales with the week's price where there is one (left join), and revenue."""
    p = priced.select("store_id", "item_id", "week_start", "sell_price", "discount_depth", "is_promotion")
    return item_weeks.join(p, ["store_id", "item_id", "week_start"], "left").select(
        "store_id",
        "item_id",
        "dept_id",
        "week_start",
        "sales",
        "n_days",
        "sell_price",
        "discount_depth",
        "is_promotion",
        (F.col("sales") * F.col("sell_price")).alias("revenue"),
    )


def rollup_panel(priced_weeks: DataFrame, fanout: bool = False) -> DataFrame:
    """Aggregate priced item-weeks (or item-week x price pairs in fanout mode) to panel cells."""
    w = clip_low(F.col("sales"))
    rows = priced_weeks.select(
        *PANEL_KEYS,
        "item_id",
        "sales",
        (F.col("sales") * F.col("sell_price")).alias("rev"),
        "is_promotion",
        "discount_depth",
        "sell_price",
        (w * F.col("discount_depth")).alias("wd"),
        w.alias("w"),
    )
    if fanout:
        # Pairs of one item-week share its join partitioning: fold them per item-week first, so
        # the panel aggregate counts items with a plain count instead of a distinct count.
        rows = rows.groupBy(*PANEL_KEYS, "item_id").agg(
            F.sum("sales").alias("sales"),
            F.sum("rev").alias("rev"),
            F.sum("is_promotion").alias("is_promotion"),
            F.sum("discount_depth").alias("discount_depth"),
            F.sum("sell_price").alias("sell_price"),
            F.sum("wd").alias("wd"),
            F.sum("w").alias("w"),
            F.count(F.lit(1)).alias("pairs"),
        )
        pairs = F.sum("pairs")
    else:
        rows = rows.withColumn("pairs", F.lit(1))
        pairs = F.count(F.lit(1))
    return rows.groupBy(*PANEL_KEYS).agg(
        F.sum("sales").alias("unit_sales"),
        F.sum("rev").alias("revenue"),
        F.count(F.lit(1)).alias("n_items_priced"),
        F.sum("is_promotion").cast("long").alias("n_items_on_promo"),
        (F.sum("discount_depth") / pairs).alias("mean_discount_depth"),
        (F.sum("sell_price") / pairs).alias("mean_sell_price"),
        safe_div(F.sum("wd"), F.sum("w")).alias("sales_weighted_discount_depth"),
    )


def attach_calendar(cells: DataFrame, cal: DataFrame) -> DataFrame:
    """Add event days and the row's own state's snap days (NULL for states without a column).

    The weekly calendar has one row per week of a size-checked calendar, so it is broadcast.
    """
    wk = F.broadcast(weekly_calendar(cal))
    snap = F.lit(None).cast("long")
    for s in reversed(SNAP_STATES):
        snap = F.when(F.col("state_id") == s, F.col(f"snap_{s.lower()}_days")).otherwise(snap)
    return cells.join(wk, "week_start", "left").select(
        "dept_id",
        "cat_id",
        "store_id",
        "state_id",
        "week_start",
        "unit_sales",
        "revenue",
        "n_items_priced",
        "n_items_on_promo",
        safe_div(F.col("n_items_on_promo").cast("double"), F.col("n_items_priced").cast("double")).alias(
            "promo_share"
        ),
        "mean_discount_depth",
        "mean_sell_price",
        "sales_weighted_discount_depth",
        F.coalesce(F.col("has_event_days"), F.lit(0)).cast("long").alias("has_event_days"),
        snap.alias("snap_days_in_week"),
    )


def build_panel(
    item_weeks: DataFrame,
    priced: DataFrame,
    cal: DataFrame,
    cutoff: datetime.date = DEFAULT_HISTORY_CUTOFF,
    fanout: bool = False,
    keep: DataFrame | None = None,
) -> DataFrame:
    """The panel from item-week sales (weekly_cells) and item prices (item_prices).

    Items without sales before `cutoff` in any store are left out in every store; item-weeks
    without a price drop. The kept-item list is one row per item: AQE broadcasts it when its
    measured size is small and falls back to a shuffled semi join otherwise.
    """
    if keep is None:
        keep = full_history_items(item_weeks, cutoff).select("item_id")
    weeks = item_weeks.join(keep, "item_id", "left_semi")
    p = priced.select("store_id", "item_id", "week_start", "sell_price", "discount_depth", "is_promotion")
    joined = weeks.join(p, ["store_id", "item_id", "week_start"])
    cells = rollup_panel(joined, fanout=fanout)
    return attach_calendar(cells, cal).select(*PANEL_COLUMNS)


def unknown_snap_series(panel: DataFrame) -> DataFrame:
    """Series whose state has no snap column, reported by the panel job."""
    return (
        panel.where(~F.col("state_id").isin(*SNAP_STATES))
        .groupBy("dept_id", "store_id", "state_id")
        .agg(F.count(F.lit(1)).alias("weeks"))
    )


def panel_sql(fiscal_map: str = "one_per_week", long_sql: str | None = None) -> str:
    """DuckDB SQL of the panel over the `sales_wide`, `prices` and `calendar` views."""
    from shelfcast.operators.calendar import ENRICHED_CALENDAR_SQL, WEEKLY_CALENDAR_SQL
    from shelfcast.operators.pricing import item_prices_sql
    from shelfcast.operators.sales import SALES_LONG_SQL

    return f"""
WITH cal AS ({ENRICHED_CALENDAR_SQL}),
long AS ({long_sql or SALES_LONG_SQL}),
keep AS (SELECT DISTINCT item_id FROM long WHERE sales > 0 AND date < DATE '2013-01-01'),
iw AS (SELECT l.store_id, l.item_id, l.dept_id, l.cat_id, l.state_id, c.week_start,
              sum(l.sales) AS sales
       FROM long l JOIN cal c ON l.d = c.d
       WHERE l.item_id IN (SELECT item_id FROM keep)
       GROUP BY l.store_id, l.item_id, l.dept_id, l.cat_id, l.state_id, c.week_start),
ip AS ({item_prices_sql(fiscal_map)}),
j AS (SELECT iw.*, ip.sell_price, ip.discount_depth, ip.is_promotion,
             CASE WHEN iw.sales < 0 THEN 0.0 ELSE iw.sales END AS w
      FROM iw JOIN ip USING (store_id, item_id, week_start)),
cells AS (SELECT dept_id, cat_id, store_id, state_id, week_start,
                 sum(sales) AS unit_sales, sum(sales * sell_price) AS revenue,
                 CAST(count(DISTINCT item_id) AS BIGINT) AS n_items_priced,
                 CAST(sum(is_promotion) AS BIGINT) AS n_items_on_promo,
                 avg(discount_depth) AS mean_discount_depth, avg(sell_price) AS mean_sell_price,
                 sum(w * discount_depth) / nullif(sum(w), 0) AS sales_weighted_discount_depth
          FROM j GROUP BY dept_id, cat_id, store_id, state_id, week_start),
wk AS ({WEEKLY_CALENDAR_SQL})
SELECT c.dept_id, c.cat_id, c.store_id, c.state_id, c.week_start, c.unit_sales, c.revenue,
       c.n_items_priced, c.n_items_on_promo,
       CAST(c.n_items_on_promo AS DOUBLE) / c.n_items_priced AS promo_share,
       c.mean_discount_depth, c.mean_sell_price, c.sales_weighted_discount_depth,
       CAST(coalesce(wk.has_event_days, 0) AS BIGINT) AS has_event_days,
       CAST(CASE c.state_id WHEN 'CA' THEN wk.snap_ca_days WHEN 'TX' THEN wk.snap_tx_days
                 WHEN 'WI' THEN wk.snap_wi_days END AS BIGINT) AS snap_days_in_week
FROM cells c LEFT JOIN wk USING (week_start)
"""


def item_week_sales_sql() -> str:
    """DuckDB SQL of item_week_sales (no item filter)."""
    from shelfcast.operators.calendar import ENRICHED_CALENDAR_SQL
    from shelfcast.operators.pricing import item_prices_sql
    from shelfcast.operators.sales import SALES_LONG_SQL

    return f"""
WITH cal AS ({ENRICHED_CALENDAR_SQL}),
long AS ({SALES_LONG_SQL}),
iw AS (SELECT l.store_id, l.item_id, l.dept_id, c.week_start, sum(l.sales) AS sales,
              CAST(count(*) AS BIGINT) AS n_days
       FROM long l JOIN cal c ON l.d = c.d
       GROUP BY l.store_id, l.item_id, l.dept_id, c.week_start),
ip AS ({item_prices_sql()})
SELECT iw.store_id, iw.item_id, iw.dept_id, iw.week_start, iw.sales, iw.n_days,
       ip.sell_price, ip.discount_depth, ip.is_promotion, iw.sales * ip.sell_price AS revenue
FROM iw LEFT JOIN ip USING (store_id, item_id, week_start)
"""

UNKNOWN_SNAP_SQL = """
WITH panel AS ({panel})
SELECT dept_id, store_id, state_id, CAST(count(*) AS BIGINT) AS weeks FROM panel
WHERE state_id NOT IN ('CA', 'TX', 'WI') GROUP BY 1, 2, 3
"""
