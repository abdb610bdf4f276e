"""Rolling-origin backtest of the simple benchmarks, and item-level promotion lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_div

HORIZONS = (1, 2, 3, 4)


def rolling_origin_backtest(panel: DataFrame, n_origins: int = 12, horizons=HORIZONS) -> DataFrame:
    """MAE and RMSE of 'last' and 'mean4' forecasts at each horizon from every recent origin.

    Origins are the n_origins latest distinct weeks except the very latest (a table of at most
    n_origins rows, broadcast). Targets and predictions come from one window per series.
    """
    weeks = panel.select("week_start").distinct()
    ranked = weeks.withColumn("r", F.row_number().over(Window.orderBy(F.col("week_start").desc())))
    origins = ranked.where((F.col("r") >= 2) & (F.col("r") <= n_origins + 1)).select("week_start")
    w = Window.partitionBy("dept_id", "store_id").orderBy("week_start")
    y = F.col("unit_sales")
    frame = w.rowsBetween(-3, 0)
    rows = panel.select(
        "dept_id",
        "store_id",
        "week_start",
        y.alias("y"),
        F.when(F.count(F.lit(1)).over(frame) == 4, F.avg(y).over(frame)).alias("mean4"),
        *[F.lead(y, h).over(w).alias(f"t{h}") for h in horizons],
    ).join(F.broadcast(origins), "week_start")
    pairs = F.array(
        *[
            F.struct(F.lit(m).alias("method"), F.lit(h).alias("horizon"), F.col(pred).alias("pred"), F.col(f"t{h}").alias("target"))
            for m, pred in (("last", "y"), ("mean4", "mean4"))
            for h in horizons
        ]
    )
    scored = rows.select(F.inline(pairs)).where(F.col("pred").isNotNull() & F.col("target").isNotNull())
    e = F.col("target") - F.col("pred")
    return scored.groupBy("method", F.col("horizon").cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")
    )


def item_promo_lift(item_weeks: DataFrame, kept_items: DataFrame) -> DataFrame:
    """Per department: item-weeks on promotion and not, their mean sales and the percent lift."""
    x = item_weeks.where(F.col("is_promotion").isNotNull()).join(kept_items.select("item_id"), "item_id", "left_semi")
    promo = F.col("is_promotion") == 1
    out = x.groupBy("dept_id").agg(
        F.count_if(promo).alias("weeks_promo"),
        F.count_if(~promo).alias("weeks_regular"),
        F.avg(F.when(promo, F.col("sales"))).alias("mean_promo"),
        F.avg(F.when(~promo, F.col("sales"))).alias("mean_regular"),
    )
    return out.withColumn("lift_pct", (safe_div(F.col("mean_promo"), F.col("mean_regular")) - 1) * 100)


def backtest_sql(panel_sql: str) -> str:
    return f"""
WITH p AS ({panel_sql}),
o AS (SELECT week_start FROM (SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS r
                              FROM (SELECT DISTINCT week_start FROM p)) WHERE r BETWEEN 2 AND 13),
w AS (SELECT *, unit_sales AS y,
             CASE WHEN count(*) OVER (PARTITION BY dept_id, store_id ORDER BY week_start
                                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) = 4
                  THEN avg(unit_sales) OVER (PARTITION BY dept_id, store_id ORDER BY week_start
                                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS mean4,
             lead(unit_sales, 1) OVER (PARTITION BY dept_id, store_id ORDER BY week_start) AS t1,
             lead(unit_sales, 2) OVER (PARTITION BY dept_id, store_id ORDER BY week_start) AS t2,
             lead(unit_sales, 3) OVER (PARTITION BY dept_id, store_id ORDER BY week_start) AS t3,
             lead(unit_sales, 4) OVER (PARTITION BY dept_id, store_id ORDER BY week_start) AS t4
      FROM p),
r AS (SELECT w.* FROM w JOIN o USING (week_start)),
s AS ({' UNION ALL '.join(f"SELECT '{m}' AS method, {h} AS horizon, {pr} AS pred, t{h} AS target FROM r" for m, pr in (('last', 'y'), ('mean4', 'mean4')) for h in HORIZONS)})
SELECT method, CAST(horizon AS INTEGER) AS horizon, CAST(count(*) AS BIGINT) AS n,
       avg(abs(target - pred)) AS mae, sqrt(avg((target - pred) * (target - pred))) AS rmse
FROM s WHERE pred IS NOT NULL AND target IS NOT NULL GROUP BY method, horizon
"""


def item_promo_lift_sql(item_week_sales_sql: str, full_history_sql: str) -> str:
    return f"""
WITH x AS (SELECT * FROM ({item_week_sales_sql}) WHERE is_promotion IS NOT NULL
           AND item_id IN (SELECT item_id FROM ({full_history_sql}))),
g AS (SELECT dept_id, CAST(count(*) FILTER (WHERE is_promotion = 1) AS BIGINT) AS weeks_promo,
             CAST(count(*) FILTER (WHERE is_promotion = 0) AS BIGINT) AS weeks_regular,
             avg(sales) FILTER (WHERE is_promotion = 1) AS mean_promo,
             avg(sales) FILTER (WHERE is_promotion = 0) AS mean_regular
      FROM x GROUP BY dept_id)
SELECT *, (mean_promo / nullif(mean_regular, 0) - 1) * 100 AS lift_pct FROM g
"""
