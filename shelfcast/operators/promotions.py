"""What promotions hide or displace at item level: empty shelves, and sales taken from neighbours.

Both reports read weekly item sales with their prices and order them within one item and store, a
partition bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_div

#: Rows whose mean sales count as usual.
USUAL_ROWS = 4


def suspected_stockouts(item_weeks: DataFrame) -> DataFrame:
    """Spells of consecutive priced weeks in which an item on promotion sold nothing in a store.

    Weeks without a price are no rows here and end a spell, as do sales. At least one week of a spell
    is on promotion, and the item has sold in the store before. usual_units is the mean of the up to
    four rows before the spell, and lost_units that many for each of its weeks.
    """
    rows = item_weeks.where(F.col("is_promotion").isNotNull()).withColumn("sales", F.coalesce("sales", F.lit(0.0)))
    series = Window.partitionBy("store_id", "item_id").orderBy("week_start")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    empty = F.col("sales") == 0
    follows = F.lag(empty).over(series) & (F.date_diff("week_start", F.lag("week_start").over(series)) == 7)
    marked = rows.withColumns(
        {
            "starts": empty & ~F.coalesce(follows, F.lit(False)),
            "usual": F.avg("sales").over(series.rowsBetween(-USUAL_ROWS, -1)),
            "sold_before": F.coalesce(F.max(F.col("sales") > 0).over(before), F.lit(False)),
        }
    )
    spells = marked.withColumn("spell", F.count_if("starts").over(series)).where(empty)
    found = spells.groupBy("store_id", "item_id", "dept_id", "spell").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("is_promotion") == 1).alias("promo_weeks"),
        F.max(F.when(F.col("starts"), F.col("usual"))).alias("usual_units"),
        F.bool_or(F.col("starts") & F.col("sold_before")).alias("launched"),
    )
    return found.where("promo_weeks > 0 and launched").withColumn("lost_units", F.col("usual_units") * F.col("weeks")).drop("spell", "launched")


def promo_cannibalisation(item_weeks: DataFrame, kept_items: DataFrame) -> DataFrame:
    """Per department and week, sales of unpromoted items beside promoted ones, against their usual sales.

    An item's usual sales are the mean of its up to four latest earlier rows without promotion in the same
    store. Rows without an earlier one are left out. Season is not taken out.
    """
    rows = item_weeks.where(F.col("is_promotion").isNotNull()).join(kept_items.select("item_id"), "item_id", "left_semi")
    shelf = ["dept_id", "store_id", "week_start"]
    promoted = rows.where("is_promotion = 1").select(*shelf).distinct()
    earlier = Window.partitionBy("store_id", "item_id").orderBy("week_start").rowsBetween(-USUAL_ROWS, -1)
    regular = rows.where("is_promotion = 0").withColumn("usual", F.avg("sales").over(earlier)).where("usual is not null")
    found = regular.join(promoted, shelf, "left_semi").groupBy("dept_id", "week_start").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sales").alias("units"), F.sum("usual").alias("usual_units")
    )
    change = F.col("units") - F.col("usual_units")
    return found.withColumns({"change_units": change, "change_pct": 100 * safe_div(change, F.col("usual_units"))})


#: The same results from weekly item sales ({items}) and items with full history ({kept}).
SUSPECTED_STOCKOUTS_SQL = """
WITH r AS (SELECT *, coalesce(sales, 0) AS s FROM ({items}) WHERE is_promotion IS NOT NULL),
m AS (SELECT *, row_number() OVER w AS pos,
             avg(s) OVER (PARTITION BY store_id, item_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual,
             count(*) FILTER (WHERE s > 0) OVER w AS sold
      FROM r WINDOW w AS (PARTITION BY store_id, item_id ORDER BY week_start)),
z AS (SELECT *, CAST(week_start AS DATE) - CAST(7 * row_number() OVER (PARTITION BY store_id, item_id ORDER BY week_start) AS INTEGER) AS week_island,
             pos - row_number() OVER (PARTITION BY store_id, item_id ORDER BY week_start) AS row_island
      FROM m WHERE s = 0)
SELECT store_id, item_id, dept_id, CAST(min(week_start) AS DATE) AS first_week, CAST(max(week_start) AS DATE) AS last_week,
       count(*) AS weeks, count(*) FILTER (WHERE is_promotion = 1) AS promo_weeks,
       arg_min(usual, week_start) AS usual_units, arg_min(usual, week_start) * count(*) AS lost_units
FROM z GROUP BY store_id, item_id, dept_id, week_island, row_island
HAVING count(*) FILTER (WHERE is_promotion = 1) > 0 AND min(sold) > 0
"""

PROMO_CANNIBALISATION_SQL = """
WITH r AS (SELECT i.* FROM ({items}) i WHERE is_promotion IS NOT NULL AND item_id IN (SELECT item_id FROM ({kept}))),
p AS (SELECT r.*, (SELECT list_avg(list(s)) FROM (SELECT e.sales AS s FROM r e WHERE e.store_id = r.store_id AND e.item_id = r.item_id
             AND e.is_promotion = 0 AND e.week_start < r.week_start ORDER BY e.week_start DESC LIMIT 4)) AS usual
      FROM r WHERE is_promotion = 0
        AND EXISTS (SELECT 1 FROM r o WHERE o.dept_id = r.dept_id AND o.store_id = r.store_id AND o.week_start = r.week_start AND o.is_promotion = 1))
SELECT dept_id, week_start, count(*) AS items, sum(sales) AS units, sum(usual) AS usual_units, sum(sales) - sum(usual) AS change_units,
       CASE WHEN sum(usual) <> 0 THEN 100 * (sum(sales) - sum(usual)) / sum(usual) END AS change_pct
FROM p WHERE usual IS NOT NULL GROUP BY dept_id, week_start
"""
