"""Price operators: cleaning, fiscal-to-Tuesday week mapping, regular price and promotions.

A promotion is a discount strictly deeper than `threshold` against the regular price, the median
of up to `window` previous weekly prices of the same store and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip_low, join_one_row, safe_div
from shelfcast.operators.calendar import enrich_calendar

DEFAULT_THRESHOLD = 0.05
DEFAULT_WINDOW = 4
FISCAL_MAPS = ("one_per_week", "fanout")


def by_series(prices: DataFrame) -> DataFrame:
    """The rows with all weeks of a store's item in one partition.

    Grouping by week and the windows over weeks need no other shuffle then. Few keys repeat, so that
    grouping before a shuffle would hardly shrink it.
    """
    return prices.select("store_id", "item_id", "wm_yr_wk", "sell_price").repartition("store_id", "item_id")


def clean_prices(prices: DataFrame) -> DataFrame:
    """One price per store, item and fiscal week: NULL prices dropped, the lowest of several kept.

    Exact repeats collapse in the same group-by, so no separate distinct is needed.
    """
    return (
        by_series(prices.where(F.col("sell_price").isNotNull()))
        .groupBy("store_id", "item_id", "wm_yr_wk")
        .agg(F.min("sell_price").alias("sell_price"))
    )


def price_quality(prices: DataFrame) -> DataFrame:
    """One row: rows, repeated rows, NULL prices and store-item-weeks with conflicting prices."""
    keyed = _per_key(prices)
    return keyed.agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum("n_null").alias("null_prices"),
        F.count_if(F.col("n_prices") > 1).alias("conflicting_keys"),
    )


def _per_key(prices: DataFrame) -> DataFrame:
    """Per store, item and fiscal week: rows, distinct prices, NULL prices and distinct rows.

    Rows of one key differ only in their price, so its distinct rows are its distinct non-NULL
    prices plus one if any price is NULL; exact repeats need no separate distinct pass.
    """
    return by_series(prices).groupBy("store_id", "item_id", "wm_yr_wk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("sell_price").alias("n_prices"),
        F.count_if(F.col("sell_price").isNull()).alias("n_null"),
    ).withColumn("distinct_rows", F.col("n_prices") + (F.col("n_null") > 0).cast("long"))


def fiscal_week_map(cal: DataFrame, fiscal_map: str = "one_per_week") -> DataFrame:
    """(wm_yr_wk, week_start) pairs used to place fiscal-week prices in Tuesday weeks.

    one_per_week: each week_start takes the smallest fiscal week among its days.
    fanout: every distinct pair of the calendar, so a fiscal week touching two Tuesday weeks
    lands in both (the legacy behaviour, which double counts).
    The result is bounded by the calendar's size, so it is broadcast.
    """
    if fiscal_map not in FISCAL_MAPS:
        raise ValueError(f"fiscal_map must be one of {FISCAL_MAPS}")
    e = enrich_calendar(cal).where(F.col("wm_yr_wk").isNotNull())
    if fiscal_map == "one_per_week":
        return e.groupBy("week_start").agg(F.min("wm_yr_wk").alias("wm_yr_wk"))
    return e.select("wm_yr_wk", "week_start").distinct()


def _previous_sorted(w: Window, window: int, price: Column) -> Column:
    """The up to `window` previous prices, NULLs removed, in ascending order."""
    prev = F.filter(F.array(*[F.lag(price, k).over(w) for k in range(1, window + 1)]), lambda x: x.isNotNull())
    return F.array_sort(prev)


def _median_of_sorted(srt: Column, own: Column) -> Column:
    """Median of a sorted array (midpoint of the middle two when even); `own` when it is empty."""
    n = F.size(srt)
    odd = F.element_at(srt, ((n + 1) / 2).cast("int"))
    even = (F.element_at(srt, (n / 2).cast("int")) + F.element_at(srt, (n / 2 + 1).cast("int"))) / 2
    return F.when(n == 0, own).when(n % 2 == 1, odd).otherwise(even)


def item_prices(
    prices: DataFrame,
    cal: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    window: int = DEFAULT_WINDOW,
    fiscal_map: str = "one_per_week",
) -> DataFrame:
    """Weekly item prices with regular price, discount depth and the promotion flag.

    The rolling median is computed from `window` lags inside one window partitioned by store and
    item, so it stays in generated code instead of running a percentile per frame.
    """
    fmap = F.broadcast(fiscal_week_map(cal, fiscal_map))
    placed = clean_prices(prices).join(fmap, "wm_yr_wk")
    order = ["week_start"] if fiscal_map == "one_per_week" else ["week_start", "wm_yr_wk"]
    w = Window.partitionBy("store_id", "item_id").orderBy(*order)
    depth = clip_low(safe_div(F.col("regular_price") - F.col("sell_price"), F.col("regular_price")))
    # The sorted lags are one column, so the window computes each lag once and the median reads it.
    return (
        placed.withColumn("_prev", _previous_sorted(w, window, F.col("sell_price")))
        .withColumn("regular_price", _median_of_sorted(F.col("_prev"), F.col("sell_price")))
        .withColumn("discount_depth", depth)
        .select(
            "store_id",
            "item_id",
            "week_start",
            "wm_yr_wk",
            "sell_price",
            "regular_price",
            "discount_depth",
            F.coalesce((F.col("discount_depth") > threshold).cast("int"), F.lit(0)).alias(
                "is_promotion"
            ),
        )
    )


def price_profile(prices: DataFrame, priced: DataFrame) -> DataFrame:
    """One row profiling the raw price rows, with the promotion share of the cleaned item-weeks."""
    p = F.col("sell_price")
    raw = prices.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("null_prices"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("wm_yr_wk").alias("weeks"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.percentile(p, 0.5).alias("median_price"),
    )
    distinct_rows = _per_key(prices).agg(F.sum("distinct_rows").alias("distinct_rows"))
    share = priced.agg(F.avg("is_promotion").cast("double").alias("promo_share"))
    return join_one_row(join_one_row(raw, distinct_rows), share).select(
        "rows",
        "distinct_rows",
        "null_prices",
        "items",
        "stores",
        "weeks",
        "min_price",
        "max_price",
        "median_price",
        "promo_share",
    )


def item_prices_sql(fiscal_map: str = "one_per_week", threshold: float = DEFAULT_THRESHOLD) -> str:
    """DuckDB SQL of item_prices over the `prices` and `calendar` views."""
    from shelfcast.operators.calendar import ENRICHED_CALENDAR_SQL

    if fiscal_map == "one_per_week":
        fmap = "SELECT week_start, min(wm_yr_wk) AS wm_yr_wk FROM cal WHERE wm_yr_wk IS NOT NULL GROUP BY week_start"
        order = "week_start"
    else:
        fmap = "SELECT DISTINCT wm_yr_wk, week_start FROM cal WHERE wm_yr_wk IS NOT NULL"
        order = "week_start, wm_yr_wk"
    return f"""
WITH cal AS ({ENRICHED_CALENDAR_SQL}),
fmap AS ({fmap}),
pclean AS (SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS sell_price FROM prices
           WHERE sell_price IS NOT NULL GROUP BY store_id, item_id, wm_yr_wk),
placed AS (SELECT p.store_id, p.item_id, f.week_start, p.wm_yr_wk, p.sell_price
           FROM pclean p JOIN fmap f ON p.wm_yr_wk = f.wm_yr_wk),
reg AS (SELECT *, coalesce(quantile_cont(sell_price, 0.5) OVER (PARTITION BY store_id, item_id
                ORDER BY {order} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), sell_price) AS regular_price
        FROM placed),
dep AS (SELECT *, (regular_price - sell_price) / nullif(regular_price, 0) AS raw_depth FROM reg)
SELECT store_id, item_id, week_start, wm_yr_wk, sell_price, regular_price,
       CASE WHEN raw_depth < 0 THEN 0.0 ELSE raw_depth END AS discount_depth,
       CAST(CASE WHEN raw_depth > {threshold} THEN 1 ELSE 0 END AS INTEGER) AS is_promotion
FROM dep
"""


PRICE_PROFILE_SQL = f"""
WITH ip AS ({item_prices_sql()})
SELECT CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM prices)) AS distinct_rows,
       CAST(count(*) FILTER (WHERE sell_price IS NULL) AS BIGINT) AS null_prices,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(count(DISTINCT wm_yr_wk) AS BIGINT) AS weeks,
       min(sell_price) AS min_price, max(sell_price) AS max_price,
       quantile_cont(sell_price, 0.5) AS median_price,
       (SELECT avg(is_promotion) FROM ip) AS promo_share
FROM prices
"""

PRICE_QUALITY_SQL = """
WITH k AS (SELECT store_id, item_id, wm_yr_wk, count(*) AS n, count(DISTINCT sell_price) AS n_prices,
                  count(*) FILTER (WHERE sell_price IS NULL) AS n_null FROM prices GROUP BY 1, 2, 3)
SELECT CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prices)) AS BIGINT) AS repeated_rows,
       CAST(sum(n_null) AS BIGINT) AS null_prices,
       CAST(count(*) FILTER (WHERE n_prices > 1) AS BIGINT) AS conflicting_keys
FROM k
"""
