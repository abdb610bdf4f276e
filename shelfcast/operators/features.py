"""Model features on the panel: calendar parts, lags, rolling means, promotion lags, log copies.

Lags and windows count rows of a series, not calendar weeks; gaps are not filled. Every window
shares one partitioning (dept_id, store_id) and ordering, so Spark evaluates them in a single
Window operator after a single shuffle. A row only looks backwards, so a later week never changes
an earlier row's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import iso_parts, log1p_safe
from shelfcast.operators.panel import PANEL_COLUMNS

SERIES_KEYS = ["dept_id", "store_id"]
DEFAULT_LAGS = (1, 2, 4)
DEFAULT_WINDOWS = (4, 12)

NUMERIC_INPUTS = [
    "month",
    "week_of_year",
    "quarter",
    "is_q4",
    "promo_share",
    "mean_discount_depth",
    "sales_weighted_discount_depth",
    "promo_share_lag1",
    "discount_depth_lag1",
    "has_event_days",
    "snap_days_in_week",
    "n_items_priced",
    "log_unit_sales_lag1",
    "log_unit_sales_lag2",
    "log_unit_sales_lag4",
    "log_unit_sales_roll4",
    "log_unit_sales_roll12",
]
CATEGORICAL_INPUTS = ["dept_id", "store_id", "state_id"]
TARGET = "log_unit_sales"


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy("week_start")


def feature_columns(lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> list[str]:
    cols = PANEL_COLUMNS + ["year", "month", "week_of_year", "quarter", "is_q4"]
    cols += [f"unit_sales_lag{k}" for k in lags] + [f"unit_sales_roll{n}" for n in windows]
    cols += ["promo_share_lag1", "discount_depth_lag1", "log_unit_sales"]
    cols += [f"log_unit_sales_lag{k}" for k in lags] + [f"log_unit_sales_roll{n}" for n in windows]
    return cols


def add_features(panel: DataFrame, lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> DataFrame:
    """All feature columns, before incomplete rows are dropped."""
    w = series_window()
    y = F.col("unit_sales")
    new = dict(iso_parts("week_start"))
    for k in lags:
        new[f"unit_sales_lag{k}"] = F.lag(y, k).over(w)
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        new[f"unit_sales_roll{n}"] = F.when(
            F.count(y).over(frame) >= max(2, n // 2), F.avg(y).over(frame)
        )
    new["promo_share_lag1"] = F.lag("promo_share", 1).over(w)
    new["discount_depth_lag1"] = F.lag("sales_weighted_discount_depth", 1).over(w)
    out = panel.withColumns(new)
    logs = {"log_unit_sales": log1p_safe(y)}
    for c in [f"unit_sales_lag{k}" for k in lags] + [f"unit_sales_roll{n}" for n in windows]:
        logs[f"log_{c}"] = log1p_safe(F.col(c))
    return out.withColumns(logs).select(*feature_columns(lags, windows))


def feature_table(panel: DataFrame, lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Features with every incomplete row dropped."""
    return add_features(panel, lags, windows).dropna(how="any")


def feature_table_sql(panel_sql: str, complete: bool = True) -> str:
    """DuckDB SQL of the feature table over a panel query."""
    cols = feature_columns()
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols) if complete else "TRUE"
    w = "PARTITION BY dept_id, store_id ORDER BY week_start"
    return f"""
WITH p AS ({panel_sql}),
f AS (SELECT p.*,
        CAST(year(week_start) AS INTEGER) AS year, CAST(month(week_start) AS INTEGER) AS month,
        CAST(weekofyear(week_start) AS INTEGER) AS week_of_year,
        CAST(quarter(week_start) AS INTEGER) AS quarter,
        CAST(CASE WHEN quarter(week_start) = 4 THEN 1 ELSE 0 END AS INTEGER) AS is_q4,
        lag(unit_sales, 1) OVER ({w}) AS unit_sales_lag1,
        lag(unit_sales, 2) OVER ({w}) AS unit_sales_lag2,
        lag(unit_sales, 4) OVER ({w}) AS unit_sales_lag4,
        CASE WHEN count(unit_sales) OVER ({w} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) >= 2
             THEN avg(unit_sales) OVER ({w} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS unit_sales_roll4,
        CASE WHEN count(unit_sales) OVER ({w} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) >= 6
             THEN avg(unit_sales) OVER ({w} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS unit_sales_roll12,
        lag(promo_share, 1) OVER ({w}) AS promo_share_lag1,
        lag(sales_weighted_discount_depth, 1) OVER ({w}) AS discount_depth_lag1
      FROM p),
g AS (SELECT *,
        CASE WHEN unit_sales > -1 THEN ln(1 + unit_sales) END AS log_unit_sales,
        CASE WHEN unit_sales_lag1 > -1 THEN ln(1 + unit_sales_lag1) END AS log_unit_sales_lag1,
        CASE WHEN unit_sales_lag2 > -1 THEN ln(1 + unit_sales_lag2) END AS log_unit_sales_lag2,
        CASE WHEN unit_sales_lag4 > -1 THEN ln(1 + unit_sales_lag4) END AS log_unit_sales_lag4,
        CASE WHEN unit_sales_roll4 > -1 THEN ln(1 + unit_sales_roll4) END AS log_unit_sales_roll4,
        CASE WHEN unit_sales_roll12 > -1 THEN ln(1 + unit_sales_roll12) END AS log_unit_sales_roll12
      FROM f)
SELECT {', '.join(cols)} FROM g WHERE {where}
"""
