"""Column expressions: week floors, safe arithmetic, calendar parts and promotion buckets.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weeks of analysis run Tuesday to Monday (a pandas "W-MON" week ends on Monday).
DEFAULT_WEEK_START_DAY = "TUE"


def week_start(date_col: Column | str, day: str = DEFAULT_WEEK_START_DAY) -> Column:
    """The `day` (e.g. 'TUE') on or before the date: next_day gives the one strictly after."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(F.next_day(c, day), 7)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(num, den)


def clip_low(c: Column, low: float = 0.0) -> Column:
    """max(c, low) that keeps NULL as NULL (greatest() would turn NULL into `low`)."""
    return F.when(c < F.lit(low), F.lit(low)).otherwise(c)


def log1p_safe(c: Column) -> Column:
    """ln(1 + x), NULL when x <= -1 or x is NULL."""
    return F.when(c > F.lit(-1.0), F.log1p(c))


def iso_parts(date_col: Column | str) -> dict[str, Column]:
    """Calendar parts of a date: year, month, ISO week of year, quarter and a Q4 flag."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    q = F.quarter(c)
    return {
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "week_of_year": F.weekofyear(c).cast("int"),
        "quarter": q.cast("int"),
        "is_q4": (q == 4).cast("int"),
    }


# Promotion-share buckets in order: the label of each bucket and its upper bound (exclusive).
PROMO_BUCKETS = [
    (0, "0 (no promo)"),
    (1, "0–1%"),
    (2, "1–3%"),
    (3, "3–5%"),
    (4, "5%+"),
]


def promo_bucket_order(share: Column) -> Column:
    """0 if share = 0, 1 below 0.01, 2 below 0.03, 3 below 0.05, else 4; NULL stays NULL."""
    return (
        F.when(share.isNull(), F.lit(None).cast("int"))
        .when(share == 0, 0)
        .when(share < 0.01, 1)
        .when(share < 0.03, 2)
        .when(share < 0.05, 3)
        .otherwise(4)
    )


def promo_bucket_label(order: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, label in reversed(PROMO_BUCKETS):
        expr = F.when(order == k, F.lit(label)).otherwise(expr)
    return expr


def join_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place the columns of two one-row aggregates side by side (a join on a constant key)."""
    k = "__one_row"
    return left.withColumn(k, F.lit(1)).join(right.withColumn(k, F.lit(1)), k).drop(k)
