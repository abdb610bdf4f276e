"""Sales operators: wide-to-long, wide-to-weekly and the item history filter.

The wide file has one column per day. Every operator here is a narrow projection of each wide
row: days are placed in their dates and weeks when the plan is built (the day columns are the
file's schema), so no join or shuffle touches the day-level data. Summing days to weeks inside
the row before any row is generated emits 7x fewer rows than exploding days first.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import day_columns

ID_COLUMNS = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]

DEFAULT_HISTORY_CUTOFF = datetime.date(2013, 1, 1)


def assert_unique(df: DataFrame, cols: list[str], what: str) -> None:
    """Raise if a combination of `cols` repeats."""
    dup = df.groupBy(*cols).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats {', '.join(f'{c}={dup[0][c]}' for c in cols)}")


def _matched_days(wide: DataFrame, daymap: dict) -> list[str]:
    return [c for c in day_columns(wide) if c in daymap]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_sales(wide: DataFrame, daymap: dict) -> DataFrame:
    """One row per wide row and day column with a calendar date: ids, d, date, sales (double).

    Zeros, negative values and NULL cells are kept; day columns without a date are left out.
    The projection is handed to Spark as one SQL expression: building thousands of Column
    objects one by one from Python costs far more than the job itself.
    """
    cells = ", ".join(
        f"named_struct('d', '{d}', 'date', DATE'{daymap[d][0]}', 'sales', CAST({_q(d)} AS DOUBLE))"
        for d in _matched_days(wide, daymap)
    )
    return wide.selectExpr(*ID_COLUMNS, f"inline(array({cells}))")


def _week_struct(week: datetime.date, cols: list[str], daymap: dict) -> str:
    total = " + ".join(f"coalesce({_q(c)}, 0)" for c in cols)
    all_null = (
        f"coalesce({', '.join(_q(c) for c in cols)}) IS NULL" if len(cols) > 1 else f"{_q(cols[0])} IS NULL"
    )
    first = " ".join(
        f"WHEN {_q(c)} > 0 THEN DATE'{daymap[c][0]}'" for c in sorted(cols, key=lambda c: daymap[c][0])
    )
    return (
        f"named_struct('week_start', DATE'{week}', "
        f"'sales', CASE WHEN {all_null} THEN NULL ELSE CAST({total} AS DOUBLE) END, "
        f"'n_days', CAST({len(cols)} AS BIGINT), 'first_sale', CASE {first} END)"
    )


def weekly_cells(wide: DataFrame, daymap: dict) -> DataFrame:
    """One row per wide row and week with a dated day column.

    Columns: ids, week_start, sales (sum of the week's cells, negatives included, NULL cells
    adding nothing, NULL if all are NULL), n_days (dated cells, NULL or not) and first_sale (the
    week's earliest date with sales > 0). With unique (item_id, store_id) rows this is already the
    item-week table, with no shuffle.
    """
    by_week: dict[datetime.date, list[str]] = {}
    for d in _matched_days(wide, daymap):
        by_week.setdefault(daymap[d][1], []).append(d)
    weeks = ", ".join(_week_struct(w, cols, daymap) for w, cols in sorted(by_week.items()))
    return wide.selectExpr(*ID_COLUMNS, f"inline(array({weeks}))")


def full_history_items(
    item_weeks: DataFrame, cutoff: datetime.date = DEFAULT_HISTORY_CUTOFF
) -> DataFrame:
    """Items that sold more than 0 in any store on a calendar day strictly before `cutoff`.

    Input: weekly_cells. One row per such item: n_stores (distinct stores of the item) and
    first_sale_date (earliest date with sales > 0 in any store). The earliest positive day of an
    item is before the cutoff exactly when the item sold before the cutoff.
    """
    return (
        item_weeks.groupBy("item_id")
        .agg(
            F.count_distinct("store_id").alias("n_stores"),
            F.min("first_sale").alias("first_sale_date"),
        )
        .where(F.col("first_sale_date") < F.lit(cutoff))
    )


# DuckDB: the long sales table, dated through the calendar.
SALES_LONG_SQL = """
SELECT u.item_id, u.dept_id, u.cat_id, u.store_id, u.state_id, u.d, c.date,
       CAST(u.sales AS DOUBLE) AS sales
FROM (SELECT * FROM (SELECT * EXCLUDE (id) FROM sales_wide)
      UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))) u
JOIN calendar c ON u.d = c.d AND c.date IS NOT NULL
"""

FULL_HISTORY_ITEMS_SQL = f"""
WITH long AS ({SALES_LONG_SQL}),
stores AS (SELECT item_id, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores
           FROM sales_wide GROUP BY item_id),
first AS (SELECT item_id, min(date) AS first_sale_date FROM long
          WHERE sales > 0 AND date < DATE '2013-01-01' GROUP BY item_id)
SELECT f.item_id, s.n_stores, f.first_sale_date FROM first f JOIN stores s USING (item_id)
"""
