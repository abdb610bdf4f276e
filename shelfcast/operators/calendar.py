"""Calendar operators: enrichment, validation, weekly summary and profile."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import DEFAULT_WEEK_START_DAY, week_start

# A calendar is one row per day; this many rows is over 270 years, far beyond any real one, and
# bounds what is ever broadcast or read by the driver as plan metadata.
MAX_CALENDAR_DAYS = 100_000

SNAP_STATES = ["CA", "TX", "WI"]


def has_event(cal: DataFrame) -> F.Column:
    return (F.col("event_name_1").isNotNull() | F.col("event_name_2").isNotNull()).cast("int")


def enrich_calendar(cal: DataFrame, day: str = DEFAULT_WEEK_START_DAY) -> DataFrame:
    """Days with a date, plus week_start (the `day` on or before the date) and has_event 0/1."""
    return cal.where(F.col("date").isNotNull()).select(
        "date",
        "d",
        "wm_yr_wk",
        week_start("date", day).alias("week_start"),
        has_event(cal).alias("has_event"),
        "snap_CA",
        "snap_TX",
        "snap_WI",
    )


def assert_unique_dates(cal: DataFrame) -> None:
    """Raise if any date appears twice."""
    dup = cal.where(F.col("date").isNotNull()).groupBy("date").count().where("count > 1").limit(1)
    rows = dup.collect()
    if rows:
        raise ValueError(f"calendar repeats date {rows[0]['date']}")


def calendar_quality(cal: DataFrame) -> DataFrame:
    """One row of counts: days, NULL dates and snap values other than 0 or 1 per state."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("date").isNull()).alias("null_dates")]
    for s in SNAP_STATES:
        c = F.col(f"snap_{s}")
        aggs.append(F.count_if(c.isNull() | ~c.isin(0, 1)).alias(f"bad_snap_{s.lower()}"))
    return cal.agg(*aggs)


def weekly_calendar(cal: DataFrame, day: str = DEFAULT_WEEK_START_DAY) -> DataFrame:
    """Per week_start: days present, event days, each state's snap days, fiscal week range."""
    e = enrich_calendar(cal, day)
    return e.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("has_event").cast("long").alias("has_event_days"),
        F.sum("snap_CA").cast("long").alias("snap_ca_days"),
        F.sum("snap_TX").cast("long").alias("snap_tx_days"),
        F.sum("snap_WI").cast("long").alias("snap_wi_days"),
        F.min("wm_yr_wk").alias("min_wm_yr_wk"),
        F.max("wm_yr_wk").alias("max_wm_yr_wk"),
    )


def calendar_profile(cal: DataFrame) -> DataFrame:
    """One row: days, date range, event days, two-event days, snap days and missing days."""
    ev1 = F.col("event_name_1").isNotNull()
    ev2 = F.col("event_name_2").isNotNull()
    return cal.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(ev1 | ev2).alias("event_days"),
        F.count_if(ev1 & ev2).alias("two_event_days"),
        F.sum("snap_CA").cast("long").alias("snap_ca_days"),
        F.sum("snap_TX").cast("long").alias("snap_tx_days"),
        F.sum("snap_WI").cast("long").alias("snap_wi_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count_distinct("date"))
        .cast("long")
        .alias("missing_days"),
    )


def day_week_map(cal: DataFrame, day: str = DEFAULT_WEEK_START_DAY) -> dict[str, tuple]:
    """{d: (date, week_start)} for every dated calendar row.

    The day columns of the wide sales file are its schema; this map places each one in its week
    when the plan is built. The calendar is one row per day, checked against MAX_CALENDAR_DAYS.
    """
    e = enrich_calendar(cal, day).select("d", "date", "week_start").where(F.col("d").isNotNull())
    rows = e.limit(MAX_CALENDAR_DAYS + 1).collect()
    if len(rows) > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar has more than {MAX_CALENDAR_DAYS} days")
    out: dict[str, tuple[datetime.date, datetime.date]] = {}
    for r in rows:
        if r["d"] in out:
            raise ValueError(f"calendar names day column {r['d']} twice")
        out[r["d"]] = (r["date"], r["week_start"])
    return out


# DuckDB: the Tuesday on or before a date (isodow: Monday 1 .. Sunday 7).
WEEK_START_SQL = "CAST({c} - CAST((isodow({c}) + 5) % 7 AS INTEGER) AS DATE)"

ENRICHED_CALENDAR_SQL = f"""
SELECT date, d, wm_yr_wk, {WEEK_START_SQL.format(c='date')} AS week_start,
       CAST(CASE WHEN event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
         AS has_event,
       snap_CA, snap_TX, snap_WI
FROM calendar WHERE date IS NOT NULL
"""

WEEKLY_CALENDAR_SQL = f"""
SELECT week_start, CAST(count(*) AS BIGINT) AS n_days,
       CAST(sum(has_event) AS BIGINT) AS has_event_days,
       CAST(sum(snap_CA) AS BIGINT) AS snap_ca_days,
       CAST(sum(snap_TX) AS BIGINT) AS snap_tx_days,
       CAST(sum(snap_WI) AS BIGINT) AS snap_wi_days,
       min(wm_yr_wk) AS min_wm_yr_wk, max(wm_yr_wk) AS max_wm_yr_wk
FROM ({ENRICHED_CALENDAR_SQL}) GROUP BY week_start
"""

CALENDAR_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_days, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) FILTER (WHERE event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL) AS BIGINT)
         AS event_days,
       CAST(count(*) FILTER (WHERE event_name_1 IS NOT NULL AND event_name_2 IS NOT NULL) AS BIGINT)
         AS two_event_days,
       CAST(sum(snap_CA) AS BIGINT) AS snap_ca_days, CAST(sum(snap_TX) AS BIGINT) AS snap_tx_days,
       CAST(sum(snap_WI) AS BIGINT) AS snap_wi_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM calendar
"""
