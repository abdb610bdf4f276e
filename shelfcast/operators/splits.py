"""Time-ordered splits: the global holdout cutoff, expanding folds and the recent tuning window.

Cutoffs come from one-row aggregates joined back to the rows, so nothing is pulled to the driver.
Positions of weeks are numbered over the distinct weeks, a table bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.store import shared_dir

DEFAULT_HOLDOUT_WEEKS = 12
DEFAULT_SPLITS = 5
DEFAULT_TUNING_WEEKS = 80


def with_roles(features: DataFrame, holdout_weeks: int = DEFAULT_HOLDOUT_WEEKS) -> DataFrame:
    """Add role 'train' (week_start <= latest week - 7 x holdout_weeks days) or 'holdout'."""
    cutoff = features.agg(F.date_sub(F.max("week_start"), 7 * holdout_weeks).alias("_cutoff"))
    return (
        features.join(F.broadcast(cutoff), how="inner", on=F.lit(True))
        .withColumn("role", F.when(F.col("week_start") <= F.col("_cutoff"), "train").otherwise("holdout"))
        .drop("_cutoff")
    )


def week_positions(train: DataFrame) -> DataFrame:
    """Distinct training weeks numbered 0..n-1 in time order, with n on every row.

    One row per distinct week (bounded by the calendar), so a single ordered partition is fine.
    """
    weeks = train.select("week_start").distinct()
    w = Window.orderBy("week_start")
    return weeks.select(
        "week_start",
        (F.row_number().over(w) - 1).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )


def expanding_folds(train: DataFrame, n_splits: int = DEFAULT_SPLITS) -> DataFrame:
    """(fold, week_start, role) for n_splits expanding folds over the distinct training weeks.

    With t = n // (k + 1), fold i validates the t positions from n - (k - i) t and trains on
    every earlier position; later positions are unused.
    """
    pos = week_positions(train)
    k = n_splits
    t = F.floor(F.col("n") / (k + 1))
    folds = pos.select("week_start", "pos", "n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    start = F.col("n") - (k - F.col("fold")) * t
    role = F.when(F.col("pos") < start, "train").when(F.col("pos") < start + t, "validate")
    return (
        folds.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .select(F.col("fold").cast("int").alias("fold"), "week_start", "role")
    )


def row_positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with pos, their place from 0 in the given order, and n, the number of rows.

    Rows are split into ranges and sorted within each. A row's place is its place in its range, which
    its generated id holds, after the sizes of the ranges before. So no task sees more than its range.
    The ranges are stored before they are counted, as a range cut anew may differ. `order` should tell
    rows apart; null comes first.
    """
    shared_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_id", 33).cast("int"), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(ranged.groupBy(part).count().collect())  # one row per range
    before, starts = 0, []
    for i in range(max(sizes, default=0) + 1):
        starts.append(before)
        before += sizes.get(i, 0)
    return ranged.withColumns({"pos": F.get(F.array(*map(F.lit, starts)), part) + place, "n": F.lit(before)}).drop("_id")


def recent_window(train: DataFrame, weeks: int = DEFAULT_TUNING_WEEKS) -> DataFrame:
    """Training rows with week_start strictly after the latest training week - 7 x weeks days."""
    edge = train.agg(F.date_sub(F.max("week_start"), 7 * weeks).alias("_edge"))
    return (
        train.join(F.broadcast(edge), how="inner", on=F.lit(True))
        .where(F.col("week_start") > F.col("_edge"))
        .drop("_edge")
    )


def split_summary(roles: DataFrame, folds: DataFrame) -> DataFrame:
    """Row counts and date ranges per (part, role): 'all' train/holdout and each fold's parts."""
    all_part = roles.select("dept_id", "store_id", "week_start", F.lit("all").alias("part"), "role")
    train = roles.where(F.col("role") == "train").select("dept_id", "store_id", "week_start")
    fold_part = train.join(F.broadcast(folds), "week_start").select(
        "dept_id",
        "store_id",
        "week_start",
        F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("part"),
        "role",
    )
    return (
        all_part.unionByName(fold_part)
        .groupBy("part", "role")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count_distinct("week_start").alias("weeks"),
            F.count_distinct("dept_id", "store_id").alias("series"),
        )
    )


def roles_sql(features_sql: str) -> str:
    return f"""
WITH f AS ({features_sql}),
c AS (SELECT CAST(max(week_start) - INTERVAL 84 DAY AS DATE) AS cutoff FROM f)
SELECT f.*, CASE WHEN f.week_start <= c.cutoff THEN 'train' ELSE 'holdout' END AS role
FROM f, c
"""


def folds_sql(roles_query: str, n_splits: int = DEFAULT_SPLITS) -> str:
    k = n_splits
    return f"""
WITH r AS ({roles_query}),
w AS (SELECT week_start, row_number() OVER (ORDER BY week_start) - 1 AS pos,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT week_start FROM r WHERE role = 'train')),
x AS (SELECT w.*, f.fold, n - ({k} - f.fold) * (n // {k + 1}) AS start, n // {k + 1} AS t
      FROM w, range(0, {k}) f(fold))
SELECT CAST(fold AS INTEGER) AS fold, week_start,
       CASE WHEN pos < start THEN 'train' ELSE 'validate' END AS role
FROM x WHERE pos < start + t
"""


def recent_window_sql(roles_query: str, weeks: int = DEFAULT_TUNING_WEEKS) -> str:
    return f"""
WITH t AS (SELECT * FROM ({roles_query}) WHERE role = 'train'),
m AS (SELECT max(week_start) AS m FROM t)
SELECT dept_id, store_id, week_start FROM t, m WHERE week_start > CAST(m.m - INTERVAL {7 * weeks} DAY AS DATE)
"""


def split_summary_sql(roles_query: str, folds_query: str) -> str:
    return f"""
WITH r AS ({roles_query}), f AS ({folds_query}),
parts AS (SELECT dept_id, store_id, week_start, 'all' AS part, role FROM r
          UNION ALL
          SELECT r.dept_id, r.store_id, r.week_start, 'fold_' || CAST(f.fold AS VARCHAR) AS part, f.role
          FROM r JOIN f USING (week_start) WHERE r.role = 'train')
SELECT part, role, CAST(count(*) AS BIGINT) AS rows, min(week_start) AS first_week, max(week_start) AS last_week,
       CAST(count(DISTINCT week_start) AS BIGINT) AS weeks,
       CAST(count(DISTINCT (dept_id, store_id)) AS BIGINT) AS series
FROM parts GROUP BY part, role
"""
