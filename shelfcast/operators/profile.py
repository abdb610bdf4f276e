"""Profiling, lift and seasonality reports over the panel.

Each report is one aggregation (plus, for per-group whiskers or histogram bins, one join of a
small per-group table). Quantiles are exact with linear interpolation (`percentile`), whose
buffer holds one count per distinct value, bounded by the panel's size rather than the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import (
    join_one_row,
    log1p_safe,
    promo_bucket_label,
    promo_bucket_order,
    safe_div,
)

PANEL_NUMERIC = [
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
PANEL_TEXT = ["dept_id", "cat_id", "store_id", "state_id"]
PANEL_DATES = ["week_start"]

DESCRIBE_FIELDS = [
    ("count", "long"),
    ("mean", "double"),
    ("std", "double"),
    ("min", "double"),
    ("q25", "double"),
    ("q50", "double"),
    ("q75", "double"),
    ("max", "double"),
    ("n_unique", "long"),
    ("top", "string"),
    ("top_freq", "long"),
    ("date_stats", "string"),
]


def _describe_struct(column: str, kind: str, values: dict) -> F.Column:
    fields = [F.lit(column).alias("column"), F.lit(kind).alias("kind")]
    for name, typ in DESCRIBE_FIELDS:
        fields.append(values.get(name, F.lit(None)).cast(typ).alias(name))
    return F.struct(*fields)


def describe(df: DataFrame, numeric: list[str], text: list[str], dates: list[str]) -> DataFrame:
    """One row per column: numeric, text and date summaries in one aggregation pass.

    The most frequent text value (ties to the smallest) comes from one group-by per text column.
    """
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        q = F.percentile(x, [0.25, 0.5, 0.75])
        aggs.append(
            _describe_struct(
                c,
                "numeric",
                {
                    "count": F.count(x),
                    "mean": F.avg(x),
                    "std": F.stddev_samp(x),
                    "min": F.min(x),
                    "q25": q[0],
                    "q50": q[1],
                    "q75": q[2],
                    "max": F.max(x),
                },
            ).alias(c)
        )
    for c in dates:
        days = F.unix_date(F.col(c)).cast("double")
        q = F.percentile(days, [0.0, 0.25, 0.5, 0.75, 1.0])
        text_of = [F.date_format(F.date_from_unix_date(F.floor(q[i]).cast("int")), "yyyy-MM-dd") for i in range(5)]
        aggs.append(
            _describe_struct(c, "date", {"count": F.count(F.col(c)), "date_stats": F.concat_ws("|", *text_of)}).alias(c)
        )
    for c in text:
        aggs.append(
            _describe_struct(c, "text", {"count": F.count(F.col(c)), "n_unique": F.count_distinct(F.col(c))}).alias(c)
        )
    stats = df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in numeric + dates + text])))
    if not text:
        return stats
    tops = None
    for c in text:
        t = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("value"))
            .count()
            .agg(F.min_by(F.struct(-F.col("count"), F.col("value")), F.struct(-F.col("count"), F.col("value"))).alias("best"))
            .select(F.lit(c).alias("column"), F.col("best.value").alias("top_value"), (-F.col("best.col1")).alias("top_count"))
        )
        tops = t if tops is None else tops.unionByName(t)
    out = stats.join(F.broadcast(tops), "column", "left")
    cols = ["column", "kind"] + [n for n, _ in DESCRIBE_FIELDS]
    return out.withColumn("top", F.coalesce("top", "top_value")).withColumn(
        "top_freq", F.coalesce(F.col("top_freq"), F.col("top_count").cast("long"))
    ).select(*cols)


def series_coverage(panel: DataFrame, min_weeks: int = 200) -> DataFrame:
    per = panel.groupBy("dept_id", "store_id").agg(F.count(F.lit(1)).alias("n"))
    s = per.agg(
        F.count(F.lit(1)).alias("series"),
        F.min("n").alias("min_weeks"),
        F.percentile(F.col("n").cast("double"), 0.5).alias("median_weeks"),
        F.max("n").alias("max_weeks"),
        F.count_if(F.col("n") < min_weeks).alias("short_series"),
    )
    p = panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_distinct("week_start").alias("weeks"),
    )
    return join_one_row(p, s).select(
        "rows", "first_week", "last_week", "weeks", "series", "min_weeks", "median_weeks", "max_weeks", "short_series"
    )


def null_counts(df: DataFrame, source: str) -> DataFrame:
    """(source, column, nulls, rows) for every column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    one = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in df.columns])
    return one.select(F.lit(source).alias("source"), F.inline(cells), F.col("__rows").alias("rows"))


def stockout_audit(panel: DataFrame) -> DataFrame:
    y = F.col("unit_sales")
    return panel.agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(y == 0).alias("zero_cells"),
        safe_div(F.count_if(y == 0).cast("double"), F.count(F.lit(1)).cast("double")).alias("zero_share"),
        F.count_if((y == 0) & (F.col("promo_share") > 0)).alias("zero_promo_cells"),
        F.count_if(y < 0).alias("negative_cells"),
    )


def dept_snapshot(panel: DataFrame) -> DataFrame:
    return panel.groupBy("dept_id").agg(
        F.count_distinct("week_start").alias("weeks"),
        F.count_distinct("store_id").alias("stores"),
        F.bround(F.avg("unit_sales"), 3).alias("mean_units"),
        F.bround(F.avg("promo_share"), 3).alias("mean_promo_share"),
        F.bround(F.avg("sales_weighted_discount_depth"), 3).alias("mean_weighted_depth"),
    )


def state_snapshot(panel: DataFrame) -> DataFrame:
    return panel.groupBy("state_id").agg(
        F.count_distinct("store_id").alias("stores"),
        F.bround(F.avg("unit_sales"), 3).alias("mean_units"),
        F.bround(F.avg("promo_share"), 3).alias("mean_promo_share"),
        F.bround(F.avg(F.col("snap_days_in_week").cast("double")), 3).alias("mean_snap_days"),
    )


def promo_prevalence(panel: DataFrame) -> DataFrame:
    s = F.col("promo_share")
    return panel.agg(
        (F.avg((s > 0).cast("double")) * 100).alias("pct_any"),
        (F.avg((s >= 0.01).cast("double")) * 100).alias("pct_1"),
        (F.avg((s >= 0.05).cast("double")) * 100).alias("pct_5"),
        F.percentile(s, 0.5).alias("median_share"),
        F.percentile(s, 0.95).alias("p95_share"),
    )


def promo_prevalence_by(panel: DataFrame, by: str = "dept_id") -> DataFrame:
    s = F.col("promo_share")
    d = F.col("sales_weighted_discount_depth")
    return panel.groupBy(by).agg(
        F.count(F.lit(1)).alias("cells"),
        (F.avg((s > 0).cast("double")) * 100).alias("pct_any"),
        (F.coalesce(F.percentile(F.when(s > 0, s), 0.5), F.lit(0.0)) * 100).alias("median_pos_share"),
        (F.coalesce(F.avg(F.when(d > 0, d)), F.lit(0.0)) * 100).alias("mean_pos_depth"),
    )


def quantile_rows(df: DataFrame, value: F.Column, probs: list[float], name: str) -> DataFrame:
    """One row per probability with the interpolated quantile (NULL if no value)."""
    q = df.agg(F.percentile(value, probs).alias("q"))
    return q.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "probability"), "q").select(
        "probability", F.element_at("q", F.col("i") + 1).alias(name)
    )


DISCOUNT_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9, 0.95]
TARGET_PROBS = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def discount_quantiles(panel: DataFrame) -> DataFrame:
    d = F.col("sales_weighted_discount_depth")
    q = quantile_rows(panel.where(d > 0), d, DISCOUNT_PROBS, "q")
    return q.select("probability", (F.col("q") * 100).alias("depth_pct"))


def adjusted_skew(x: F.Column) -> F.Column:
    """Sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2), g1 from population moments."""
    n = F.count(x).cast("double")
    return F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)


def target_distribution(panel: DataFrame) -> DataFrame:
    y = F.col("unit_sales")
    q = quantile_rows(panel, y, TARGET_PROBS, "quantile")
    sk = panel.agg(adjusted_skew(y).alias("skew_raw"), adjusted_skew(log1p_safe(y)).alias("skew_log"))
    return join_one_row(q, sk).select("probability", "quantile", "skew_raw", "skew_log")


def histogram(values: DataFrame, series: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of column `x`; the last bin holds the maximum.

    Empty bins are kept: the bin list is generated from the one-row range, then the counts join.
    """
    v = values.where(F.col("x").isNotNull())
    rng = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins)).cast("int")
    )
    counts = v.join(F.broadcast(rng), how="inner", on=F.lit(True)).groupBy(b.alias("bin")).count()
    edges = rng.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return edges.join(counts, "bin", "left").select(
        F.lit(series).alias("series"),
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def sales_histograms(panel: DataFrame) -> DataFrame:
    y = F.col("unit_sales").cast("double")
    d = F.col("sales_weighted_discount_depth")
    return (
        histogram(panel.select(y.alias("x")), "unit_sales", 80)
        .unionByName(histogram(panel.select(log1p_safe(y).alias("x")), "log_unit_sales", 80))
        .unionByName(histogram(panel.select(F.when(d > 0, d).alias("x")), "positive_depth", 40))
    )


def box_stats(panel: DataFrame, by: str = "dept_id", value: str = "unit_sales") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the count outside them.

    A value lies outside the whiskers exactly when it lies outside the fences, so one join of
    the per-group quartiles and one aggregate give everything.
    """
    x = F.col(value)
    q = panel.groupBy(by).agg(F.percentile(x, [0.25, 0.5, 0.75]).alias("q")).select(
        by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("x")
    return (
        panel.select(by, x.alias("x"))
        .where(v.isNotNull())
        .join(q, by)
        .groupBy(by, "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
            F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
            F.count_if((v < lo_fence) | (v > hi_fence)).alias("outliers"),
        )
    )


def sales_by_promo_bucket(panel: DataFrame) -> DataFrame:
    order = promo_bucket_order(F.col("promo_share"))
    return (
        panel.groupBy("dept_id", order.alias("bucket_order"))
        .agg(F.count(F.lit(1)).alias("cells"), F.avg("unit_sales").alias("mean_units"))
        .where(F.col("bucket_order").isNotNull())
        .select("dept_id", "bucket_order", promo_bucket_label(F.col("bucket_order")).alias("bucket"), "cells", "mean_units")
    )


def contrast_lift(panel: DataFrame, by: str, flag: F.Column, names: tuple[str, str]) -> DataFrame:
    """Mean unit_sales where `flag` is false and true, and the percent lift of true over false."""
    off, on = names
    y = F.col("unit_sales")
    return panel.groupBy(by).agg(
        F.avg(F.when(~flag, y)).alias(off),
        F.avg(F.when(flag, y)).alias(on),
    ).withColumn("lift_pct", (safe_div(F.col(on), F.col(off)) - 1) * 100)


def promo_lift(panel: DataFrame, by: str = "dept_id") -> DataFrame:
    """Naive promotion lift: a correlation, not a causal effect."""
    s = F.col("promo_share")
    flag = F.when(s > 0, True).when(s == 0, False)
    return contrast_lift(panel.where(flag.isNotNull()), by, flag, ("no_promo", "any_promo"))


def event_lift(panel: DataFrame, by: str = "dept_id") -> DataFrame:
    e = F.col("has_event_days")
    flag = F.when(e > 0, True).when(e == 0, False)
    return contrast_lift(panel.where(flag.isNotNull()), by, flag, ("no_event", "with_event"))


def monthly_seasonality(panel: DataFrame) -> DataFrame:
    return panel.groupBy(F.month("week_start").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("cells"), F.avg("unit_sales").alias("mean_units")
    )


def yearly_overlay(panel: DataFrame) -> DataFrame:
    return panel.groupBy(
        F.year("week_start").cast("int").alias("year"), F.weekofyear("week_start").cast("int").alias("iso_week")
    ).agg(F.count(F.lit(1)).alias("cells"), F.avg("unit_sales").alias("mean_units"))


def snap_effect(panel: DataFrame, category: str = "FOODS") -> DataFrame:
    return (
        panel.where((F.col("cat_id") == category) & F.col("snap_days_in_week").isNotNull())
        .groupBy("state_id", "snap_days_in_week")
        .agg(F.count(F.lit(1)).alias("cells"), F.avg("unit_sales").alias("mean_units"))
    )


# DuckDB SQL of each report; `{panel}` is replaced by the panel query.
PROFILE_SQL = {
    "series_coverage": """
WITH panel AS ({panel}),
per AS (SELECT dept_id, store_id, count(*) AS n FROM panel GROUP BY dept_id, store_id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM panel) AS rows,
       (SELECT min(week_start) FROM panel) AS first_week, (SELECT max(week_start) FROM panel) AS last_week,
       (SELECT CAST(count(DISTINCT week_start) AS BIGINT) FROM panel) AS weeks,
       CAST(count(*) AS BIGINT) AS series, CAST(min(n) AS BIGINT) AS min_weeks,
       quantile_cont(n, 0.5) AS median_weeks, CAST(max(n) AS BIGINT) AS max_weeks,
       CAST(count(*) FILTER (WHERE n < 200) AS BIGINT) AS short_series
FROM per
""",
    "stockout_audit": """
WITH panel AS ({panel})
SELECT CAST(count(*) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE unit_sales = 0) AS BIGINT) AS zero_cells,
       count(*) FILTER (WHERE unit_sales = 0) / count(*) AS zero_share,
       CAST(count(*) FILTER (WHERE unit_sales = 0 AND promo_share > 0) AS BIGINT) AS zero_promo_cells,
       CAST(count(*) FILTER (WHERE unit_sales < 0) AS BIGINT) AS negative_cells
FROM panel
""",
    "dept_snapshot": """
WITH panel AS ({panel})
SELECT dept_id, CAST(count(DISTINCT week_start) AS BIGINT) AS weeks,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       round_even(avg(unit_sales), 3) AS mean_units, round_even(avg(promo_share), 3) AS mean_promo_share,
       round_even(avg(sales_weighted_discount_depth), 3) AS mean_weighted_depth
FROM panel GROUP BY dept_id
""",
    "state_snapshot": """
WITH panel AS ({panel})
SELECT state_id, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       round_even(avg(unit_sales), 3) AS mean_units, round_even(avg(promo_share), 3) AS mean_promo_share,
       round_even(avg(CAST(snap_days_in_week AS DOUBLE)), 3) AS mean_snap_days
FROM panel GROUP BY state_id
""",
    "promo_prevalence": """
WITH panel AS ({panel})
SELECT avg(CASE WHEN promo_share > 0 THEN 1.0 ELSE 0.0 END) * 100 AS pct_any,
       avg(CASE WHEN promo_share >= 0.01 THEN 1.0 ELSE 0.0 END) * 100 AS pct_1,
       avg(CASE WHEN promo_share >= 0.05 THEN 1.0 ELSE 0.0 END) * 100 AS pct_5,
       quantile_cont(promo_share, 0.5) AS median_share, quantile_cont(promo_share, 0.95) AS p95_share
FROM panel
""",
    "promo_prevalence_by_dept": """
WITH panel AS ({panel})
SELECT dept_id, CAST(count(*) AS BIGINT) AS cells,
       avg(CASE WHEN promo_share > 0 THEN 1.0 ELSE 0.0 END) * 100 AS pct_any,
       coalesce(quantile_cont(promo_share, 0.5) FILTER (WHERE promo_share > 0), 0.0) * 100 AS median_pos_share,
       coalesce(avg(sales_weighted_discount_depth) FILTER (WHERE sales_weighted_discount_depth > 0), 0.0) * 100
         AS mean_pos_depth
FROM panel GROUP BY dept_id
""",
    "discount_quantiles": """
WITH panel AS ({panel}),
q AS (SELECT quantile_cont(sales_weighted_discount_depth, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95]) AS q
      FROM panel WHERE sales_weighted_discount_depth > 0)
SELECT p.probability, q.q[p.i] * 100 AS depth_pct
FROM (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.95]) AS probability, unnest([1, 2, 3, 4, 5, 6]) AS i) p, q
""",
    "target_distribution": """
WITH panel AS ({panel}),
q AS (SELECT quantile_cont(unit_sales, [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) AS q, skewness(unit_sales) AS skew_raw,
             skewness(CASE WHEN unit_sales > -1 THEN ln(1 + unit_sales) END) AS skew_log FROM panel)
SELECT p.probability, q.q[p.i] AS quantile, q.skew_raw, q.skew_log
FROM (SELECT unnest([0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) AS probability, unnest([1, 2, 3, 4, 5, 6, 7]) AS i) p, q
""",
    "sales_histogram": """
WITH panel AS ({panel}),
v AS (SELECT 'unit_sales' AS series, 80 AS bins, CAST(unit_sales AS DOUBLE) AS x FROM panel
      UNION ALL SELECT 'log_unit_sales', 80, CASE WHEN unit_sales > -1 THEN ln(1 + unit_sales) END FROM panel
      UNION ALL SELECT 'positive_depth', 40,
        CASE WHEN sales_weighted_discount_depth > 0 THEN sales_weighted_discount_depth END FROM panel),
r AS (SELECT series, bins, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY series, bins),
b AS (SELECT v.series, CASE WHEN r.hi = r.lo THEN 1
             ELSE CAST(least(floor((v.x - r.lo) / ((r.hi - r.lo) / r.bins)) + 1, r.bins) AS INTEGER) END AS bin
      FROM v JOIN r USING (series) WHERE v.x IS NOT NULL),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY series, bin),
e AS (SELECT r.*, CAST(g.bin AS INTEGER) AS bin FROM r, LATERAL (SELECT unnest(range(1, r.bins + 1)) AS bin) g)
SELECT e.series, e.bin, e.lo + (e.bin - 1) * ((e.hi - e.lo) / e.bins) AS lower,
       e.lo + e.bin * ((e.hi - e.lo) / e.bins) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM e LEFT JOIN c USING (series, bin)
""",
    "dept_box_stats": """
WITH panel AS ({panel}),
q AS (SELECT dept_id, quantile_cont(unit_sales, 0.25) AS q1, quantile_cont(unit_sales, 0.5) AS median,
             quantile_cont(unit_sales, 0.75) AS q3 FROM panel GROUP BY dept_id)
SELECT q.dept_id, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(p.unit_sales) FILTER (WHERE p.unit_sales >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(p.unit_sales) FILTER (WHERE p.unit_sales <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE p.unit_sales < q.q1 - 1.5 * (q.q3 - q.q1)
                                OR p.unit_sales > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM panel p JOIN q USING (dept_id) WHERE p.unit_sales IS NOT NULL
GROUP BY q.dept_id, q.q1, q.median, q.q3
""",
    "sales_by_promo_bucket": """
WITH panel AS ({panel}),
b AS (SELECT *, CASE WHEN promo_share = 0 THEN 0 WHEN promo_share < 0.01 THEN 1 WHEN promo_share < 0.03 THEN 2
                     WHEN promo_share < 0.05 THEN 3 ELSE 4 END AS bucket_order FROM panel WHERE promo_share IS NOT NULL)
SELECT dept_id, CAST(bucket_order AS INTEGER) AS bucket_order,
       ['0 (no promo)', '0–1%', '1–3%', '3–5%', '5%+'][bucket_order + 1] AS bucket,
       CAST(count(*) AS BIGINT) AS cells, avg(unit_sales) AS mean_units
FROM b GROUP BY dept_id, bucket_order
""",
    "promo_lift": """
WITH panel AS ({panel}),
m AS (SELECT dept_id, avg(unit_sales) FILTER (WHERE promo_share = 0) AS no_promo,
             avg(unit_sales) FILTER (WHERE promo_share > 0) AS any_promo FROM panel GROUP BY dept_id)
SELECT dept_id, no_promo, any_promo, (any_promo / nullif(no_promo, 0) - 1) * 100 AS lift_pct FROM m
""",
    "event_lift": """
WITH panel AS ({panel}),
m AS (SELECT dept_id, avg(unit_sales) FILTER (WHERE has_event_days = 0) AS no_event,
             avg(unit_sales) FILTER (WHERE has_event_days > 0) AS with_event FROM panel GROUP BY dept_id)
SELECT dept_id, no_event, with_event, (with_event / nullif(no_event, 0) - 1) * 100 AS lift_pct FROM m
""",
    "monthly_seasonality": """
WITH panel AS ({panel})
SELECT CAST(month(week_start) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS cells, avg(unit_sales) AS mean_units
FROM panel GROUP BY 1
""",
    "yearly_overlay": """
WITH panel AS ({panel})
SELECT CAST(year(week_start) AS INTEGER) AS year, CAST(weekofyear(week_start) AS INTEGER) AS iso_week,
       CAST(count(*) AS BIGINT) AS cells, avg(unit_sales) AS mean_units
FROM panel GROUP BY 1, 2
""",
    "snap_effect": """
WITH panel AS ({panel})
SELECT state_id, snap_days_in_week, CAST(count(*) AS BIGINT) AS cells, avg(unit_sales) AS mean_units
FROM panel WHERE cat_id = 'FOODS' AND snap_days_in_week IS NOT NULL GROUP BY state_id, snap_days_in_week
""",
}


def hierarchy_counts(wide: DataFrame) -> DataFrame:
    """Item-store rows, and distinct items, stores and departments, in all and by state, category and department."""
    levels = {"all": F.lit("all"), "state": F.col("state_id"), "cat": F.col("cat_id"), "dept": F.col("dept_id")}
    value = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), v.alias("value")) for k, v in levels.items()]))
    rows = wide.select("item_id", "store_id", "dept_id", value.alias("at"))
    return rows.groupBy("at.level", "at.value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("item_id").alias("items"), F.count_distinct("store_id").alias("stores"),
        F.when(F.col("level") != "state", F.count_distinct("dept_id")).alias("depts"),
    )


HIERARCHY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, {value} AS value, count(*) AS rows, count(DISTINCT item_id) AS items,
    count(DISTINCT store_id) AS stores, {'CAST(NULL AS BIGINT)' if level == 'state' else 'count(DISTINCT dept_id)'} AS depts
    FROM sales_wide GROUP BY 2"""
    for level, value in (("all", "'all'"), ("state", "state_id"), ("cat", "cat_id"), ("dept", "dept_id"))
)


def price_elasticity(panel: DataFrame) -> DataFrame:
    """Per department, the least-squares slope of log weekly units on log mean price, each store with its own intercept.

    An association, not a causal effect. lift_15_pct turns it into the change expected from a 15% discount.
    """
    rows = panel.where("unit_sales > -1 and mean_sell_price > 0").select(
        "dept_id", "store_id", F.log1p(F.col("unit_sales").cast("double")).alias("y"), F.ln("mean_sell_price").alias("x")
    )
    stores = rows.groupBy("dept_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), (F.max("x") > F.min("x")).alias("varies")
    )
    slope = F.when(F.bool_or("varies"), F.sum(F.when(F.col("varies"), F.col("n") * F.col("xy"))) / F.sum(F.when(F.col("varies"), F.col("n") * F.col("xx"))))
    found = stores.groupBy("dept_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("series"), slope.alias("elasticity"))
    return found.withColumn("lift_15_pct", 100 * (F.pow(F.lit(0.85), F.col("elasticity")) - 1))
