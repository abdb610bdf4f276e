"""Jobs from raw tables to the panel, the feature table and the train/holdout split.

Each job takes (spark, root) where root is the folder of input tables, and returns a DataFrame.
Jobs that produce a table store it under the session's shared folder, keyed by a fingerprint of
their input files and parameters: a rerun reuses the complete stored copy, never a partial one,
and every downstream job reads the stored copy, which also cuts the lineage.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar as cal_ops
from shelfcast.operators import features as feat_ops
from shelfcast.operators import panel as panel_ops
from shelfcast.operators import pricing, sales, splits
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.store import table_at
from shelfcast.sources.tables import spread, spread_by_store

log = logging.getLogger("shelfcast")

PANEL_READS = ["sales_wide", "prices", "calendar"]


def ingest_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Validate the calendar (unique dates, snap flags) and store it with week_start and has_event."""
    inp = Inputs(spark, root)

    def build():
        cal_ops.assert_unique_dates(inp.calendar)
        q = cal_ops.calendar_quality(inp.calendar).first()
        bad = {k: v for k, v in q.asDict().items() if k.startswith("bad_snap") and v}
        if bad:
            log.warning("calendar has snap values other than 0 or 1: %s", bad)
        return cal_ops.enrich_calendar(inp.calendar)

    return inp.stored("calendar", ["calendar"], {}, build)


def ingest_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Unpivot the wide sales file to one row per item, store and dated day; stored by store."""
    inp = Inputs(spark, root)

    def build():
        sales.assert_unique(inp.sales_wide, ["id"], "sales file")
        return sales.unpivot_sales(spread_by_store(inp.sales_wide), inp.daymap)

    stored = inp.stored("sales_long", ["sales_wide", "calendar"], {}, build, partition_by=["store_id"])
    return stored.select(*sales.ID_COLUMNS, "d", "date", "sales")


def ingest_prices(
    spark: SparkSession,
    root: str,
    threshold: float = pricing.DEFAULT_THRESHOLD,
    window: int = pricing.DEFAULT_WINDOW,
    fiscal_map: str = "one_per_week",
) -> DataFrame:
    """Clean prices, place them in Tuesday weeks and flag promotions; store item_prices."""
    inp = Inputs(spark, root)
    params = {"threshold": threshold, "window": window, "fiscal_map": fiscal_map}

    def build():
        q = pricing.price_quality(inp.prices).first()
        log.info("price rows: %s", q.asDict())
        quality = table_at(spark, f"price_quality/{inp.fingerprint(['prices'], {})}")
        if quality.latest_path() is None:
            quality.write(spark.createDataFrame([q]))
        return pricing.item_prices(inp.prices, inp.calendar, threshold, window, fiscal_map)

    return inp.stored("item_prices", ["prices", "calendar"], params, build)


def item_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales per wide row (item and store), stored: the only job that reads the wide file.

    Summing days to weeks inside each row needs no shuffle; the row key is checked unique first.
    """
    inp = Inputs(spark, root)

    def build():
        sales.assert_unique(inp.sales_wide, ["id"], "sales file")
        sales.assert_unique(inp.sales_wide, ["item_id", "store_id"], "sales file")
        return sales.weekly_cells(spread(inp.sales_wide), inp.daymap)

    return inp.stored("item_weeks", ["sales_wide", "calendar"], {}, build)


def build_weekly_panel(
    spark: SparkSession,
    root: str,
    fiscal_map: str = "one_per_week",
    cutoff: datetime.date = sales.DEFAULT_HISTORY_CUTOFF,
    threshold: float = pricing.DEFAULT_THRESHOLD,
    window: int = pricing.DEFAULT_WINDOW,
) -> DataFrame:
    """The department x store x week panel, stored once and reused on rerun."""
    inp = Inputs(spark, root)
    params = {"fiscal_map": fiscal_map, "cutoff": str(cutoff), "threshold": threshold, "window": window}

    def build():
        weeks = item_weeks(spark, root)
        priced = ingest_prices(spark, root, threshold, window, fiscal_map)
        return panel_ops.build_panel(weeks, priced, inp.calendar, cutoff, fanout=(fiscal_map == "fanout"))

    panel = inp.stored("panel", PANEL_READS, params, build)
    report = table_at(spark, f"panel_unknown_snap/{inp.fingerprint(PANEL_READS, params)}")
    if report.latest_path() is None:
        unknown = panel_ops.unknown_snap_series(panel)
        report.write(unknown)
        n = report.read().count()
        if n:
            log.warning("%d series are in states without a snap column", n)
    return panel


def build_weekly_panel_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The legacy panel: each fiscal week fans out to every Tuesday week it touches, counting sales twice."""
    return build_weekly_panel(spark, root, fiscal_map="fanout")


def features_before_drop(spark: SparkSession, root: str) -> DataFrame:
    return feat_ops.add_features(build_weekly_panel(spark, root))


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Complete feature rows of the panel, stored."""
    inp = Inputs(spark, root)
    panel = build_weekly_panel(spark, root)
    return inp.stored("features", PANEL_READS, {"panel": "default"}, lambda: feat_ops.feature_table(panel))


def feature_roles(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with their role, stored so that model jobs share one copy."""
    inp = Inputs(spark, root)
    feats = build_feature_table(spark, root)
    return inp.stored("feature_roles", PANEL_READS, {"holdout_weeks": 12}, lambda: splits.with_roles(feats))


def split_train_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Key and role of every feature row; train and holdout are also stored as their own tables."""
    inp = Inputs(spark, root)
    roles = feature_roles(spark, root)
    for role in ("train", "holdout"):
        inp.stored(role, PANEL_READS, {"holdout_weeks": 12}, lambda r=role: roles.where(F.col("role") == r))
    return roles.select("dept_id", "store_id", "week_start", "role")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return feature_roles(spark, root).where(F.col("role") == "train")


def holdout_rows(spark: SparkSession, root: str) -> DataFrame:
    return feature_roles(spark, root).where(F.col("role") == "holdout")


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    return splits.expanding_folds(training_rows(spark, root))


def recent_tuning_window(spark: SparkSession, root: str) -> DataFrame:
    return splits.recent_window(training_rows(spark, root)).select("dept_id", "store_id", "week_start")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    roles = feature_roles(spark, root)
    return splits.split_summary(roles, splits.expanding_folds(roles.where(F.col("role") == "train")))


def full_history_items(spark: SparkSession, root: str) -> DataFrame:
    return sales.full_history_items(item_weeks(spark, root))


def item_week_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store-item-week sales of every item (no history filter) with the week's price if any."""
    return panel_ops.item_week_sales(item_weeks(spark, root), ingest_prices(spark, root))


def weekly_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.weekly_calendar(Inputs(spark, root).calendar)


def calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.calendar_profile(Inputs(spark, root).calendar)


def price_profile(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return pricing.price_profile(inp.prices, ingest_prices(spark, root))


def price_quality(spark: SparkSession, root: str) -> DataFrame:
    """One row counting price rows as given, exact repeats, NULL prices and conflicting keys."""
    return pricing.price_quality(Inputs(spark, root).prices)


def unknown_snap_series(spark: SparkSession, root: str) -> DataFrame:
    """Panel series whose state has no aid-issuance column, with their number of weeks."""
    return panel_ops.unknown_snap_series(build_weekly_panel(spark, root))
