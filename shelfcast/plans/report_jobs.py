"""Report jobs over the stored panel: profiles, prevalence, distributions, lifts and seasonality.

Every job reads the stored panel of the input folder (building it on first use), so the reports
grow with the input tables and never re-run the panel plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profile
from shelfcast.plans.inputs import Inputs
from shelfcast.plans.panel_jobs import build_weekly_panel, features_before_drop


def describe_panel(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(
        build_weekly_panel(spark, root), profile.PANEL_NUMERIC, profile.PANEL_TEXT, profile.PANEL_DATES
    )


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profile.series_coverage(build_weekly_panel(spark, root))


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    panel = profile.null_counts(build_weekly_panel(spark, root), "panel")
    feats = profile.null_counts(features_before_drop(spark, root), "features")
    return panel.unionByName(feats)


def stockout_audit(spark: SparkSession, root: str) -> DataFrame:
    return profile.stockout_audit(build_weekly_panel(spark, root))


def dept_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return profile.dept_snapshot(build_weekly_panel(spark, root))


def state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return profile.state_snapshot(build_weekly_panel(spark, root))


def promo_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return profile.promo_prevalence(build_weekly_panel(spark, root))


def promo_prevalence_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return profile.promo_prevalence_by(build_weekly_panel(spark, root), "dept_id")


def discount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.discount_quantiles(build_weekly_panel(spark, root))


def target_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.target_distribution(build_weekly_panel(spark, root))


def sales_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.sales_histograms(build_weekly_panel(spark, root))


def dept_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.box_stats(build_weekly_panel(spark, root), "dept_id")


def sales_by_promo_bucket(spark: SparkSession, root: str) -> DataFrame:
    return profile.sales_by_promo_bucket(build_weekly_panel(spark, root))


def promo_lift(spark: SparkSession, root: str) -> DataFrame:
    return profile.promo_lift(build_weekly_panel(spark, root), "dept_id")


def event_lift(spark: SparkSession, root: str) -> DataFrame:
    return profile.event_lift(build_weekly_panel(spark, root), "dept_id")


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return profile.monthly_seasonality(build_weekly_panel(spark, root))


def yearly_overlay(spark: SparkSession, root: str) -> DataFrame:
    return profile.yearly_overlay(build_weekly_panel(spark, root))


def snap_effect(spark: SparkSession, root: str, category: str = "FOODS") -> DataFrame:
    return profile.snap_effect(build_weekly_panel(spark, root), category)


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.backtest import rolling_origin_backtest as backtest

    return backtest(build_weekly_panel(spark, root))


def item_promo_lift(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.backtest import item_promo_lift as lift
    from shelfcast.plans.panel_jobs import full_history_items, item_week_sales

    return lift(item_week_sales(spark, root), full_history_items(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.approx import price_quantiles
    from shelfcast.plans.inputs import Inputs
    from shelfcast.plans.panel_jobs import item_weeks

    depts = item_weeks(spark, root).select("item_id", "dept_id").distinct()
    return price_quantiles(Inputs(spark, root).prices, depts)


def approx_item_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.approx import item_sales_quantiles
    from shelfcast.plans.panel_jobs import ingest_sales_wide

    return item_sales_quantiles(ingest_sales_wide(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.approx import distinct_sellers
    from shelfcast.plans.panel_jobs import ingest_sales_wide

    return distinct_sellers(ingest_sales_wide(spark, root))


def hierarchy_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.hierarchy_counts(Inputs(spark, root).sales_wide)


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return profile.price_elasticity(build_weekly_panel(spark, root))
