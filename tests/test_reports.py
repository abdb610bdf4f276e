import pandas as pd
import pytest

from shelfcast.operators.panel import panel_sql
from shelfcast.operators.profile import PROFILE_SQL
from shelfcast.plans import report_jobs as reports

from tests.oracle import assert_same, duck

KEYS = {
    "series_coverage": ["rows"],
    "stockout_audit": ["cells"],
    "dept_snapshot": ["dept_id"],
    "state_snapshot": ["state_id"],
    "promo_prevalence": ["pct_any"],
    "promo_prevalence_by_dept": ["dept_id"],
    "discount_quantiles": ["probability"],
    "target_distribution": ["probability"],
    "sales_histogram": ["series", "bin"],
    "dept_box_stats": ["dept_id"],
    "sales_by_promo_bucket": ["dept_id", "bucket_order"],
    "promo_lift": ["dept_id"],
    "event_lift": ["dept_id"],
    "monthly_seasonality": ["month"],
    "yearly_overlay": ["year", "iso_week"],
    "snap_effect": ["state_id", "snap_days_in_week"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_report_matches_sql(spark, sf001, name):
    expected = duck(sf001, PROFILE_SQL[name].replace("{panel}", panel_sql()))
    assert_same(getattr(reports, name)(spark, sf001), expected, KEYS[name], rel=1e-6)


def test_describe_panel_against_pandas(spark, sf001):
    from shelfcast.plans.panel_jobs import build_weekly_panel

    pdf = build_weekly_panel(spark, sf001).toPandas()
    got = reports.describe_panel(spark, sf001).toPandas().set_index("column")
    d = pdf["unit_sales"].describe()
    row = got.loc["unit_sales"]
    assert row["kind"] == "numeric" and row["count"] == d["count"]
    for k, q in [("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]:
        assert abs(row[k] - d[q]) <= 1e-6 * max(1, abs(d[q]))
    vc = pdf["dept_id"].value_counts()
    top = sorted(vc[vc == vc.max()].index)[0]
    assert got.loc["dept_id", "top"] == top and got.loc["dept_id", "top_freq"] == vc.max()
    assert got.loc["dept_id", "n_unique"] == pdf["dept_id"].nunique()
    ws = pd.to_datetime(pdf["week_start"])
    stats = got.loc["week_start", "date_stats"].split("|")
    assert stats[0] == str(ws.min().date()) and stats[-1] == str(ws.max().date())


def test_null_audit_counts(spark, sf001):
    from shelfcast.plans.panel_jobs import build_weekly_panel

    pdf = build_weekly_panel(spark, sf001).toPandas()
    got = reports.null_audit(spark, sf001).toPandas()
    panel = got[got.source == "panel"].set_index("column")
    for c in pdf.columns:
        assert panel.loc[c, "nulls"] == pdf[c].isna().sum()
        assert panel.loc[c, "rows"] == len(pdf)
    feats = got[got.source == "features"].set_index("column")
    assert feats.loc["unit_sales_lag4", "nulls"] >= 4 * pdf.groupby(["dept_id", "store_id"]).ngroups
