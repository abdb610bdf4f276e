"""Folds cut on row position, and intervals of the model that forecasts."""

import datetime

import numpy as np
import pytest

from shelfcast.operators import linear, splits
from shelfcast.plans import model_jobs


@pytest.mark.parametrize("parts", [1, 3, 20])
def test_positions_for_any_partitioning(spark, parts):
    rows = [(s, d, datetime.date(2015, 1, 6) + datetime.timedelta(7 * w)) for s in ("B", "A", "a") for d in ("Y", "X") for w in range(17)]
    found = splits.row_positions(spark.createDataFrame(rows, "store string, dept string, week date").repartition(parts), ["store", "dept", "week"])
    found = found.withColumn("block", linear.fold_block("pos", "n", 5)).orderBy("pos").collect()
    assert [tuple(r)[:3] for r in found] == sorted(rows)
    assert [r["pos"] for r in found] == list(range(len(rows))) and {r["n"] for r in found} == {len(rows)}
    # 102 rows: parts of 17 at the end of 17 rows that every fold trains on
    assert [r["block"] for r in found] == [i // 17 for i in range(102)]


def test_empty_table_has_no_positions(spark):
    assert splits.row_positions(spark.createDataFrame([], "a int"), ["a"]).count() == 0


def test_both_ways_of_cutting_folds(spark, sf0001, monkeypatch):
    monkeypatch.setitem(model_jobs.CANDIDATES, "poly_ridge", [{"interaction_only": True, "alpha": a} for a in (10.0, 1000.0)])
    found = model_jobs.tuning_fold_check(spark, sf0001).toPandas()
    assert found.groupby(["scheme", found["terms"] == "linear"])["chosen"].sum().tolist() == [1] * 4
    time, row = (found[found["scheme"] == s].set_index(["terms", "alpha"]) for s in ("time", "row"))
    assert time["holdout_rmse"].equals(row["holdout_rmse"])
    record = model_jobs.model_fit(spark, sf0001, "ridge").orderBy("candidate").toPandas()
    np.testing.assert_allclose(time.loc["linear", "cv_mean"], record["mean_rmse"])
    # without a Gram matrix the scores are the same
    monkeypatch.setattr(model_jobs, "MOST_GRAM_TERMS", 10)
    params = {"interaction_only": True, "alpha": 1000.0}
    scores = model_jobs.Candidates(spark, sf0001).scores(params, model_jobs._solver("ridge"))
    assert np.mean(scores) == pytest.approx(time.loc[("products", 1000.0), "cv_mean"], rel=1e-5)
