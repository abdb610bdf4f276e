"""Model jobs: design tables, least squares, tuned ridge, lasso and polynomial ridge.

Each model is tuned on expanding time folds from one stored set of block Gram matrices per design,
refit on all training rows and scored on the holdout. Fitted models are stored as small tables (parameters, fold scores, coefficients), so
reports on coefficients reuse them instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import design as design_ops
from shelfcast.operators import level_sums, linear, products, splits
from shelfcast.operators.features import TARGET
from shelfcast.plans.inputs import Inputs
from shelfcast.plans.panel_jobs import PANEL_READS, holdout_rows, training_rows

N_SPLITS = 5
RIDGE_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]
LASSO_GRID = [0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0]
POLY_GRID = [(io, a) for io in (True, False) for a in [0.1, 1.0, 10.0, 100.0, 1000.0]]
#: Designs with more terms are fitted without a Gram matrix of all of them, to the same solution.
MOST_GRAM_TERMS = 4_000
KEYS = ["dept_id", "store_id", "week_start"]

#: Coefficients are stored as the bytes of their float64 values, as there may be millions.
FIT_SCHEMA = (
    "model string, candidate int, params_json string, fold_rmse array<double>, mean_rmse double, "
    "std_rmse double, chosen boolean, intercept double, coef binary"
)


def fitted_design(spark: SparkSession, root: str) -> design_ops.Design:
    """The design fitted on training rows, stored as its scaler and level tables."""
    inp = Inputs(spark, root)
    train = training_rows(spark, root)
    cache: dict = {}

    def fit():
        if "d" not in cache:
            cache["d"] = design_ops.fit_design(train)
        return cache["d"]

    scaler = inp.stored("design_scaler", PANEL_READS, {}, lambda: design_ops.scaler_table(spark, fit()))
    levels = inp.stored("design_levels", PANEL_READS, {}, lambda: design_ops.levels_table(spark, fit()))
    s = scaler.orderBy("position").collect()
    lv: dict[str, list[str]] = {}
    for r in levels.collect():
        lv.setdefault(r["source"], []).append(r["level"])
    order = ["dept_id", "store_id", "state_id"]
    return design_ops.Design(
        [r["feature"] for r in s],
        [r["mean"] for r in s],
        [r["std"] for r in s],
        {k: sorted(lv[k]) for k in order if k in lv},
    )


def scaler_stats(spark: SparkSession, root: str) -> DataFrame:
    return design_ops.scaler_table(spark, fitted_design(spark, root))


def dummy_levels(spark: SparkSession, root: str) -> DataFrame:
    return design_ops.levels_table(spark, fitted_design(spark, root))


def polynomial_terms(spark: SparkSession, root: str) -> DataFrame:
    return design_ops.poly_table(spark, fitted_design(spark, root).names())


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Last week's sales as the forecast of every holdout row."""
    return holdout_rows(spark, root).select(
        *KEYS,
        F.col("log_unit_sales_lag1").alias("pred_log"),
        F.col("unit_sales_lag1").alias("pred_units"),
        F.col("unit_sales").alias("actual_units"),
    )


def training_blocks(spark: SparkSession, root: str, folds: str = "time") -> DataFrame:
    """Training rows with y and the block of their fold.

    Folds are cut on weeks, or with folds="row" on the position of the rows by store, department and week.
    """
    train = training_rows(spark, root).withColumn("y", F.col(TARGET))
    if folds == "time":
        return linear.fold_blocks(train, splits.week_positions(train), N_SPLITS)
    numbered = splits.row_positions(train, ["store_id", "dept_id", "week_start"])
    return numbered.withColumn("block", linear.fold_block("pos", "n", N_SPLITS))


_GRAM_CACHE: dict[tuple, dict] = {}


def fold_rows(spark: SparkSession, root: str, folds: str) -> DataFrame:
    """Training rows with y and block; folds="holdout" gives the holdout as one block."""
    if folds == "holdout":
        return holdout_rows(spark, root).withColumns({"y": F.col(TARGET), "block": F.lit(0)})
    return training_blocks(spark, root, folds)


def linear_grams(spark: SparkSession, root: str, folds: str = "time") -> dict[int, level_sums.LevelGram]:
    """Stored block Grams of the design without products, which least squares, ridge and lasso share."""
    inp, d = Inputs(spark, root), fitted_design(spark, root)
    params = {"splits": N_SPLITS, "folds": folds}
    shared = inp.stored("linear_grams", PANEL_READS, params, lambda: level_sums.shared_grams(fold_rows(spark, root, folds), d))
    sums = inp.stored("linear_level_sums", PANEL_READS, params, lambda: level_sums.level_sums(fold_rows(spark, root, folds), d))
    key = (shared.inputFiles()[0] if shared.inputFiles() else root, None)
    if key not in _GRAM_CACHE:
        _GRAM_CACHE[key] = level_sums.collect(shared, sums, d)
    return _GRAM_CACHE[key]


def grams_table(spark: SparkSession, root: str, folds: str = "time") -> DataFrame:
    """Stored block Grams of the training design with every degree-2 term; folds="holdout" gives one of the holdout."""
    inp = Inputs(spark, root)
    d = fitted_design(spark, root)
    p = len(d.names())

    def build():
        # the Gram pass is compute-bound: spread its rows over every core of the cluster
        rows = d.project(fold_rows(spark, root, folds), ["block", "y"]).repartition(spark.sparkContext.defaultParallelism)
        return linear.block_grams_frame(rows, p, linear.with_pairs(p, "full"))

    return inp.stored("grams", PANEL_READS, {"poly": "full", "splits": N_SPLITS} | ({} if folds == "time" else {"folds": folds}), build)


def term_index(p: int, poly: str) -> list[int]:
    """Positions, among the full degree-2 terms, of the terms of a design variant."""
    full = design_ops.poly_pairs(p, False)
    keep = set(design_ops.poly_pairs(p, poly == "interaction_only"))
    return list(range(p)) + [p + k for k, pr in enumerate(full) if pr in keep]


def grams(spark: SparkSession, root: str, poly: str | None = None, folds: str = "time") -> dict:
    """Block Grams of a design variant (poly: None, 'interaction_only' or 'full').

    Only the stored chunks holding the variant's rows are read; results are kept for the session.
    """
    if poly is None:
        return linear_grams(spark, root, folds)
    table = grams_table(spark, root, folds)
    p = len(fitted_design(spark, root).names())
    terms = term_index(p, poly)
    size = p + len(design_ops.poly_pairs(p, False)) + 2
    key = (table.inputFiles()[0] if table.inputFiles() else root, poly)
    if key not in _GRAM_CACHE:
        idx = [0] + [t + 1 for t in terms] + [size - 1]
        _GRAM_CACHE[key] = linear.collect_sub_grams(table, size, idx)
    return _GRAM_CACHE[key]


def _fit_records(spark: SparkSession, root: str, model: str) -> list[tuple]:
    """Fold scores of every candidate, the chosen one (lowest mean, first on ties) refit."""
    scored, solver, tried = [], _solver(model), Candidates(spark, root)
    for k, (params, folds) in enumerate(zip(CANDIDATES[model], tried.all_scores(CANDIDATES[model], solver))):
        scored.append((k, params, folds, float(np.mean(folds)), float(np.std(folds))))
    best = min(scored, key=lambda s: (s[3], s[0]))
    out = []
    for k, params, folds, mean, std in scored:
        fit = tried.fit(params, solver) if k == best[0] else None
        coef = fit.coef.tobytes() if fit else None
        out.append((model, k, json.dumps(params, sort_keys=True), folds, mean, std, fit is not None, fit.intercept if fit else None, coef))
    return out


def variant(params: dict) -> str | None:
    """The degree-2 terms that go with a model's parameters."""
    return None if "interaction_only" not in params else "interaction_only" if params["interaction_only"] else "full"


def poly_terms(d: design_ops.Design, params: dict) -> products.Terms:
    return products.Terms(d, bool(params["interaction_only"]))


class Candidates:
    """Fold scores and fits of regression candidates, for one way of cutting folds."""

    def __init__(self, spark: SparkSession, root: str, folds: str = "time"):
        self.spark, self.root, self.folds = spark, root, folds
        self.design = fitted_design(spark, root)
        self._grams: dict[tuple, dict] = {}

    def grams(self, params: dict, folds: str | None = None) -> dict:
        key = (variant(params), folds or self.folds)
        if key not in self._grams:
            self._grams[key] = grams(self.spark, self.root, *key)
        return self._grams[key]

    def small(self, params: dict) -> bool:
        return variant(params) is None or poly_terms(self.design, params).size <= MOST_GRAM_TERMS

    @cached_property
    def rows(self) -> DataFrame:
        return training_blocks(self.spark, self.root, self.folds)

    def scores(self, params: dict, solver: Callable) -> list[float]:
        """Validation RMSE in every fold."""
        return self.all_scores([params], solver)[0]

    def all_scores(self, grid: list[dict], solver: Callable) -> list[list[float]]:
        """Validation RMSE of every candidate in every fold."""
        return self._each(grid, lambda p: linear.cv_scores(self.grams(p), N_SPLITS, lambda g: solver(g, p), level_sums.rmse), lambda: self.rows, list(range(N_SPLITS)))

    def holdout_rmse(self, grid: list[dict], solver: Callable) -> list[float]:
        """RMSE on the holdout of every candidate's fit on all training rows."""

        def rows() -> DataFrame:
            held = holdout_rows(self.spark, self.root).withColumns({"y": F.col(TARGET), "block": F.lit(N_SPLITS + 1)})
            return self.rows.select(*held.columns).unionAll(held)

        found = self._each(grid, lambda p: [level_sums.rmse(self.grams(p, "holdout")[0], self.fit(p, solver))], rows, [N_SPLITS])
        return [scores[0] for scores in found]

    def _each(self, grid: list[dict], small: Callable, rows: Callable, upto: list[int]) -> list[list[float]]:
        """Scores of every candidate; large designs of the same terms share the passes over the rows."""
        found = {i: small(p) for i, p in enumerate(grid) if self.small(p)}
        for kind in {variant(p) for i, p in enumerate(grid) if i not in found}:
            some = [i for i, p in enumerate(grid) if i not in found and variant(p) == kind]
            found |= zip(some, products.validated(rows(), poly_terms(self.design, grid[some[0]]), [grid[i]["alpha"] for i in some], upto))
        return [found[i] for i in range(len(grid))]

    def fit(self, params: dict, solver: Callable) -> linear.Fit:
        """The fit on all training rows."""
        if self.small(params):
            return solver(linear.prefix(self.grams(params), N_SPLITS), params)
        return products.fit_products(self.rows, poly_terms(self.design, params), params["alpha"], [N_SPLITS])[0]


def trained_poly(spark: SparkSession, root: str, params: dict) -> linear.Fit:
    """The polynomial ridge with the given parameters, fitted on all training rows."""
    return Candidates(spark, root).fit(params, _solver("poly_ridge"))


def _solver(model: str):
    if model == "lasso":
        # Fits along the penalty path share warm starts; one path per training Gram.
        paths: dict[str, dict[float, linear.Fit]] = {}

        def solve(g, pr):
            key = hashlib.sha1(g.shared.tobytes()).hexdigest()
            if key not in paths:
                paths[key] = level_sums.lasso_path(g, LASSO_GRID)
            return paths[key][pr["alpha"]]

        return solve
    return lambda g, pr: level_sums.solve_ridge(g, pr.get("alpha", 0.0))


CANDIDATES = {
    "ols": [{}],
    "ridge": [{"alpha": a} for a in RIDGE_GRID],
    "lasso": [{"alpha": a} for a in LASSO_GRID],
    "poly_ridge": [{"interaction_only": io, "alpha": a} for io, a in POLY_GRID],
}


def model_fit(spark: SparkSession, root: str, model: str) -> DataFrame:
    """Stored tuning record of a linear model: one row per candidate, coefficients on the chosen."""
    inp = Inputs(spark, root)

    def build():
        return spark.createDataFrame(_fit_records(spark, root, model), FIT_SCHEMA)

    return inp.stored("fitted_model", PANEL_READS, {"model": model, "splits": N_SPLITS}, build)


def chosen(spark: SparkSession, root: str, model: str) -> tuple[dict, linear.Fit]:
    r = model_fit(spark, root, model).where("chosen").first()
    return json.loads(r["params_json"]), linear.Fit(r["intercept"], np.frombuffer(r["coef"]))


def poly_predictions(spark: SparkSession, root: str, params: dict, fit: linear.Fit) -> DataFrame:
    """dept_id, store_id, week_start, pred_log of a polynomial ridge fit on every holdout row."""
    return products.predict_products(holdout_rows(spark, root), poly_terms(fitted_design(spark, root), params), fit, KEYS)


def holdout_predictions(spark: SparkSession, root: str, model: str) -> DataFrame:
    """dept_id, store_id, week_start, pred_log of the chosen model on every holdout row."""
    params, fit = chosen(spark, root, model)
    if model == "poly_ridge":
        return poly_predictions(spark, root, params, fit)
    return products.predict_products(holdout_rows(spark, root), products.Inputs(fitted_design(spark, root), False), fit, KEYS)


def tuning_fold_check(spark: SparkSession, root: str) -> DataFrame:
    """Scores and choices of both ridge grids with folds cut on time and on row position, next to the holdout's verdict."""
    grid = [("linear", p) for p in CANDIDATES["ridge"]]
    grid += [("products" if p["interaction_only"] else "products_squares", p) for p in CANDIDATES["poly_ridge"]]
    rows, solver, final = [], _solver("ridge"), []
    for folds in ("time", "row"):
        tried = Candidates(spark, root, folds)
        # the fit on all training rows, and so its error on the holdout, is the same for all folds
        final = final or tried.holdout_rmse([p for _, p in grid], solver)
        scores = tried.all_scores([p for _, p in grid], solver)
        means = [float(np.mean(s)) for s in scores]
        parts = (range(len(CANDIDATES["ridge"])), range(len(CANDIDATES["ridge"]), len(grid)))
        best = {min(part, key=lambda i: (means[i], i)) for part in parts}
        rows += [(folds, terms, p["alpha"], means[i], float(np.std(scores[i])), i in best, final[i]) for i, (terms, p) in enumerate(grid)]
    return spark.createDataFrame(rows, "scheme string, terms string, alpha double, cv_mean double, cv_std double, chosen boolean, holdout_rmse double")


def fit_ols(spark: SparkSession, root: str) -> DataFrame:
    return holdout_predictions(spark, root, "ols")


def tune_ridge(spark: SparkSession, root: str) -> DataFrame:
    params, _ = chosen(spark, root, "ridge")
    return holdout_predictions(spark, root, "ridge").withColumn("alpha", F.lit(params["alpha"]).cast("double"))


def tune_lasso(spark: SparkSession, root: str) -> DataFrame:
    params, _ = chosen(spark, root, "lasso")
    return holdout_predictions(spark, root, "lasso").withColumn("alpha", F.lit(params["alpha"]).cast("double"))


def tune_poly_ridge(spark: SparkSession, root: str) -> DataFrame:
    params, _ = chosen(spark, root, "poly_ridge")
    return holdout_predictions(spark, root, "poly_ridge").withColumns(
        {
            "interaction_only": F.lit(bool(params["interaction_only"])),
            "alpha": F.lit(params["alpha"]).cast("double"),
        }
    )


def _coef_frame(spark: SparkSession, root: str, model: str) -> DataFrame:
    d = fitted_design(spark, root)
    _, fit = chosen(spark, root, model)
    rows = list(zip(d.names(), [float(v) for v in fit.coef]))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def top_coefficients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest tuned-ridge coefficients by absolute value (ties by name), intercept excluded."""
    from pyspark.sql import Window

    c = _coef_frame(spark, root, "ridge")
    w = Window.orderBy(F.abs("coefficient").desc(), "feature")
    return c.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "coefficient"
    )


PROMOTION_INPUTS = ["promo_share", "mean_discount_depth", "sales_weighted_discount_depth", "promo_share_lag1", "discount_depth_lag1"]


def coefficient_report(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """What the models learned: least squares' coefficients of the promotion inputs, and the k largest terms of the polynomial ridge.

    Ranks go by absolute size to 9 decimals, then by name.
    """
    d = fitted_design(spark, root)
    params, poly = chosen(spark, root, "poly_ridge")
    ols = dict(zip(d.names(), chosen(spark, root, "ols")[1].coef))
    # only terms about as large as the k-th can be among the k largest
    size = np.abs(poly.coef)
    large = np.flatnonzero(size >= np.partition(size, -min(k, len(size)))[-min(k, len(size))] - 1e-8)
    names = design_ops.poly_names(d.names(), params["interaction_only"])
    terms = {names[i]: poly.coef[i] for i in large}
    rows = []
    for model, coefs, most in (("ols", {c: ols[c] for c in PROMOTION_INPUTS}, len(PROMOTION_INPUTS)), ("poly_ridge", terms, k)):
        largest = sorted(coefs.items(), key=lambda t: (-round(abs(float(t[1])), 9), t[0]))[:most]
        rows += [(model, rank, term, float(value)) for rank, (term, value) in enumerate(largest, 1)]
    return spark.createDataFrame(rows, "model string, rank int, term string, coefficient double")


def implied_lift(spark: SparkSession, root: str) -> DataFrame:
    """Effect of one standard deviation more discount or promotion share, from the OLS fit."""
    feats = ["sales_weighted_discount_depth", "promo_share"]
    c = _coef_frame(spark, root, "ols").where(F.col("feature").isin(*feats))
    stds = training_rows(spark, root).agg(*[F.stddev_samp(f).alias(f) for f in feats])
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("feature_std")) for f in feats])
    s = stds.select(F.inline(cells))
    return c.join(s, "feature").select(
        "feature",
        F.col("coefficient").alias("beta"),
        F.exp("coefficient").alias("multiplier"),
        (F.expm1("coefficient") * 100).alias("lift_pct"),
        "feature_std",
    )


def model_sparsity(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero lasso coefficients of the tuned fit, out of all design columns."""
    _, fit = chosen(spark, root, "lasso")
    rows = [("lasso", "nonzero_coefficients", float(np.count_nonzero(fit.coef)), float(len(fit.coef)))]
    return spark.createDataFrame(rows, "model string, measure string, value double, out_of double")
