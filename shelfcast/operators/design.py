"""The design matrix: scaled numeric inputs, indicator columns and degree-2 terms.

Fitted state is small and lives in plain objects: 17 means and divisors, and the sorted levels of
three categorical columns. Columns are built as SQL expressions over the feature rows, so the
design stays a projection inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import CATEGORICAL_INPUTS, NUMERIC_INPUTS

# Distinct levels of one categorical input pulled to the driver; more would not be a category.
MAX_LEVELS = 100_000


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Design:
    numeric: list[str]
    means: list[float]
    stds: list[float]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def divisors(self) -> list[float]:
        return [s if s not in (0.0, None) and s == s else 1.0 for s in self.stds]

    def dummy_names(self) -> list[str]:
        return [f"{src}_{lv}" for src in self.levels for lv in self.levels[src][1:]]

    def names(self) -> list[str]:
        return list(self.numeric) + self.dummy_names()

    def first(self, column: str) -> int:
        """The place of a category's first indicator among all inputs."""
        before = list(self.levels)[: list(self.levels).index(column)]
        return len(self.numeric) + sum(len(self.levels[c]) - 1 for c in before)

    def apart(self) -> tuple[str, Design]:
        """The category with most levels, and the design without it."""
        column = max(self.levels, key=lambda c: len(self.levels[c]))
        return column, Design(self.numeric, self.means, self.stds, {c: v for c, v in self.levels.items() if c != column})

    def column_sql(self) -> list[str]:
        """One SQL expression per design column, in design order."""
        out = []
        for c, m, d in zip(self.numeric, self.means, self.divisors):
            out.append(f"((CAST(`{c}` AS DOUBLE) - ({m!r})) / ({d!r}))")
        for src in self.levels:
            for lv in self.levels[src][1:]:
                out.append(f"(CASE WHEN `{src}` = {_sql_str(lv)} THEN 1.0 ELSE 0.0 END)")
        return out

    def project(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """`keep` columns plus x0..x{p-1}, the design columns."""
        return df.selectExpr(*[f"`{k}`" for k in keep], *[f"{e} AS x{i}" for i, e in enumerate(self.column_sql())])


def fit_design(train: DataFrame, numeric: list[str] = NUMERIC_INPUTS, categorical: list[str] = CATEGORICAL_INPUTS) -> Design:
    """Training means and population standard deviations, and sorted levels of each category."""
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numeric)],
    ).first()
    means = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(numeric))]
    stds = [float(stats[f"s{i}"]) if stats[f"s{i}"] is not None else 0.0 for i in range(len(numeric))]
    levels = {}
    for c in categorical:
        vals = [r[0] for r in train.select(c).where(F.col(c).isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()]
        if len(vals) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
        levels[c] = sorted(vals)
    return Design(list(numeric), means, stds, levels)


def scaler_table(spark: SparkSession, d: Design) -> DataFrame:
    rows = [(i + 1, c, m, s, dv) for i, (c, m, s, dv) in enumerate(zip(d.numeric, d.means, d.stds, d.divisors))]
    schema = "position int, feature string, mean double, std double, divisor double"
    return spark.createDataFrame(rows, schema)


def levels_table(spark: SparkSession, d: Design) -> DataFrame:
    rows = []
    pos = len(d.numeric) + 1
    for src, lvls in d.levels.items():
        for k, lv in enumerate(lvls):
            if k == 0:
                rows.append((src, lv, f"{src}_{lv}", True, None))
            else:
                rows.append((src, lv, f"{src}_{lv}", False, pos))
                pos += 1
    schema = "source string, level string, name string, dropped boolean, position int"
    return spark.createDataFrame(rows, schema)


def poly_pairs(p: int, interaction_only: bool) -> list[tuple[int, int]]:
    """Index pairs (i, j), i <= j, of the degree-2 products after the p inputs themselves."""
    return [(i, j) for i in range(p) for j in range(i, p) if not (interaction_only and i == j)]


def poly_names(names: list[str], interaction_only: bool) -> list[str]:
    out = list(names)
    for i, j in poly_pairs(len(names), interaction_only):
        out.append(f"{names[i]}^2" if i == j else f"{names[i]} {names[j]}")
    return out


def poly_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """Every term with its factors and position, for both variants. Spark makes the rows, as there may be millions."""
    name = F.array(*map(F.lit, names))
    one = spark.range(len(names)).select((F.col("id") + 1).alias("position"), F.get(name, F.col("id").cast("int")).alias("name"))
    single = one.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("interaction_only"), "position", "name", F.col("name").alias("factor_a"), F.lit(None).cast("string").alias("factor_b"))
    found = single
    for leave_out in (True, False):
        p = len(names) - leave_out
        pairs = spark.range(p).select(F.col("id").alias("i"), F.explode(F.sequence(F.col("id") + int(leave_out), F.lit(len(names) - 1).cast("long"))).alias("j"))
        at = F.expr(f"{len(names) + 1 - leave_out} + i * {p} - (i * (i - 1)) div 2 + j - i")
        a, b = F.get(name, F.col("i").cast("int")), F.get(name, F.col("j").cast("int"))
        joined = F.when(F.col("i") == F.col("j"), F.concat(a, F.lit("^2"))).otherwise(F.concat(a, F.lit(" "), b))
        found = found.unionAll(pairs.select(F.lit(leave_out), at, joined, a, b))
    return found.withColumn("position", F.col("position").cast("int"))
