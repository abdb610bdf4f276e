"""Ridge regression on products of inputs, for designs with thousands of indicator columns.

With thousands of stores a degree-2 design has millions of terms, but a row has few that aren't
zero: products of its numbers and of one indicator per category. Terms are therefore built where a
row is read and never stored. Fits come from the conjugate gradient method, which needs only
products of the design with a vector, one distributed pass each. Terms of the same indicator are
nearly collinear, so every step first solves these small groups exactly (block preconditioning).
The fit is that of the normal equations, to within the tolerance. Where only one category has many
levels, the equations are solved directly instead, in two passes (see `elimination`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import elimination
from shelfcast.operators.design import Design
from shelfcast.operators.linear import GRAM_SCHEMA, Fit, sum_partials

CHUNK = 1 << 16
#: Largest allowed ratio of the residual of the normal equations to their right-hand side.
TOLERANCE = 1e-9
MOST_STEPS = 2_000


@dataclass
class Terms:
    """The inputs of a design and their products, in the order of `design.poly_pairs`."""

    design: Design
    interaction_only: bool

    def __post_init__(self) -> None:
        self.numbers = len(self.design.numeric)
        self.inputs = len(self.design.names())
        pairs = self.inputs * (self.inputs + 1) // 2 - self.inputs * self.interaction_only
        self.size = self.inputs + pairs
        self.first = {}  # of every category, the position of its first indicator
        at = self.numbers
        for source, levels in self.design.levels.items():
            self.first[source] = at
            at += len(levels) - 1

    @property
    def columns(self) -> list[str]:
        return [*self.design.numeric, *self.design.levels]

    def product(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The position of the product of inputs i <= j (i < j if squares are left out)."""
        p = self.inputs - self.interaction_only
        return self.inputs + i * p - i * (i - 1) // 2 + j - i - self.interaction_only

    def codes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Per category, the position of every row's indicator (-1: none)."""
        codes = []
        for source, levels in self.design.levels.items():
            code = pc.fill_null(pc.index_in(batch.column(source), pa.array(levels[1:], pa.string())), -1).to_numpy(zero_copy_only=False)
            codes.append(np.where(code >= 0, code + self.first[source], -1))
        return np.column_stack(codes) if codes else np.empty((batch.num_rows, 0), np.int64)

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Scaled numbers and indicators of every row."""
        x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in self.design.numeric])
        return (x - np.array(self.design.means)) / np.array(self.design.divisors), self.codes(batch)

    def expand(self, x: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and values of every row's terms, the intercept first at position 0 and all others one later."""
        at = np.hstack([np.broadcast_to(np.arange(self.numbers), x.shape), np.maximum(codes, 0)]).astype(np.int64)
        value = np.hstack([x, codes >= 0])
        i, j = np.triu_indices(at.shape[1], int(self.interaction_only))
        # a missing indicator has value 0, and any position serves
        products = np.where((value[:, i] != 0) & (value[:, j] != 0), self.product(at[:, i], at[:, j]), 0)
        ones = np.ones((len(x), 1))
        return np.hstack([0 * ones.astype(np.int64), at + 1, products + 1]), np.hstack([ones, value, value[:, i] * value[:, j]])

    def predict(self, fit: Fit, x: np.ndarray, codes: np.ndarray) -> np.ndarray:
        at, value = self.expand(x, codes)
        return (value * fit.weights()[at]).sum(1)


class Inputs(Terms):
    """The inputs of a design alone, for fits without products."""

    def predict(self, fit: Fit, x: np.ndarray, codes: np.ndarray) -> np.ndarray:
        # a row without an indicator has code -1, and takes the 0 at the end
        return fit.intercept + x @ fit.coef[: self.numbers] + np.append(fit.coef, 0.0)[codes].sum(1)


def chunks(key: int, vector: np.ndarray) -> pa.RecordBatch:
    """A vector as records of bounded size (key, first position, bytes)."""
    starts = list(range(0, len(vector), CHUNK))
    rows = [vector[s : s + CHUNK].tobytes() for s in starts]
    return pa.RecordBatch.from_arrays([pa.array([key] * len(starts), pa.int32()), pa.array(starts, pa.int32()), pa.array(rows, pa.binary())], ["block", "i", "row"])


def _summed(rows: DataFrame, kernel: Callable, keys: int, size: int, tasks: int) -> np.ndarray:
    """The kernel's vectors, summed over all tasks: one row per key."""
    out = np.zeros((keys, size))
    for r in sum_partials(rows.mapInArrow(kernel, GRAM_SCHEMA), tasks).collect():
        part = np.frombuffer(bytes(r["row"]))
        out[r["block"], r["i"] : r["i"] + len(part)] = part
    return out


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _transposed(terms: Terms, upto: list[int], weights: np.ndarray | None, use_y: bool):
    """Per system, the terms' products with what is left of y (or with minus the prediction); without weights, the terms' squares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(upto), terms.size + 1))
        for batch in _slices(batches):
            at, value = terms.expand(*terms.read(batch))
            block = batch.column("block").to_numpy(zero_copy_only=False)
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(float) if use_y else np.zeros(len(at))
            for k, last in enumerate(upto):
                own = block <= last
                if weights is None:
                    amount = value[own] ** 2
                else:
                    amount = value[own] * (y[own] - (value[own] * weights[k][at[own]]).sum(1))[:, None]
                total[k] += np.bincount(at[own].ravel(), amount.ravel(), terms.size + 1)
        for k in range(len(upto)):
            yield chunks(k, total[k])

    return run


def _groups(terms: Terms, blocks: int):
    """Per block, Gram matrices of the terms made of numbers alone, and of [1, numbers] for the rows of each indicator."""
    i, j = np.triu_indices(terms.numbers, int(terms.interaction_only))
    width, wide = terms.numbers + 1, 1 + terms.numbers + len(i)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((blocks, wide, wide))
        each = np.zeros((blocks, terms.inputs - terms.numbers, width * width))
        for batch in _slices(batches):
            x, codes = terms.read(batch)
            block = batch.column("block").to_numpy(zero_copy_only=False)
            one = np.hstack([np.ones((len(x), 1)), x])
            z = np.hstack([one, x[:, i] * x[:, j]])
            outer = (one[:, :, None] * one[:, None, :]).reshape(len(x), -1)
            for b in np.unique(block):
                own = block == b
                dense[b] += z[own].T @ z[own]
                for code in codes[own].T:
                    known = np.flatnonzero(code >= 0)
                    order = known[np.argsort(code[known], kind="stable")]
                    level, first = np.unique(code[order], return_index=True)
                    if len(level):
                        each[b, level - terms.numbers] += np.add.reduceat(outer[own][order], first)
        for b in range(blocks):
            yield chunks(b, np.concatenate([dense[b].ravel(), each[b].ravel()]))

    return run


class _Preconditioner:
    """Solves the groups of terms that share an indicator, and the one without, each by itself."""

    def __init__(self, terms: Terms, grams: np.ndarray, squares: np.ndarray, alpha: float):
        n, width = terms.numbers, terms.numbers + 1
        i, j = np.triu_indices(n, int(terms.interaction_only))
        wide = 1 + n + len(i)
        penalty = np.diag([1e-9 * max(grams[0], 1.0)] + [alpha] * (wide - 1))
        self.diagonal = squares + alpha
        self.diagonal[self.diagonal <= 0] = 1.0
        self.dense_at = np.concatenate([np.arange(width), terms.product(i, j) + 1])
        self.dense = np.linalg.pinv(grams[: wide * wide].reshape(wide, wide) + penalty, hermitian=True)
        level = np.arange(n, terms.inputs)
        number = np.arange(n)
        at = [level[:, None], terms.product(number[None, :], level[:, None])]
        shared = [*range(width)]
        if not terms.interaction_only:
            at.append(terms.product(level, level)[:, None])  # an indicator's square is the indicator
            shared.append(0)
        self.level_at = np.hstack(at) + 1
        each = grams[wide * wide :].reshape(-1, width, width)[:, shared][:, :, shared]
        self.levels = np.linalg.pinv(each + np.eye(len(shared)) * max(alpha, 1e-9), hermitian=True) if len(level) else each

    def __call__(self, residual: np.ndarray) -> np.ndarray:
        out = residual / self.diagonal
        out[self.dense_at] = self.dense @ residual[self.dense_at]
        out[self.level_at] = np.einsum("lij,lj->li", self.levels, residual[self.level_at])
        return out


def fit_products(rows: DataFrame, terms: Terms, alpha: float, upto: list[int], tolerance: float = TOLERANCE) -> list[Fit]:
    """Ridge fits of y on the inputs and their products, one for each entry of `upto`, which fits the rows whose block is no later.

    `rows` holds the design's raw inputs, block (from 0) and y. All fits share each pass over the rows. The driver
    holds a few vectors of one number per term. Raises an error if a fit doesn't converge.
    """
    if elimination.can_eliminate(terms, [alpha]):
        return elimination.solve_systems(rows, terms, [elimination.System(alpha, u) for u in upto], True)[0]
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    data = rows.select("block", "y", *terms.columns).repartition(tasks).persist()
    try:
        blocks = max(upto) + 1
        i, _ = np.triu_indices(terms.numbers, int(terms.interaction_only))
        size = (1 + terms.numbers + len(i)) ** 2 + (terms.inputs - terms.numbers) * (terms.numbers + 1) ** 2
        grams = np.cumsum(_summed(data.where(f"block < {blocks}"), _groups(terms, blocks), blocks, size, tasks), axis=0)
        squares = _summed(data, _transposed(terms, upto, None, False), len(upto), terms.size + 1, tasks)
        solve = [_Preconditioner(terms, grams[u], s, alpha) for u, s in zip(upto, squares)]
        penalty = np.concatenate([[0.0], np.full(terms.size, alpha)])

        weights = np.zeros((len(upto), terms.size + 1))
        residual = _summed(data, _transposed(terms, upto, weights, True), len(upto), terms.size + 1, tasks)
        goal = tolerance * np.linalg.norm(residual, axis=1)
        step = np.array([s(r) for s, r in zip(solve, residual)])
        direction, size_now = step.copy(), (residual * step).sum(1)
        for _ in range(MOST_STEPS):
            left = np.flatnonzero(np.linalg.norm(residual, axis=1) > goal)
            if not len(left):
                return [Fit(float(w[0]), w[1:]) for w in weights]
            some = direction[left]
            product = some * penalty - _summed(data, _transposed(terms, [upto[k] for k in left], some, False), len(left), terms.size + 1, tasks)
            length = size_now[left] / (some * product).sum(1)
            weights[left] += length[:, None] * some
            residual[left] -= length[:, None] * product
            step = np.array([solve[k](residual[k]) for k in left])
            size_new = (residual[left] * step).sum(1)
            direction[left] = step + (size_new / size_now[left])[:, None] * some
            size_now[left] = size_new
        raise RuntimeError(f"the fit for penalty {alpha} has not converged after {MOST_STEPS} steps")
    finally:
        data.unpersist()


def predict_products(rows: DataFrame, terms: Terms, fit: Fit, keys: list[str], without: list[str] | None = None) -> DataFrame:
    """The `keys` of every row with pred_log, the fitted value for its raw inputs.

    With `without`, base_log is the value had these inputs been 0.
    """
    absent = [terms.design.numeric.index(c) for c in without or []]
    zero = [-terms.design.means[i] / terms.design.divisors[i] for i in absent]
    made = ["pred_log", "base_log"][: 1 + (without is not None)]
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            x, codes = terms.read(batch)
            found = [terms.predict(fit, x, codes)]
            if without is not None:
                x[:, absent] = zero
                found.append(terms.predict(fit, x, codes))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(len(keys))), *map(pa.array, found)], [*keys, *made])

    schema = ", ".join([*(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys), *(f"{m} double" for m in made)])
    return rows.select(*keys, *[c for c in terms.columns if c not in keys]).mapInArrow(run, schema)


def named_terms(spark: SparkSession, terms: Terms, fit: Fit) -> DataFrame:
    """One row per coefficient, the intercept included: its term and value. Tasks make the names, as there may be millions."""
    names, skip = terms.design.names(), int(terms.interaction_only)
    first = np.arange(terms.inputs)
    starts = terms.product(first, first + skip)
    # the products of an input with itself and later ones stand together
    each = [(i, fit.coef[at : at + terms.inputs - i - skip].tobytes()) for i, at in enumerate(starts.tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, values in zip(batch.column("i").to_pylist(), batch.column("coef").to_pylist()):
                term = [f"{names[i]}^2" if i == j else f"{names[i]} {names[j]}" for j in range(i + skip, len(names))]
                yield pa.RecordBatch.from_arrays([pa.array(term, pa.string()), pa.array(np.frombuffer(values))], ["term", "coefficient"])

    schema = "term string, coefficient double"
    alone = [("(intercept)", fit.intercept), *zip(names, fit.coef[: terms.inputs].tolist())]
    return spark.createDataFrame(alone, schema).unionAll(spark.createDataFrame(each, "i int, coef binary").mapInArrow(run, schema))


def validated(rows: DataFrame, terms: Terms, alphas: list[float], upto: list[int]) -> list[list[float]]:
    """Per penalty, the root mean squared errors on the block after each entry of `upto`, of the fits to the rows up to there."""
    if elimination.can_eliminate(terms, alphas):
        found = elimination.solve_systems(rows, terms, [elimination.System(a, u) for a in alphas for u in upto], False)[1]
        return [found[k : k + len(upto)] for k in range(0, len(found), len(upto))]
    fits = [fit_products(rows.where(F.col("block") <= max(upto)), terms, a, upto) for a in alphas]
    return [[rmse(rows.where(F.col("block") == u + 1), terms, fit) for u, fit in zip(upto, some)] for some in fits]


def rmse(rows: DataFrame, terms: Terms, fit: Fit) -> float:
    """Root mean squared error of a fit for the column y; not a number without rows."""
    error = F.avg(F.pow(F.col("y") - F.col("pred_log"), 2))
    found = predict_products(rows, terms, fit, ["y"]).agg(error).first()[0]
    return math.nan if found is None else math.sqrt(found)
