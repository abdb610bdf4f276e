"""Linear models whose design has a category of many levels, such as thousands of stores.

A row has one indicator of a category at most, so among themselves the indicators' part of the Gram
matrix is a diagonal. The category with most levels is therefore kept as one row of sums per level,
beside a small matrix of all other inputs. Least squares, ridge and lasso are solved in that form, to
the same fits as from the whole matrix, and time and memory grow with the levels, not their square.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import linear
from shelfcast.operators.design import Design
from shelfcast.operators.linear import Fit
from shelfcast.sources.tables import spread


@dataclass(frozen=True)
class LevelGram:
    """The Gram matrix of [1, x, y] without one category's indicators, and the sums of [1, x, y] over the rows of each.

    The indicators' first place among all inputs is `first`.
    """

    shared: np.ndarray
    sums: np.ndarray
    first: int

    def __add__(self, other: LevelGram) -> LevelGram:
        return LevelGram(self.shared + other.shared, self.sums + other.sums, self.first)

    def __radd__(self, zero: int) -> LevelGram:
        return self

    def fit(self, shared: np.ndarray, own: np.ndarray) -> Fit:
        """A fit from the weights of [1, x] and of the indicators."""
        at = 1 + self.first
        return Fit(float(shared[0]), np.concatenate([shared[1:at], own, shared[at:]]))

    def parts(self, coef: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the inputs and of the indicators."""
        own = slice(self.first, self.first + len(self.sums))
        return np.delete(coef, own), coef[own]


def shared_grams(rows: DataFrame, design: Design) -> DataFrame:
    """Per block, the Gram matrix of the inputs without the largest category. `rows` holds raw inputs, block and y."""
    _, rest = design.apart()
    return linear.block_grams_frame(spread(rest.project(rows, ["block", "y"])), len(rest.names()))


def level_sums(rows: DataFrame, design: Design) -> DataFrame:
    """Per block and level of the largest category: the sums of [1, x, y]."""
    column, rest = design.apart()
    given = ["y" if k == len(rest.names()) else f"x{k}" for k in range(len(rest.names()) + 1)]
    sums = F.array(F.count(F.lit(1)).cast("double"), *[F.sum(F.col(c).cast("double")) for c in given])
    return rest.project(rows, ["block", "y", column]).groupBy("block", F.col(column).alias("level")).agg(sums.alias("sums"))


def collect(grams: DataFrame, sums: DataFrame, design: Design) -> dict[int, LevelGram]:
    """The Gram matrix of every block."""
    column, rest = design.apart()
    shared = linear.collect_grams(grams)
    place = {level: k for k, level in enumerate(design.levels[column][1:])}
    own = {block: np.zeros((len(place), len(rest.names()) + 2)) for block in shared}
    for r in sums.toLocalIterator():
        if r["level"] in place:
            own[r["block"]][place[r["level"]]] = r["sums"]
    return {block: LevelGram(g, own[block], design.first(column)) for block, g in shared.items()}


def solve_ridge(g: np.ndarray | LevelGram, alpha: float) -> Fit:
    """The ridge fit, or with alpha = 0 the least squares fit of smallest norm."""
    if isinstance(g, np.ndarray):
        return linear.solve_ridge(g, alpha)
    if alpha == 0:
        return _least_squares(g)
    size = g.sums[:, :1] + alpha
    shared = linear.solve_ridge(g.shared - g.sums.T @ (g.sums / size), alpha).weights()
    return g.fit(shared, (g.sums[:, -1] - g.sums[:, :-1] @ shared) / size[:, 0])


def _least_squares(g: LevelGram) -> Fit:
    """Any solution, less its part along the directions that change no prediction."""
    size = np.maximum(g.sums[:, :1], 1.0)  # a level without rows has sums of 0
    left = (g.shared - g.sums.T @ (g.sums / size)) / g.shared[0, 0]
    value, vector = np.linalg.eigh(left[:-1, :-1])
    known = value > 1e-10 * value.max()
    shared = vector[:, known] @ (vector[:, known].T @ left[:-1, -1] / value[known])
    own = (g.sums[:, -1] - g.sums[:, :-1] @ shared) / size[:, 0]
    free = vector[:, ~known]
    free_own = -(g.sums[:, :-1] @ free) / size
    back = np.linalg.lstsq(np.vstack([free[1:], free_own]), np.concatenate([shared[1:], own]), rcond=None)[0]
    return g.fit(shared - free @ back, own - free_own @ back)


def rmse(g: np.ndarray | LevelGram, fit: Fit) -> float:
    """Root mean squared error of a fit on the rows of a Gram matrix."""
    if isinstance(g, np.ndarray):
        return linear.rmse(g, fit)
    rest, own = g.parts(fit.coef)
    w = np.concatenate([[fit.intercept], rest, [-1.0]])
    sse = w @ g.shared @ w + 2 * own @ (g.sums @ w) + own @ (g.sums[:, 0] * own)
    return float(np.sqrt(max(sse, 0.0) / g.shared[0, 0]))


def solve_lasso(g: LevelGram, alpha: float, start: np.ndarray | None = None, tol: float = 1e-13, gap_tol: float = 1e-9, max_sweeps: int = 200_000) -> Fit:
    """The lasso by cyclic coordinate descent, with the objective and the end of `linear.solve_lasso`."""
    n = g.shared[0, 0]
    mean, size = g.shared[0, 1:-1] / n, g.sums[:, 0] / n
    my = g.shared[0, -1] / n
    yy = g.shared[-1, -1] / n - my * my
    among = g.shared[1:-1, 1:-1] / n - np.outer(mean, mean)
    across = np.ascontiguousarray((g.sums[:, 1:-1] / n - np.outer(size, mean)).T)
    xy, own_xy = g.shared[1:-1, -1] / n - mean * my, g.sums[:, -1] / n - size * my
    w, own = (np.zeros(len(xy)), np.zeros(len(own_xy))) if start is None else (v.copy() for v in g.parts(start))
    grad = xy - among @ w - across @ own
    # the indicators' gradient lacks size * total, which changes with each of them
    own_grad, total = own_xy - w @ across - size * own, float(size @ own)
    sizes = size.tolist()

    def descend(places: range) -> float:
        most = 0.0
        for j in places:
            if among[j, j] <= 1e-300:
                continue
            new = _shrunk(grad[j] + among[j, j] * w[j], alpha) / among[j, j]
            if (d := new - w[j]) != 0.0:
                grad[:] -= among[j] * d
                own_grad[:] -= across[j] * d
                w[j] = new
                most = max(most, abs(d))
        return most

    for _ in range(max_sweeps):
        biggest = descend(range(g.first))
        found, gradient = own.tolist(), own_grad.tolist()
        for j, s in enumerate(sizes):
            curve = s - s * s
            if curve <= 1e-300:
                continue
            old = found[j]
            rho = gradient[j] + s * total + curve * old
            new = (rho - alpha) / curve if rho > alpha else (rho + alpha) / curve if rho < -alpha else 0.0
            total += s * (new - old)
            found[j] = new
        change = np.array(found) - own
        own += change
        grad -= across @ change
        own_grad -= size * change
        biggest = max(biggest, np.abs(change).max(initial=0.0), descend(range(g.first, len(w))))
        if biggest < tol:
            break
        every = own_grad + size * total
        explained = xy @ w + own_xy @ own
        rr = max(yy - explained - grad @ w - every @ own, 0.0)
        primal = 0.5 * rr + alpha * (np.abs(w).sum() + np.abs(own).sum())
        xr = max(np.abs(grad).max(initial=0.0), np.abs(every).max(initial=0.0))
        scale = min(1.0, alpha / xr) if xr > 0 else 1.0
        if primal - scale * (yy - explained) + 0.5 * scale * scale * rr <= gap_tol * max(primal, 1e-300):
            break
    else:
        raise ArithmeticError(f"the lasso with penalty {alpha} still changes after {max_sweeps} sweeps")
    return g.fit(np.concatenate([[my - mean @ w - size @ own], w]), own)


def _shrunk(value: float, by: float) -> float:
    return value - by if value > by else value + by if value < -by else 0.0


def lasso_path(g: LevelGram, alphas: list[float]) -> dict[float, Fit]:
    """Lasso fits for every penalty, largest first, each started from the one before."""
    out: dict[float, Fit] = {}
    start = None
    for a in sorted(set(alphas), reverse=True):
        out[a] = solve_lasso(g, a, start)
        start = out[a].coef
    return out
