"""Linear models fitted from distributed Gram matrices.

One pass over the rows builds, for every time block, the Gram matrix of z = [1, x, y]: each task
accumulates its rows with NumPy and emits one partial row per block and matrix row, and a grouped
sum adds the partials. The fold boundaries are block edges, so prefix sums of the blocks give every
fold's training Gram, and each validation block scores every candidate exactly:
SSE = y'y - 2 w'X'y + w'X'Xw. Ridge and least squares are then small solves, and the lasso is
coordinate descent on the same matrix. The matrices reaching the driver have (p + 2)^2 entries per
block, a size set by the feature count, never by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.design import poly_pairs

# A Gram row travels as the raw bytes of its float64 values: far cheaper than an array column.
GRAM_SCHEMA = T.StructType(
    [
        T.StructField("block", T.IntegerType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("row", T.BinaryType()),
    ]
)


def expand(x: np.ndarray, pairs: list[tuple[int, int]] | None) -> np.ndarray:
    """Inputs followed by the listed products of pairs of inputs."""
    if not pairs:
        return x
    ii = np.fromiter((i for i, _ in pairs), dtype=np.int64, count=len(pairs))
    jj = np.fromiter((j for _, j in pairs), dtype=np.int64, count=len(pairs))
    return np.hstack([x, x[:, ii] * x[:, jj]])


def _partials(p: int, pairs, weight: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack([b.column(f"x{k}").to_numpy(zero_copy_only=False) for k in range(p)]).astype(float)
            x = expand(x, pairs)
            y = b.column("y").to_numpy(zero_copy_only=False).astype(float)
            blk = b.column("block").to_numpy(zero_copy_only=False)
            w = b.column(weight).to_numpy(zero_copy_only=False).astype(float) if weight else None
            z = np.hstack([np.ones((len(y), 1)), x, y[:, None]])
            for k in np.unique(blk):
                m = blk == k
                zk = z[m]
                g = (zk * w[m][:, None]).T @ zk if w is not None else zk.T @ zk
                acc[int(k)] = acc.get(int(k), 0) + g
        for k, g in acc.items():
            yield chunked(k, g)

    return run


# Rows of a Gram travel and are summed in chunks of this many matrix rows: few enough groups
# for the grouped sum, small enough that one group never holds a large share of the matrix.
CHUNK_ROWS = 64


def chunked(key: int, g: np.ndarray) -> pa.RecordBatch:
    """One record per chunk of CHUNK_ROWS matrix rows: (key, first row index, raw bytes)."""
    g = np.ascontiguousarray(g)
    starts = list(range(0, g.shape[0], CHUNK_ROWS))
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([key] * len(starts), pa.int32()),
            "i": pa.array(starts, pa.int32()),
            "row": pa.array([g[s : s + CHUNK_ROWS].tobytes() for s in starts], pa.binary()),
        }
    )


def _sum_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack([np.frombuffer(b, dtype=np.float64) for b in pdf["row"]]), axis=0)
    return pd.DataFrame({"block": [pdf["block"].iloc[0]], "i": [pdf["i"].iloc[0]], "row": [total.tobytes()]})


#: Partials that one task adds up; with more tasks they are first summed in groups of this size.
SUMMED_AT_ONCE = 64


def sum_partials(partial: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sum the records of equal block and i over all tasks, as a tree, so that memory doesn't grow with their number."""
    tasks = tasks or partial.sparkSession.sparkContext.defaultParallelism
    if tasks > SUMMED_AT_ONCE:
        some = F.pmod(F.spark_partition_id(), F.lit(-(-tasks // SUMMED_AT_ONCE)))
        partial = partial.withColumn("some", some).groupBy("block", "i", "some").applyInPandas(_sum_rows, GRAM_SCHEMA)
    return partial.groupBy("block", "i").applyInPandas(_sum_rows, GRAM_SCHEMA)


def assemble(frame_rows) -> dict[int, np.ndarray]:
    """{key: matrix} from summed chunk records (key, first row, bytes) of square matrices."""
    parts: dict[int, dict[int, np.ndarray]] = {}
    for r in frame_rows:
        parts.setdefault(r[0], {})[r[1]] = np.frombuffer(bytes(r[2]), dtype=np.float64)
    out = {}
    for k, chunks in parts.items():
        flat = np.concatenate([chunks[s] for s in sorted(chunks)])
        q = int(round(np.sqrt(flat.size)))
        out[k] = flat.reshape(q, q)
    return out


def block_grams_frame(
    rows: DataFrame, p: int, pairs: list[tuple[int, int]] | None = None, weight: str | None = None
) -> DataFrame:
    """(block, i, row): row i of each block's Gram of [1, x, y], summed over all tasks.

    Input columns: block, x0..x{p-1}, y (and `weight`). Each task emits one partial per block
    and matrix row; the grouped sum adds as many partials per group as there were tasks.
    """
    cols = ["block", "y"] + [f"x{k}" for k in range(p)] + ([weight] if weight else [])
    partial = rows.select(*cols).mapInArrow(_partials(p, pairs, weight), GRAM_SCHEMA)
    return sum_partials(partial)


def collect_grams(frame: DataFrame) -> dict[int, np.ndarray]:
    return assemble((r["block"], r["i"], r["row"]) for r in frame.collect())


def collect_sub_grams(frame: DataFrame, size: int, idx: list[int]) -> dict[int, np.ndarray]:
    """{block: G[idx][:, idx]} reading only the stored chunks that hold the needed rows."""
    starts = sorted({(i // CHUNK_ROWS) * CHUNK_ROWS for i in idx})
    rows = frame.where(F.col("i").isin(starts)).collect()
    parts: dict[int, dict[int, np.ndarray]] = {}
    for r in rows:
        chunk = np.frombuffer(bytes(r["row"]), dtype=np.float64).reshape(-1, size)
        parts.setdefault(r["block"], {})[r["i"]] = chunk
    out = {}
    for b, chunks in parts.items():
        sel = np.array([chunks[(i // CHUNK_ROWS) * CHUNK_ROWS][i % CHUNK_ROWS] for i in idx])
        out[b] = sel[:, idx]
    return out


def block_grams(
    rows: DataFrame, p: int, pairs: list[tuple[int, int]] | None = None, weight: str | None = None
) -> dict[int, np.ndarray]:
    """{block: Gram of [1, x, y]} over rows with columns block, x0..x{p-1}, y (and `weight`)."""
    return collect_grams(block_grams_frame(rows, p, pairs, weight))


@dataclass
class Fit:
    intercept: float
    coef: np.ndarray

    def weights(self) -> np.ndarray:
        return np.concatenate([[self.intercept], self.coef])


def _parts(g: np.ndarray):
    """Split a Gram of [1, x, y] into (Z'Z over [1, x], Z'y, y'y, n)."""
    q = g.shape[0] - 1
    return g[:q, :q], g[:q, q], g[q, q], g[0, 0]


def solve_ridge(g: np.ndarray, alpha: float) -> Fit:
    """argmin ||y - b - Xw||^2 + alpha ||w||^2 (b free); alpha = 0 gives the minimum-norm OLS fit."""
    a, c, _, _ = _parts(g)
    pen = np.eye(a.shape[0]) * alpha
    pen[0, 0] = 0.0
    if alpha > 0:
        try:
            w = np.linalg.solve(a + pen, c)
        except np.linalg.LinAlgError:
            w = np.linalg.lstsq(a + pen, c, rcond=None)[0]
    else:
        w = _min_norm_ols(a, c)
    return Fit(float(w[0]), w[1:])


def _min_norm_ols(a: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Least squares from the Gram, minimum norm on the slopes: pseudo-inverse of the centred Gram."""
    n = a[0, 0]
    mx = a[0, 1:] / n
    my = c[0] / n
    cxx = a[1:, 1:] / n - np.outer(mx, mx)
    cxy = c[1:] / n - mx * my
    w = np.linalg.pinv(cxx, rcond=1e-10, hermitian=True) @ cxy
    return np.concatenate([[my - mx @ w], w])


def _lasso_primal(cxx, cxy, yy, w, alpha) -> float:
    return 0.5 * (yy - 2 * cxy @ w + w @ cxx @ w) + alpha * np.abs(w).sum()


def _lasso_gap(cxx, cxy, yy, w, alpha) -> float:
    """Duality gap of the centred lasso, per row: an upper bound on primal - minimum."""
    rr = max(yy - 2 * cxy @ w + w @ cxx @ w, 0.0)  # ||r||^2 / n
    xr = np.abs(cxy - cxx @ w).max(initial=0.0)  # ||X'r||_inf / n
    scale = min(1.0, alpha / xr) if xr > 0 else 1.0
    ry = yy - cxy @ w  # r'y / n
    dual = scale * ry - 0.5 * scale * scale * rr
    return 0.5 * rr + alpha * np.abs(w).sum() - dual


def solve_lasso(
    g: np.ndarray,
    alpha: float,
    tol: float = 1e-13,
    max_sweeps: int = 200_000,
    start: np.ndarray | None = None,
    gap_tol: float = 1e-9,
) -> Fit:
    """argmin ||y - b - Xw||^2 / (2n) + alpha ||w||_1 by cyclic coordinate descent on the Gram.

    Stops when the duality gap certifies the objective within `gap_tol` (relative) of its
    minimum, or the coefficients stop moving. `start` warm-starts the slopes.
    """
    a, c, _, n = _parts(g)
    mx = a[0, 1:] / n
    my = c[0] / n
    cxx = a[1:, 1:] / n - np.outer(mx, mx)
    cxy = c[1:] / n - mx * my
    p = len(cxy)
    w = np.zeros(p) if start is None else np.array(start, dtype=float)
    diag = np.diag(cxx).copy()
    grad = cxy - cxx @ w  # kept up to date
    yy = g[-1, -1] / n - my * my  # variance of y
    diag_l = diag.tolist()
    cols = [np.ascontiguousarray(cxx[:, j]) for j in range(p)]
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            dj = diag_l[j]
            if dj <= 1e-300:
                continue
            wj = float(w[j])
            rho = float(grad[j]) + dj * wj
            mag = abs(rho) - alpha
            new = math.copysign(mag / dj, rho) if mag > 0.0 else 0.0
            d = new - wj
            if d != 0.0:
                grad -= cols[j] * d
                w[j] = new
                if abs(d) > biggest:
                    biggest = abs(d)
        if biggest < tol:
            break
        if _lasso_gap(cxx, cxy, yy, w, alpha) <= gap_tol * max(_lasso_primal(cxx, cxy, yy, w, alpha), 1e-300):
            break
    else:
        raise ArithmeticError(f"the lasso with penalty {alpha} still changes after {max_sweeps} sweeps")
    return Fit(float(my - mx @ w), w)


def lasso_path(g: np.ndarray, alphas: list[float], tol: float = 1e-13) -> dict[float, Fit]:
    """Lasso fits for every penalty, largest first, each warm-started from the previous one."""
    out: dict[float, Fit] = {}
    start = None
    for a in sorted(set(alphas), reverse=True):
        fit = solve_lasso(g, a, tol=tol, start=start)
        out[a] = fit
        start = fit.coef
    return out


def sse(g: np.ndarray, fit: Fit) -> float:
    a, c, yy, _ = _parts(g)
    w = fit.weights()
    return float(yy - 2 * w @ c + w @ a @ w)


def rmse(g: np.ndarray, fit: Fit) -> float:
    return float(np.sqrt(max(sse(g, fit), 0.0) / g[0, 0]))


def prefix(grams: dict[int, np.ndarray], upto: int) -> np.ndarray:
    """Sum of the blocks 0..upto."""
    return sum(grams[b] for b in range(upto + 1) if b in grams)


def cv_scores(grams: dict[int, np.ndarray], n_splits: int, fit_fn, rmse=rmse) -> list[float]:
    """Validation RMSE of each expanding fold: fold i trains on blocks 0..i, validates on i+1."""
    out = []
    for i in range(n_splits):
        if (i + 1) not in grams or 0 not in grams:
            out.append(float("nan"))
            continue
        out.append(rmse(grams[i + 1], fit_fn(prefix(grams, i))))
    return out


def fold_block(pos: str, n: str, n_splits: int) -> Column:
    """Block of the row or week at a position: 0 before the first validation part, then i + 1 for fold i's part."""
    t = F.floor(F.col(n) / (n_splits + 1))
    s0 = F.col(n) - n_splits * t
    return F.when(F.col(pos) < s0, F.lit(0)).otherwise(F.least(F.floor((F.col(pos) - s0) / t) + 1, F.lit(n_splits))).cast("int")


def fold_blocks(rows: DataFrame, positions: DataFrame, n_splits: int) -> DataFrame:
    """The rows with the block of their week. `positions` has week_start, pos and n (one row per week)."""
    return rows.join(F.broadcast(positions), "week_start").withColumn("block", fold_block("pos", "n", n_splits))


def with_pairs(p: int, poly: str | None) -> list[tuple[int, int]] | None:
    if poly is None:
        return None
    return poly_pairs(p, poly == "interaction_only")
