"""Exact ridge fits on products of inputs, with the category of most levels solved level by level.

Terms that hold an indicator of one level, such as a store, meet only those of the same level and the
shared terms, which hold none. A task that has all rows of a level therefore eliminates its terms from
the normal equations, and what is left of them is a small matrix on the shared terms, summed over all
levels. Its solution gives each level's own terms in a second pass. So any number of penalties and
folds takes two passes, and the work grows with the rows and not with the square of the levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.operators.linear import GRAM_SCHEMA, Fit, sum_partials

#: Designs with more shared terms need another method: a matrix of theirs takes 128 MB.
MOST_SHARED = 4_000
#: Bytes of all matrices that a task adds up at once.
MATRIX_BYTES = 1 << 27
#: Numbers in a record.
CHUNK = 1 << 16
ROWS_AT_ONCE = 4096

OWN_SCHEMA = "system int, at binary, weight binary, sse double, n double"


@dataclass(frozen=True)
class System:
    """A fit of the rows whose block is no later than `upto`, scored on those of the block after."""

    alpha: float
    upto: int


class Split:
    """The terms without an indicator of the category that has most levels."""

    def __init__(self, terms):
        self.terms = terms
        levels = terms.design.levels
        sizes = [len(v) for v in levels.values()]
        self.own = int(np.argmax(sizes)) if sizes else -1
        self.column = list(levels)[self.own] if sizes else None
        kind = np.concatenate([np.full(terms.numbers, -1), *(np.full(max(n - 1, 0), k) for k, n in enumerate(sizes))]).astype(int)
        free = np.flatnonzero(kind != self.own) if sizes else np.arange(terms.numbers)
        self.size = 1 + len(free) + sum(n * m for n, m in self._products(kind[free]))
        self.free, self.kind = free, kind

    def _products(self, kind: np.ndarray) -> Iterator[tuple[int, int]]:
        """How many products the shared inputs have, by the numbers of their factors."""
        numbers = int((kind < 0).sum())
        squares = int(not self.terms.interaction_only)
        yield numbers * (numbers - 1) // 2 + squares * numbers, 1
        seen = numbers
        for k in np.unique(kind[kind >= 0]):
            n = int((kind == k).sum())
            yield n, seen + squares
            seen += n

    def shared(self) -> np.ndarray:
        """Sorted positions of the shared terms, the intercept first; two levels of a category have no product."""
        i, j = np.triu_indices(len(self.free), int(self.terms.interaction_only))
        i, j = self.free[i], self.free[j]
        some = (self.kind[i] < 0) | (self.kind[i] != self.kind[j]) | (i == j)
        return np.sort(np.concatenate([[0], self.free + 1, self.terms.product(i[some], j[some]) + 1]))


def _levels(batches: Iterator[pa.RecordBatch], split: Split) -> Iterator[list[np.ndarray]]:
    """Numbers, indicators, labels and blocks of all rows of a level, from rows in the order of levels."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        x, codes = split.terms.read(batch)
        y, block = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "block"))
        level = codes[:, split.own]
        cuts = np.flatnonzero(np.diff(level)) + 1
        for part in zip(*(np.split(a, cuts) for a in (x, codes, y.astype(float), block)), strict=True):
            # rows without an indicator have no terms of their own, and needn't be together
            if held and (part[1][0, split.own] < 0 or part[1][0, split.own] != held[-1][1][0, split.own]):
                yield [np.concatenate(a) for a in zip(*held, strict=True)]
                held = []
            held.append(list(part))
    if held:
        yield [np.concatenate(a) for a in zip(*held, strict=True)]


def _grams(split: Split, level: list[np.ndarray], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a level's terms, and per block the Gram matrix of these terms and the label."""
    x, codes, y, block = level
    kinds = np.unique(codes, axis=0)
    at = np.unique(np.append(split.terms.expand(np.ones((len(kinds), x.shape[1])), kinds)[0], [0, 1]))
    out = np.zeros((blocks, len(at) + 1, len(at) + 1))
    for s in range(0, len(x), ROWS_AT_ONCE):
        own = slice(s, s + ROWS_AT_ONCE)
        places, value = split.terms.expand(x[own], codes[own])
        n, width = len(places), len(at) + 1
        flat = np.searchsorted(at, places) + np.arange(n)[:, None] * width
        z = np.bincount(flat.ravel(), value.ravel(), n * width).reshape(n, width)
        z[:, -1] = y[own]
        for b in np.unique(block[own]):
            if b < blocks:
                zb = z[block[own] == b]
                out[b] += zb.T @ zb
    return at, out


def _eliminated(gram: np.ndarray, own: np.ndarray, rest: np.ndarray, alpha: float) -> np.ndarray:
    """The level's own terms in units of all others and the label."""
    return np.linalg.solve(gram[np.ix_(own, own)] + alpha * np.eye(len(own)), gram[np.ix_(own, rest)])


def _reduce(split: Split, systems: list[System], blocks: int):
    """Per system, what is left of the normal equations on the shared terms and the label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = split.shared()
        total = np.zeros((len(systems), len(shared) + 1, len(shared) + 1))
        for level in _levels(batches, split):
            at, grams = _grams(split, level, blocks)
            grams = np.cumsum(grams, axis=0)
            is_shared = np.isin(at, shared)
            own, rest = np.flatnonzero(~is_shared), np.append(np.flatnonzero(is_shared), len(at))
            to = np.append(np.searchsorted(shared, at[is_shared]), len(shared))
            for k, s in enumerate(systems):
                g = grams[s.upto]
                left = g[np.ix_(rest, rest)] - g[np.ix_(rest, own)] @ _eliminated(g, own, rest, s.alpha)
                total[k][np.ix_(to, to)] += left
        for k, matrix in enumerate(total):
            flat = matrix.ravel()
            starts = list(range(0, len(flat), CHUNK))
            rows = [flat[s : s + CHUNK].tobytes() for s in starts]
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(starts), pa.int32()), pa.array(starts, pa.int32()), pa.array(rows, pa.binary())], ["block", "i", "row"])

    return run


def _return(split: Split, systems: list[System], solved: np.ndarray, blocks: int, fits: bool):
    """Per system, the squared error on the block after, and with `fits` every level's own terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = split.shared()
        errors = np.zeros((len(systems), 2))
        found: list[tuple] = []
        for level in _levels(batches, split):
            at, grams = _grams(split, level, blocks)
            upto = np.cumsum(grams, axis=0)
            is_shared = np.isin(at, shared)
            own, rest = np.flatnonzero(~is_shared), np.append(np.flatnonzero(is_shared), len(at))
            for k, s in enumerate(systems):
                w = np.zeros(len(at) + 1)
                w[-1] = -1.0  # times the label: the prediction less the label
                w[rest[:-1]] = solved[k][np.searchsorted(shared, at[is_shared])]
                w[own] = -_eliminated(upto[s.upto], own, rest, s.alpha) @ w[rest]
                if s.upto + 1 < blocks:
                    g = grams[s.upto + 1]
                    errors[k] += w @ g @ w, g[0, 0]
                if fits and len(own):
                    found.append((k, at[own].astype(np.int64).tobytes(), w[own].tobytes(), 0.0, 0.0))
        found += [(k, b"", b"", float(sse), float(n)) for k, (sse, n) in enumerate(errors)]
        columns = zip(*found, strict=True)
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["system", "at", "weight", "sse", "n"])

    return run


def _solve(left: np.ndarray, alpha: float) -> np.ndarray:
    """The shared terms' weights; the intercept has no penalty."""
    a = left[:-1, :-1] + np.diag([0.0] + [alpha] * (len(left) - 2))
    try:
        return np.linalg.solve(a, left[:-1, -1])
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, left[:-1, -1], rcond=None)[0]


def can_eliminate(terms, alphas: list[float]) -> bool:
    split = Split(terms)
    return split.column is not None and split.size <= MOST_SHARED and min(alphas) > 0


def solve_systems(rows: DataFrame, terms, systems: list[System], fits: bool) -> tuple[list[Fit], list[float]]:
    """Every system's fit (none without `fits`) and its root mean squared error on the block after the fitted ones.

    `rows` holds the design's raw inputs, block (from 0) and y. The error is not a number without such rows.
    """
    split, tasks = Split(terms), rows.sparkSession.sparkContext.defaultParallelism
    width = len(split.shared()) + 1
    blocks = max(s.upto for s in systems) + 2
    data = rows.select("block", "y", *terms.columns).repartition(tasks, split.column).sortWithinPartitions(split.column).persist()
    made, scores = [], []
    try:
        at_once = max(1, MATRIX_BYTES // (8 * width * width))
        for first in range(0, len(systems), at_once):
            some = systems[first : first + at_once]
            left = np.zeros((len(some), width * width))
            for r in sum_partials(data.mapInArrow(_reduce(split, some, blocks), GRAM_SCHEMA), tasks).toLocalIterator():
                part = np.frombuffer(bytes(r["row"]))
                left[r["block"], r["i"] : r["i"] + len(part)] = part
            solved = np.array([_solve(m.reshape(width, width), s.alpha) for m, s in zip(left, some, strict=True)])
            errors = np.zeros((len(some), 2))
            weights = np.zeros((len(some), terms.size + 1)) if fits else None
            if fits:
                weights[:, split.shared()] = solved
            for r in data.mapInArrow(_return(split, some, solved, blocks, fits), OWN_SCHEMA).collect():
                errors[r["system"]] += r["sse"], r["n"]
                if r["at"]:
                    weights[r["system"], np.frombuffer(bytes(r["at"]), np.int64)] = np.frombuffer(bytes(r["weight"]))
            made += [Fit(float(w[0]), w[1:]) for w in weights] if fits else []
            scores += [float(np.sqrt(max(sse, 0.0) / n)) if n else float("nan") for sse, n in errors]
        return made, scores
    finally:
        data.unpersist()
