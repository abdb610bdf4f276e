"""Document quality: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, one complete binary tree
per row, so that a batch of documents walks all trees with a few numpy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import bounded_sample, held_out, map_text

#: Rows per label that the classifier learns from; more rows than this are sampled by the hash of their id.
TRAINING_ROWS = 10_000
TREES, DEPTH, BINS, RATE, RIDGE = 80, 4, 64, 0.15, 1.0

#: Classes of bytes whose shares are statistics of a text.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b"\t", b".", b",;:", b"!?", b"'\"`",
    b"()[]{}", b"<>/\\|", b"#$%&*+=@^_~", b"-", bytes(range(0x80, 0x100)), bytes(range(0x20)) + b"\x7f",
]
STATISTICS = len(BYTE_CLASSES) + 11


def document_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of STATISTICS numbers per text; a null text counts as empty."""
    table = np.zeros((256, len(BYTE_CLASSES)))
    for i, members in enumerate(BYTE_CLASSES):
        table[list(members), i] = 1
    out = np.zeros((len(texts), STATISTICS), dtype=np.float32)
    counts = np.zeros((len(texts), 256))
    k = len(BYTE_CLASSES)
    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if not data:
            continue
        counts[row] = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words = data.split()
        lines = [x for x in data.split(b"\n") if x]
        n = len(words) or 1
        distinct = set(words)
        out[row, k:] = (
            np.log1p(len(data)),
            np.log1p(len(words)),
            sum(map(len, words)) / n,
            np.log1p(max(map(len, words), default=0)),
            len(distinct) / n,
            len(distinct) / n**0.8,
            np.log1p(len(lines)),
            len(words) / max(1, len(lines)),
            len(set(lines)) / max(1, len(lines)),
            sum(map(len, set(lines))) / max(1, sum(map(len, lines))),
            sum(w.isalpha() for w in distinct) / max(1, len(distinct)),
        )
    out[:, :k] = counts @ table / np.maximum(1, counts.sum(1, keepdims=True))
    return out


@dataclass
class Trees:
    """Complete binary trees: inner nodes in level order, then leaf values; a row goes right above the cut."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))[:, None]
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        inner = self.feature.shape[1]
        while inner and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.cut[trees, node])
        return 1 / (1 + np.exp(-(self.base + self.value[trees, node - inner].sum(1))))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for the log-odds of y = 1. Without rows of both labels the score is constant."""
    mean = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(mean / (1 - mean)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((1, inner), np.int64), np.zeros((1, inner), np.float32), np.zeros((1, leaves)), base)
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)  # BINS - 1 by statistics
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j], side="left") for j in range(x.shape[1])], 1)
    place = binned + np.arange(x.shape[1]) * BINS
    feature, cut, value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf, np.float32), np.zeros((TREES, leaves))
    margin = np.full(len(y), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, x.shape[1] * BINS
            at = ((node - first)[:, None] * width + place).ravel()
            g, h = (
                np.bincount(at, np.repeat(v, x.shape[1]), 2**depth * width).reshape(2**depth, x.shape[1], BINS).cumsum(2) for v in (grad, hess)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain[:, :, :-1].reshape(2**depth, -1).argmax(1)
            for i, b in enumerate(best):
                j, bin_ = divmod(int(b), BINS - 1)
                if gain[i, j, bin_] > 1e-9:
                    feature[t, first + i], cut[t, first + i] = j, cuts[bin_, j]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > cut[t, node])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, grad, leaves) / (np.bincount(leaf, hess, leaves) + RIDGE)
        margin += value[t][leaf]
    return Trees(feature, cut, value, base)


def _statistics():
    return lambda texts: [list(document_statistics(texts))]


def _scores(trees: Trees):
    def work(texts: list[str | None]) -> list:
        score = trees.score(document_statistics(texts))
        return [score, (score >= 0.5).astype(np.int32)]

    return work


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to `labels` (doc_id, quality 0 or 1), on at most about `rows` documents per label.

    Labels without an id, with another value or without a document are ignored.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    sample = F.broadcast(bounded_sample(usable, "doc_id", "quality", rows))
    found = map_text(docs.select("doc_id", "text").join(sample, "doc_id"), ["quality"], "x array<float>", _statistics)
    table = found.toPandas()
    if table.empty:
        return fit_trees(np.zeros((0, STATISTICS), np.float32), np.zeros(0))
    return fit_trees(np.stack(table["x"]).astype(np.float32), table["quality"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document with score (0 to 1) and predicted (1 from a score of 0.5).

    Only the text counts. Null and empty texts get the score of an empty text; an empty table gives
    an empty result.
    """
    return map_text(docs, keep, "score double, predicted int", _scores, trees)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted: learnt from two thirds of the labels, the others held out."""
    outside = held_out(F.col("doc_id"), 3, 1)
    trees = train_quality(docs, labels.where(~outside))
    return score_quality(docs, trees, ["doc_id"]).select("doc_id", outside.alias("held_out"), "score", "predicted")
