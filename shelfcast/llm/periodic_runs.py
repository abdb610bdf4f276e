"""Find stretches of a text that repeat themselves, as loops of generated text and copied menus do.

Periods are searched by octave, from P to 2 P - 1 words. Every text is cut into overlapping tiles that grow
with P, with a boundary every P / 2 words. A run of period q holds a boundary whose next P / 2 words
come again q words later. For these q, and no others, the boundary's Z-values say how far both places agree to
the right and to the left, within the tile. This gives fragments of runs. Fragments are shuffled by document and period and
stitched where they overlap. Only documents that have fragments keep their text for the last step, which
settles the exact ends of every run and collapses it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfcast.llm.common import saved

#: A run has at least so many words.
SHORTEST_RUN = 12
#: Shorter periods are compared word by word over whole texts; the first octave starts here.
FIRST_PERIOD = 16
#: Words handled at a time inside a task, or one longer text, and comparisons held at a time.
GROUP_WORDS, HELD = 1 << 18, 1 << 22

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _split(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or b"").split()


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]]).astype(np.int8)))
    return edges[::2], edges[1::2]


class Names:
    """Fingerprints of all strings of words. Equal strings have equal ones; what they suggest is compared word by word later."""

    def __init__(self, words: np.ndarray):
        self.powers, back = np.ones((2, len(words) + 1), np.uint64)
        for powers, base in ((self.powers, _STEP), (back, _BACK)):
            powers[1:] = base
            np.multiply.accumulate(powers, out=powers)
        codes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes ^ codes >> np.uint64(29)) * back[:-1])])

    def all(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.powers[: len(self.sums) - length]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self.sums[a + length] - self.sums[a] == (self.sums[b + length] - self.sums[b]) * self.powers[b - a]


def _tile_fragments(names: Names, starts: np.ndarray, sizes: np.ndarray, octave: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Period, start and end of fragments of runs whose period is from `octave` on, but less than twice it."""
    block = octave // 2
    n_boundaries = np.maximum(0, (sizes - octave - block) // block + 1) * (sizes >= 2 * octave)
    ends = np.cumsum(n_boundaries)
    if not len(ends) or not ends[-1]:
        return
    text = np.repeat(np.arange(len(sizes)), n_boundaries)
    boundary = starts[text] + (np.arange(ends[-1]) - (ends - n_boundaries)[text]) * block
    first, last = starts[text], (starts + sizes)[text]
    blocks = names.all(block)
    blocks = np.concatenate([blocks, np.zeros(2 * octave, np.uint64)])
    later = np.lib.stride_tricks.sliding_window_view(blocks, octave)
    for at in range(0, len(boundary), max(1, HELD // octave)):
        some = slice(at, at + max(1, HELD // octave))
        which, more = np.nonzero(later[boundary[some] + octave] == blocks[boundary[some], None])
        which, q = which + at, more + octave
        inside = boundary[which] + q + block <= last[which]
        which, q = which[inside], q[inside]
        c = boundary[which]
        low, high = np.maximum(first[which], c - 2 * octave), np.minimum(last[which], c + 4 * octave)
        # halving steps find how far the two places agree to the right and to the left
        right, left, step = c + block, c.copy(), 4 * octave
        while step:
            fits = right + q + step <= high
            fits[fits] = names.same(right[fits], (right + q)[fits], step)
            right += step * fits
            fits = left - step >= low
            fits[fits] = names.same((left - step)[fits], (left - step + q)[fits], step)
            left -= step * fits
            step //= 2
        enough = right - left >= np.minimum(q, octave)
        which, q, left, end = which[enough], q[enough], left[enough], (right + q)[enough]
        # of periods that give a tile the same fragment, the longer ones are made of shorter ones
        order = np.lexsort((q, end, left, which))
        new = np.ones(len(order), bool)
        new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (which, left, end)], axis=0)
        keep = order[new]
        yield q[keep], left[keep], end[keep]


def fragments(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, period, start and end of fragments of all runs. `words` holds the texts one after the other, as numbers."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    found = []
    text = np.repeat(np.arange(len(sizes)), sizes)
    for q in range(1, min(FIRST_PERIOD, len(words))):
        first, past = _stretches((words[q:] == words[:-q]) & (text[q:] == text[:-q]))
        whole = past - first >= max(SHORTEST_RUN - q, q)
        found.append((np.full(whole.sum(), q), first[whole], past[whole] + q))
    octave = FIRST_PERIOD
    if len(sizes) and sizes.max() >= 2 * octave:
        names = Names(words)
        while octave * 2 <= sizes.max():
            found += _tile_fragments(names, starts, sizes, octave)
            octave *= 2
    period, first, past = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))
    owner = np.searchsorted(ends, first, "right")
    return owner, period, first - starts[owner], past - starts[owner]


def exact_runs(words: np.ndarray, stitched: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, from stitched fragments (period, start, end), word by word."""
    found: dict[tuple[int, int], int] = {}
    for period, start, end in stitched:
        low, high = max(0, start - 1), min(len(words), end + 1)
        for first, past in zip(*_stretches(words[low : high - period] == words[low + period : high])):
            first, past = int(first) + low, int(past) + low + period
            # what goes on beyond its fragment has a shorter period
            whole = (first > low or low == 0) and (past < high or high == len(words))
            if whole and past - first >= max(SHORTEST_RUN, 2 * period):
                found[first, past] = min(period, found.get((first, past), period))
    return sorted((first, past - first, period) for (first, past), period in found.items())


def _numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers."""
    return np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "key", "text", "n_words", "plain_sha256", "fragments"]

    def answer(rows: pa.RecordBatch, words: list[bytes], sizes: list[int], digests: list[str]) -> pa.RecordBatch:
        owner, *found = fragments(_numbers(words), np.array(sizes, np.int64))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(sizes) + 1)).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(f[order]) for f in found], ["period", "start", "end"])
        # a text is needed again only where it repeats itself
        texts = [t if b > a else None for t, a, b in zip(rows.column(2), cuts, cuts[1:])]
        texts = pa.array([None if t is None else t.as_py() for t in texts], pa.binary())
        return pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(1), texts, pa.array(sizes, pa.int64()), pa.array(digests), pa.ListArray.from_arrays(pa.array(cuts), structs)], names
        )

    for batch in batches:
        first, words, sizes, digests = 0, [], [], []
        for i, text in enumerate(batch.column(2), 1):
            found = _split(text.as_py())
            words += found
            sizes.append(len(found))
            digests.append(hashlib.sha256(b" ".join(found)).hexdigest())
            if len(words) >= GROUP_WORDS or i == batch.num_rows:
                yield answer(batch.slice(first, i - first), words, sizes, digests)
                first, words, sizes, digests = i, [], [], []


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, digests = [], []
        for text, stitched in zip(batch.column("text"), batch.column("stitched")):
            words = _split(text.as_py())
            found = exact_runs(_numbers(words), [(s["period"], s["start"], s["end"]) for s in stitched.as_py()])
            gone = np.zeros(len(words) + 1, np.int64)
            for start, length, period in found:
                gone[start + period] += 1
                gone[start + length] -= 1
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
            digests.append(hashlib.sha256(b" ".join([w for w, g in zip(words, np.cumsum(gone).tolist()) if not g])).hexdigest())
        made = pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), made, pa.array(digests, pa.string())], ["doc_id", "n_words", "runs", "collapsed_sha256"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period; by start, then period), collapsed_sha256.

    Words lie between ASCII white space and are numbered from 0. A run is a stretch of words with smallest
    period q (words q apart are equal), of at least 12 words and 2 q words, that neither neighbour extends. The
    collapsed text leaves out each word that a run holds after its first q words, and joins the others by one space.

    Null and empty texts have no words and no runs. Repeated rows, and rows without an id, are answered each by itself. Other columns
    are ignored. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("key"), F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fragment = "struct<period: long, start: long, end: long>"
    read = saved(rows.mapInArrow(_find, f"doc_id {id_type}, key long, text binary, n_words long, plain_sha256 string, fragments array<{fragment}>"), "periodic-fragments")

    pieces = read.where("text is not null").select("key", F.explode("fragments").alias("f")).select("key", "f.*")
    by_start = W.partitionBy("key", "period").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(W.unboundedPreceding, -1))
    # fragments that share a period's length of words are of one run
    pieces = pieces.withColumn("new", F.coalesce((F.col("start") > reach - F.col("period")).cast("int"), F.lit(1)))
    pieces = pieces.withColumn("run", F.sum("new").over(by_start.rowsBetween(W.unboundedPreceding, 0)))
    stitched = pieces.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    stitched = stitched.groupBy("key").agg(F.collect_list(F.struct("period", "start", "end")).alias("stitched"))

    run = "struct<start: long, length: long, period: long>"
    looped = read.where("text is not null").select("key", "doc_id", "text", "n_words").join(stitched, "key").drop("key")
    looped = looped.mapInArrow(_collapse, f"doc_id {id_type}, n_words long, runs array<{run}>, collapsed_sha256 string")
    plain = read.where("text is null").select("doc_id", "n_words", F.expr(f"cast(array() as array<{run}>)").alias("runs"), F.col("plain_sha256").alias("collapsed_sha256"))
    return looped.unionAll(plain)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_runs, its longest run (of equal ones the first, then that of the shortest period;
    nulls without a run), and digests of the list of runs and of the collapsed text. See `periodic_runs` for odd inputs.
    """
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.n")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.n") / F.col("longest.period")).alias("exponent_milli"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256",
    )
