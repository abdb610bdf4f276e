"""Remove passages of 50 bytes or more that an earlier document already has.

The method is that of suffix sorting with a difference cover. Positions are sampled so that any two
places in the corpus have a sampled position at the same distance after them, less than 21 bytes on.
Two equal passages therefore share the name of a sampled string, whatever their alignment. First only
sampled names are sorted, and neighbours compared. Then the remaining positions are merged in: every
50-byte string near a repeated sample is named and sorted, and adjacent equal ones tell which document
has it first. Strings are dealt to tasks by the least name of the short strings inside them. Equal ones
still meet, and neighbours mostly go together, so that answers are stretches of text and their number
doesn't depend on that of the tasks.

Names are 64-bit fingerprints, computed where the text is, so that sorting moves a few bytes per
position and never the suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import ranges, saved

PASSAGE = 50
#: Every residue modulo PERIOD is the difference of two members of COVER.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
#: A sampled string lies inside every passage that reaches its position.
SAMPLE = PASSAGE - PERIOD + 1
#: Bytes of the short strings whose least name deals a passage to a task.
SHORT = 16
#: Bytes of text whose names one task sorts.
PART_BYTES = 1 << 23
#: Bits of the table of repeated samples, by text size and at most. A full table costs time, not results.
MOST_TABLE_BITS, PLACES = 28, 4
#: Passages are named and sorted in so many rounds (a power of two), each over all texts, so that a round's names take little disk.
ROUNDS = 2
#: Texts whose sampled names travel together, and names of passages that do.
SLICE, HELD_NAMES = 256, 1 << 19

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the name of any string of the text, and the powers to scale them with."""
    n = len(data) + 1
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTES[data] * _POWERS[1][: n - 1], out=sums[1:])
    return sums, _POWERS[0]


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes ^= codes >> np.uint64(31)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return codes


def _names(sums: np.ndarray, powers: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The names of the strings of this length that start at the given places."""
    return _mixed((sums[at + length] - sums[at]) * powers[at])


def _all_names(sums: np.ndarray, powers: np.ndarray, length: int) -> np.ndarray:
    """The names of all strings of this length."""
    codes = sums[length:] - sums[:-length]
    codes *= powers[: len(codes)]
    return _mixed(codes)


def _sampled(n: int) -> np.ndarray:
    at = np.add.outer(np.arange(0, n, PERIOD), np.array(COVER)).ravel()
    return at[at <= n - SAMPLE]


def _places(short: np.ndarray, part: np.ndarray | int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the table that a sampled name has, and a code for its bits there, from its upper four bytes and its part."""
    name = (short.astype(np.uint64) << np.uint64(32) | np.asarray(part, np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    name ^= name >> np.uint64(29)
    name *= np.uint64(0x9E3779B97F4A7C15)
    return (name >> np.uint64(65 - words.bit_length())).astype(np.int64), name >> np.uint64(12)


def _enter(table: np.ndarray, short: np.ndarray, part: int) -> None:
    word, code = _places(short, part, len(table))
    for i in range(PLACES):
        np.bitwise_or.at(table, word, np.uint64(1) << (code >> np.uint64(6 * i) & np.uint64(63)))


def _entered(table: np.ndarray, short: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Which of the names the table has; it may take a few others for one of its own."""
    word, code = _places(short, part, len(table))
    bits, left = table[word], np.arange(len(word))
    for i in range(PLACES):  # most names drop out at the first place
        there = (bits >> (code >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
        bits, code, left = bits[there], code[there], left[there]
    return left


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part that a code's lower four bytes deal it to."""
    return codes.astype(np.uint32) % np.uint32(parts)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _by_part(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the names by part, places rising within one, and the parts in that order."""
    # numbers of two bytes are sorted by radix
    part = _part(names, parts).astype(np.min_scalar_type(parts - 1))
    order = np.argsort(part, kind="stable")
    return order, part[order]


def _binaries(data: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    """The data cut at the given rows of so many bytes."""
    offsets = (np.append(starts, len(data)) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _ask_samples(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                found = [np.empty(0, np.uint64)]
                for text in batch.column(0).slice(start, SLICE):
                    data = _bytes(text)
                    if len(data) >= PASSAGE:
                        found.append(np.unique(_names(*_sums(data), _sampled(len(data)), SAMPLE)))
                names = np.concatenate(found)
                order, part = _by_part(names, parts)
                # four bytes tell the sampled names of one part apart well enough to find candidates
                short = (names[order] >> np.uint64(32)).astype(np.uint32)
                first = _starts(part)
                yield pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), _binaries(short, first, 4)], ["part", "names"])

    return run


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each part; parts come one after the other."""
    part, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != part and rows:
                yield part, rows
                rows = []
            part = row[0]
            rows.append(row[1:])
    if rows:
        yield part, rows


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows in _grouped(batches):
        names = np.sort(np.frombuffer(b"".join(r[0] for r in rows), np.uint32))
        again = np.unique(names[1:][names[1:] == names[:-1]])
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([again.tobytes()], pa.binary())], ["part", "names"])


def _least(codes: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` codes in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        codes = np.minimum(codes[:-step], codes[step:])
        have += step
    return codes


def _candidates(data: np.ndarray, table: np.ndarray, parts: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts, names and dealing codes of a round's passages that hold a repeated sample."""
    none = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint32)
    if len(data) < PASSAGE:
        return none
    sums, powers = _sums(data)
    at = _sampled(len(data))
    names = _names(sums, powers, at, SAMPLE)
    at = at[_entered(table, names >> np.uint64(32), _part(names, parts))]
    if not len(at):
        return none
    marks = np.zeros(len(data) + 1, np.int32)
    marks[at + 1] = 1
    before = np.cumsum(marks)
    # passages start less than PERIOD places before a repeated sample
    low, high = max(0, at[0] - PERIOD + 1), min(len(data) - PASSAGE, at[-1]) + 1
    short = _all_names(sums[low : high + PASSAGE], powers[low:], SHORT) >> np.uint64(32)
    codes = _least(short.astype(np.uint32), PASSAGE - SHORT + 1)
    near = np.flatnonzero((before[PERIOD + low : PERIOD + high] > before[low:high]) & (codes & np.uint32(ROUNDS - 1) == turn))
    return near + low, _names(sums, powers, near + low, PASSAGE), codes[near]


_ASKED = "part int, ids array<long>, keys array<long>, starts array<int>, counts array<int>, marks binary, names binary"


def _ask_passages(table: np.ndarray, parts: int, turn: int):
    def rows(ids: pa.Array, keys: pa.Array, owners: list[int], found: list[tuple]) -> pa.RecordBatch:
        """One row per part: for each stretch of neighbouring passages its document, start and length, and all names."""
        starts, names, codes = (np.concatenate(f) for f in zip(*found))
        owner = np.repeat(np.array(owners), [len(f[0]) for f in found])
        runs = _starts(starts - np.arange(len(starts)), codes, owner)
        counts = np.diff(np.append(runs, len(names)))
        order, part = _by_part(codes[runs], parts)
        runs, counts = runs[order], counts[order]
        first = _starts(part)
        lists = pa.array(np.append(first, len(runs)).astype(np.int32))
        who = pa.array(owner[runs])
        # a byte of the dealing code, sent once for each stretch, stands in for the names' lowest one
        short = names[ranges(runs, counts)].view(np.uint8).reshape(-1, 8)[:, 1:]
        columns = (ids.take(who), keys.take(who), pa.array(starts[runs].astype(np.int32)), pa.array(counts.astype(np.int32)))
        ends = np.cumsum(counts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[first].astype(np.int32)), *(pa.ListArray.from_arrays(lists, c) for c in columns),
                _binaries((codes[runs] >> np.uint32(24)).astype(np.uint8), first, 1), _binaries(short, (ends - counts)[first], 7),
            ],
            ["part", "ids", "keys", "starts", "counts", "marks", "names"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0).cast(pa.int64()), batch.column(1)
            owners, found, held = [], [], 0
            for i, text in enumerate(batch.column(2)):
                made = _candidates(_bytes(text), table, parts, turn)
                if len(made[0]):
                    owners.append(i)
                    found.append(made)
                    held += len(made[0])
                if held > HELD_NAMES:
                    yield rows(ids, keys, owners, found)
                    owners, found, held = [], [], 0
            if held:
                yield rows(ids, keys, owners, found)

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of passages that a document with a smaller id has too: the document's key, their start and number."""

    def answer(rows: list[tuple]) -> pa.RecordBatch:
        ids, keys, starts, counts, marks, short = (np.concatenate(c) for c in zip(*rows))
        names = np.empty((len(short) // 7, 8), np.uint8)
        names[:, 1:] = short.reshape(-1, 7)
        names[:, 0] = np.repeat(marks, counts)
        names, run = names.reshape(-1).view(np.uint64), np.repeat(np.arange(len(counts)), counts)
        owner = ids[run]
        order = np.argsort(names)
        same = _starts(names[order])
        least = np.minimum.reduceat(owner[order], same)
        taken = np.zeros(len(names) + 1, bool)
        taken[order] = owner[order] > np.repeat(least, np.diff(np.append(same, len(names))))
        # stretches end where a passage stays or their run ends
        edge = np.append(True, run[1:] != run[:-1])
        first = np.flatnonzero(taken[:-1] & (edge | ~np.append(False, taken[:-2])))
        last = np.flatnonzero(taken[:-1] & (np.append(edge[1:], True) | ~taken[1:]))
        start = starts[run[first]] + first - (np.cumsum(counts) - counts)[run[first]]
        return pa.RecordBatch.from_arrays([pa.array(keys[run[first]]), pa.array(start.astype(np.int32)), pa.array((last - first + 1).astype(np.int32))], ["hit_key", "start", "n"])

    part, rows = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            own = batch.column(0)[i].as_py()
            if own != part and rows:
                yield answer(rows)
                rows = []
            part = own
            ids, keys, starts, counts = (batch.column(k)[i].values for k in range(1, 5))
            ids = ids.fill_null(np.iinfo(np.int64).max)
            rows.append((*(c.to_numpy() for c in (ids, keys, starts, counts)), *(np.frombuffer(batch.column(k)[i].as_buffer(), np.uint8) for k in (5, 6))))
    if rows:
        yield answer(rows)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(text: pa.Scalar, hits: pa.Scalar) -> tuple:
        data = _bytes(text)
        depth = np.zeros(len(data) + 1, np.int64)
        if hits.is_valid:
            start, n = (hits.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            # a passage covers 49 bytes after its start too
            np.add.at(depth, start, 1)
            np.add.at(depth, start + n + PASSAGE - 1, -1)
        gone = np.cumsum(depth)[:-1] > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()

    for batch in batches:
        made = list(zip(*map(one, batch.column(1), batch.column(2)))) or [[], [], [], []]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(made, types))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte goes that a 50-byte string covers which also starts in a document with a smaller
    doc_id; strings are judged on the given texts and never cross documents. Rows of equal id don't
    take from each other; null ids come last. Null texts count as empty; shorter texts than a passage
    stay whole. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # a multiple of the rounds, so that a code tells its round without its part
    parts, bits = ROUNDS * (size // (ROUNDS * PART_BYTES) + 1), min(MOST_TABLE_BITS, max(16, (size // 8).bit_length()))

    samples = rows.select("text").mapInArrow(_ask_samples(parts), "part int, names binary").repartition(parts, "part").sortWithinPartitions("part")
    repeated = saved(samples.mapInArrow(_repeated, "part int, names binary"), "repeated-samples")
    table = np.zeros(1 << bits >> 6, np.uint64)
    for row in repeated.toLocalIterator():
        _enter(table, np.frombuffer(row["names"], np.uint32), row["part"])

    taken = []
    for turn in range(ROUNDS):
        asked = rows.mapInArrow(_ask_passages(table, parts, turn), _ASKED)
        answers = asked.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_answer, "hit_key long, start int, n int")
        taken.append(saved(answers, "taken-passages"))
    hits = reduce(DataFrame.unionAll, taken).groupBy("hit_key").agg(F.collect_list(F.struct("start", "n")).alias("hits"))
    joined = rows.join(hits.hint("merge"), rows["key"] == hits["hit_key"], "left").select("doc_id", "text", "hits")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
