"""Find passages of test sets in training documents.

Every shard of the training texts gets an FM-index over its words: the words before each suffix in sorted
order (the Burrows-Wheeler transform) in a wavelet matrix, and every few words a sampled position. All
phrases of the test sets are searched at once, from their last word to the first, and their occurrences
are located and merged into spans to remove.

A word that no phrase has can't be part of an occurrence. The index therefore holds only runs of words
that phrases have, from the length of the shortest phrase on, each closed by a separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import plain_words, ranges

#: Words of a phrase; a shorter test text is one phrase.
PHRASE_WORDS = 10
#: Words of a shard, or one longer document.
SHARD_WORDS = 1 << 20
#: One position in so many is stored with the index.
SAMPLED = 8
#: Bytes of test texts whose phrases are searched in one pass over the documents.
PASS_BYTES = 2 << 20


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling. Every 0 ends its run and is a symbol of its own."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + len(symbols))
    order, width = np.argsort(rank, kind="stable"), 1
    rank = _ranks(rank[order], order)
    while True:
        # only places whose rank is still shared are sorted again
        shared = np.bincount(rank, minlength=len(rank))[rank[order]] > 1
        if not shared.any():
            return order
        at = order[shared]
        key = rank[at] * len(rank) + rank[at + width]  # a shared start never reaches its separator
        again = np.argsort(key, kind="stable")
        order[shared] = at = at[again]
        new = np.ones(len(at), bool)
        new[1:] = key[again][1:] != key[again][:-1]
        places = np.flatnonzero(shared)
        rank[at] = np.maximum.accumulate(np.where(new, places, 0))
        width *= 2


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every place the first position in sorted order that has its key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return rank


class WaveletMatrix:
    """A sequence of symbols that answers how often one occurs before a place."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.ones, self.zeros = [], []
        for level in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = self._down(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, ones, zeros in zip(reversed(range(len(self.ones))), self.ones, self.zeros):
            before = ones[places]
            places = np.where(symbols >> level & 1, zeros + before, places - before)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._down(symbols, places) - self.first[symbols]

    def symbols(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            before = ones[places]
            bits = ones[places + 1] - before
            found = found * 2 + bits
            places = np.where(bits, zeros + before, places - before)
        return found


class PhraseIndex:
    """FM-index of runs of symbols from 1 on, each closed by a 0."""

    def __init__(self, runs: np.ndarray, n_symbols: int):
        order = suffix_order(runs)
        self.before = WaveletMatrix(runs[order - 1], n_symbols)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(runs, minlength=n_symbols))])
        # the walk back to a sampled place never leaves its run
        sampled = (order % SAMPLED == 0) | (runs[order - 1] == 0)
        self.sampled, self.places = np.concatenate([[0], np.cumsum(sampled)]), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with each phrase. A phrase is a row from its last word to the first, then zeros."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.starts[-1])
        for column in phrases.T:
            at = np.flatnonzero((column > 0) & (low < high))
            word = column[at]
            low[at], high[at] = (self.starts[word] + self.before.rank(word, edge[at]) for edge in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows start: steps back to a sampled place, and its position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left := left[self.sampled[rows[left] + 1] == self.sampled[rows[left]]]):
            word = self.before.symbols(rows[left])
            rows[left] = self.starts[word] + self.before.rank(word, rows[left])
            steps[left] += 1
        return self.places[self.sampled[rows]] + steps


class Phrases:
    """The phrases of test texts: every so many consecutive words, or a whole shorter text."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple, set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                found.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.shortest = int(self.lengths.min()) if found else 0
        self.words = np.array([p[::-1] + (0,) * (size - len(p)) for p in found], np.int32).reshape(-1, size)
        names = sorted({i for have in found.values() for i in have if i is not None})
        number = {name: i for i, name in enumerate(names)}
        self.names = np.array(names, object)
        have = [[number[i] for i in have if i is not None] for have in found.values()]
        self.n_items = np.array([len(h) for h in have], np.int64)
        self.first_item = np.cumsum(self.n_items) - self.n_items
        self.items = np.array([i for h in have for i in h], np.int64)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every phrase in the words of a shard, where 0 stands for others and for the ends of documents."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words > 0, [0]]).astype(np.int8)))
        first, size = edges[::2], edges[1::2] - edges[::2]
        long_enough = size >= max(1, self.shortest)
        # every run with the 0 after it
        at = ranges(first[long_enough], size[long_enough] + 1)
        if not len(at) or not len(self.words):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        index = PhraseIndex(words[at], len(self.vocabulary) + 1)
        low, high = index.search(self.words)
        return at[index.locate(ranges(low, high - low))], np.repeat(np.arange(len(low)), high - low)


def _mark(phrases: Phrases, names: list[str]):
    """Add the spans and items of a shard's documents to those found before."""

    def answer(batches: list[pa.RecordBatch], words: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(w) for w in words])  # with the 0 that closes each document
        ends = np.cumsum(sizes)
        starts, flat = ends - sizes, np.concatenate(words)
        at, phrase = phrases.occurrences(flat)
        doc = np.searchsorted(ends, at, "right")
        depth = np.zeros(len(flat) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + phrases.lengths[phrase], -1)
        pairs = np.unique(doc * len(phrases.lengths) + phrase)
        doc, phrase = np.divmod(pairs, max(1, len(phrases.lengths)))
        have = phrases.items[ranges(phrases.first_item[phrase], phrases.n_items[phrase])]
        pairs = np.unique(np.repeat(doc, phrases.n_items[phrase]) * (len(phrases.names) + 1) + have)
        doc, item = np.divmod(pairs, len(phrases.names) + 1)
        item_edges = np.searchsorted(doc, np.arange(len(words) + 1))
        before = [row for b in batches for row in zip(b.column("spans").to_pylist(), b.column("items").to_pylist())]
        items = []
        for i, (spans, known) in enumerate(before):
            for span in spans or []:
                depth[starts[i] + span["start"]] += 1
                depth[starts[i] + span["end"]] -= 1
            items.append(sorted({*(known or []), *phrases.names[item[item_edges[i] : item_edges[i + 1]]]}))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(depth) > 0]).astype(np.int8)))
        span_doc = np.searchsorted(ends, edges[::2], "right")
        cuts = np.searchsorted(span_doc, np.arange(len(words) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(e - starts[span_doc]) for e in (edges[::2], edges[1::2])], ["start", "end"])
        made = [pa.array(sizes - 1), pa.ListArray.from_arrays(pa.array(cuts), spans), pa.array(items, pa.list_(pa.string()))]
        done = 0
        for b in batches:
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in names), *(c.slice(done, b.num_rows) for c in made)], [*names, "n_words", "spans", "items"])
            done += b.num_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, size = [], [], 0
        number = phrases.vocabulary.get
        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column("text_to_read")):
                found = plain_words(text.as_py())
                words.append(np.fromiter(map(number, chain(found, [b""]), repeat(0)), np.int32, len(found) + 1))
                size += len(found)
                if size >= SHARD_WORDS:
                    yield from answer([*held, batch.slice(first, i + 1 - first)], words)
                    held, words, size, first = [], [], 0, i + 1
            held.append(batch.slice(first))
        if words:
            yield from answer(held, words)

    return run


def leaked_passages(docs: DataFrame, tests: DataFrame, keep: list[str], size: int = PHRASE_WORDS) -> DataFrame:
    """The columns `keep` of every document with its n_words, the spans to remove and the items they come from.

    `tests` has item_id and text. A span (start and end, in words from 0, end excluded) is a longest stretch of
    words inside occurrences of `size` consecutive words of an item, or of all words of a shorter one. items
    holds the ids of items that have an occurrence, as text, sorted and each once.

    Null and empty texts have no words and no spans, and as items no phrases. An item without an id gives
    spans but is not listed. Repeated rows get equal answers. An empty table of documents gives an empty result, an empty
    table of tests no spans. Kept columns named like a result give way to it. Phrases of large test sets are searched in several passes
    over the documents, each with a bounded share of them.
    """
    items = tests.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    keep = [c for c in keep if c not in ("n_words", "spans", "items")]
    made = T.StructType.fromDDL("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    names = [f"kept_{i}" for i in range(len(keep))]
    found = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col("text").cast("binary").alias("text_to_read"))
    found = found.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in made[1:]])
    for i in range(passes):
        phrases = Phrases([tuple(r) for r in items.where(F.pmod(F.xxhash64("*"), F.lit(passes)) == i).collect()], size)
        carried = found.select(*names, "text_to_read").schema.fields if i + 1 < passes else found.select(*names).schema.fields
        found = found.mapInArrow(_mark(phrases, [f.name for f in carried]), T.StructType(carried + made.fields))
    return found.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], *made.names)


def contamination(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words in spans), n_items, items_sha256, contaminated.

    The digest is that of the comma-joined item ids. See `leaked_passages` for odd inputs.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return leaked_passages(docs, tests, ["doc_id"]).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
