"""Near duplicates: an exact Jaccard join of word-shingle sets that returns groups, not pairs.

Equal sets share one entry. Each set's shingles are put in one order, rare ones first, and only its
first quarter is indexed: sets that are similar enough must meet there. Index lists are sorted by the
position of the shingle in its set, which bounds the overlap of two sets that meet in it, so whole
stretches of a list are skipped.

Answers are then derived from those of similar sets. In a long list every set is first compared with
the list's leading one only, the set with the fewest rarer shingles, of which the others tend to be
edited copies. Sets that this connects need no further comparison among each other; what remains are
pairs from different components, and all of those are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import map_text, saved
from shelfcast.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 75
#: Lists up to this length are compared in full at once.
SHORT_LIST = 8
#: Hash buckets, per document and at most, that estimate how often a shingle occurs; the estimate
#: affects speed, not results.
COUNTS_PER_DOCUMENT, MOST_COUNT_BITS = 16, 24
#: Buckets that travel in one row.
COUNT_CHUNK = 1 << 15
#: Hash buckets that tell which sets were met in the index; more sets than buckets cost time, not results.
MEMBER_BITS = 22
#: Partners of one set that a task compares.
PARTNERS = 2000

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * len(_POWERS[0]))
        for i, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashes of the text's shingles, as rising 64-bit integers.

    Words are separated by ASCII white space, A-Z count as lower case; fewer words than a shingle are
    one shingle, none give an empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.int64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * down[:-1], out=sums[1:])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    starts, ends = starts[:last], ends[min(SHINGLE_WORDS, len(words)) - 1 :]
    # the same bytes give the same sum wherever they stand, once their place is divided out
    codes = (sums[ends] - sums[starts]) * up[starts]
    codes ^= codes >> np.uint64(31)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return np.unique(codes.view(np.int64))


def _set_id(codes: np.ndarray) -> int | None:
    return int.from_bytes(hashlib.blake2b(codes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(codes) else None


def _describe():
    def work(texts: list[str | None]) -> list:
        sets = [shingles(t) for t in texts]
        return [[len(s) for s in sets], [_set_id(s) for s in sets]]

    return work


def _bucket(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The shingles of every different text of a task that has some."""
    seen = set()
    for batch in batches:
        for text in batch.column(0):
            codes = shingles(text.as_py())
            key = _set_id(codes)
            if key is not None and key not in seen:
                seen.add(key)
                yield key, codes


def _frequencies(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint16)
        for _, codes in _texts(batches):
            at = _bucket(codes, bits)
            counts[at] += counts[at] < 65535
        for i, chunk in enumerate(counts.reshape(-1, COUNT_CHUNK)):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([chunk.tobytes()])], ["chunk", "counts"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the chunks, which come sorted by number."""
    number, total = None, np.zeros(COUNT_CHUNK, np.uint32)
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            if i != number and number is not None:
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([total.tobytes()])], ["chunk", "counts"])
                total[:] = 0
            number = i
            total += np.frombuffer(counts.as_buffer(), np.uint16)
    if number is not None:
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([total.tobytes()])], ["chunk", "counts"])


def shingle_counts(texts: DataFrame, documents: int) -> np.ndarray:
    """How often shingles of each hash bucket occur, over all texts: a table of at most 64 MB."""
    bits = min(MOST_COUNT_BITS, max(COUNT_CHUNK.bit_length() - 1, (COUNTS_PER_DOCUMENT * documents).bit_length()))
    parts = texts.mapInArrow(_frequencies(bits), "chunk long, counts binary").repartition("chunk").sortWithinPartitions("chunk")
    counts = np.zeros((1 << bits) // COUNT_CHUNK * COUNT_CHUNK, np.uint32).reshape(-1, COUNT_CHUNK)
    for row in parts.mapInArrow(_add_up, "chunk long, counts binary").toLocalIterator():
        counts[row["chunk"]] = np.frombuffer(row["counts"], np.uint32)
    return counts.ravel()


def _index(counts: np.ndarray):
    bits = len(counts).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            codes, keys, sizes, lengths = zip(*rows)
            n = np.array(lengths)
            place = np.concatenate([np.arange(k) for k in lengths])
            columns = [np.concatenate(codes), np.repeat(np.array(keys, np.int64), n), np.repeat(np.array(sizes, np.int32), n), place.astype(np.int32)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "member", "size", "place"])

        for key, codes in _texts(batches):
            first = len(codes) - -(-PERCENT * len(codes) // 100) + 1
            order = np.lexsort((codes, counts[_bucket(codes, bits)]))[:first]
            rows.append((codes[order], key, len(codes), len(order)))
            held += len(order)
            if held > 100_000:
                yield flush()
                rows, held = [], 0
        if rows:
            yield flush()

    return run


def _may_link(size_a, place_a, size_b, place_b) -> np.ndarray:
    """Whether two sets can be similar enough if the shingle at these places is the first they share."""
    most = np.minimum(size_a - place_a, size_b - place_b).astype(np.int64)
    return 100 * most >= PERCENT * (size_a.astype(np.int64) + size_b - most)


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows sorted by their first column, in blocks that never part equal values."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows)]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if rows[0][0] != rows[0][-1] else 0
        kept = [c[cut:] for c in rows]
        if cut:
            yield tuple(c[:cut] for c in rows)
    if kept is not None:
        yield tuple(kept)


_PAIRS = "a long, b long, shingle long, size int, place int"


def _first_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) to compare now, and the entries (a, shingle, size, place) of long lists for later."""
    for code, member, size, place in _lists(batches):
        start = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        length = np.diff(np.append(start, len(code)))
        leader, run = np.repeat(start, length), np.repeat(length, length)
        at = np.arange(len(code))
        left, right = [leader[run > SHORT_LIST]], [at[run > SHORT_LIST]]
        for step in range(1, SHORT_LIST):
            b = at[(at - leader >= step) & (run <= SHORT_LIST)]
            left.append(b - step)
            right.append(b)
        i, j = np.concatenate(left), np.concatenate(right)
        fit = (member[i] != member[j]) & _may_link(size[i], place[i], size[j], place[j])
        pairs = np.unique(np.stack([member[i[fit]], member[j[fit]]]), axis=1)
        long = run > SHORT_LIST
        none = pa.nulls(pairs.shape[1], pa.int64()), pa.nulls(int(long.sum()), pa.int64())
        small = pa.nulls(pairs.shape[1], pa.int32())
        names = ["a", "b", "shingle", "size", "place"]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), none[0], small, small], names)
        yield pa.RecordBatch.from_arrays([pa.array(member[long]), none[1], pa.array(code[long]), pa.array(size[long]), pa.array(place[long])], names)


def _other_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components that meet in a long list."""
    for code, member, size, place, component in _lists(batches):
        for rows in np.split(np.arange(len(code)), np.flatnonzero(code[1:] != code[:-1]) + 1):
            kinds, kind, count = np.unique(component[rows], return_inverse=True, return_counts=True)
            if len(kinds) < 2:
                continue
            left, right = [], []
            # each set outside the largest component meets that component and those counted after its own
            largest = int(count.argmax())
            for i in np.flatnonzero(kind != largest):
                others = rows[(kind == largest) | (kind > kind[i])]
                fit = others[_may_link(size[rows[i]], place[rows[i]], size[others], place[others])]
                left.append(np.full(len(fit), member[rows[i]]))
                right.append(member[fit])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _members(buckets: np.ndarray):
    """The shingles of the texts whose set falls into one of the buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, bytes]] = []
        for key, codes in _texts(batches):
            if buckets[key % len(buckets)]:
                rows.append((key, codes.tobytes()))
            if len(rows) >= 256:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows]), pa.array([c for _, c in rows])], ["member", "codes"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows]), pa.array([c for _, c in rows])], ["member", "codes"])

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that link. Rows (a, part, b, codes) are sorted; that without b brings a's own shingles."""
    own: np.ndarray = np.empty(0, np.int64)
    for batch in batches:
        linked = []
        for a, b, codes in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
            other = np.frombuffer(codes.as_buffer(), np.int64)
            if b is None:
                own = other
                continue
            place = np.searchsorted(own, other)
            shared = int((own[np.minimum(place, len(own) - 1)] == other).sum())
            if 100 * shared >= PERCENT * (len(own) + len(other) - shared):
                linked.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], ["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough, each set of a hub's partners compared where the hub's is."""
    met = pairs.select("a").unionAll(pairs.select("b")).select(F.pmod("a", F.lit(1 << MEMBER_BITS)).alias("bucket")).distinct().toPandas()
    buckets = np.zeros(1 << MEMBER_BITS, bool)
    buckets[met["bucket"].to_numpy(int)] = True
    # both joins below read the one shuffle by member that removes repeats
    sets = texts.mapInArrow(_members(buckets), "member long, codes binary").dropDuplicates(["member"])
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    hubs = parts.join(sets, parts["a"] == sets["member"]).select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(None).cast("long").alias("b"), "codes")
    partners = pairs.join(parts, "a").join(sets, F.col("b") == sets["member"]).select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b", "codes")
    rows = hubs.unionAll(partners).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return saved(rows.mapInArrow(_compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, text_key.

    Two documents link when their sets of distinct five-word shingles have a Jaccard similarity of 0.75
    or more. component_id is the smallest doc_id that links reach. kept is true for one text of each
    component, that of the smallest doc_id; text_key, a hash of the text, tells rows of equal id apart.
    Null, empty and blank texts link with nothing and are kept. Null ids come last; a component
    without any id has a null component_id. An empty table gives an empty result.
    """
    rows = saved(
        map_text(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), ["doc_id", "text_key"], "n_shingles long, member long", _describe), "shingle-sets"
    )
    texts = docs.select("text")
    counts = shingle_counts(texts, rows.count())
    index = texts.mapInArrow(_index(counts), "shingle long, member long, size int, place int")
    lists = index.repartition("shingle").sortWithinPartitions("shingle", "place", "size", "member")
    found = saved(lists.mapInArrow(_first_pairs, _PAIRS), "first-pairs")
    pairs, entries = found.where("b is not null").select("a", "b").distinct(), found.where("b is null").drop("b")

    links = _links(pairs, texts)
    groups = saved(components(links), "groups")
    placed = entries.join(groups, entries["a"] == groups["node"], "left").select("shingle", "a", "size", "place", F.coalesce("component", "a").alias("component"))
    mixed = placed.groupBy(F.col("shingle").alias("s")).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = placed.join(mixed, placed["shingle"] == mixed["s"], "left_semi").repartition("shingle").sortWithinPartitions("shingle", "place")
    others = saved(apart.mapInArrow(_other_pairs, "a long, b long").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "other-pairs")
    if not others.isEmpty():
        more = _links(others, texts)
        if not more.isEmpty():
            groups = saved(components(links.unionAll(more)), "groups")

    group = F.coalesce("component", "member")
    rows = rows.join(groups, rows["member"] == groups["node"], "left").select("doc_id", "text_key", "n_shingles", group.alias("group"))
    first = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("doc_id"), F.col("text_key").alias("text_key"))
    least = rows.where("group is not null").groupBy(F.col("group").alias("g")).agg(F.min(first).alias("first"))
    alone = F.col("first").isNull()
    return rows.join(least, rows["group"] == least["g"], "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (first == F.col("first"))).alias("kept"), "text_key",
    )
