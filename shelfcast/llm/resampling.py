"""Draw the documents of a corpus that resemble a target collection, by importance resampling.

Runs of one to three words fall into buckets by hash. How much more often the target has a bucket than
the corpus gives the bucket's gain, and a document weighs the sum of its gains. Gumbel noise on the
weights makes the highest scores a draw without replacement.

Scores are ranked by parallel sorting with regular sampling: every stored run is sorted where it lies
and gives scores at regular distances, these cut the scores into segments, each segment is sorted by
itself, and the sizes of the segments before it turn its places into exact ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfcast.llm.common import SLICE, map_text, plain_words, saved

BUCKETS, LONGEST_RUN = 10_000, 3
#: Words whose runs are hashed at a time, few enough for a processor's cache.
GROUP_WORDS = 20_000
#: Shorter documents are never drawn.
LEAST_WORDS = 20
#: Rows of a segment, segments at most (beyond them segments grow), and samples for each.
SEGMENT_ROWS, MOST_SEGMENTS, SAMPLES = 1 << 16, 4096, 16


def _past_zeros() -> np.ndarray:
    """What 0 to 255 zero bytes make of a checksum: for each number of them, values by place and value of the checksum's bytes."""
    byte = np.arange(256, dtype=np.uint32)
    one = byte.copy()
    for _ in range(8):
        one = one >> 1 ^ np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0))
    now, found = np.concatenate([byte << np.uint32(8 * place) for place in range(4)]), []
    for _ in range(256):
        found.append(now)
        now = one[now & 255] ^ now >> 8
    return np.concatenate(found)


_PAST_ZEROS = _past_zeros()


def _joined(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts, from those of their parts and the second part's size."""
    while len(sizes):
        step = np.minimum(sizes, 255)
        at = step << 10
        first = _PAST_ZEROS[at + (first & 255)] ^ _PAST_ZEROS[at + (first >> 8 & 255) + 256] ^ _PAST_ZEROS[at + (first >> 16 & 255) + 512] ^ _PAST_ZEROS[at + (first >> 24) + 768]
        sizes = sizes - step
        if not sizes.any():
            break
    return first ^ second


def _features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time, each text's number of words, and the bucket and text of every run of words."""
    words, counts = [], []
    for i, text in enumerate(texts, 1):
        found = plain_words(text)
        words += found
        counts.append(len(found))
        if len(words) < GROUP_WORDS and i < len(texts):
            continue
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        sums = np.fromiter(map(crc32, words), np.uint32, len(words))
        after = _joined(np.full(len(words), crc32(b" "), np.uint32), sums, sizes)
        own = np.repeat(np.arange(len(counts)), counts)
        runs, owners = [sums], [own]
        for length in range(1, LONGEST_RUN):
            runs.append(_joined(runs[-1][: max(0, len(words) - length)], after[length:], sizes[length:] + 1))
            # runs that go over the end of a text get no owner
            owners.append(np.where(own[length:] == own[: len(runs[-1])], own[length:], len(counts)))
        run, owner = np.concatenate(runs) % np.uint32(BUCKETS), np.concatenate(owners)
        yield np.array(counts), run[owner < len(counts)], owner[owner < len(counts)]
        words, counts = [], []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            for _, buckets, _ in _features(batch.column(0).slice(at, SLICE).to_pylist()):
                totals += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(totals)), pa.array(totals[totals > 0])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    counts = texts.select(F.col("text").cast("binary")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over its share in the corpus, each count raised by one."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def _weigh(gains: np.ndarray):
    def work(texts: list[bytes | None]) -> list:
        found = [[], [], []]
        for counts, buckets, owners in _features(texts):
            found[0].append(counts)
            found[1].append(np.bincount(owners, minlength=len(counts)))
            # sums of whole numbers are exact in doubles
            found[2].append(np.bincount(owners, gains[buckets], len(counts)).astype(np.int64))
        return [np.concatenate(f) if f else [] for f in found]

    return work


def _regular_samples(step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # runs start at different places, so that short ones are not all passed over
        at = TaskContext.get().partitionId() * 0x9E3779B1 % step
        for batch in batches:
            yield batch.take(pa.array(np.arange(at, batch.num_rows, step)))
            at = (at - batch.num_rows) % step if at < batch.num_rows else at - batch.num_rows

    return run


def _keys(score: pa.Array, doc_id: pa.Array) -> np.ndarray:
    """Keys that rise as scores fall and, within a score, as ids rise; complex numbers compare by both parts.

    Ids too large for a double may share a key, and then lie in one segment.
    """
    ids = doc_id.cast(pa.float64(), safe=False).fill_null(math.inf).to_numpy(zero_copy_only=False)
    keys = np.empty(len(ids), complex)
    keys.real, keys.imag = -score.to_numpy(), ids
    return keys


def _segments(splitters: np.ndarray, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(splitters, _keys(batch.column("score"), batch.column("doc_id")), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int32))], [*names, "segment"])

    return run


def ranked(rows: DataFrame, share: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """`rows` (an integer doc_id, a long score and others) with the ranks 1, 2, ... of the highest `share` percent
    of the scores, rounded down; the others' rank is null. Of equal scores the smaller doc_id comes first, null last.
    """
    total = rows.count()
    drawn = share * total // 100
    n_segments = min(MOST_SEGMENTS, total // segment_rows + 1)
    step = total // (n_segments * SAMPLES) + 1
    by_rank = (F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    samples = rows.select("score", "doc_id").sortWithinPartitions(*by_rank).mapInArrow(_regular_samples(step), rows.select("score", "doc_id").schema)
    found = samples.toArrow()  # about SAMPLES for each segment
    keys = np.sort(_keys(*(found.column(c).combine_chunks() for c in ("score", "doc_id"))))
    splitters = keys[np.arange(1, n_segments) * len(keys) // n_segments] if len(keys) else keys

    placed = rows.mapInArrow(_segments(splitters, rows.columns), rows.withColumn("segment", F.lit(0)).schema)
    sizes = dict(placed.groupBy("segment").count().collect())  # one row per segment
    before, starts = 0, []
    for segment in range(len(splitters) + 1):
        starts.append(before)
        before += sizes.get(segment, 0)
    wanted = F.col("segment") < sum(s < drawn for s in starts)
    place = F.get(F.array(*map(F.lit, starts)), F.col("segment")) + F.row_number().over(W.partitionBy("segment").orderBy(*by_rank))
    high = placed.where(wanted).withColumn("place", place).select(*rows.columns, F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank"))
    return high.unionAll(placed.where(~wanted).select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, share: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Of the documents with at least LEAST_WORDS words, the `share` percent (rounded down) with the highest
    scores are drawn and ranked; the others' rank is null. `target` has a text. The noise depends on `seed`
    and the integer doc_id alone, so that reruns agree. Null and empty texts have no features and weigh 0.
    Repeated rows are ranked one after the other, null ids last among equal scores, with the noise of an
    empty id. An empty target gives every bucket the same count; an empty corpus gives an empty result.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    weighed = map_text(texts, ["doc_id"], "n_words long, n_features long, weight long", _weigh, gains)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    rows = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(unit)))), "resampling-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    short = rows.where(F.col("n_words") < LEAST_WORDS).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(rows.where(F.col("n_words") >= LEAST_WORDS).select(*columns), share).unionAll(short)
