"""Importance resampling against a plain Python version."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from shelfcast.llm import resampling

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(docs, target, share):
    bucket = lambda f: crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for _, text in rows for f in features(text)[1]) for rows in (docs, target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows, long_enough = {}, []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[: share * len(long_enough) // 100], 1):
        rows[doc_id][3] = rank
    return rows


def collection(n, start=0):
    """Texts made up for the test: some short, some repeated, some with other scripts and marks."""
    made = [(start + i, " ".join(f"{'Ünï' if (i * j) % 7 == 3 else 'Word'}{(i * i + j * start) % 50 + j % 9}," for j in range(i % 60))) for i in range(n)]
    return made + [(start + n, None), (start + n + 1, ""), (start + n + 2, "-- ?")]


@pytest.mark.parametrize("share", [5, 50, 100])
def test_same_draw_as_plain_python(spark, share):
    docs, target = collection(400), collection(30, 5)
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "item_id long, text string"), share)
    assert {r[0]: list(r[1:]) for r in found.collect()} == brute_force(docs, target, share)


@pytest.mark.parametrize("segment_rows", [7, 100, 10_000])
def test_ranks_do_not_depend_on_segments(spark, segment_rows):
    rows = [(i * 7919 % 1000, i * i % 13 if i % 3 else 5, "x") for i in range(1000)] + [(None, 5, "y")]
    found = resampling.ranked(spark.createDataFrame(rows, "doc_id long, score long, segment_name string").repartition(5), 60, segment_rows).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))[:600]
    assert [(r.doc_id, r.score) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [r[:2] for r in order]
    assert len(found) == len(rows)


def test_empty_tables_repeats_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text, 0, 0)] * 3 + [(None, text, 1, 1)], "doc_id long, text string, score int, rank int")
    found = resampling.resample(docs, empty, 100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert {r["n_features"] for r in found} == {72}
