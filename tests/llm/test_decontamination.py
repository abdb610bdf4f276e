"""Test-set passages in documents against a plain search, and the index against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfcast.llm import decontamination
from shelfcast.llm.common import plain_words

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, tests, size=10):
    rows = []
    for doc_id, text in docs:
        words, hit, items = words_of(text), set(), set()
        for item, phrase in tests:
            own = words_of(phrase)
            for i in range(max(1, len(own) - size + 1) if own else 0):
                window = own[i : i + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        items |= {str(item)} if item is not None else set()
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        rows.append((doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    return rows


def test_index_finds_every_occurrence():
    random.seed(3)
    for _ in range(60):
        runs = np.array([s for _ in range(random.randint(1, 12)) for s in [*random.choices(range(1, 5), k=random.randint(1, 40)), 0]], np.int32)
        assert decontamination.suffix_order(runs).tolist() == sorted(range(len(runs)), key=lambda i: [(x, j if x == 0 else 0) for j, x in enumerate(runs[i:].tolist(), i)])
        index = decontamination.PhraseIndex(runs, 5)
        phrase = random.choices(range(1, 5), k=random.randint(1, 4))
        low, high = index.search(np.array([phrase[::-1] + [0] * (4 - len(phrase))]))
        at = index.locate(np.arange(low[0], high[0]))
        assert sorted(at.tolist()) == [i for i in range(len(runs)) if runs[i : i + len(phrase)].tolist() == phrase]


@pytest.mark.parametrize("pass_bytes, shard_words", [(1 << 20, 1 << 20), (60, 50)])
def test_same_as_plain_search(spark, monkeypatch, pass_bytes, shard_words):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    random.seed(5)
    some = lambda n: " ".join(random.choices(["a", "B", "c2", "Ünd", "e"], k=n))
    tests = [(i, some(random.randint(1, 14) if i % 5 else 12)) for i in range(1, 12)] + [(None, some(6)), (77, None), (78, ""), (3, some(11))]
    docs = [(i, some(random.choice([0, 3, 40, 200]))) for i in range(60)] + [(60, None), (61, "x " * 3000 + tests[4][1] + "."), (61, tests[4][1].upper())]
    found = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")
    )
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force(docs, tests), key=key)


def test_spans_empty_tables_and_clashing_columns(spark):
    tests = spark.createDataFrame([("q1", "one two three")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "Zero one, two three! one two three four", "s", 5)], "doc_id long, text string, items string, n_chars int")
    row = decontamination.leaked_passages(docs, tests, docs.columns).first()
    assert row["items"] == ["q1"] and [tuple(s) for s in row["spans"]] == [(1, 7)] and row["text"].startswith("Zero") and row["n_chars"] == 5
    assert decontamination.contamination(docs, tests.limit(0)).first()["contaminated"] is False
    assert decontamination.contamination(docs.limit(0), tests).count() == 0


def test_words_are_the_same_as_by_expression():
    text = "".join(map(chr, [*range(1, 300), 0x2028, 0xA0, 0x1F600])) * 2
    assert [w.decode() for w in plain_words(text.encode())] == words_of(text)
