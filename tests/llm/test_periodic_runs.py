"""Periodic runs against a search of all periods at all places."""

import hashlib
import random

import numpy as np
import pytest

from shelfcast.llm import periodic_runs


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def looped(rng, n):
    """Words made up for the test, with loops of many lengths, some inside others."""
    words = []
    while len(words) < n:
        part = [str(rng.randrange(rng.choice([2, 3, 1000]))) for _ in range(rng.choice([1, 2, 5, 17, 40, 70]))]
        part = part * rng.choice([1, 1, 2, 3, 9]) + part[: rng.randrange(len(part))]
        words += part * rng.choice([1, 1, 1, 2, 3])
    return words


def test_brute_force_by_hand():
    assert brute_force(list("xababababababy")) == [(1, 12, 2)]


@pytest.mark.parametrize("seed", range(4))
def test_all_runs_are_found(seed):
    rng = random.Random(seed)
    texts = [looped(rng, rng.choice([0, 5, 60, 400, 900])) for _ in range(25)] + [["a"] * 700, (["a"] * 90 + ["b"]) * 5]
    numbers = {w: i for i, w in enumerate({w for t in texts for w in t})}
    words = np.array([numbers[w] for t in texts for w in t])
    owner, *found = periodic_runs.fragments(words, np.array([len(t) for t in texts]))
    at = 0
    for i, text in enumerate(texts):
        own = list(zip(*(f[owner == i].tolist() for f in found)))
        merged = []
        for q, start, end in sorted(own):
            if merged and merged[-1][0] == q and start <= merged[-1][2] - q:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([q, start, end])
        assert periodic_runs.exact_runs(words[at : at + len(text)], merged) == brute_force(text)
        at += len(text)


def test_report(spark):
    rng = random.Random(9)
    docs = [(i, " \n".join(looped(rng, rng.choice([0, 20, 300])))) for i in range(40)] + [(40, None), (41, ""), (None, "a " * 50), (1, "a " * 50), (1, "a " * 50)]
    docs.append((99, "x y   " + "long text of one loop " * 20_000))
    want = []
    for doc_id, text in docs:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 50_000 else [(2, 100_000, 5)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want.append(
            (doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
             digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
        )
    found = periodic_runs.run_report(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, period string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
