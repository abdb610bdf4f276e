"""Language identification of mixed-language text.

Each word's script narrows the candidate languages. Character n-grams score the word in each of them,
and the best path through the words, with a penalty for every switch, labels spans of one language.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import bounded_sample, held_out, map_text

#: Documents per language that the model learns from; more are sampled by the hash of their id.
TRAINING_DOCUMENTS = 2_000
#: Hashed n-grams, the longest of them, and the cost of a switch in nats.
GRAM_BITS, LONGEST_GRAM, SWITCH_PENALTY = 15, 3, 12.0
GRAM_BUCKETS = 1 << GRAM_BITS
#: The share of a language's words from which a script belongs to it.
SCRIPT_SHARE = 0.02
#: Runs of letters; long runs, as in scripts without spaces, are read in pieces.
LETTERS = re.compile(r"[^\W\d_]{1,24}")
#: A longer word between spaces is cut into runs of letters.
LONGEST_WORD = 48
#: Scores of so many words are remembered at a time.
REMEMBERED_WORDS = 400_000

#: First code points of scripts' blocks, rising, and the script from there on.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "other"), (0x0B80, "tamil"),
    (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0x20000, "han"),
]
STARTS = [start for start, _ in SCRIPT_STARTS]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
SCRIPT_OF_START = [SCRIPTS.index(name) for _, name in SCRIPT_STARTS]


def split_words(text: str | None) -> list[str]:
    """The words of a text in lower case; some may hold no letter."""
    words = (text or "").lower().split()
    if words and max(map(len, words)) > LONGEST_WORD:
        words = list(chain.from_iterable([w] if len(w) <= LONGEST_WORD else LETTERS.findall(w) for w in words))
    return words


def letters_only(words: list[str]) -> list[str]:
    """Each word without anything but its letters."""
    return [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words]


def script(word: str) -> int:
    return SCRIPT_OF_START[bisect_right(STARTS, ord(word[0])) - 1]


def grams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hash buckets of all n-grams of the words, their ends marked, and each one's word."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode("utf-8", "replace"), np.uint8)
    space = data == 32
    word = np.cumsum(space) - 1  # a word owns the space before it, and shares the one after it
    ends = np.append(np.flatnonzero(space)[1:], len(data))[word]
    start = np.arange(len(data))
    code = np.zeros(len(data), np.uint32)
    for k in range(1, LONGEST_GRAM + 1):
        code = code[: len(data) - k + 1] * np.uint32(0x01000193) ^ (data[k - 1 :] + np.uint32(k * 257))
        whole = (start[: len(code)] + k - 1 <= ends[: len(code)]) & (word[: len(code)] < len(words))
        mixed = code[whole] * np.uint32(0x9E3779B1)
        yield (mixed >> np.uint32(32 - GRAM_BITS)).astype(np.int64), word[: len(code)][whole]


@dataclass
class LanguageModel:
    """Log-probabilities of n-grams by language, and which scripts each language uses."""

    languages: list[str]
    log_prob: np.ndarray  # buckets x languages
    uses: np.ndarray  # scripts x languages

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihoods against the best candidate; languages that don't use a word's script fall far behind."""
        score = np.zeros((len(words), len(self.languages)))
        if not words:
            return score.astype(np.float32)
        for buckets, word in grams(words):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            score[word[starts]] += np.add.reduceat(self.log_prob[buckets], starts, axis=0)
        score /= LONGEST_GRAM  # overlapping n-grams count each letter about once per length
        candidates = self.uses[[script(w) for w in words]]
        score -= np.where(candidates, score, -np.inf).max(1, keepdims=True)
        score = np.where(candidates, score, -2 * SWITCH_PENALTY)
        return np.where(candidates.any(1, keepdims=True), score, 0).astype(np.float32)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the path of the highest score, less the penalty per switch."""
    whole = int(scores.sum(0, dtype=np.float64).argmax())
    lead = np.zeros((scores.shape[1], len(scores) + 1))
    np.cumsum((scores - scores[:, [whole]]).T, axis=1, out=lead[:, 1:])
    # a path through other languages has at most one span more than switches: each must gain over half the penalty
    if 2 * (lead - np.minimum.accumulate(lead, axis=1)).max() <= penalty:
        return np.full(len(scores), whole)
    # few languages a step: plain numbers are faster than arrays here
    rows = scores.tolist()
    best, tops = rows[0], []
    stays = []
    for row in rows[1:]:
        top = max(best)
        switch = top - penalty
        tops.append(best.index(top))
        stays.append([b >= switch for b in best])
        best = [(b if b >= switch else switch) + s for b, s in zip(best, row)]
    path = [best.index(max(best))]
    for top, stay in zip(reversed(tops), reversed(stays)):
        path.append(path[-1] if stay[path[-1]] else top)
    return np.array(path[::-1])


def _label(model: LanguageModel):
    number: dict[str, int] = {}
    known = np.empty((0, len(model.languages)), np.float32)
    n_letters = np.empty(0, np.int64)

    def one(scores: np.ndarray, letters: np.ndarray) -> tuple[str, float, list]:
        if not letters.any():
            return "und", 0.0, []
        path = best_path(scores)
        if path[0] == path[-1] and (path == path[0]).all():
            chosen, share, total = int(path[0]), 1.0, scores.sum(0, dtype=np.float64)
            starts, ends = [0], [len(path) - 1]
        else:
            shares = np.bincount(path, letters, len(model.languages)) / letters.sum()
            chosen = int(shares.argmax())
            share, total = shares[chosen], scores[path == chosen].sum(0, dtype=np.float64)
            starts = np.flatnonzero(np.diff(path, prepend=-1)).tolist()
            ends = [s - 1 for s in starts[1:]] + [len(path) - 1]
        sure = 1 / np.exp(np.minimum(total - total[chosen], 0)).sum()
        spans = [{"first_word": a, "last_word": b, "lang": model.languages[path[a]]} for a, b in zip(starts, ends)]
        return model.languages[chosen], float(share * sure), spans

    def work(texts: list[str | None]) -> list:
        nonlocal known, n_letters
        words = [split_words(t) for t in texts]
        if len(number) > REMEMBERED_WORDS:
            number.clear()
            known, n_letters = known[:0], n_letters[:0]
        new = list(set(chain.from_iterable(words)).difference(number))
        if new and model.languages:
            number.update(zip(new, count(len(number))))
            bare = letters_only(new)
            size = np.fromiter(map(len, bare), np.int64, len(bare))
            made = np.zeros((len(new), len(model.languages)), np.float32)
            made[size > 0] = model.word_scores([w for w in bare if w])
            known, n_letters = np.concatenate([known, made]), np.concatenate([n_letters, size])
        if not model.languages:
            words = [[] for _ in texts]
        ends = np.cumsum([len(w) for w in words])
        rows = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, int(ends[-1]))
        scores, letters = known[rows], n_letters[rows]
        return list(zip(*(one(scores[b - len(w) : b], letters[b - len(w) : b]) for w, b in zip(words, ends))))

    return work


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language of n-gram buckets, then of scripts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts.setdefault(lang, np.zeros(GRAM_BUCKETS + len(SCRIPTS), np.int64))
            words = [w for w in letters_only(split_words(text)) if w]
            if words:
                for buckets, _ in grams(words):
                    own[:GRAM_BUCKETS] += np.bincount(buckets, minlength=GRAM_BUCKETS)
                own[GRAM_BUCKETS:] += np.bincount([script(w) for w in words], minlength=len(SCRIPTS))
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])


def train_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the text and non-null lang of at most about `documents` documents per language.

    What reaches the driver is a table of n-gram counts whose size depends on the number of languages only.
    """
    rows = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sample = bounded_sample(rows, "doc_id", "lang", documents).select("lang", "text")
    table = sample.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((GRAM_BUCKETS + len(SCRIPTS), len(languages)))
    counts[table["bucket"].to_numpy(int), table["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)] = table["n"]
    n_grams, scripts = counts[:GRAM_BUCKETS] + 0.5, counts[GRAM_BUCKETS:]
    return LanguageModel(
        languages, np.log(n_grams / n_grams.sum(0)).astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(0))
    )


def label_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document with lang_pred, score (0 to 1) and spans.

    `lang_pred` is the language of most letters; `spans` gives the first and last word, counted from
    0, of each run in one language. A null text or one without a letter is `und` with score 0 and no
    spans, as is every text when nothing was learnt. Of languages that score the same, the first by name is taken.
    Repeated rows get equal answers. A kept column named like a result gives way to it. An empty table gives an empty result.
    """
    fields = "lang_pred string, score double, spans array<struct<first_word: int, last_word: int, lang: string>>"
    return map_text(docs, keep, fields, _label, model)


def language_predictions(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score, n_spans: learnt from four fifths of the documents, the others held out."""
    outside = held_out(F.col("doc_id"), 5, 0)
    model = train_languages(docs.where(~outside))
    labelled = label_languages(docs, model, ["doc_id"])
    return labelled.select("doc_id", outside.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
