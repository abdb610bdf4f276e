"""SentencePiece encoding and decoding as a weighted transducer.

A model file is compiled into three parts: the normaliser (text to symbols), the pieces (symbols to
ids) and the byte fallback (other characters to the ids of their UTF-8 bytes). Encoding composes them
with a text and takes the shortest path in the tropical semiring, where weights along a path add up
and the smallest total wins.

In unigram models an arc weighs the negative score of its piece. Merge-trained (BPE) models have no
additive scores, but one local rule: a segmentation is the right one exactly if every two neighbouring
pieces are what the merges make of their joint text. An arc after another piece then weighs 0 if the
two pieces pass, else infinity, and the path of finite weight is the encoding.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.common import map_text

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Symbols that tell how long the pieces at a place can be.
FIRST_SYMBOLS = 4
#: Starts of so many kinds are remembered at a time; workers keep them from one task to the next.
REMEMBERED_STARTS = 1 << 16
#: Encodings of so many units (words with the spaces before them) are remembered at a time.
REMEMBERED_UNITS = 300_000


class Rewriter:
    """The normaliser's character map as arcs: from the left, the longest key that fits gives way to its text."""

    def __init__(self, charsmap: bytes, user_defined: list[str]):
        # arcs of user-defined symbols come first, as these stay what they are
        self.arcs = [arcs for arcs in ({p: p for p in user_defined}, self.entries(charsmap)) if arcs]
        self.longest = max((len(k) for arcs in self.arcs for k in arcs), default=0)
        keys = [k for arcs in self.arcs for k in arcs]
        one, two, then = ("".join(map(re.escape, sorted(x))) for x in ({k for k in keys if len(k) == 1}, {k[0] for k in keys if len(k) > 1}, {k[1] for k in keys if len(k) > 1}))
        self.start = re.compile("|".join([f"[{one}]"] * bool(one) + [f"[{two}](?=[{then}])"] * bool(two)) or "(?!)")

    @staticmethod
    def entries(charsmap: bytes) -> dict[str, str]:
        """All keys of a compiled map with their texts: a double-array trie by bytes, then the texts, each closed by a zero."""
        size = int.from_bytes(charsmap[:4], "little")
        units, texts = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64), charsmap[4 + size :]
        below = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        labels, found, left = np.arange(1, 256), {}, [(b"", below(int(units[0])))]
        while left:
            key, at = left.pop()
            places = at ^ labels
            inside = places < len(units)
            for label in labels[inside][units[places[inside]] & 0x800000FF == labels[inside]].tolist():
                unit = int(units[at ^ label])
                longer, child = key + bytes([label]), (at ^ label) ^ below(unit)
                if unit & 256:
                    start = int(units[child]) & 0x7FFFFFFF
                    found[longer.decode()] = texts[start : texts.index(0, start)].decode()
                left.append((longer, child))
        return found

    def __call__(self, text: str) -> str:
        out, at = [], 0
        while m := self.start.search(text, at):
            start = m.start()
            ends = range(min(len(text), start + self.longest), start, -1)
            end, new = next(((e, arcs[text[start:e]]) for arcs in self.arcs for e in ends if text[start:e] in arcs), (start + 1, text[start]))
            out += text[at:start], new
            at = end
        return "".join(out) + text[at:]


class _Sizes(dict):
    """By the first symbols of a text, how long pieces at its start can be, the longest first."""

    def __init__(self, pieces: dict[str, int]):
        self.pieces, self.longer, self.shared = pieces, {}, {}
        for p in pieces:
            if len(p) > FIRST_SYMBOLS:
                self.longer.setdefault(p[:FIRST_SYMBOLS], set()).add(len(p))

    def __missing__(self, start: str) -> tuple[int, ...]:
        short = {k for k in range(2, len(start) + 1) if start[:k] in self.pieces}
        found = tuple(sorted(self.longer.get(start, set()) | short | {1}, reverse=True))
        if len(self) >= REMEMBERED_STARTS:
            self.clear()
        self[start] = found = self.shared.setdefault(found, found)
        return found


@dataclass
class Transducer:
    """The compiled model."""

    pieces: dict[str, int]
    scores: list[float]
    texts: list[str | bytes]  # by id: what the piece decodes to; bytes of the byte fallback
    fallback: list[int]  # ids by byte; empty without byte fallback
    unknown: int
    merges: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    splits: bool  # no piece goes on after a word's end, so words can be encoded one by one
    longest: int
    rewrite: Rewriter | None = None  # none if the model leaves characters as they are
    pairs: dict[str, dict[str, bool]] = field(default_factory=dict)  # whether an arc is finite after a piece ("" at the start)
    grown: dict[str, tuple[bool, list, list]] = field(default_factory=dict)
    n_pairs: int = 0

    def __post_init__(self) -> None:
        self.sizes = _Sizes(self.pieces)

    def normalise(self, text: str) -> str:
        """Spaces become visible symbols; by model, characters are rewritten, runs of spaces shrink and one is put in front."""
        if not text:
            return text
        if self.rewrite:
            text = self.rewrite(text)
        if self.squeeze_spaces:
            text = " ".join(x for x in text.split(" ") if x)
        if self.dummy_prefix:
            text = " " + text
        text = text.replace(" ", SPACE)
        return text.rstrip(SPACE) if self.squeeze_spaces else text

    def growth(self, text: str) -> tuple[bool, list, list]:
        """How merges build a text: whether it ends as one symbol, and its first and last symbol over time.

        The best-scored neighbours merge first, from the left. A time is the lowest score merged so far:
        a merge across the text's edge comes earlier exactly if it scores higher.
        """
        if text not in self.grown:
            parts, time = list(text), math.inf
            left, right = [(time, parts[0])], [(time, parts[-1])]
            while len(parts) > 1:
                scores = [self.scores[i] if (i := self.pieces.get(a + b)) is not None else -math.inf for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -math.inf:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                time = min(time, best)
                if parts[0] != left[-1][1]:
                    left.append((time, parts[0]))
                if parts[-1] != right[-1][1]:
                    right.append((time, parts[-1]))
            self.grown[text] = (len(parts) == 1, left, right)
        return self.grown[text]

    def _side_by_side(self, a: str, b: str) -> bool:
        """Whether merges of a + b end in exactly these two pieces."""
        (one_a, _, right), (one_b, left, _) = self.growth(a), self.growth(b)
        if not (one_a and one_b):
            return False
        i = j = 0
        while True:
            across = self.pieces.get(right[i][1] + left[j][1])
            after = max(right[i + 1][0] if i + 1 < len(right) else -math.inf, left[j + 1][0] if j + 1 < len(left) else -math.inf)
            if across is not None:
                if self.scores[across] == after:  # the leftmost goes first: follow all merges
                    _, first, last = self.growth(a + b)
                    return first[-1][1] == a and last[-1][1] == b
                if self.scores[across] > after:
                    return False
            if after == -math.inf:
                return True
            if i + 1 < len(right) and right[i + 1][0] == after:
                i += 1
            else:
                j += 1

    def finite_path(self, symbols: str) -> list[str]:
        """The one path of finite weight in a merge-trained model, searched depth first, long pieces first."""
        if self.n_pairs > REMEMBERED_UNITS:
            self.pairs.clear()
            self.grown.clear()
            self.n_pairs = 0
        pieces, sizes, pairs, n = self.pieces, self.sizes, self.pairs, len(symbols)
        at, most, path, dead = 0, self.longest, [""], set()
        while at < n:
            before = path[-1]
            weights = pairs.get(before)
            if weights is None:
                weights = pairs[before] = {}
            for size in sizes[symbols[at : at + FIRST_SYMBOLS]]:
                end = at + size
                if size > most or end > n:
                    continue
                piece = symbols[at:end]
                passes = weights.get(piece)
                if passes is None:
                    if size > FIRST_SYMBOLS and piece not in pieces:
                        continue
                    passes = weights[piece] = self._side_by_side(before, piece) if before else self.growth(piece)[0]
                    self.n_pairs += 1
                if passes and end not in dead:
                    path.append(piece)
                    at, most = end, self.longest
                    break
            else:  # no piece follows here: take a shorter one before
                dead.add(at)
                most = len(path.pop()) - 1
                at -= most + 1
        return path[1:]

    def shortest_path(self, symbols: str) -> list[str]:
        """The path of the smallest total weight in a unigram model, where an arc weighs its piece's negative score."""
        n, rare = len(symbols), 10.0 - min(self.scores)
        total, came = [0.0] + [math.inf] * n, [0] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                at = self.pieces.get(symbols[start:end])
                if at is None and end - start > 1:
                    continue
                cost = total[start] + (rare if at is None else -self.scores[at])
                if cost < total[end]:
                    total[end], came[end] = cost, start
        path, end = [], n
        while end:
            path.append(symbols[came[end] : end])
            end = came[end]
        return path[::-1]

    def encode(self, symbols: str) -> list[int]:
        path = self.finite_path(symbols) if self.merges else self.shortest_path(symbols)
        ids = [self.pieces.get(piece) for piece in path]
        return ids if None not in ids else [i for piece in path for i in self.emit(piece)]

    def emit(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes if it isn't one."""
        at = self.pieces.get(piece)
        if at is not None:
            return [at]
        return [self.fallback[b] for b in piece.encode("utf-8", "replace")] if self.fallback else [self.unknown]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding put in front."""
        texts = self.texts
        if self.fallback:
            text = b"".join([texts[i] for i in ids]).decode("utf-8", "replace")
        else:
            text = "".join([texts[i] for i in ids])
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


def compile_model(path: str) -> Transducer:
    """Compile a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    kind, norm = model.trainer_spec.model_type, model.normalizer_spec
    if kind not in (UNIGRAM, BPE) or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path}: only unigram and BPE models with leading spaces are supported")
    pieces, fallback, texts, unknown = {}, [], [], 0
    for i, p in enumerate(model.pieces):
        if p.type in (NORMAL, USER_DEFINED):
            pieces[p.piece] = i
        elif p.type == BYTE:
            fallback.append(i)
        elif p.type == UNKNOWN:
            unknown = i
        text = "" if p.type in (CONTROL, UNUSED) else " \u2047 " if p.type == UNKNOWN else p.piece.replace(SPACE, " ")
        texts.append(bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else text.encode())
    if not fallback:
        texts = [t.decode() for t in texts]
    user_defined = [p.piece for p in model.pieces if p.type == USER_DEFINED]
    return Transducer(
        pieces, [p.score for p in model.pieces], texts, fallback, unknown, kind == BPE, norm.add_dummy_prefix, norm.remove_extra_whitespaces,
        not any(SPACE in p.lstrip(SPACE) for p in pieces), max(map(len, pieces), default=1),
        Rewriter(norm.precompiled_charsmap, user_defined) if norm.precompiled_charsmap else None,
    )


@lru_cache(maxsize=2)
def _compiled(path: str) -> Transducer:
    return compile_model(path)


class _Units(dict):
    """Encodings of words with the spaces before them. When full, those not met since the last time go."""

    def __init__(self, transducer: Transducer):
        self.transducer, self.before = transducer, {}

    def __missing__(self, unit: str) -> list[int]:
        ids = self.before.get(unit)
        self[unit] = ids = self.transducer.encode(unit) if ids is None else ids
        return ids

    def make_room(self) -> None:
        if len(self) > REMEMBERED_UNITS // 2:
            self.before = dict(self)
            self.clear()


def _encode(path: str):
    transducer = _compiled(path)
    known = _Units(transducer)

    def encode(text: str) -> list[int]:
        symbols = transducer.normalise(text)
        if not transducer.splits:
            return transducer.encode(symbols)
        # each unit is a run of spaces and the word after it
        return list(chain.from_iterable([known[u] for u in UNITS.findall(symbols)]))

    def work(texts: list[str | None]) -> list:
        known.make_room()
        encoded = [encode(t or "") for t in texts]
        sizes = [len(ids) for ids in encoded]
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, sum(sizes))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        same = [transducer.decode(ids) == (t or "") for ids, t in zip(encoded, texts)]
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), sizes, same]

    return work


def _decode(path: str):
    transducer = _compiled(path)
    return lambda rows: [[None if ids is None else transducer.decode(ids) for ids in rows]]


def encode_pieces(docs: DataFrame, model_path: str, keep: list[str]) -> DataFrame:
    """The columns `keep` of every document with its token_ids, n_tokens and round_trip.

    round_trip says whether the ids decode to the very text; it is false only where the model itself
    loses something (characters without byte fallback, rewritten characters, squeezed spaces). Null and empty texts have no
    tokens. An empty table gives an empty result. Executors read the model at `model_path`.
    """
    return map_text(docs, keep, "token_ids array<int>, n_tokens int, round_trip boolean", _encode, model_path)


def decode_pieces(tokens: DataFrame, model_path: str, keep: list[str]) -> DataFrame:
    """The columns `keep` of every row with the text of its token_ids; null ids give a null text."""
    rows = tokens.select(*[c for c in keep if c != "text"], tokens["token_ids"].alias("text"))
    return map_text(rows, keep, "text string", _decode, model_path)
