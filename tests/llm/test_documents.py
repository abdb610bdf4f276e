"""Corpus operators against brute force, on small invented documents with odd rows among them."""

import hashlib
import os
import random
import time
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import exact_dedup, fingerprints, language_id, licenses, mixing, passages, pieces, quality, similarity_join, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, carried string"


def made_up_texts() -> list[str | None]:
    """Texts invented for the tests: copies, edited copies, shared passages, and degenerate ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(25)]
    for i in range(12):
        edited = texts[i % 3].split()
        for _ in range(i % 5):
            edited[rng.randrange(len(edited))] = f"new{i}"
        texts.append(" ".join(edited))
    passage = " ".join(rng.choices(words, k=15))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[3:8], texts[8:13])]
    texts += [texts[5].replace(" ", "\n\t "), texts[5].upper(), texts[5], texts[5]]
    return texts + [None, "", " \n", "a", "a b", "a b", "ÄÖ ß 日本語 🎉", "x" * 20_000, "word " * 30_000]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    out = [(1000 - 7 * i, t, "en", None if i % 9 == 0 else f"s{i % 4}", 0, 0.5, 1, "x") for i, t in enumerate(texts)]
    return out + [out[4], out[4], (None, texts[6], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def key(row):
    return tuple((x is None, x) if x is not None else (True, 0) for x in row)


def same(got, expected):
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, expected), key=key)


def groups_by_links(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_exact_copies(docs, rows):
    plain = [re.sub(r"[ \t-\r]", "", r[1] or "") for r in rows]
    expected = []
    for r, text in zip(rows, plain):
        equal = [x for x, t in zip(rows, plain) if t == text]
        best = min(equal, key=lambda x: (-len(x[1] or ""), x[0] is None, x[0] or 0))
        expected.append((r[0], best[0], len(equal), hashlib.sha256(text.encode()).hexdigest()))
    out = exact_dedup.duplicate_groups(docs).collect()
    same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out], expected)
    assert sum(r.kept for r in out) == len(set(plain))
    carried = exact_dedup.duplicate_groups(docs, carry=docs.columns).where("kept").select("carried.*")
    assert carried.columns == docs.columns and carried.count() == len(set(plain))


def test_near_copies(docs, rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(r[1]) for r in rows]
    group = groups_by_links(len(rows), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    expected = []
    for i, r in enumerate(rows):
        ids = [x[0] for x, g in zip(rows, group) if g == group[i] and x[0] is not None]
        expected.append((r[0], len(sets[i]), min(ids, default=None)))
    out = similarity_join.near_duplicate_groups(docs).collect()
    same([(r.doc_id, r.n_shingles, r.component_id) for r in out], expected)


def test_answers_do_not_grow_with_the_parts(docs, monkeypatch):
    answers, results, plain = [], [], passages.saved

    def counted(df, label):
        table = plain(df, label)
        if label == "taken-passages":
            answers[-1] += table.count()
        return table

    monkeypatch.setattr(passages, "saved", counted)
    for part_bytes in (1 << 23, 2_000):
        monkeypatch.setattr(passages, "PART_BYTES", part_bytes)
        answers.append(0)
        results.append(sorted(map(tuple, passages.repeated_passages(docs).collect()), key=str))
    assert results[0] == results[1]
    assert 0 < answers[0] and answers[1] <= 1.3 * answers[0]


def test_repeated_passages(docs, rows):
    last = 1 << 62
    first: dict[bytes, int] = {}
    for r in rows:
        data = (r[1] or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], last), last if r[0] is None else r[0])
    expected = []
    for r in rows:
        data = (r[1] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < (last if r[0] is None else r[0]):
                gone[i : i + 50] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((r[0], len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()))
    same(passages.repeated_passages(docs).collect(), expected)


def test_difference_cover():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 7), ["big", "big", "big", "mid", "low", None][i % 6]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs).toPandas()
    for _, s in out.groupby("target"):
        assert abs(s["taken"].sum() - s["target"].iloc[0]) <= 7
    assert (out["taken"] <= 2 * out["size"]).all()
    totals = docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).count()
    assert totals == 4
    again = mixing.mix_sources(docs.repartition(3)).toPandas()
    assert dict(zip(out.doc_id, out.taken)) == dict(zip(again.doc_id, again.taken))


def test_targets_share_what_full_sources_leave():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.source_targets([0, 10], [3, 1], 1.5, 2) == [0, 15]


def test_fingerprints_estimate_resemblance(spark, docs, rows):
    out = fingerprints.fingerprint_edits(docs).toPandas()
    assert len(out) == len(rows)
    by_id = sorted((r for r in rows if r[0] is not None and rows.count(r) == 1), key=lambda r: -r[0])
    texts = {r[0]: r[1] or "" for r in rows}
    following = {a[0]: b[0] for a, b in zip(by_id, by_id[1:]) if a[0] - b[0] == 7}
    got = out.dropna(subset=["doc_id"]).drop_duplicates("doc_id").set_index("doc_id")
    for i, j in following.items():
        text, cut = texts[i], len(texts[i]) // 3
        edited = text[: len(text) - cut] + texts[j][:cut]
        assert got.loc[i, "edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert out[["near_edited", "near_next"]].apply(lambda c: c.between(0, 1).all()).all()

    a, b = " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(1000, 4000))
    one, two = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    sketches = spark.createDataFrame([(a, b)], "a string, b string").select(one.alias("a"), two.alias("b"))
    near, inside, count = sketches.select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a"))
    ).first()
    assert abs(near - 0.5) < 0.12 and abs(inside - 2 / 3) < 0.15 and abs(count / 2996 - 1) < 0.2


def test_license_phrases_and_rules(docs):
    scan = licenses._scan()
    text = "Under the MIT license. Licensed under the Apache License, Version 2.0; under the MIT-license"
    n_words, n_base, first, last, base, labels, score, _ = (c[0] for c in scan([text]))
    assert (n_words, n_base, first, last, base, score) == (16, 3, 0, 12, "apache-2,mit", 1.0) and set(base.split(",")) <= set(labels.split(","))
    assert [c[0] for c in scan(["GNU Lesser General Public License, version 2.1 or later"])][5] == "lgpl-2.1-or-later"
    assert [c[0] for c in scan([None])][:6] == [0, 0, None, None, "", ""]
    assert licenses.scan_licenses(docs, ["doc_id"]).count() == docs.count()


def written(parts, rng) -> str:
    """One text that the parsed expression matches, with its choices made at random."""
    out = ""
    for op, value in parts:
        match str(op):
            case "LITERAL":
                out += chr(value)
            case "ANY" | "NOT_LITERAL":
                out += "x"
            case "IN":
                kind, first = value[0]
                out += {"LITERAL": lambda: chr(first), "RANGE": lambda: chr(first[0]), "NEGATE": lambda: "x"}[str(kind)]()
            case "BRANCH":
                out += written(rng.choice(value[1]), rng)
            case "SUBPATTERN":
                out += written(value[-1], rng)
            case "MAX_REPEAT" | "MIN_REPEAT":
                out += "".join(written(value[2], rng) for _ in range(rng.randint(value[0], max(value[0], min(1, value[1])))))
            case "ASSERT_NOT":
                pass
            case other:
                raise AssertionError(other)
    return out


def test_every_license_rule_finds_its_notices():
    rng, scan = random.Random(2), licenses._scan()
    for rule, signature in licenses.rules()[0]:
        parsed = re._parser.parse(rule.pattern)
        notices = sorted({" ".join(written(parsed, rng).split()) for _ in range(60)})
        notices = [n for n in notices if signature.search(f" {n} ")]
        assert notices, rule
        for notice in notices:
            assert set(rule.keywords) & set(notice.split()), (rule, notice)
        assert any(rule.label in found.split(",") for found in scan(notices)[5]), (rule, notices[:3])


@pytest.mark.parametrize(
    "notice, labels",
    {
        "GPLv2": "gpl-2", "GPLv3": "gpl-3", "LGPLv3": "lgpl-3", "LGPLv2.1+": "lgpl-2.1", "AGPLv3 or later": "agpl-3-or-later", "GPL-3.0-only": "gpl-3-only", "MPLv2": "mpl-2",
        "Apache-2.0": "apache-2", "Apache 2.0 license": "apache-2", "Apache License 2.0": "apache-2", "Apache 2.0.52 server": "", "Beerware License": "beerware",
        "version 2 of the GNU General Public License": "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version": "gpl-3-or-later",
        "SPDX-License-Identifier: Apache-2.0": "apache-2", "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT": "gpl-2-only,mit", "SPDX-License-Identifier: ISC AND Zlib and so on": "isc,zlib",
        "SPDX-License-Identifier: Unheard-1.0": "spdx-other", "SIL Open Font License, Version 1.0": "ofl-1.0", "no notice at all": "",
    }.items(),
)
def test_license_notices(notice, labels):
    assert list(licenses._scan()([notice])[5]) == [labels]


def test_a_long_text_of_notices():
    notice = "cc by nc, under the MIT license, Apache License Version 2.0. "
    start = time.monotonic()
    one, many = (list(zip(*licenses._scan()([notice * n])))[0] for n in (1, 8_000))
    # time that grew with the square of the notices would take several minutes here
    assert time.monotonic() - start < 60
    assert many[1] == 8_000 * one[1] and many[3] == 7_999 * one[0] + one[3] and many[5] == one[5]
    first = {d["first_word"] for d in one[7]}
    assert len(many[7]) == 8_000 * len(one[7]) and {d["first_word"] % one[0] for d in many[7]} == first


def test_path_between_two_languages_that_lead_by_less_than_a_switch():
    # 20 words each of the first two languages, while the third is close all the time
    scores = np.repeat([[0, -1.4, -0.4], [-1.4, 0, -0.4]], 20, axis=0)
    assert language_id.best_path(scores, 8.0).tolist() == [0] * 20 + [1] * 20


def test_long_words_leave_others_alone():
    assert language_id.split_words("don't stop-it 42 now " + "x" * 60) == ["don't", "stop-it", "42", "now", "x" * 24, "x" * 24, "x" * 12]
    assert language_id.letters_only(["½²", "Ⅷ", "a½b", "don't"]) == ["", "", "ab", "dont"]


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    for languages in (1, 2, 3):
        every = np.stack(np.meshgrid(*[range(languages)] * 6), -1).reshape(-1, 6)
        for _ in range(50):
            scores, penalty = rng.normal(size=(6, languages)), 2 * rng.random()
            value = lambda p: scores[np.arange(6), p].sum() - penalty * (np.diff(p) != 0).sum()
            assert value(language_id.best_path(scores, penalty)) == pytest.approx(max(map(value, every)))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = language_id.language_predictions(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (out["lang"] == out["lang_pred"]).mean() > 0.95
    blank = spark.createDataFrame([(1, None, "en"), (2, "123 !", "en"), (3, "the text", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.label_languages(blank, language_id.train_languages(blank), ["doc_id"]).collect()}
    assert got == {1: "und", 2: "und", 3: "en"}


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    out = quality.quality_scores(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (out["quality"] == out["predicted"]).mean() > 0.95


def test_pieces_equal_the_reference_tokenizer(docs, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=path)
    out = pieces.encode_pieces(docs, path, ["doc_id"])
    same([(r.doc_id, str(r.token_ids), r.round_trip) for r in out.collect()], [(r[0], str(expected.encode(r[1] or "")), True) for r in rows])
    back = pieces.decode_pieces(out, path, ["doc_id"]).collect()
    same([(r.doc_id, r.text) for r in back], [(r[0], r[1] or "") for r in rows])


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_pieces_of_models_that_rewrite_characters(tmp_path, kind, rule):
    sentencepiece = pytest.importorskip("sentencepiece")
    # made up for the test: ligatures, wide and composed characters, control characters and odd spaces
    odd = ["", " ", "\x01", "\x01 a", "ﬁne ½ ①  Ａｂｃ", "e\u0301a\u0323\u0302 É", "a\tb\r\nc\u3000d\u00a0", "ﷺ ㍿", "\u1112\u1161\u11ab", "▁a▁ ▁", "ｶﾞ ｶ", "x\u200by\ufeff", "🎉 ＜k＞ <k> Straße"]
    texts = [t for t in made_up_texts()[:40] if t] + odd
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(texts[:40]), model_prefix=str(tmp_path / "m"), vocab_size=400, model_type=kind, normalization_rule_name=rule, byte_fallback=True, minloglevel=2, num_threads=1
    )
    path = str(tmp_path / "m.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=path)
    transducer = pieces.compile_model(path)
    assert [transducer.normalise(t) for t in texts] == [expected.normalize(t) for t in texts]
    assert [ids.as_py() for ids in pieces._encode(path)(texts)[0]] == [expected.encode(t) for t in texts]


def test_token_counts_across_blocks(spark):
    rng, end = np.random.default_rng(3), 9
    blocks, expected = [], []
    for file in ("a", "b", None):
        ids = rng.integers(0, 10, 5000).astype("<u2")
        if file == "a":
            ids[-1] = end
        blocks += [(file, i, ids[i * 13 : i * 13 + 13].tobytes()) for i in range(-(-len(ids) // 13))]
        ends = np.flatnonzero(ids == end)
        starts = np.concatenate([[0], ends + 1])
        expected += [(file, int(s), int(e - s), True) for s, e in zip(starts, ends)]
        if starts[-1] < len(ids):
            expected.append((file, int(starts[-1]), int(len(ids) - starts[-1]), False))
    got = token_files.document_token_counts(spark.createDataFrame(blocks, "file string, block long, tokens binary").repartition(4), end)
    same(got.collect(), expected)


def test_token_files_are_read_in_stretches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "STRETCH_BYTES", 64)
    rng, expected = np.random.default_rng(4), {}
    for name, n in (("a b%20", 1000), ("c", 16), ("d", 1), ("none", 0)):
        ids = rng.integers(0, 10, n).astype("<u2")
        (tmp_path / name).write_bytes(ids.tobytes())
        expected[name] = ids.tobytes()
    stretches = token_files.read_token_files(spark, str(tmp_path), 32).collect()
    monkeypatch.setattr(token_files, "_opens", lambda path: False)
    for blocks in (stretches, token_files.read_token_files(spark, str(tmp_path), 32).collect()):
        got = dict.fromkeys(expected, b"")
        for r in sorted(blocks, key=lambda r: r.block):
            got[r.file.rpartition("/")[2]] += r.tokens
        assert got == expected


def test_token_file_of_more_than_2_gb(spark, tmp_path):
    end, places = 9, [5, (1 << 30) + 7, (1 << 30) + 100]
    with open(tmp_path / "long", "wb") as f:
        for at in places:
            f.seek(2 * at)
            f.write(np.array([end], "<u2").tobytes())
    got = token_files.document_token_counts(token_files.read_token_files(spark, str(tmp_path)), end).select("start", "n_tokens", "complete")
    same(got.collect(), [(a + 1, b - a - 1, True) for a, b in zip([-1, *places], places)])


def test_empty_tables(docs, spark):
    none = docs.where("false")
    for result in (
        exact_dedup.duplicate_groups(none), similarity_join.near_duplicate_groups(none), passages.repeated_passages(none), mixing.mix_sources(none),
        fingerprints.fingerprint_edits(none), licenses.scan_licenses(none, ["doc_id"]), language_id.language_predictions(none),
        quality.quality_scores(none, spark.createDataFrame([], "doc_id long, quality int")),
        token_files.document_token_counts(spark.createDataFrame([], "file string, block long, tokens binary"), 0),
    ):
        assert result.count() == 0
