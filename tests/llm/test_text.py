"""Text operators against libraries, brute force and exact round trips, on rows made up here."""

import os
import re
import zlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import bpe, jaccard_join, language, licenses, mixing, neighbours, notices, quality, token_files, toxicity, winnowing

# Invented prose, junk and odd rows.
SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from the old stone mill near the river bank today"
TEXTS = [None, "", " ", "a", "Ab  c\n\n  d", SENTENCE, SENTENCE, SENTENCE.upper(), SENTENCE + " again", "don't  we'll <|endoftext|> x", "é ñ ß Ωσς 日本語　テキスト 🙂", "x\x00y\x1fz\x85 q r", "word " * 40_000, "a" * 3000]
SCHEMA = "doc_id long, text string, lang string, source string, quality int, toxic int, n long, score double, keys string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None, None if i == 3 else f"s{i % 2}", None, None, 7, None, "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_equals_library(documents, nothing):
    source, known = bpe.read_tokenizer("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(documents, source), source).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "") and row.n == 7 and row["keys"] == "own"
    assert bpe.decode(bpe.encode(nothing, source), source).count() == 0


def test_token_files_round_trip(spark, documents, nothing, tmp_path):
    source, known = bpe.read_tokenizer("word_bpe_49k.json"), library("word_bpe_49k.json")
    token_files.write_token_files(documents, source, str(tmp_path / "ids"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = [known.encode(TEXTS[i] or "", add_special_tokens=False).ids + [1] for i in sorted([*range(len(TEXTS)), 5])]
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:k])) for k in range(len(want))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(w, "<u4").tobytes()) for r, w in zip(rows, want, strict=True))
    token_files.write_token_files(nothing, source, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("digits", [r"[\\p{N}]", r"[\\p{N}]+"])
def test_words_equal_library(digits):
    source = bpe.read_tokenizer("word_bpe_49k.json").replace(r"[\\p{N}]", digits, 1)
    assert digits in source
    known, words = Tokenizer.from_str(source), token_files.WordTokenizer(source)
    # Scrambled text made up for the test: marks that join letters, letters that come apart, halves of special tokens.
    parts = ["a", "B", "J", "\u030c", "\u0323", "\u0338", "'", "'s", "'LL", "re", "7", "42", ".", "<", "=", "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", " ", "  ", "\n", "\x1f", "\x85", "\xa0",
             "é", "É", "İ", "Σ", "ς", "Ж", "я", "\u0958", "\ufb1d", "\u1100", "\u1161", "日本", "\u3000", "’", "🙂", "²", "×", "·", "ٓ", "א"]
    rng = np.random.default_rng(3)
    for _ in range(5):
        texts = [None, *("".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 2000))]
        ids, starts = words.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(starts)] == [e.ids for e in known.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_stands_around_it():
    words = token_files.WordTokenizer(bpe.read_tokenizer("word_bpe_49k.json"))
    names, signs = SENTENCE.split(), [".", ",", "!", "?", ":", ";", ")", "..."]
    words.encode(pa.array([f"{a}{sign}{b.title()} ({a.upper()}{sign}7" for a in names for b in names for sign in signs]))
    assert len(words.known) == len(set(names)) + len(signs) + 2


def test_grammar_reads_any_range():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 6, n) for n in (0, 1, 500, 0, 2000)] + [np.zeros(301, np.int64)]
    starts = np.cumsum([0, *map(len, texts)])
    symbols, begins, base, rules, lengths = token_files.compress(np.concatenate(texts), starts)
    assert len(symbols) < 0.7 * starts[-1]
    row = {"symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<i8").tobytes(), "base": base, "starts": begins}
    for k, text in enumerate(texts):
        for a, b in ((0, len(text)), (3, 17), (len(text) // 2, len(text))):
            assert token_files.read_range(row, k, a, b) == text[a:b].tolist()


@pytest.mark.parametrize("words,share", [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
def test_jaccard_links_equal_brute_force(spark, nothing, words, share):
    rng = np.random.default_rng(words)
    texts = list(TEXTS)
    for size in (3, 5, 8, 10, 12, 15, 19, 22, 40, 150):
        base = rng.integers(0, 10**6, size).astype(str)
        for edits in (0, 1, 1, 2, 4, 9):
            copy = base.copy()
            copy[rng.integers(0, size, edits)] = "changed"
            texts += [" ".join(copy), " ".join(copy[:-1])]
    found = jaccard_join.linked_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=words, share=share).collect()
    sets, lower = [], str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text in texts:
        parts = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(parts[k : k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= share * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.linked_texts(nothing).count() == 0


def test_long_lists_are_scanned_in_blocks(spark, monkeypatch):
    rows = [(i, f"{SENTENCE} {i} {SENTENCE[::-1]}") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 200)
    assert {r.component_id for r in jaccard_join.linked_texts(frame, words=1, share=Fraction(9, 10)).collect()} == {0}


def test_winnowing_keeps_a_hash_of_every_shared_passage(documents, nothing):
    shared = "".join(chr(97 + k * k % 26) for k in range(100))
    (one, _), (other, _) = winnowing.kept_grams(["x" * 200 + shared + "y" * 300, "q" * 77 + shared + "zw" * 99])
    assert set(one) & set(other)
    text = SENTENCE * 3
    values, places = winnowing.kept_grams([text])[0]
    every = [winnowing.kept_grams([text[k : k + 16]])[0][0][0] for k in range(len(text) - 15)]
    want = sorted({max(range(k, k + winnowing.WINDOW), key=lambda p: (-int(every[p]), p)) for k in range(len(every) - winnowing.WINDOW + 1)})
    assert places.tolist() == want and values.tolist() == [every[p] for p in want]
    rows = winnowing.fingerprints(documents).collect()
    assert rows[5].fingerprint == rows[6].fingerprint and rows[0].fingerprint == rows[1].fingerprint == []
    edited = winnowing.compare_with_edits(documents.where("doc_id < 5")).collect()
    assert {r.doc_id: r.n_chars for r in edited} == {i: len(t or "") for i, t in enumerate(TEXTS[:5])}
    assert winnowing.compare_with_edits(nothing).count() == 0


def test_short_texts_and_passages_keep_enough_hashes():
    letters = np.random.default_rng(4).integers(97, 123, 300, np.uint8).tobytes().decode()
    for k in range(100):
        text, shared = letters[k : k + 90], letters[k : k + 31]
        (one, _), (edited, _), (other, _) = winnowing.kept_grams([text, text[:60] + "-" * 30, f"{'+' * 40}{shared}{'=' * 40}"])
        assert 0 < winnowing.likeness(one, edited) < 1 and set(one) & set(other)


def test_segments_are_maximal():
    rng = np.random.default_rng(1)
    for _ in range(50):
        steps = rng.integers(-3, 4, 30)
        total = np.concatenate([[0], np.cumsum(steps)])
        at = np.flatnonzero(steps > 0)
        found = toxicity.segments(steps[at].tolist(), total[at].tolist())
        best = max((total[j] - total[i] for i in range(31) for j in range(i + 1, 31)))
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def test_models_learn_and_take_odd_rows(spark, documents, nothing):
    rows = [(i, " ".join(np.random.default_rng(i).permutation(SENTENCE.split()).tolist() * 3) + (" you worthless idiot moron" if i % 4 == 0 else ""), "en", "s", 1, int(i % 4 == 0), 0, None, None) for i in range(200)]
    rows += [(200 + i, "der die das und nicht ist mit ein auf dem für wird sich von " * 3 + "$$$ ### " * (30 + i % 7), "de", "s", 0, 0, 0, None, None) for i in range(100)]
    labelled = spark.createDataFrame(rows, SCHEMA)
    good = quality.score_quality(labelled, quality.fit_quality(labelled)).groupBy("quality").agg(F.min("quality_score").alias("a"), F.max("quality_score").alias("b")).collect()
    assert {r["quality"]: r for r in good}[1].a > {r["quality"]: r for r in good}[0].b
    model = language.fit_languages(labelled)
    assert language.predict_language(labelled, model).where("lang_pred != lang").count() == 0
    model = toxicity.fit_toxicity(labelled)
    found = toxicity.find_toxicity(labelled, model).where("(toxicity >= 0.3) != (toxic = 1)")
    assert found.count() == 0
    passage = toxicity.find_toxicity(labelled.where("doc_id = 0"), model).first()
    assert "idiot" in passage.text[passage.passages[0].start : passage.passages[0].end]
    for table in (labelled, nothing):
        scored = quality.score_quality(documents, quality.fit_quality(table))
        scored = toxicity.find_toxicity(language.predict_language(scored, language.fit_languages(table)), toxicity.fit_toxicity(table)).collect()
        assert len(scored) == len(TEXTS) + 1 and all(0 <= r.quality_score <= 1 and 0 <= r.toxicity <= 1 and 0 <= r.lang_score <= 1 for r in scored)
        assert scored[0].lang_pred == scored[1].lang_pred == scored[2].lang_pred == "und"
        assert quality.score_quality(nothing, quality.fit_quality(table)).count() == 0


def test_toxic_words_count_whole_and_in_scripts_without_spaces(spark):
    # Made up for the test: mild insults among clean words that begin alike.
    clean, filler = "this idiom is “common” and the salon is open", "今天天气很好我们一起去公园散步然后回家吃饭"
    rows = [(2 * i, f"{clean} {i} " + "you idiot, " * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    rows += [(2 * i + 1, filler + "你是笨蛋" * (i % 4 == 0) + filler, int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["idiom idiom idiom", "“idiot” idiot", filler + "笨蛋笨蛋" + filler, filler]
    found = model.passages(pa.array(texts))
    assert [bool(f) and f[0]["score"] > 0 for f in found] == [False, True, True, False]
    passage = texts[2].encode()[found[2][0]["start"] : found[2][0]["end"]].decode()
    assert "笨蛋笨蛋" in passage and len(passage) <= 6


def test_mix_meets_weights_and_budget(spark, documents, nothing):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "big").when(F.col("id") < 5800, "small").otherwise("tiny").alias("source"), (F.col("id") % 9 + 1).alias("tokens"), F.lit("own").alias("note"))
    total = rows.agg(F.sum("tokens")).first()[0]
    plan = mixing.mixing_plan(rows, evenness=0.9, most_repeats=3.0)
    weights = {r.source: r.weight for r in plan.collect()}
    assert sum(weights.values()) == pytest.approx(1) and weights["tiny"] > 200 / 6000
    out = mixing.mix(rows, plan, blocks=8)
    used = {r.source: r.t for r in out.groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
    assert all(abs(weights[s] * total - used[s]) <= 5 for s in weights)
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3 and "note" in out.columns
    part = [r.t for r in out.where("source = 'big'").groupBy("block").agg(F.sum("tokens").alias("t")).collect()]
    assert len(part) == 8 and max(part) < 1.3 * min(part)
    for table in (documents, nothing):
        sized = table.withColumn("tokens", mixing.words("text"))
        assert mixing.mix(sized, mixing.mixing_plan(sized)).count() >= 0


def test_mix_keeps_sources_with_long_or_blank_texts(spark):
    rows = [(i, "big", 10) for i in range(1000)] + [(2000, "single", 40_000), (3000, "blank", 0), (3001, "blank", None)]
    rows += [(4000 + i, "mostly one", 10) for i in range(3000)] + [(9000, "mostly one", 60_000)]
    rows = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    for seed in range(2):
        plan = mixing.mixing_plan(rows, budget=30_000, seed=seed)
        weights = {r.source: r.weight for r in plan.collect()}
        used = {r.source: (r.n, r.t) for r in mixing.mix(rows, plan, seed=seed).groupBy("source").agg(F.count("*").alias("n"), F.sum("tokens").alias("t")).collect()}
        assert used["single"] == (1, 40_000) and used["blank"][0] == 2
        # Half a row of 10 tokens, and the fraction of a token that a quota leaves out.
        assert {s: used[s][1] for s in ("big", "mostly one")} == {s: pytest.approx(weights[s] * 30_000, abs=6) for s in ("big", "mostly one")}


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    x = np.random.default_rng(2).normal(size=(150, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(150, x[0].tolist()), (151, None), (152, [0.0] * 8), (153, [float("nan")] * 8), (154, [1.0, None] * 4), (155, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(frame, "vec_id % 50 = 0").collect()
    x = np.vstack([x, x[0]]).astype(np.float32).astype(float)
    for q in (0, 50, 100, 150):
        gap = np.sqrt(((x - x[q]) ** 2).sum(1))
        gap[q] = np.inf
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == np.lexsort((np.arange(151), gap))[:10].tolist()
    assert neighbours.nearest_vectors(frame.where("vec_id > 150"), "vec_id % 50 = 0").count() == 0


@pytest.mark.parametrize("kind", ["plain", "one huge vector", "near copies"])
def test_neighbours_are_found_among_many(spark, kind):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    if kind == "one huge vector":
        x[7] *= np.float32(1e11)
    if kind == "near copies":
        x[:2000] = x[0] + rng.normal(size=(2000, 16)).astype(np.float32) * 1e-4
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(frame, "vec_id % 50 = 0").collect()
    found, total, wide = {(r.query_id, r.vec_id) for r in got}, 0, x.astype(float)
    for q in range(0, 3000, 50):
        gap = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        gap[q] = np.inf
        total += len({(q, int(i)) for i in np.argsort(gap, kind="stable")[:10]} & found)
    assert total >= 0.9 * 600 and len(got) == 600


def test_licenses(spark, documents, nothing):
    known = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    texts = [f"{SENTENCE}. {notice} {SENTENCE}" for _, notice in licenses.NOTICES]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(frame, known).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert licenses.scan_licenses(documents, known).count() == licenses.scan_licenses(nothing, known).count() == 0
    assert licenses.scan_licenses(frame, known.limit(0)).count() == 0


def test_licenses_of_common_headers_and_variants(spark):
    terms = "under the terms of the GNU {} General Public License as published by the Free Software Foundation{} of the License, or (at your option) any later version."
    clause = "* Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = {
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify it " + terms.format("", ", either version 3"),
        "GPL-2.0": "This file is free software; you can redistribute it and/or modify # it " + terms.format("", "; either version 2"),
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it " + terms.format("Lesser", "; either version 2.1"),
        "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it " + terms.format("Affero", ", either version 3"),
        "ISC": f"Copyright (c) 2011 {notices.ISC}, provided that the above copyright notice and this permission notice appear in all copies. {notices.ISC_END}",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "BSD-2-Clause": f"Copyright 2009. All rights reserved. {notices.BSD_2} {notices.AS_IS}",
        "BSD-3-Clause": f"Copyright 2009. All rights reserved. {notices.BSD_2} {clause} {notices.AS_IS}",
    }
    texts["BSD-2-Clause+BSD-3-Clause"] = texts["BSD-2-Clause"] + texts["BSD-3-Clause"]
    known = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    frame = spark.createDataFrame([(name, f"{SENTENCE}. {text} {SENTENCE}") for name, text in texts.items()], "doc_id string, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(frame, known).collect())
    assert found == sorted((name, one) for name in texts for one in name.split("+"))
