"""Repeated passages, periodic runs and token alignment against brute force, on rows made up here."""

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import alignment, periodic_runs, repeats
from eventide.llm.bpe import read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from the old stone mill near the river bank today"
#: Invented prose, junk and odd rows.
TEXTS = [None, "", " ", "a", "Ab  c\n\n  d ", SENTENCE, SENTENCE.upper(), f"x {SENTENCE} again", SENTENCE, "é ñ ß Ωσς 日本語　テキスト 🙂 ▁ z", "don't  we'll <|endoftext|> <s> <0x41> x",
         "x\x00y\x1fz\x85 q\rr\x0bs\x0ct", "word " * 5000, "a" * 3000, f"{SENTENCE} {SENTENCE}\t{SENTENCE} ", " ".join(map(str, range(40))), " ".join(map(str, range(9, 60)))]
OWN = "doc_id long, text string, n_words long, runs string, key int, groups int"


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    made = []
    for _ in range(120):
        words = [random.choice("abcdefgh") for _ in range(random.randint(0, 60))]
        words += (random.choices("ab cd".split() + ["e"], k=random.randint(1, 9)) * 40)[: random.randint(0, 70)]
        made.append(" ".join(words + random.choices("abc", k=3)))
    texts = TEXTS + made + random.sample(made, 20)
    return [(i * 3 % 1009, text) for i, text in enumerate(texts)] + [(15, texts[5]), (None, SENTENCE + " nobody"), (None, SENTENCE + " nobody")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7, "own", 1, None) for i, t in rows], OWN).repartition(3)


@pytest.mark.parametrize("slice_bytes", [1 << 24, 3000])
def test_repeated_passages_equal_brute_force(spark, documents, rows, slice_bytes):
    order = [(-1 if i is None else i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for key, words in order:
        for k in range(len(words) - 12):
            passage = tuple(words[k : k + 13])
            first[passage] = min(key, first.get(passage, key))
    want = []
    for key, words in order:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < key for j in range(13)}
        want.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone), "own"))
    found = repeats.without_repeats(documents, slice_bytes=slice_bytes).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept, r.runs) for r in found) == sorted(want)
    assert repeats.without_repeats(documents.limit(0)).count() == 0


def test_periodic_runs_equal_brute_force(documents, rows):
    def runs_of(words):
        found = {}
        for period in range(1, len(words) // 3 + 1):
            start = 0
            while start + period < len(words):
                end = start
                while end + period < len(words) and words[end] == words[end + period]:
                    end += 1
                if end - start + period >= max(24, 3 * period):
                    found.setdefault((start, end - start + period), period)
                start = end + 1
        return sorted((start, length, period) for (start, length), period in found.items())

    want = []
    for key, text in rows[:-3]:
        words = WORD.findall(text or "") if len(text or "") < 20_000 else ["word"] * 5000
        runs = runs_of(words) if len(words) < 1000 else [(0, 5000, 1)]
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        want.append((key, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = periodic_runs.periodic_runs(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got) == sorted(want) and sum(len(runs) for _, runs, _ in want) > 30
    for row in periodic_runs.summary(found).collect():
        runs = next(runs for key, runs, _ in want if key == row.doc_id)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.summary(periodic_runs.periodic_runs(documents.limit(0))).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 23, 500])
def test_alignment_equals_whole_texts(documents, rows, block_bytes, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment.byte_characters()

    def groups_of(text):
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        left = [bytes(map(letters.get, one.id_to_token(i))) for i in a]
        right = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(left) == b"".join(right) == (" " + text).encode():
            return []
        groups, x, y = [([], [])], 0, 0
        while a:
            if x <= y:
                groups[-1][0].append(a.pop(0))
                x += len(left.pop(0))
            while b and y < x:
                groups[-1][1].append(b.pop(0))
                y += len(right.pop(0))
            if x == y:
                groups.append(([], []))
        return groups[:-1]

    texts = [(key, groups_of(text or "")) for key, text in rows]
    count, best = {}, {}
    for _, groups in texts:
        for pair in {(a, b) for left, right in groups for a in left for b in right}:
            count[pair] = count.get(pair, 0) + 1
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    want = []
    for key, groups in texts:
        links = [(a, b) for left, right in groups for a in left for b in right]
        name = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        want.append((str(key), sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), name))
    found = alignment.align_tokenizers(documents, read_tokenizer("byte_bpe_50k.json"), alignment.read_pieces("piece_bpe_32k.model"))
    assert sorted((str(r.doc_id), *r[1:]) for r in found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()) == sorted(want)
    assert documents.where(F.col("text").contains("▁")).count() == 1 and dict(texts)[27] == []
    assert alignment.align_tokenizers(documents.limit(0), read_tokenizer("byte_bpe_50k.json"), alignment.read_pieces("piece_bpe_32k.model")).count() == 0
