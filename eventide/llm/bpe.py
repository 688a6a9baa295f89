"""Byte-level BPE encoding and decoding with shared prefixes encoded once.

The encoding of a word under BPE is fixed by its last token and the encoding of
what stands before that token, and the last token of a prefix depends on that
prefix alone. So the distinct words go through a trie, depth first; each node
keeps the last token of its prefix, and words with a common beginning share the
work on it. Two tokens may stand side by side exactly if BPE splits their
joined text into these two.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import distinct_pieces, gather, slices, tidy, utf8, widened

#: How byte-level tokenizers split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words kept by each worker from one batch to the next.
CACHED_WORDS = 200_000


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class Vocabulary:
    """Tokens by id, from a tokenizer's JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        to_byte = byte_characters()
        vocab = {bytes(map(to_byte.__getitem__, word)): i for word, i in spec["model"]["vocab"].items() if all(c in to_byte for c in word)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {word: i for word, i in vocab.items() if i not in self.added.values()}
        self.word_of = {i: word for word, i in vocab.items()} | {i: word.encode() for word, i in self.added.items()}
        self.decoder = pa.array([self.word_of.get(i, b"") for i in range(max(self.word_of) + 1)], pa.binary())
        self.learn(spec, vocab, to_byte)

    def learn(self, spec: dict, vocab: dict[bytes, int], to_byte: dict[str, int]) -> None:
        """What only an encoder needs."""

    def decode(self, packed: pa.Array) -> pa.Array:
        """Text of each row of packed ids. Bytes that are no UTF-8 become replacement characters."""
        data, starts = utf8(packed)
        words = self.decoder.take(pa.array(data.view("<u4"))).cast(pa.large_binary())
        ends = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1][starts // 4]
        text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(ends), words.buffers()[2]])
        try:
            return text.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([row.decode(errors="replace") for row in text.to_pylist()], pa.string())


class TrieEncoder(Vocabulary):
    """Encoder that walks the trie of distinct words."""

    def learn(self, spec: dict, vocab: dict[bytes, int], to_byte: dict[str, int]) -> None:
        self.sizes = {i: len(word) for i, word in self.word_of.items()}
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(map(to_byte.__getitem__, x)) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.ids = vocab
        self.side_by_side: dict[int, bool] = {}  # by left << 20 | right
        self.whole: dict[int, bool] = {}
        self.cached: dict[str, list[int]] = {}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None

    def merged(self, word: bytes) -> list[int]:
        """BPE by its definition: join the pair of lowest rank until none is left."""
        ids = [self.single[b] for b in word]
        while len(ids) > 1:
            (rank, new), at = min((self.merges.get(pair, (1 << 60, -1)), i) for i, pair in enumerate(zip(ids, ids[1:], strict=False)))
            if new < 0:
                break
            ids[at : at + 2] = [new]
        return ids

    def fits(self, left: int, right: int) -> bool:
        if (known := self.side_by_side.get(left << 20 | right)) is None:
            known = self.side_by_side[left << 20 | right] = self.merged(self.word_of[left] + self.word_of[right]) == [left, right]
        return known

    def stands(self, token: int) -> bool:
        if (known := self.whole.get(token)) is None:
            known = self.whole[token] = self.merged(self.word_of[token]) == [token]
        return known

    def walk(self, words: list[bytes]) -> Iterator[list[int]]:
        """Ids of distinct words in ascending order, which is the trie's depth-first order."""
        last: list[int] = []  # of each prefix on the path to the current node
        before, ids, side_by_side, sizes = b"", self.ids, self.side_by_side, self.sizes
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                # One token fits at each end; it mostly goes on from where the one before it began.
                first = end - 1 - sizes[last[-1]] if last else 0
                for start in (*range(first, end), *range(first - 1, -1, -1)) if first else range(end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        good = side_by_side.get(last[start - 1] << 20 | token)
                        if good is None:
                            good = self.fits(last[start - 1], token)
                    else:
                        good = self.stands(token)
                    if good:
                        last.append(token)
                        break
            out, end = [], len(word)
            while end:
                out.append(last[end - 1])
                end -= sizes[out[-1]]
            yield out[::-1]
            before = word

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece of text, special tokens included."""
        split = [self.split(piece) for piece in pieces]
        seen = {word for words in split for word in words}
        coded = sorted((word.encode(), word) for word in seen if word not in self.cached and word not in self.added)
        known = self.cached | {word: [i] for word, i in self.added.items()}
        known.update(zip((word for _, word in coded), self.walk([word for word, _ in coded]), strict=True))
        self.cached = known if len(known) <= CACHED_WORDS else {word: known[word] for word in seen}
        return [known[words[0]] if len(words) == 1 else [i for word in words for i in known[word]] for words in split]

    def split(self, piece: str) -> list[str]:
        if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            return [piece]
        if self.specials is None or not self.specials.search(piece):
            return SPLIT.findall(piece)
        words, end = [], 0
        for found in self.specials.finditer(piece):
            words += [*SPLIT.findall(piece[end : found.start()]), found.group()]
            end = found.end()
        return words + SPLIT.findall(piece[end:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text starts among them."""
        pieces, codes, starts = distinct_pieces(texts)
        ids, places = gather(self.encode_pieces(pieces.to_pylist()), codes, pa.uint32())
        return ids, places[starts]


_coders: dict[tuple[type, str], object] = {}


def coder(kind: type, source: str):
    """One encoder or decoder per worker and vocabulary, kept from task to task."""
    name = kind, hashlib.sha256(source.encode()).hexdigest()
    if name not in _coders:
        _coders[name] = kind(source)
    return _coders[name]


def encode(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add `n_tokens` and `token_ids` (little-endian unsigned 32-bit integers) of each whole text.

    `tokenizer` is the JSON text of a byte-level BPE tokenizer. NULL counts as
    empty text, which has no ids. Columns of these names in the input are
    replaced; all others stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    kept = documents.drop("n_tokens", "token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = coder(TrieEncoder, shared.value)
        for batch in slices(batches, text, 4 << 20):
            ids, starts = encoder.encode(batch.column(text))
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts * 4), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(starts), pa.int64()), packed.cast(pa.binary())],
                                             names=[*batch.schema.names, "n_tokens", "token_ids"])

    return kept.mapInArrow(tidy(run), widened(kept, "n_tokens long, token_ids binary"))


def decode(rows: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add `decoded`, the text of the ids that `encode` made, special tokens included. NULL gives empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)
    kept = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = coder(Vocabulary, shared.value)
        for batch in slices(batches, ids):
            yield pa.RecordBatch.from_arrays([*batch.columns, words.decode(batch.column(ids))], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(tidy(run), widened(kept, "decoded string"))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    decoded = decode(encode(documents, tokenizer).drop("text"), tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
