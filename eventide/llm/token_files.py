"""Token ids in grammar-compressed files that can be read at any place.

Documents are written in ascending order of their key. Each row of a file is a
block of whole documents: Re-Pair replaces frequent pairs of neighbouring ids by
new symbols, again and again, and the block holds the remaining symbols, the
pair behind each new symbol and how many ids it stands for.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventide.llm.batches import slices, utf8, write_large_rows
from eventide.llm.bpe import byte_characters, coder, read_tokenizer
from eventide.session import new_work_dir

END_ID = 1
#: Ids that each worker keeps from one batch to the next, with the pieces of text they stand for.
CACHED_IDS = 3_000_000
#: Words of tokenizers that lower-case: contractions, runs of letters, single digits and runs of signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, SIGN, APOSTROPHE, OTHER, ADDED = range(7)
#: Kind of each byte. Beyond ASCII only two-byte letters are told apart, those that normalizing leaves one letter.
KINDS = np.array([SPACE if b in b" \t\n\v\f\r" else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN for b in range(128)] + [OTHER] * 128, np.uint8)
KINDS[ord("'")] = APOSTROPHE
LETTERS = np.array([c.isalpha() and c.lower().isalpha() and unicodedata.is_normalized("NFC", c) for c in map(chr, range(2048))])
#: Whether a piece starts between two kinds, by first << 3 | second.
CUTS = np.ones((8, 8), bool)
CUTS[OTHER, LETTER:ADDED] = CUTS[LETTER:ADDED, OTHER] = CUTS[SIGN : APOSTROPHE + 1, SIGN : APOSTROPHE + 1] = False
CUTS[:, SPACE] = CUTS[LETTER, LETTER] = CUTS[APOSTROPHE, LETTER] = CUTS[ADDED, ADDED] = False
CUTS = CUTS.ravel()
#: Passes over a block, pairs replaced in each, and uses a pair must have.
PASSES, PAIRS, LEAST_USES = 8, 4096, 8
BLOCK = "shard int, block int, n_ids long, keys array<long>, sizes array<long>, starts array<int>, base long, symbols binary, rules binary, lengths binary"


class WordTokenizer:
    """A tokenizer of the tokenizers library that splits text into words and drops white space.

    Texts are cut where the tokenizer cuts them whatever stands around, and each
    distinct piece goes through the library once. Texts for tokenizers with other
    words than `WORDS` or other normalizers are cut at white space alone.
    """

    def __init__(self, source: str):
        self.whole = Tokenizer.from_str(source)
        self.whole.no_truncation()
        self.whole.no_padding()
        spec = json.loads(source)
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.usual = normalizers == ["NFC", "Replace", "Lowercase"] and spec["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex") == WORDS
        self.usual &= not any(t["normalized"] or t["single_word"] for t in spec["added_tokens"])
        added = [re.escape(t["content"].encode()) for t in spec["added_tokens"] if self.usual]
        self.added = re.compile(b"|".join(added) or rb"(?!)")
        self.kinds = KINDS if self.usual else np.where(KINDS == SPACE, SPACE, OTHER).astype(np.uint8)
        self.spelling = {b: c for c, b in byte_characters().items()}
        self.known: dict[str, int] = {}  # place of each piece in the table of ids
        self.table = pa.array([], pa.large_list(pa.uint32()))

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct pieces of all texts, the piece number at every place, and where each text starts among the places."""
        data, offsets = utf8(texts)
        kinds = self.kinds[data]
        pair = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] <= 0xDF)) if self.usual else np.zeros(0, int)
        pair = pair[LETTERS[(data[pair] & np.uint16(31)) << np.uint16(6) | data[pair + 1] & np.uint16(63)]]
        kinds[pair] = kinds[pair + 1] = LETTER
        added = [found.span() for a, b in pairwise(offsets.tolist()) for found in self.added.finditer(data, a, b)]
        for a, b in added:
            kinds[a:b] = ADDED
        # A mark after a capital may join it to a letter that small letters don't have.
        large = (data >= 65) & (data <= 90) & (kinds == LETTER)
        large[:-1] &= kinds[1:] != OTHER
        solid = kinds != SPACE
        start = solid.copy()
        start[1:] = CUTS[kinds[:-1] << np.uint8(3) | kinds[1:]]
        first = np.concatenate([offsets[:-1], np.array([a for a, _ in added], np.int64)])
        first = first[first < len(data)]
        start[first] = solid[first]
        letters = (data | large.view(np.uint8) << np.uint8(5))[solid]
        cuts = np.append(np.flatnonzero(start[solid]), len(letters))
        found = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(letters)).dictionary_encode()
        return found.dictionary, found.indices.to_numpy(), np.searchsorted(np.flatnonzero(start), offsets)

    def spelled(self, piece: str) -> str | None:
        """The vocabulary's spelling of a word that normalizing leaves as it is; None for all other pieces."""
        if not self.usual or not piece.isalpha():
            return None
        if piece.isascii():
            return piece.lower()
        if max(piece) < "\u0800" and piece == piece.lower() and unicodedata.is_normalized("NFC", piece):
            return piece.encode().decode("latin-1").translate(self.spelling)
        return None

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces to the table: words by the library's model, others by the whole tokenizer."""
        ids, ends, others, tokenize = [], [0], [], self.whole.model.tokenize
        for piece in pieces:
            if (word := self.spelled(piece)) is None:
                others.append(piece)
                continue
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids))
            self.known[piece] = len(self.known)
        for piece, coded in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False), strict=True):
            ids += coded.ids
            ends.append(len(ids))
            self.known[piece] = len(self.known)
        self.table = pa.concat_arrays([self.table, pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids, pa.uint32()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text starts among them."""
        pieces, codes, starts = self.pieces(texts)
        pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        self.learn([piece for piece in pieces if piece not in self.known])
        ids = self.table.take(pa.array([self.known[piece] for piece in pieces], pa.int64()))
        if len(self.table.values) > CACHED_IDS:
            self.known, self.table = dict(zip(pieces, range(len(pieces)), strict=True)), ids
        taken = ids.take(pa.array(codes))
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[starts]


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]:
    """Re-Pair over several texts; no pair reaches from one text into the next.

    Returns the symbols, where each text starts among them, the first new symbol,
    the pair of symbols behind each new one, and how many ids each stands for.
    Each pass replaces the most frequent pairs together, from left to right.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, begins = ids.astype(np.uint32), np.asarray(starts)
    rules, lengths, buckets = [np.zeros((0, 2), np.uint32)], np.ones(base, np.int64), 1 << 20
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        left, right = symbols[:-1], symbols[1:]
        bucket = (left * np.uint32(2654435761) + right * np.uint32(2246822519)) >> np.uint32(12)
        bucket[begins[(begins > 0) & (begins < len(symbols))] - 1] = buckets
        uses = np.bincount(bucket, minlength=buckets + 1)
        uses[buckets] = 0
        often = uses[uses >= LEAST_USES]
        least = int(np.partition(often, -PAIRS)[-PAIRS]) if len(often) > PAIRS else LEAST_USES
        at = np.flatnonzero((uses >= least)[bucket])
        # Few of these pairs differ, so hashing them is faster than sorting.
        found = pa.array(left[at].astype(np.uint64) << np.uint64(32) | right[at]).dictionary_encode()
        pairs, number = found.dictionary.to_numpy(), found.indices.to_numpy()
        chosen = np.bincount(number, minlength=len(pairs)) >= LEAST_USES
        if not chosen.any():
            break
        order = np.argsort(pairs)
        order = order[chosen[order]]
        pairs, symbol = pairs[order], np.zeros(len(chosen), np.uint32)
        symbol[order] = np.arange(len(lengths), len(lengths) + len(order))
        new = symbol[number]
        at, new = at[new > 0], new[new > 0]
        place = np.arange(len(at))
        run = np.diff(at, prepend=-2) != 1  # of overlapping pairs, every second is replaced
        taken = (place - np.maximum.accumulate(place * run)) & 1 == 0
        at, pairs = at[taken], np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        symbols[at] = new[taken]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, begins = symbols[keep], begins - np.searchsorted(at + 1, begins)
        rules.append(pairs)
        lengths = np.concatenate([lengths, lengths[pairs].sum(1)])
    return symbols, begins, base, np.concatenate(rules), lengths[base:]


def expansions(base: int, rules: np.ndarray) -> pa.LargeListArray:
    """The ids behind every symbol."""
    symbols = np.arange(base + len(rules))
    ids, owner = symbols.astype(np.uint32), symbols
    while (made := ids >= base).any():
        at, pairs = np.flatnonzero(made), rules[ids[made] - base]
        at += np.arange(len(at))  # each pair before it takes one more place
        ids, owner = np.repeat(ids, 1 + made), np.repeat(owner, 1 + made)
        ids[at], ids[at + 1] = pairs.T
    return pa.LargeListArray.from_arrays(np.searchsorted(owner, np.arange(len(symbols) + 1)), pa.array(ids))


def read_range(row: dict, document: int, start: int, stop: int) -> list[int]:
    """Ids `start` to `stop` of one document of a block; only symbols that reach into the range are expanded."""
    symbols, rules = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    lengths, own = np.frombuffer(row["lengths"], "<i8"), symbols[row["starts"][document] : row["starts"][document + 1]]
    size = np.where(own < row["base"], 1, np.append(lengths, 1)[np.maximum(own.astype(np.int64) - row["base"], 0)])
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop)
    waiting, out = own[a : b + 1].tolist()[::-1], []
    while waiting:
        symbol = waiting.pop()
        if symbol < row["base"]:
            out.append(symbol)
        else:
            waiting += rules[symbol - row["base"]].tolist()[::-1]
    before = int(ends[a] - size[a]) if a < len(ends) else start
    return out[start - before : stop - before]


def write_token_files(documents: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text, end it with `end_id`, and write all in ascending order of `key`.

    NULL counts as empty text, which is the end id alone. Rows with equal keys
    are ordered by text. A block holds the documents of about 8 MB of text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text").select("key", "text", F.spark_partition_id().alias("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = coder(WordTokenizer, shared.value)
        for block, batch in enumerate(slices(batches)):
            ids, starts = words.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            symbols, begins, base, rules, lengths = compress(ids, starts)
            row = {"shard": batch.column("shard")[0].as_py(), "block": block, "n_ids": len(ids), "keys": batch.column("key").to_pylist(), "sizes": np.diff(starts), "starts": begins,
                   "base": base, "symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<i8").tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=kinds)

    kinds = to_arrow_schema(StructType.fromDDL(BLOCK))
    write_large_rows(ordered.mapInArrow(run, BLOCK), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`key`, `start` (ids of all documents before it), `n_tokens` and `token_ids` (packed 32-bit) of every document."""
    blocks = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = expansions(row["base"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2))
                ids = table.take(pa.array(np.frombuffer(row["symbols"], "<u4"))).flatten().to_numpy()
                ends, n = np.cumsum([0, *row["sizes"]]), len(row["keys"])
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends * 4), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()), pa.array(row["keys"], pa.int64()), pa.array(ends[:-1]),
                                                  pa.array(row["sizes"], pa.int64()), packed.cast(pa.binary())],
                                                 names=["shard", "block", "key", "inside", "n_tokens", "token_ids"])

    read = blocks.mapInArrow(run, "shard int, block int, key long, inside long, n_tokens long, token_ids binary")
    sizes = blocks.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row per file, few enough for one window
    shards = shards.select("shard", (F.sum("n").over(W.orderBy("shard")) - F.col("n")).alias("before_shard"))
    inside = F.sum("n_ids").over(W.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    before = sizes.withColumn("before_block", inside).join(shards, "shard").select("shard", "block", (F.col("before_shard") + F.col("before_block")).alias("before"))
    return read.select("shard", "block", "key", "inside", "n_tokens", "token_ids", F.crc32("token_ids").alias("ids_crc32")).join(before, ["shard", "block"]).select(
        "key", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "token_ids", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the files written."""
    path = f"{new_work_dir(spark, 'token_files')}/ids"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
