"""Which tokens of two tokenizers stand for the same bytes of a text.

Neither tokenizer lets a token reach from a visible character over the space
after it. Both therefore end a token there, before one that is marked with a
space, and such a place is an anchor: between two anchors lies a window of ids
that is the same wherever these words stand. Each distinct window of a block of
documents is encoded and cut into groups once, and each distinct group of ids is
looked into once; a text is a row of group numbers.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventide.llm.batches import ODD, distinct_pieces, mixed, slices, tidy, utf8, write_large_rows
from eventide.llm.bpe import byte_characters, read_tokenizer
from eventide.llm.words import distinct
from eventide.session import new_work_dir

SPACE = "▁"
#: Groups that a task remembers, and text that makes one row of the stored table.
REMEMBERED, BLOCK_BYTES = 100_000, 2 << 20
#: Windows that the tokenizers get at a time.
ENCODED = 8192
#: A block of documents: the group numbers of all texts, one after the other, the block's distinct groups and its linked id pairs.
BLOCK = """block long, keys array<long>, ends array<long>, places binary, n_a array<long>, n_b array<long>, groups array<string>,
    link_ends array<long>, link_pairs binary, link_times binary, pairs array<struct<a:int,b:int,documents:long>>"""
RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Group(NamedTuple):
    """Tokens between two places where both tokenizers end one."""

    n_a: int
    n_b: int
    text: str  # a1,a2|b1; with the ids of both sides in order
    links: dict[int, int]  # times that two ids (a << 32 | b) stand in the group together


class Encoded(NamedTuple):
    """Ids of some windows, one after the other, how many each has, and their bytes."""

    ids: np.ndarray
    sizes: np.ndarray
    raw: pa.LargeBinaryArray  # bytes of each token

    def window_bytes(self) -> np.ndarray:
        """Bytes up to the end of each window."""
        return np.frombuffer(self.raw.buffers()[1], np.int64)[: len(self.raw) + 1][np.cumsum(self.sizes)]


class Aligner:
    """Both tokenizers, and the groups met so far."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        letters, vocabulary = byte_characters(), self.a.get_vocab()
        a_bytes = {i: bytes(map(letters.get, word)) if all(c in letters for c in word) else word.encode() for word, i in vocabulary.items()}
        self.a_bytes = pa.array([a_bytes.get(i) for i in range(max(a_bytes) + 1)], pa.large_binary())
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("a piece reaches over a space, so words can't be aligned one by one")
        self.b_bytes = pa.array([bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)], pa.large_binary())
        self.lone_space = self.b.piece_to_id(SPACE)
        self.known: dict[tuple[tuple[int, ...], tuple[int, ...]], Group] = {}

    def encode(self, windows: list[str]) -> tuple[Encoded, Encoded]:
        """Ids of windows, all of which begin with a space, by both tokenizers."""
        ids, sizes = ([], []), ([], [])
        for at in range(0, len(windows), ENCODED):  # the libraries keep far more than ids of each text
            part = windows[at : at + ENCODED]
            a = [found.ids for found in self.a.encode_batch_fast(part, add_special_tokens=False)]
            b = self.b.encode([window[1:] for window in part], num_threads=1)  # it adds the first space itself
            b = [ids if window != " " else [self.lone_space] for window, ids in zip(part, b, strict=True)]
            for side, lists in enumerate((a, b)):
                sizes[side].append(np.fromiter(map(len, lists), np.int64, len(lists)))
                ids[side].append(np.fromiter(chain.from_iterable(lists), np.int64, int(sizes[side][-1].sum())))
        out = []
        for table, own, of_each in zip((self.a_bytes, self.b_bytes), map(np.concatenate, ids), map(np.concatenate, sizes), strict=True):
            out.append(Encoded(own, of_each, table.take(pa.array(own))))
        return out[0], out[1]

    def group(self, a: tuple[int, ...], b: tuple[int, ...]) -> Group:
        if (found := self.known.get((a, b))) is None:
            links = {one << 32 | other: n * m for one, n in Counter(a).items() for other, m in Counter(b).items()}
            found = self.known[a, b] = Group(len(a), len(b), f"{','.join(map(str, a))}|{','.join(map(str, b))};", links)
        return found


def same_bytes(windows: pa.Array, encoded: Encoded) -> np.ndarray:
    """Which windows the tokens give back byte for byte."""
    data, starts = utf8(windows)
    ends = encoded.window_bytes()
    good = np.diff(ends, prepend=0) == np.diff(starts)
    if not good.all():
        return np.array([one == b"".join(tokens) for one, tokens in zip(windows.cast(pa.large_binary()).to_pylist(), np.split(np.array(encoded.raw.to_pylist(), object), np.cumsum(encoded.sizes)[:-1]), strict=True)])
    wrong = np.flatnonzero(np.frombuffer(encoded.raw.buffers()[2] or b"", np.uint8)[: len(data)] != data)
    good[np.searchsorted(starts, wrong, "right") - 1] = False
    return good


def cut_windows(aligner: Aligner, windows: pa.Array) -> tuple[np.ndarray, np.ndarray, list[Group], np.ndarray]:
    """Align distinct windows of text.

    Returns the group numbers of all windows one after the other, where each
    window starts among them, the distinct groups, and which windows a tokenizer
    changes; these have no groups.
    """
    a, b = aligner.encode(windows.to_pylist())
    good = same_bytes(windows, a) & same_bytes(windows, b)
    ends, cuts, sides = [], [], []
    for one in (a, b):
        kept = np.repeat(good, one.sizes)
        sides.append(one.ids[kept])
        ends.append(np.cumsum(np.diff(np.frombuffer(one.raw.buffers()[1], np.int64)[: len(one.raw) + 1])[kept]))
    number = np.zeros(len(ends[0]), np.uint64)
    for ids, own, other in ((sides[0], *ends), (sides[1], *ends[::-1])):
        # A token of no bytes would end where the one before it does; neither vocabulary has one.
        cut = np.flatnonzero(other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own) if len(own) else own
        first = np.append(0, cut[:-1] + 1)[: len(cut)]
        sizes = cut + 1 - first
        place = np.arange(len(ids)) - np.repeat(first, sizes)
        mixed_ids = mixed((ids << 24 | place).astype(np.uint64) * ODD + np.uint64(len(cuts)))
        number = mixed(number[: len(cut)] * ODD + (np.add.reduceat(mixed_ids, first) if len(cut) else mixed_ids))
        cuts.append((first, cut + 1))
    _, sample, number = np.unique(number, return_index=True, return_inverse=True)
    (a_first, a_end), (b_first, b_end) = ([x[sample].tolist() for x in pair] for pair in cuts)
    left, right = (side.tolist() for side in sides)
    if len(aligner.known) > REMEMBERED:
        aligner.known = {}
    groups = [aligner.group(tuple(left[i:j]), tuple(right[k:m])) for i, j, k, m in zip(a_first, a_end, b_first, b_end, strict=True)]
    upto = np.cumsum(np.where(good, a.sizes, 0))  # tokens of A up to the end of each window
    return number, np.append(0, np.searchsorted(cuts[0][1], upto, "right")), groups, ~good


def spread(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of the chosen lists, which lie one after the other from `starts` on, and how many each list has."""
    sizes = np.diff(starts)[chosen]
    return np.arange(int(sizes.sum())) + np.repeat(starts[:-1][chosen] - np.cumsum(sizes) + sizes, sizes), sizes


def block_of(aligner: Aligner, batch: pa.RecordBatch) -> dict:
    """One row of the stored table. Texts whose bytes a tokenizer changes have no groups."""
    texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
    nothing = pa.scalar("", pa.large_string())
    pieces, codes, starts = distinct_pieces(pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, nothing)))
    text, number, window_starts, groups = np.repeat(np.arange(batch.num_rows), np.diff(starts)), codes, np.zeros(1, np.int64), []
    if len(codes):
        number, window_starts, groups, changed = cut_windows(aligner, pieces)
        lost = np.zeros(batch.num_rows, bool)
        lost[text[changed[codes]]] = True
        codes, text = codes[~lost[text]], text[~lost[text]]
        at, sizes = spread(window_starts, codes)
        number, text = number[at], np.repeat(text, sizes)
    link_ends = np.cumsum([0, *(len(group.links) for group in groups)])
    pairs, link_pairs = np.unique(np.fromiter((pair for group in groups for pair in group.links), np.int64, int(link_ends[-1])), return_inverse=True)
    # Each text counts a pair once: first once for each group, then once for each pair.
    text_of, group = np.divmod(distinct(text * len(groups) + number), max(1, len(groups)))
    at, sizes = spread(link_ends, group)
    held = distinct(np.repeat(text_of, sizes) * len(pairs) + link_pairs[at])
    documents = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
    return {
        "keys": batch.column("key"), "ends": np.searchsorted(text, np.arange(1, batch.num_rows + 1)), "places": number.astype("<u4").tobytes(),
        "n_a": [g.n_a for g in groups], "n_b": [g.n_b for g in groups], "groups": [g.text for g in groups],
        "link_ends": link_ends, "link_pairs": link_pairs.astype("<u4").tobytes(), "link_times": np.array([n for g in groups for n in g.links.values()], "<u4").tobytes(),
        "pairs": pa.StructArray.from_arrays([pa.array(x) for x in ((pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), documents.astype(np.int64))], names=["a", "b", "documents"]),
    }


def one_row(value: object, kind: pa.DataType) -> pa.Array:
    """A column of one row."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    values = value if isinstance(value, pa.Array) else pa.array(value, kind.value_type)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values).cast(kind)


def aligned_documents(block: dict) -> list[pa.Array]:
    """Keys and results of a block's documents, once `told` has the corpus-wide count of each of its pairs."""
    ends, n_a, n_b, link_ends = (np.array(block[name].values) for name in ("ends", "n_a", "n_b", "link_ends"))
    ends, codes = np.append(0, ends), np.frombuffer(block["places"].as_py(), "<u4").astype(np.int64)
    pairs, times = (np.frombuffer(block[name].as_py(), "<u4").astype(np.int64) for name in ("link_pairs", "link_times"))
    count, best = np.zeros((2, len(block["pairs"].values)), np.int64)
    if block["told"].is_valid:
        told = block["told"].values
        place = told.field("place").to_numpy()
        count[place], best[place] = told.field("total").to_numpy(), told.field("best").to_numpy()

    def of_groups(values: np.ndarray) -> np.ndarray:  # sum over the links of each group
        return np.diff(np.append(0, np.cumsum(values))[link_ends])

    each = [n_a, n_b, np.ones(len(n_a), np.int64), of_groups(times), of_groups(times * best[pairs]), of_groups(times * count[pairs])]
    sums = [np.diff(np.append(0, np.cumsum(values[codes]))[ends]) for values in each]
    groups = block["groups"].values.cast(pa.large_string()).take(pa.array(codes))
    at = np.frombuffer(groups.buffers()[1], np.int64)[: len(groups) + 1][ends] if len(groups) else ends
    whole = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(at.astype(np.int64)), groups.buffers()[2] or pa.py_buffer(b""))
    return [block["keys"].values, *(pa.array(s, pa.int64()) for s in sums), pc.utf8_rtrim(whole, ";").cast(pa.string())]


def align_tokenizers(documents: DataFrame, byte_bpe: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of every whole text by a byte-level BPE (A) and a sentencepiece model (B).

    `byte_bpe` is the first one's JSON text, `pieces` the second one's model file.
    A reads the text after one space, which B adds itself. Byte offsets at which
    both end a token cut the tokens into groups; each A token of a group is linked
    with each of its B tokens. Returns `key`, the numbers of tokens, groups and
    links, `groups` (`a1,a2|b1;a3|b2,b3` in ids), and what the corpus says about the
    links: `count_sum` adds up in how many texts the two ids of each link are
    linked, `n_best` counts the links that no other partner of their A id exceeds.

    NULL and empty texts, and texts of which a tokenizer changes a byte, have no
    tokens: all numbers are 0 and `groups` is empty. Each row counts as a text of
    its own, whatever its key.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((byte_bpe, pieces))
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    kinds = to_arrow_schema(StructType.fromDDL(BLOCK))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            row = block_of(aligner, batch) | {"block": (batch.column("part")[0].as_py() << 32) + number}
            yield pa.RecordBatch.from_arrays([one_row(row[f.name], f.type) for f in kinds], schema=kinds)

    path = new_work_dir(spark, "aligned_tokens")
    write_large_rows(rows.mapInArrow(tidy(encode), BLOCK), path)
    blocks = spark.read.parquet(path)
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    ranked = totals.withColumn("best", (F.col("total") == F.max("total").over(W.partitionBy("a"))).cast("long"))
    told = pairs.join(ranked, ["a", "b"]).groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("told"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays(aligned_documents({name: batch.column(name)[i] for name in batch.schema.names}), names=[key, *(f.split(" ")[0] for f in RESULT.split(", "))])

    return blocks.join(told, "block", "left").mapInArrow(tidy(finish), f"`{key}` long, {RESULT}")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    aligned = align_tokenizers(documents, read_tokenizer("byte_bpe_50k.json"), read_pieces("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def read_pieces(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
