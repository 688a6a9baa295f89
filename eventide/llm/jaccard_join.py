"""Exact similarity join of texts on word shingles, for small and for large sets.

Two sets are linked when their intersection is at least `share` of their union.

Small sets: all subsets that a partner can have in common with the set, that is
the set without up to (1 - share) of its elements, are enumerated; linked sets
have one of them in common. Large sets would have too many such subsets. They
are brought together by `FAMILIES` subsets of a fixed size, each the smallest
elements under another order, and the inverted lists of their elements are then
scanned to count every overlap. A linked pair shares no such subset with a
chance of about one in a billion. A set counts as small where enumerating its
subsets makes fewer rows than `FAMILIES`.

Equal sets are one set from the start, and lists with the same members are
scanned once. A scan returns a spanning forest of the links it finds, never all
pairs. Lists with many elements are scanned in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import comb, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import ODD, mixed, slices, tidy, utf8, word_hashes
from eventide.llm.components import components
from eventide.session import materialize

#: Subsets made of each large set. With a chance near 0.42 each, all 40 miss once in three billion pairs.
FAMILIES = 40
#: Elements (8 bytes each) that one scan of a list holds at most from either block.
BLOCK_ELEMENTS = 1 << 20
#: Ids are sent to all executors up to this number (8 bytes each), and joined by a shuffle beyond it.
BROADCAST_ROWS = 4_000_000
#: Words hold all bytes but space and the control characters 9 to 13.
WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_rng = np.random.default_rng(11)
ORDERS = _rng.integers(1 << 62, size=FAMILIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words; a shorter text is one run."""
    data, starts = utf8(texts)
    hashes, starts, _ = word_hashes(data, starts, WORD)
    runs = hashes.copy()
    for k in range(1, words):
        runs[: len(runs) - k] = mixed(runs[: len(runs) - k] * ODD + hashes[k:])
    out = []
    for a, b in zip(starts, starts[1:], strict=False):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            key = np.uint64(b - a)
            for h in hashes[a:b]:
                key = mixed(np.array([key]) * ODD + h)[0]
            out.append(np.array([key]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def removals(size: int, share: Fraction) -> int:
    """Elements of a set of this size that a linked set can lack."""
    return floor((1 - share) * size)


def small_limit(share: Fraction) -> int:
    """Largest size whose subsets are enumerated: the last that makes no more rows than FAMILIES."""
    size = 1
    while sum(comb(size + 1, k) for k in range(removals(size + 1, share) + 1)) <= FAMILIES:
        size += 1
    return size


def subset_size(share: Fraction) -> int:
    """Elements of a large set's subsets; a linked pair shares one with a chance of 0.4 to 0.5."""
    return max(1, int(log(0.41) / log(share))) if share < 1 else 8


def subset_keys(values: np.ndarray, share: Fraction) -> np.ndarray:
    """Keys of the subsets of one set, at least one of which any linked set has too."""
    limit, out = small_limit(share), []
    with np.errstate(over="ignore"):
        if share * len(values) <= limit:  # small, or a possible partner of a small set
            marks = mixed(values * ODD)
            whole = marks.sum(dtype=np.uint64)
            for k in range(removals(len(values), share) + 1):
                out += [whole - marks[list(gone)].sum(dtype=np.uint64) for gone in combinations(range(len(values)), k)]
        if len(values) > limit:
            size = min(subset_size(share), len(values))
            ordered = values * ORDERS[:, None]
            lowest = np.partition(ordered, size - 1, axis=1)[:, :size] if size < len(values) else ordered
            out += [*mixed(mixed(lowest).sum(1, dtype=np.uint64) + ORDERS)]
    return np.array(out, np.uint64)


def forest(sets: list[np.ndarray], share: Fraction) -> list[tuple[int, int]]:
    """Links that join the same sets as all links of the list do, found by scanning its elements' lists."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if share.denominator * common >= share.numerator * (sizes.sum() - common) else []
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    lists, listed, elements = owner[order], codes[order], codes.max(initial=-1) + 1
    begin = np.searchsorted(listed, np.arange(elements + 1))
    at, left, out = np.concatenate([[0], np.cumsum(sizes)]), np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root] = False
        waiting = [root]
        while waiting and left.any():
            # Sets already joined need no further count: drop them once they fill half of the lists.
            if 2 * sizes[left].sum() < len(lists):
                lists, listed = lists[left[lists]], listed[left[lists]]
                begin = np.searchsorted(listed, np.arange(elements + 1))
            one = waiting.pop()
            own = codes[at[one] : at[one + 1]]
            long = begin[own + 1] - begin[own]
            places = np.repeat(begin[own] - np.concatenate([[0], np.cumsum(long)[:-1]]), long) + np.arange(long.sum())
            counts = np.bincount(lists[places], minlength=len(sets))
            linked = np.flatnonzero(left & (share.denominator * counts >= share.numerator * (sizes + sizes[one] - counts)))
            left[linked] = False
            out += [(one, int(other)) for other in linked]
            waiting += linked.tolist()
    return out


def described(documents: DataFrame, key: str, text: str, words: int, share: Fraction) -> DataFrame:
    """Of each text: set size, digest of the set, and the keys of its subsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"), words)
            keys = [subset_keys(s, share).view(np.int64) for s in sets]
            digest = [f"{int(s.sum(dtype=np.uint64)):016x}{int(mixed(s * ODD).sum(dtype=np.uint64)):016x}" for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys) if keys else [], pa.int64()))],
                names=["id", "n", "digest", "keys"])

    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, n long, digest string, keys array<long>")


def links(documents: DataFrame, sets: DataFrame, key: str, text: str, words: int, share: Fraction) -> DataFrame:
    """Pairs of ids with different sets that join the same ids as all links do. `sets` has one id for each set."""
    listed = sets.select("id", "n", F.explode("keys").alias("list"))
    lists = (listed.groupBy("list").agg(F.count("*").alias("members"), F.sum("n").alias("elements"), F.bit_xor(F.xxhash64("id")).alias("who"))
             .where("members > 1").groupBy("members", "elements", "who").agg(F.min("list").alias("list")))
    lists = lists.select("list", F.ceil(F.col("elements") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    members = materialize(listed.join(lists, "list").select("list", "id", "blocks"))
    wanted = members.select("id").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            values = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.binary())], names=["id", "elements"])

    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    values = texts.mapInArrow(tidy(run), "id long, elements binary")
    # Block i of a long list meets every block j; both i and j have the members of either.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    groups = members.join(values, "id").withColumn("pair", F.explode(pairs)).select(F.xxhash64("list", "pair").alias("scan"), "id", "elements")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
            return [(ids[a], ids[b]) for a, b in forest(sets, share)] if len(ids) > 1 else []

        now, ids, sets = None, [], []
        for batch in batches:
            out = []
            for group, name, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != now:
                    out += found(ids, sets)
                    now, ids, sets = group, [], []
                ids.append(name)
                sets.append(np.frombuffer(raw, np.uint64))
            yield edges(out)
        yield edges(found(ids, sets))

    def edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return groups.repartition("scan").sortWithinPartitions("scan").mapInArrow(scan, "a long, b long")


def linked_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                 share: Fraction = Fraction(4, 5)) -> DataFrame:
    """`id`, `n_shingles` and `component_id` of every row of `documents`.

    `component_id` is the smallest id reached over links. A text that is NULL or
    has no word has no shingles and is linked with nothing. Rows with equal `key`
    count as one node; a row with a NULL key keeps a NULL component.
    """
    sets = materialize(described(documents, key, text, words, share))
    first = sets.where("n > 0 AND id IS NOT NULL").groupBy("digest", "n").agg(F.min("id").alias("first"))
    one = sets.where("n > 0").join(first.select(F.col("first").alias("id"), "digest", "n"), ["id", "digest", "n"], "left_semi").dropDuplicates(["id", "digest"])
    same = sets.where("n > 0").join(first, ["digest", "n"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = components(links(documents, one, key, text, words, share).union(same))
    return sets.select("id", F.col("n").alias("n_shingles")).join(groups, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                share: Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows of `documents` without those whose component has a smaller id."""
    gone = materialize(linked_texts(documents, key, text, words, share).where("id != component_id").select(F.col("id").alias(key)).distinct())
    return documents.join(F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone, key, "left_anti")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of 90 % equal three-word shingles."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = linked_texts(documents, words=3, share=Fraction(9, 10))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
