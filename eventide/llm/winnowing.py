"""Fingerprints of texts by winnowing.

Every run of GRAM characters has a hash; of each WINDOW runs in a row, the
smallest hash is kept, the rightmost on ties. Two texts that share a passage of
GRAM + WINDOW - 1 characters therefore share a kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import ODD, mixed, slices, widened

#: Texts that share 31 characters in a row share a hash; about one character in eight has one.
GRAM, WINDOW = 16, 16
#: Ordered ranges of documents for each shuffle partition; more of them even out what partitions get.
RANGES = 8
FINGERPRINT = "fingerprint array<struct<hash:long,position:long>>"


def kept_grams(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes (32 bits) and character positions that winnowing keeps of each text, in order.

    A text shorter than GRAM is one run; an empty one has none.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    padded = "".join(texts) + "\0" * (GRAM + WINDOW)
    rolled, factor, step = mixed(np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32) + ODD), ODD, 1
    while step < GRAM:  # runs of 2, 4, 8 and 16 characters
        rolled = rolled[:-step] * factor + rolled[step:]
        factor, step = np.uint64(pow(int(factor), 2, 1 << 64)), 2 * step
    places = np.arange(len(rolled), dtype=np.uint64)
    ranked = (mixed(rolled) >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - places)
    lowest, step = ranked, 1
    while 2 * step <= WINDOW:
        lowest, step = np.minimum(lowest[:-step], lowest[step:]), 2 * step
    lowest = np.minimum(lowest[: len(lowest) - WINDOW + step], lowest[WINDOW - step :])
    out = []
    for text, a, n in zip(texts, starts, sizes, strict=False):
        runs = n - GRAM + 1
        if runs >= WINDOW:
            own = lowest[a : a + runs - WINDOW + 1]
            own = own[np.flatnonzero(np.diff(own, prepend=~own[:1]))]
        elif runs > 0:
            own = ranked[a : a + runs].min(keepdims=True)
        else:
            own = np.array([int.from_bytes(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()[:4], "little") << 32 | 0xFFFFFFFF - int(a)] if n else [], np.uint64)
        out.append((own >> np.uint64(32), np.uint64(0xFFFFFFFF) - (own & np.uint64(0xFFFFFFFF)) - np.uint64(a)))
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared part of two texts' distinct hashes; 1 if neither has any."""
    one, other = np.unique(one), np.unique(other)
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common) if len(one) + len(other) else 1.0


def fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `fingerprint`, the kept hashes of each whole text with their character positions.

    NULL counts as empty text, whose fingerprint is empty. A column of this name
    in the input is replaced; all others stay as they are.
    """
    kept = documents.drop("fingerprint")
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("position", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            found = kept_grams([t or "" for t in batch.column(text).to_pylist()])
            ends = np.concatenate([[0], np.cumsum([len(h) for h, _ in found])]).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)], fields=list(kind.value_type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pairs)], names=[*batch.schema.names, "fingerprint"])

    return kept.mapInArrow(run, widened(kept, FINGERPRINT))


def ranges_in_order(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Deal documents into ranges of descending `key`, each with the first document of the next range as its `guest`.

    The guest of the last range is the very first document. Only the first key of
    each range comes to the driver.
    """
    spark = documents.sparkSession
    count = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    firsts = rows.select("key").repartitionByRange(count, F.desc("key")).groupBy(F.spark_partition_id()).agg(F.max("key").alias("first")).collect()
    firsts = np.array(sorted(r["first"] for r in firsts), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            at = np.searchsorted(firsts, keys)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.zeros(len(at), bool)), *batch.columns], names=["range", "guest", "key", "text"])
            first = np.flatnonzero(firsts[at] == keys)
            if len(first):
                copied = batch.take(pa.array(first))
                yield pa.RecordBatch.from_arrays([pa.array((at[first] + 1) % len(firsts)), pa.array(np.ones(len(first), bool)), *copied.columns], names=["range", "guest", "key", "text"])

    dealt = rows.mapInArrow(deal, "range long, guest boolean, key long, text string")
    return dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc("key"), "text")


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last third overwritten.

    The overwriting characters come from the start of the next document in
    descending order of `key`; after the last comes the first. Returns `key`,
    length, digest of the edited text, both fingerprints as hexadecimal text, and
    the likeness to the edited text and to the next document. Equal keys are
    ordered by text; a NULL key counts as the smallest.
    """
    schema = f"{key} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def code(hashes: np.ndarray) -> str:
        return hashes.astype(">u4").tobytes().hex()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row whose next document has not come yet
        for batch in slices(batches, "text", 2 << 20):
            rows = ([last] if last else []) + [tuple(r.values()) for r in batch.to_pylist()]
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[1] and a[0] == b[0]]
            if not pairs:
                continue
            edited = [a[3][: len(a[3]) - len(a[3]) // 3] + b[3][: len(a[3]) // 3] for a, b in pairs]
            own = dict(zip((id(r) for r in rows), (h for h, _ in kept_grams([r[3] for r in rows])), strict=True))
            changed = [h for h, _ in kept_grams(edited)]
            out = [(a[2] if a[2] > -(1 << 63) else None, len(a[3]), hashlib.sha256(e.encode()).hexdigest(), code(own[id(a)]), code(c), likeness(own[id(a)], c), likeness(own[id(a)], own[id(b)]))
                   for (a, b), e, c in zip(pairs, edited, changed, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2], strict=True)], names=[f.split(" ")[0] for f in schema.split(", ")])

    return ranges_in_order(documents, key, text).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
