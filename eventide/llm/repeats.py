"""Passages that an earlier document already has are cut out of later ones.

Documents go in order of their key into slices of bounded size. Each slice sends
the Rabin-Karp hashes of its word windows, each once, to be counted by hash. All
slices but the first that has a window hear that it is a repeat. There, the
words of repeated windows, merged into the longest intervals, are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.batches import give_back, widened
from eventide.llm.words import distinct, passages, split_words

WINDOW = 13
#: Text in a slice, and text whose windows meet in one group of hashes.
SLICE_BYTES = 4 << 20
#: Slices are weighed in steps of this many bytes of text.
STEP_BYTES = 1 << 14


def slice_keys(rows: DataFrame, key: str, size: str, slice_bytes: int) -> np.ndarray:
    """First key of each slice, in ascending order; slices hold about as many bytes each."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    steps = rows.select(F.explode(F.array_repeat(key, (F.col(size) / STEP_BYTES).cast("int") + 1)).alias("key"))
    count = total // slice_bytes + 1
    if count == 1:
        return np.zeros(0, np.int64)
    firsts = steps.repartitionByRange(count, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).collect()
    return np.array(sorted({r["key"] for r in firsts})[1:], np.int64)


def in_slices(documents: DataFrame, key: str, text: str, slice_bytes: int) -> DataFrame:
    """Add `_slice`, which rises with `key`; rows with equal keys share a slice, NULL keys count as the smallest."""
    order = F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("long")
    keys = slice_keys(documents.select(order.alias("_key"), F.coalesce(F.octet_length(text), F.lit(0)).alias("_size")), "_key", "_size", slice_bytes)
    rows = documents.withColumn("_key", order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.searchsorted(keys, batch.column("_key").to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number, pa.int64())], names=[*batch.schema.names, "_slice"])

    return rows.mapInArrow(run, widened(rows, "_slice long")).repartition("_slice")


def packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes with their highest bytes together, which then take next to no room on disk."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(hashes: bytes) -> np.ndarray:
    return np.frombuffer(hashes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def without_repeats(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Remove every word in a window of `window` words that also stands in a document of smaller `key`.

    Adds `n_words`, `n_removed` and `kept`, the other words joined by one space;
    columns of these names in the input are replaced, all others stay as they
    are. Windows are compared as the input has them. NULL and empty texts have no
    words, and `kept` is empty. Rows with equal keys don't take words from each
    other; a NULL key counts as the smallest. Two different windows are taken for
    the same with a chance of the number of all windows in 2^64.
    """
    rows = documents.drop("n_words", "n_removed", "kept")
    own = rows.columns
    sliced = in_slices(rows, key, text, slice_bytes)
    total = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = int(total // slice_bytes).bit_length()
    entries = "_group long, _slice long, hashes binary"
    entry_schema, result = to_arrow_schema(StructType.fromDDL(entries)), widened(rows, "n_words long, n_removed long, kept string")
    result_schema = to_arrow_schema(result)

    def window_hashes(table: pa.Table) -> tuple:
        give_back()  # what the slice before this one used
        found = split_words(table.column(text).combine_chunks())
        hashes, whole = passages(found.codes(), found.starts, window)
        return found, hashes, np.flatnonzero(whole)

    def send(number: tuple, table: pa.Table) -> pa.Table:
        _, hashes, at = window_hashes(table)
        hashes = distinct(hashes[at])
        group = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        parts = [packed(part) for part in np.split(hashes, starts[1:])] if len(hashes) else []
        return pa.Table.from_arrays([pa.array(group[starts]), pa.array([number[0].as_py()] * len(parts), pa.int64()), pa.array(parts, pa.binary())], schema=entry_schema)

    def count(number: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_slice")
        parts = [unpacked(part) for part in table.column("hashes").to_pylist()]
        hashes, place = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        order = np.argsort(hashes, kind="stable")
        again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]  # all but the first slice of each hash
        again = again[np.argsort(place[again], kind="stable")]
        starts = np.flatnonzero(np.diff(place[again], prepend=-1))
        told = [packed(part) for part in np.split(hashes[again], starts[1:])] if len(again) else []
        slices = table.column("_slice").to_numpy()[place[again][starts]]
        return pa.Table.from_arrays([pa.array([number[0].as_py()] * len(told), pa.int64()), pa.array(slices, pa.int64()), pa.array(told, pa.binary())], schema=entry_schema)

    def cut(number: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        table = table.sort_by("_key")
        found, hashes, at = window_hashes(table)
        hashes, keys = hashes[at], table.column("_key").to_numpy()
        owner = keys[np.searchsorted(found.starts, at, "right") - 1]
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        new = np.diff(ranked, prepend=~ranked[:1]) != 0
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeated = np.zeros(len(order), bool)
        repeated[order] = owner[order] > owner[first]
        if told.num_rows:
            earlier = np.sort(np.concatenate([unpacked(part) for part in told.column("hashes").to_pylist()]))
            repeated |= earlier[np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)] == hashes
        steps = np.zeros(len(found.first) + 1, np.int64)
        steps[at[repeated]] += 1
        steps[at[repeated] + window] -= 1
        kept = np.cumsum(steps[:-1]) == 0
        words, left = np.diff(found.starts), np.diff(np.concatenate([[0], np.cumsum(kept)])[found.starts])
        added = [pa.array(words, pa.int64()), pa.array(words - left, pa.int64()), found.joined(kept).cast(pa.string())]
        return pa.Table.from_arrays([*(table.column(name) for name in own), *added], schema=result_schema)

    counted = sliced.groupBy("_slice").applyInArrow(send, entries).groupBy("_group").applyInArrow(count, entries)
    return sliced.groupBy("_slice").cogroup(counted.groupBy("_slice")).applyInArrow(cut, result)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, how many of its words repeat earlier documents, and a digest of the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
