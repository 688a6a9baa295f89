"""Stretches of a text that say the same words again and again.

A run is found at its last square: two equal blocks of p words, side by side,
after which the text stops repeating. Their suffixes then part after exactly p
words, so they lie on two sides of a border of depth p in the suffix array. For
each border, the suffixes on the smaller side are tried p words further on and
back; the inverse suffix array tells if those lie on the other side. The square
then moves left as far as the text repeats, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import ODD, slices, tidy, widened
from eventide.llm.words import Words, passages, split_words

LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Text that one task looks at together, and suffixes that it tries at once.
BATCH_BYTES, TRIED = 4 << 20, 1 << 21
RUNS = "runs array<struct<start:long,length:long,period:long>>"


def suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array, and for k = 0, 1, ... numbers that are equal where the next 2^k words are. The last word must be unique."""
    _, rank = np.unique(words, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    sizes = np.diff(np.append(first, len(order)))
    rank = np.repeat(first, sizes)[np.argsort(order, kind="stable")].astype(np.int64)
    tied, step, levels = np.flatnonzero(np.repeat(sizes, sizes) > 1), 1, [rank.astype(np.int32)]
    while len(tied):
        suffix = order[tied]
        key = rank[suffix] << 32 | rank[suffix + step]
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        new = np.append(np.diff(key, prepend=-1) != 0, True)
        order[tied] = suffix
        rank[suffix] = tied[np.maximum.accumulate(np.where(new[:-1], np.arange(len(key)), 0))]
        tied = tied[~(new[:-1] & new[1:])]
        step *= 2
        levels.append(rank.astype(np.int32))
    return order, levels


def common_words(one: np.ndarray, other: np.ndarray, levels: list[np.ndarray], back: bool = False) -> np.ndarray:
    """How many words are the same from two places on, or before them."""
    length = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shift = -length - (1 << k) if back else length
        low, high = np.minimum(one, other) + shift, np.maximum(one, other) + shift
        inside = (low >= 0) & (high < len(levels[k]))
        same = inside & (levels[k][np.where(inside, low, 0)] == levels[k][np.where(inside, high, 0)])
        length += same.astype(np.int64) << k
    return length


def borders(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the suffix array, the first and last suffix that share as many words as the two beside this border.

    Of several borders of one depth, each ends at the one before it.
    """
    left, right, open_ = [0] * len(shared), [len(shared) - 1] * len(shared), []
    for k, depth in enumerate(shared):
        while open_ and shared[open_[-1]] > depth:
            right[open_.pop()] = k - 1
        left[k] = open_[-1] if open_ else 0
        open_.append(k)
    return np.array(left), np.array(right)


def squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and block size of every square whose repetition ends with it."""
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    depth = np.append(0, common_words(order[:-1], order[1:], levels))
    left, right = borders(depth.tolist())
    middle = np.flatnonzero(depth)
    left, right, depth = left[middle], right[middle], depth[middle]
    small = middle - left <= right - middle + 1
    first, end = np.where(small, left, middle), np.where(small, middle, right + 1)
    other, other_end = np.where(small, middle, left), np.where(small, right + 1, middle)
    found = []
    parts = np.cumsum(end - first) // TRIED
    for part in np.split(np.arange(len(middle)), np.flatnonzero(np.diff(parts)) + 1):
        sizes = (end - first)[part]
        border = np.repeat(part, sizes)
        suffix = order[np.arange(len(border)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[border]]
        for away in (depth[border], -depth[border]):
            there = suffix + away
            inside = (there >= 0) & (there < len(order))
            at = place[np.where(inside, there, 0)]
            good = inside & (at >= other[border]) & (at < other_end[border])
            found.append(np.stack([np.minimum(suffix, there)[good], depth[border[good]]]))
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def find_runs(words: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period. The last word must be unique."""
    order, levels = suffix_ranks(words)
    start, period = squares(order, levels)
    before = common_words(start, start + period, levels, back=True)
    start, length = start - before, 2 * period + before
    good = length >= np.maximum(least_words, least_repeats * period)
    runs = np.stack([start, length, period], 1)[good]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # Multiples of a period give the same stretch again.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def text_runs(words: Words, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts, with the text of each; word numbers go through all texts."""
    codes, starts = words.codes(), words.starts
    # A long enough run says `width` words twice; texts without such a passage need no closer look.
    width = max(1, least_words - least_words // least_repeats)
    hashes, whole = passages(codes, starts, width)
    at = np.flatnonzero(whole)
    text = np.searchsorted(starts, at, "right") - 1
    own = hashes[at] ^ text.astype(np.uint64) * ODD
    ranked = np.sort(own)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    texts = np.unique(text[twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own])
    # Each text gets words of its own and ends with one that stands nowhere else.
    sizes = np.diff(starts)[texts]
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.arange(int((sizes + 1).sum()), dtype=np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inner = np.arange(len(owner)) + owner
    from_text = np.repeat(starts[texts] - begins, sizes) + inner
    _, number = np.unique(codes[from_text] + owner.astype(np.uint64) * ODD, return_inverse=True)
    joined[inner] = number + len(joined)
    runs = find_runs(joined, least_words, least_repeats)
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] += (starts[texts] - begins)[owner]
    return runs, texts[owner]


def periodic_runs(documents: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add `runs`, the repeating stretches of each whole text, and `collapsed`, the text with one period of each.

    A run is a stretch of at least `least_words` words in which some block of
    `period` words follows itself, `least_repeats` times or more in all; it has
    the smallest such period and can't grow by a word on either side. `start`
    counts words from 0. `collapsed` leaves out the words of a run after its first
    period and joins the others by one space. NULL and empty texts have no runs
    and collapse to empty text. Columns of these names in the input are replaced;
    all others stay as they are.
    """
    kept = documents.drop("runs", "collapsed")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, BATCH_BYTES):
            words = split_words(batch.column(text))
            runs, owner = text_runs(words, least_words, least_repeats)
            steps = np.zeros(len(words.first) + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.subtract.at(steps, runs[:, 0] + runs[:, 1], 1)
            collapsed = words.joined(np.cumsum(steps[:-1]) == 0).cast(pa.string())
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            fields = [pa.array(runs[:, 0] - words.starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            found = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(kind.value_type)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, collapsed], names=[*batch.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(tidy(run), widened(kept, f"{RUNS}, collapsed string"))


def summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Of each text: number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    The run that repeats most has the greatest length / period; of several, the
    first one, then that of the smallest period. Without runs its columns are NULL.
    """
    def more(a, b):  # a / b of lengths and periods, without rounding
        return a["length"] * b["period"] > b["length"] * a["period"]

    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rows = found.select(key, "runs", "collapsed", best.alias("best"), F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").alias("lines"))
    return rows.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
