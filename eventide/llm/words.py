"""Words of whole texts as numbers, so that passages can be compared in numpy.

A word is what stands between white space: space, tab, line feed, vertical tab,
form feed and carriage return. Other characters, all spaces beyond ASCII among
them, belong to words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from eventide.llm.batches import ODD, mixed, utf8

#: Longer words are hashed one by one.
SHORT = 32


@dataclass
class Words:
    """Bytes of some texts, first and end byte of each word, and where each text starts among the words (the end last)."""

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    starts: np.ndarray

    def codes(self) -> np.ndarray:
        """A 64-bit number for each word; different words share one with a chance of 2^-64."""
        size = (self.last - self.first).astype(np.uint64)
        out = mixed(size * ODD + np.uint64(1))
        padded = np.concatenate([self.data, np.zeros(SHORT + 8, np.uint8)])
        eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # the 8 bytes from each place on
        at = np.flatnonzero(size <= SHORT)
        for k in range(0, SHORT, 8):
            at = at[size[at] > k]
            spare = np.uint64(8) * (np.uint64(8) - np.minimum(size[at] - np.uint64(k), np.uint64(8)))
            out[at] = mixed((out[at] ^ (eights[self.first[at] + k] << spare)) * ODD)
        raw = self.data.tobytes() if (size > SHORT).any() else b""
        for i in np.flatnonzero(size > SHORT):
            out[i] = xxhash.xxh3_64_intdigest(raw[self.first[i] : self.last[i]])
        return out

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The kept words of each text, joined by one space."""
        data, first, last = self.data.copy(), self.first[kept], self.last[kept]
        text = np.searchsorted(self.starts, np.flatnonzero(kept), "right")
        inner = np.diff(text, prepend=0) == 0  # a kept word of the same text comes before
        data[first[inner] - 1] = 32  # so white space stands right before this one
        steps = np.zeros(len(data) + 1, np.int8)
        steps[first - inner] += 1
        steps[last] -= 1
        taken = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
        ends = np.concatenate([[0], np.cumsum(last - first + inner)])
        ends = ends[np.concatenate([[0], np.cumsum(kept)])[self.starts]]
        return pa.LargeStringArray.from_buffers(len(self.starts) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[taken]))


def split_words(texts: pa.Array) -> Words:
    """Words of each whole text; NULL has none."""
    data, starts = utf8(texts)
    solid = np.ones(len(data) + 1, bool)
    solid[:-1] = (data != 32) & (data - np.uint8(9) > 4)
    solid[-1] = False
    begins, ends = solid.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~solid[:-1]
    ends[1:] = solid[:-1] & ~solid[1:]
    edges = starts[starts > 0]  # the end of a text also ends a word
    begins[edges] = solid[edges]
    ends[edges] = solid[edges - 1]
    first = np.flatnonzero(begins)
    return Words(data, first, np.flatnonzero(ends), np.searchsorted(first, starts))


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order; on large arrays, sorting is much faster than numpy's own hashing."""
    ranked = np.sort(values)
    return ranked[np.append(np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1])]


def passages(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of the `size` words from each place on, and which of these places have so many left in their text."""
    room = np.zeros(len(codes) + 1, np.int64)
    ends = np.maximum(starts[1:] - size + 1, starts[:-1])
    np.add.at(room, starts[:-1], 1)
    np.subtract.at(room, ends, 1)
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    out, done, block, width, factor = np.zeros(len(codes), np.uint64), 0, padded, 1, int(ODD)
    while True:
        if size & width:  # join what is done with the next `width` words
            out = out * np.uint64(factor) + block[done : done + len(codes)]
            done += width
        if done == size:
            return mixed(out), np.cumsum(room[:-1]) > 0
        block = np.append(block[:-width] * np.uint64(factor) + block[width:], np.zeros(width, np.uint64))
        width, factor = 2 * width, pow(factor, 2, 1 << 64)
