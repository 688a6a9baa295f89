"""Arrow batches of text as byte arrays, so that work on whole texts runs in numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20
#: Stored size from which a row group of large rows is closed.
ROW_GROUP_BYTES = 16 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
LETTER = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)
LETTER[65:91] = LETTER[97:123]


def widened(rows: DataFrame, added: str) -> StructType:
    """The schema of `rows` with the columns that the DDL text `added` names at its end."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])


def give_back() -> None:
    """Return freed memory to the system; allocators otherwise keep it, and a worker lives on when its task ends."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`run` for `mapInArrow`, giving back its memory at the end of each task."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()

    return tidied


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def write_large_rows(rows: DataFrame, path: str) -> None:
    """Write a table whose rows hold megabytes each.

    Writers look at the size of what they hold only every 100 rows, and readers
    take up to a whole row group at once. Here a group ends with the row that fills
    it, so tasks need no more memory when they get more rows.
    """
    every_row = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    rows.write.options(**every_row, **{"parquet.block.size": ROW_GROUP_BYTES}).parquet(path)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each text starts (with the end last). NULL is empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def distinct_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before each single space after a visible character.

    Returns the distinct pieces, the piece number at every place, and where each
    text starts among the places. The pieces of a text joined give the text. No
    white-space run is ever cut, so a tokenizer whose pattern lets a space only
    begin a token treats the pieces as it treats the whole text.
    """
    data, offsets = utf8(texts)
    start = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        seen = (data > 32) & (data < 127)
        # Two-byte characters from U+00C0 on and three-byte ones from U+4000 on hold no white space.
        seen[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        seen[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
        start[1:-1] = (data[1:] == 32) & seen[:-1]
    start[offsets[:-1]] = True
    start[-1] = False
    cuts = np.flatnonzero(start)
    pieces = pa.LargeStringArray.from_buffers(
        len(cuts), pa.py_buffer(np.append(cuts, len(data)).astype(np.int64)), pa.py_buffer(data)
    ).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy(), np.searchsorted(cuts, offsets)


def gather(lists: list, codes: np.ndarray, kind: pa.DataType) -> tuple[np.ndarray, np.ndarray]:
    """Join lists[c] for every c of codes: all values, and where each place starts."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.concatenate([np.asarray(x, kind.to_pandas_dtype()) for x in ([], *lists)]) if len(lists) < 64 else np.fromiter((v for x in lists for v in x), kind.to_pandas_dtype(), int(sizes.sum()))
    table = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), pa.array(flat, kind))
    taken = table.take(pa.array(codes))
    return taken.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes[codes])])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, letters: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, where each text starts among the words, and first and end byte of each.

    `letters` tells of each of the 256 bytes whether words hold it; A-Z count as a-z.
    Only the first `most` bytes of a word count, if given.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = letters[data]
    begins = solid[1:] & ~solid[:-1]
    ends = ~solid[1:] & solid[:-1]
    # A text's end also ends a word.
    inner = starts[(starts > 0) & (starts < len(data))]
    split = inner[solid[inner] & solid[inner + 1]]
    begins[split] = ends[split] = True
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    power = np.full(len(data) + 1, ODD)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTER[data] * power[:-1], out=total[1:])
    back = np.full(len(data) + 1, INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    upto = last if most is None else np.minimum(last, first + most)
    return mixed((total[upto] - total[first]) * back[first]), np.searchsorted(first, starts), np.stack([first, last], 1)
