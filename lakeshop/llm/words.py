"""Words and word shingles of whole Arrow batches, hashed with numpy.

A word is a run of bytes other than space and the controls tab to carriage
return. Texts are UTF-8 bytes throughout, so nothing is decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD, 0x27D4EB2F165667C5)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash runs of bytes that follow one another, each from its start to the next one's, of which the first `sizes` bytes count.

    Every byte is scrambled together with its place before they are summed, so
    that no pattern of few letters makes different runs equal.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], spans)
    codes = mix(np.arange(1, int(spans.max()) + 1, dtype=np.uint64) << np.uint64(9))[place]
    codes ^= _BYTES[data[starts[0] :]]
    codes *= _ODD
    codes ^= codes >> np.uint64(32)
    if (sizes < spans).any():
        codes *= place < np.repeat(sizes, spans)
    return mix(np.add.reduceat(codes, starts - starts[0]))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of about `size` bytes.

    Yields the first row's number, the rows' bytes and their n + 1 offsets.
    A null is an empty text. One long text makes a run of its own.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def find_words(data: np.ndarray, offsets: np.ndarray, spaces: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find and hash every word of a slice.

    Returns where each word starts, its bytes, its 64-bit hash, and per row
    the number of words before it (n + 1 values). With `spaces`, the white
    space before a word belongs to it, and that at a text's end is a word.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = ~inside if spaces else inside.copy()
    begins[1:] &= inside[:-1] if spaces else ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = True if spaces else inside[edges]
    starts = np.flatnonzero(begins)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64), before
    sizes = np.diff(starts, append=len(data))
    if not spaces:
        sizes = np.add.reduceat(inside[starts[0] :].astype(np.int64), starts - starts[0])
    return starts, sizes, hash_spans(data, starts, sizes), before


def hash_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash every run of `size` words of one text; a text with fewer words is one shingle, one without words has none."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : k + len(total)] * _FACTORS[k % len(_FACTORS)] * np.uint64(2 * (k // len(_FACTORS)) + 1)
    return mix(total)


def add_from_text(df: DataFrame, text: str, columns: str, work: Callable[[np.ndarray, np.ndarray], list], keep_text: bool = True) -> DataFrame:
    """Add columns that `work` computes from a text column.

    `work` gets the bytes and offsets of a slice of rows and returns one array
    for each of `columns` (a schema string). A column of the same name in `df`
    is replaced; all others pass through.
    """
    new = StructType.fromDDL(columns)
    replaced = {n.lower() for n in new.names} | (set() if keep_text else {text.lower()})
    kept = [f for f in df.schema if f.name.lower() not in replaced]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(text)):
                part = batch.slice(first, len(offsets) - 1)
                arrays = [part.column(n) for n in names] + [pa.array(x) if isinstance(x, np.ndarray) else x for x in work(data, offsets)]
                yield pa.RecordBatch.from_arrays(arrays, names=names + new.names)

    needed = names if text in names else [*names, text]
    return df.select(*(F.col(f"`{n}`") for n in needed)).mapInArrow(run, StructType(kept + list(new)))
