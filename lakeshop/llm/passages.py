"""Removal of long passages that occur more than once, in one document or in several.

Not every run of words is looked up. Of every document, only the words at some
places modulo PERIOD start an anchor. These places are a difference cover: any
two places in two documents reach them together within PERIOD - 1 steps. So two
equal passages of `window` words share an anchor of window - PERIOD + 1 words,
however they lie. Anchors found twice are extended: the passages around them
are compared as a whole.

Both lookups work alike. Texts are stored in chunks. Each chunk asks for its
distinct hashes once, packed by range of hashes, and gets one bit for each: does
another chunk have it?
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.words import find_words, mix, slices
from lakeshop.session import new_run_dir

WINDOW = 35
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
CHUNK_BYTES = 1 << 21
BUCKET_HASHES = 1 << 21

_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` words, from the hashes of its parts of 1, 2, 4, ... words."""
    join = lambda a, b: mix(a * _LEFT + b * _RIGHT)
    runs, width, out, done = words, 1, None, 0
    while done < size:
        if size & width:
            count = max(0, len(words) - done - width + 1)
            out = runs[:count] if out is None else join(out[:count], runs[done : done + count])
            done += width
        runs, width = join(runs[: max(0, len(runs) - width)], runs[width:]), 2 * width
    return out


class Chunk:
    """The words of some texts, and where their anchors and windows start."""

    def __init__(self, texts: pa.Array, window: int):
        (_, self.data, self.offsets), = slices(texts, 1 << 62)
        self.starts, self.sizes, self.words, self.before = find_words(self.data, self.offsets)
        self.window, count = window, np.diff(self.before)
        self.place = np.arange(len(self.words)) - np.repeat(self.before[:-1], count)
        self.left = np.repeat(count, count) - self.place

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of every anchor."""
        size = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= size))
        return at, hash_runs(self.words, size)[at]

    def windows(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of every window that holds one of some repeated anchors."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, np.maximum(repeated - PERIOD + 1, repeated - self.place[repeated]), 1)
        edges[repeated + 1] -= 1
        at = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (self.left >= self.window))
        return at, hash_runs(self.words, self.window)[at]

    def kept_texts(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Words and removed words of each text, and its other words joined by one space, without those of some repeated windows."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        edges[repeated] += 1
        edges[repeated + self.window] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        before = np.concatenate([[0], np.cumsum(kept)])[self.before]
        starts, sizes = self.starts[kept], self.sizes[kept] + 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
        joined = np.append(self.data, np.uint8(32))[take]
        joined[ends[1:] - 1] = 32
        joined = joined.tobytes()
        texts = [joined[a : max(a, b - 1)] for a, b in zip(ends[before[:-1]].tolist(), ends[before[1:]].tolist())]
        n_words = np.diff(self.before)
        return n_words, n_words - np.diff(before), pa.array(texts, pa.binary()).cast(pa.string())


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: one of some equal ranges of hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _questions(chunk: int, hashes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """A chunk's distinct hashes, in a row for each bucket."""
    keys = np.unique(hashes)
    used, begin = np.unique(_buckets(keys, buckets), return_index=True)
    if len(used):
        packed = [x.tobytes() for x in np.split(keys, begin[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([chunk] * len(used)), pa.array(packed)], names=["bucket", "chunk", "hashes"])


def _found(hashes: np.ndarray, buckets: int, answers: list[dict] | None) -> np.ndarray:
    """Which hashes of a chunk occur twice, in it or by the answers from the others."""
    keys, place, often = np.unique(hashes, return_inverse=True, return_counts=True)
    twice, bucket = often > 1, _buckets(keys, buckets)
    for answer in answers or []:
        a, b = np.searchsorted(bucket, [answer["bucket"], answer["bucket"] + 1])
        twice[a:b] |= np.unpackbits(np.frombuffer(answer["elsewhere"], np.uint8), count=b - a).astype(bool)
    return twice[place]


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """One bit for each hash that a chunk asked for: is it another chunk's as well?"""
    asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
    keys = np.concatenate(asked)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared = np.zeros(len(keys), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    bits = np.split(shared, np.cumsum([len(x) for x in asked])[:-1])
    some = [i for i, x in enumerate(bits) if x.any()]
    return pa.table({"chunk": table.column("chunk").take(pa.array(some, pa.int64())), "bucket": pa.array([key[0].as_py()] * len(some), pa.int64()),
                     "elsewhere": pa.array([np.packbits(bits[i]).tobytes() for i in some], pa.binary())})


def _ask(questions: DataFrame, path: str) -> DataFrame:
    """The answers to all chunks' questions: columns chunk, answers."""
    answers = questions.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, elsewhere binary")
    answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "elsewhere")).alias("answers")).write.parquet(path)
    return questions.sparkSession.read.parquet(path)


def _store(docs: DataFrame, path: str) -> DataFrame:
    """Texts in chunks of about CHUNK_BYTES, in a row each: columns chunk, bytes, ids, texts."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, _, offsets in slices(batch.column(1), CHUNK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.concat_arrays([c])) for c in part.columns]
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([int(offsets[-1])]), *lists], names=["chunk", "bytes", "ids", "texts"])
                chunk += 1

    docs.mapInArrow(run, f"chunk long, bytes long, ids array<{kind}>, texts array<string>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the words that belong to a repeated passage.

    A passage is `window` consecutive words of a text. It is repeated if the
    same words start anywhere else, in another row or in the same text, so all
    of its occurrences go. What is repeated is judged on the texts as given.
    Columns: the id, n_words, n_removed, and the text: the words left, joined by
    one space. A null text has no words. Rows with null or repeated ids are
    texts of their own. `window` must be PERIOD at least.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD}")
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")
    kind = docs.schema[id].dataType.simpleString()
    chunks = _store(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), f"{folder}/chunks")
    # A word and the space behind it take two bytes at least, and one word in four starts an anchor.
    buckets = (chunks.agg(F.sum("bytes")).first()[0] or 0) // 8 // BUCKET_HASHES + 1

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from _questions(number, Chunk(texts.values, window).anchors()[1], buckets)

    def repeated(row: dict, texts: pa.Array) -> tuple[Chunk, np.ndarray, np.ndarray]:
        chunk = Chunk(texts, window)
        at, hashes = chunk.anchors()
        return chunk, *chunk.windows(at[_found(hashes, buckets, row["anchors"])])

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in zip(batch.select(["chunk", "anchors"]).to_pylist(), batch.column("texts")):
                yield from _questions(row["chunk"], repeated(row, texts.values)[2], buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, texts in zip(batch.select(["anchors", "windows"]).to_pylist(), batch.column("ids"), batch.column("texts")):
                chunk, at, hashes = repeated(row, texts.values)
                n_words, n_removed, left = chunk.kept_texts(at[_found(hashes, buckets, row["windows"])])
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(n_words), pa.array(n_removed), left], names=["id", "n_words", "n_removed", "text"])

    asked = "bucket long, chunk long, hashes binary"
    anchors = _ask(chunks.select("chunk", "texts").mapInArrow(ask_anchors, asked), f"{folder}/anchors").withColumnRenamed("answers", "anchors")
    # Few chunks' answers are broadcast, as Spark knows the size of the stored table; many are joined by a shuffle.
    extended = chunks.join(anchors, "chunk")
    windows = _ask(extended.select("chunk", "anchors", "texts").mapInArrow(ask_windows, asked), f"{folder}/windows").withColumnRenamed("answers", "windows")
    answered = chunks.join(anchors, "chunk", "left").join(windows, "chunk", "left")
    found = answered.select("ids", "anchors", "windows", "texts").mapInArrow(remove, f"id {kind}, n_words long, n_removed long, text string")
    return found.select(F.col("id").alias(id), "n_words", "n_removed", F.col("text").alias(text))
