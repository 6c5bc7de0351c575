"""Token ids in compact files, with quick access to single documents.

Every document's ids are compressed on their own by zstandard, with one
dictionary shared by all, so that short documents stay small and can be read
alone. A store is a folder of Parquet tables that Spark writes and reads:

  blocks      documents in ascending id order, about a megabyte of compressed
              frames a row. Beside the frames stand, one entry a document, its
              id, first token, number of tokens and end in the frames, and the
              dictionary's hash. This index reads without the frames.
  parts       tokens before each run of blocks that one task wrote
  dictionary  the dictionary and its hash
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshop.llm.vocabulary import WordIds, load_tokenizer
from lakeshop.llm.words import slices

DICTIONARY_TEXTS = 1_000
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 13
BLOCK_BYTES = 1 << 20
LEVEL = 3

# White space beyond ASCII, which can take part in tokens across words.
WIDE_SPACES = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

BLOCKS = """part int, block int, first_id long, last_id long, n_tokens long, dictionary_hash string, doc_ids array<long>,
            starts array<long>, counts array<long>, ends array<long>, frames binary"""


def _ids_of(vocabulary: str, words: list[str]) -> list[list[int]]:
    return [e.ids for e in load_tokenizer(vocabulary).encode_batch_fast(words, add_special_tokens=False)]


@lru_cache
def _encoder(vocabulary: str) -> WordIds:
    return WordIds(lambda words: _ids_of(vocabulary, words), spaces=True)


def _encode(vocabulary: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text, as the library gives them for the whole text."""
    whole = pc.match_substring_regex(texts, WIDE_SPACES).fill_null(False).to_numpy(zero_copy_only=False)
    for first, data, offsets in slices(texts):
        ids, ends = _encoder(vocabulary)(data, offsets)
        for i in range(len(offsets) - 1):
            yield np.array(_ids_of(vocabulary, [texts[first + i].as_py()])[0], np.uint32) if whole[first + i] else ids[ends[i] : ends[i + 1]]


def _width(vocabulary: str, end: int) -> str:
    """Two bytes an id where the vocabulary allows it, else four."""
    return "<u2" if max(load_tokenizer(vocabulary).get_vocab_size(), end + 1) <= 1 << 16 else "<u4"


def train_dictionary(docs: DataFrame, vocabulary: str, text: str, end: int) -> bytes:
    """A dictionary from the first SAMPLE_BYTES of the ids of about DICTIONARY_TEXTS texts from all over the table.

    The sample affects the size of the store, not its contents. Too few texts
    to train on serve as the dictionary themselves.
    """
    width = _width(vocabulary, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(width).tobytes()[:SAMPLE_BYTES] for x in _encode(vocabulary, batch.column(0))], pa.binary())], names=["ids"])

    # Every task draws its share and encodes it in place, so no text is shuffled.
    share = min(1.0, DICTIONARY_TEXTS / max(docs.count(), 1))
    sample = docs.select(text).sample(share, seed=0).where(F.length(text) > 0).mapInArrow(run, "ids binary")
    samples = [bytes(r.ids) for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append the id `end` to each, and write a store to the new folder `path`.

    Documents stand in ascending order of `id`, null first; those with equal
    ids are all kept. A null text counts as empty. Special tokens within a
    text count as such. `vocabulary` is a byte-level file of the tokenizers
    library.
    """
    spark, width = docs.sparkSession, _width(vocabulary, end)
    content = train_dictionary(docs, vocabulary, text, end)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(content))], "hash string, width string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(shared.value), write_content_size=True)
        ids, starts, counts, ends, frames = [], [], [], [], []

        def flush() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = [part, block, min(known, default=None), max(known, default=None), sum(counts), digest, ids, starts, counts, ends, b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 4, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=["part", "block", "first_id", "last_id", "n_tokens", "dictionary_hash", "doc_ids", "starts", "counts", "ends", "frames"])

        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), _encode(vocabulary, batch.column(1))):
                frames.append(press.compress(np.append(found, end).astype(width).tobytes()))
                ids.append(doc)
                starts.append(start)
                counts.append(len(found) + 1)
                ends.append((ends[-1] if ends else 0) + len(frames[-1]))
                start += len(found) + 1
                if ends[-1] >= BLOCK_BYTES:
                    yield flush()
                    block += 1
                    ids, starts, counts, ends, frames = [], [], [], [], []
        if ids:
            yield flush()

    ordered = docs.select(F.col(id).cast("long"), F.col(text)).repartitionByRange(id).sortWithinPartitions(id)
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def _unpack(spark: SparkSession, path: str):
    """A function from (frames, ends, dictionary hash) to each document's ids."""
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, width, content = stored.hash, stored.width, bytes(stored.content)

    def read(frames: bytes, ends: list[int], used: str) -> Iterator[np.ndarray]:
        if used != digest:
            raise ValueError(f"block written with dictionary {used}, but the store has {digest}")
        press = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for a, b in zip([0, *ends[:-1]], ends):
            yield np.frombuffer(press.decompress(frames[a:b]), width)

    return read


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (tokens of all documents before it), n_tokens, and ids as little-endian unsigned 32-bit integers."""
    read = _unpack(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                base, doc_ids, starts, counts, ends, frames, used = (c[row] for c in batch.columns)
                ids = [x.astype("<u4").tobytes() for x in read(frames.as_buffer().to_pybytes(), ends.as_py(), used.as_py())]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pc.add(starts.values, base), counts.values, pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.select("part_start", "doc_ids", "starts", "counts", "ends", "frames", "dictionary_hash").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """One document's ids. Only blocks whose id range holds it are read, and only its frame is unpacked."""
    blocks = spark.read.parquet(f"{path}/blocks").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    place = F.array_position("doc_ids", doc_id).cast("int")
    begin = F.when(place > 1, F.element_at("ends", place - 1)).otherwise(0)
    frame = F.substring("frames", (begin + 1).cast("int"), (F.element_at("ends", place) - begin).cast("int"))
    found = blocks.where(place > 0).select(frame.alias("frame"), "dictionary_hash").first()
    return found and next(_unpack(spark, path)(bytes(found.frame), [len(found.frame)], found.dictionary_hash)).tolist()
