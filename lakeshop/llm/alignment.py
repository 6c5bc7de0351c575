"""Alignment of two tokenizers' tokens of the same texts.

Every token start is looked up among the other side's tokens, text by text.
The token found covers it, so both directions together give all overlaps.
Where two overlapping tokens end at the same byte, a group of tokens ends, and
the two are linked.

Linked tokens end alike, so one's bytes end with the other's. This allows few
pairs of a vocabulary's entries, whatever the corpus: counts of all links fit
in one table of a fixed size.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshop.llm.token_store import WIDE_SPACES
from lakeshop.llm.vocabulary import WordIds
from lakeshop.llm.words import slices

# A worker keeps few texts and words in hand, as every token takes many times its bytes while it is aligned.
SLICE_BYTES = 1 << 19
SLICE_TEXTS = 512
CACHE_WORDS = 1_000_000
# White space that pieces of a sentencepiece model may hold behind other characters.
JOINING_SPACES = r"[\r\x0b\x0c]"
# Byte-level vocabularies write these bytes as the characters of the same number, and the others as U+0100 onwards.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]


class Side:
    """One tokenizer: its ids for whole slices of texts, and the bytes that each id stands for.

    `encode` takes texts that start with a space, which belongs to the first
    token. Texts that match `odd` are encoded whole, others word by word.
    """

    def __init__(self, entries: list[bytes], encode: Callable[[list[str]], list], odd: str):
        self.entries, self.encode, self.odd = entries, encode, odd
        self.words = WordIds(encode, spaces=True, cache=CACHE_WORDS)
        self.sizes = np.array([len(x) for x in entries], np.int64)
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(entries), np.uint8)
        self.names = pa.array([str(i) for i in range(len(entries))])

    def ids(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's n + 1 offsets in them."""
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.odd).fill_null(False).to_numpy(zero_copy_only=False))
        ids, ends = self.words(data, offsets)
        if not len(whole):
            return ids.astype(np.int64), ends
        parts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
        for i, found in zip(whole, self.encode([texts[int(i)].as_py() for i in whole])):
            parts[i] = np.array(found, np.int64)
        return np.concatenate(parts).astype(np.int64), np.concatenate([[0], np.cumsum([len(x) for x in parts])])

    def spells(self, ids: np.ndarray, ends: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of which texts the joined bytes of all tokens are the text."""
        sizes = self.sizes[ids]
        same = np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends]) == np.diff(offsets)
        ids, sizes = (x[np.repeat(same, np.diff(ends))] for x in (ids, sizes))
        joined = self.bytes[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        text = np.repeat(np.arange(len(same)), np.diff(offsets))
        kept = np.repeat(same, np.diff(offsets))
        same[text[kept][joined != data[kept]]] = False
        return same


@lru_cache
def byte_level_side(file: str) -> Side:
    """A byte-level file of the tokenizers library. Special tokens within a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    byte = {chr(x): x for x in PRINTED} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(PRINTED)))}
    entries = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        entries[i] = bytes(map(byte.__getitem__, token)) if set(token) <= set(byte) else b""
    return Side(entries, lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], WIDE_SPACES)


@lru_cache
def piece_side(file: str) -> Side:
    """A sentencepiece model that adds a space before each text."""
    model = SentencePieceProcessor(model_file=file)
    space = model.piece_to_id("▁")

    def encode(texts: list[str]) -> list[list[int]]:
        # The model adds the first space itself; to words after other white space it adds one too many.
        found = model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        return [[space] if t == " " else ids if t.startswith(" ") else ids[1:] for t, ids in zip(texts, found)]

    def entry(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()

    return Side([entry(i) for i in range(model.get_piece_size())], encode, JOINING_SPACES)


@lru_cache
def possible_pairs(byte_level: str, pieces: str) -> np.ndarray:
    """All pairs of ids of which one's bytes end with the other's, as sorted numbers a * (ids of b) + b."""
    a, b = byte_level_side(byte_level).entries, piece_side(pieces).entries
    found = set()
    for own, other, number in (a, b, lambda i, j: i * len(b) + j), (b, a, lambda i, j: j * len(b) + i):
        ids = defaultdict(list)
        for j, entry in enumerate(other):
            ids[entry].append(j)
        found.update(number(i, j) for i, entry in enumerate(own) for k in range(len(entry)) for j in ids.get(entry[k:], ()))
    return np.array(sorted(found), np.int64)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of two tokenizations, as row numbers in a and in b.

    Both frames have the columns text and start, in this order, with starts
    that rise over all texts. Every text has tokens on both sides or none.
    """
    covering = lambda x, y: pd.merge_asof(x, y.assign(row=np.arange(len(y))), on="start", by="text")["row"].to_numpy(np.int64)
    of_a, of_b = covering(a, b), covering(b, a)
    later = np.flatnonzero(a["start"].to_numpy()[of_b] < b["start"].to_numpy())  # those that start together are in of_a already
    return np.concatenate([np.arange(len(a)), of_b[later]]), np.concatenate([of_a, later])


def _spaced(texts: pa.Array) -> pa.Array:
    """Every text behind a space; null and empty texts stay empty."""
    texts, none, space = texts.cast(pa.large_string()).fill_null(""), *(pa.scalar(x, pa.large_string()) for x in ("", " "))
    return pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))


def _joined(lists: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists), separator)


def _align(texts: pa.Array, a: Side, b: Side, pairs: np.ndarray) -> list[pa.Array]:
    """n_a, n_b, groups and links of some texts, each behind a space."""
    (_, data, offsets), = slices(texts, 1 << 62)
    (a_ids, a_ends), (b_ids, b_ends) = (side.ids(texts, data, offsets) for side in (a, b))
    good = a.spells(a_ids, a_ends, data, offsets) & b.spells(b_ids, b_ends, data, offsets)
    starts, counts, ids = [], [], []
    for side, found, ends in (a, a_ids, a_ends), (b, b_ids, b_ends):
        counts.append(np.where(good, np.diff(ends), 0))
        ids.append(found[np.repeat(good, np.diff(ends))])
        starts.append(np.concatenate([[0], np.cumsum(side.sizes[ids[-1]])]))
    # Tokens of the aligned texts follow one another on both sides, so they meet within their own text only.
    frames = [pd.DataFrame({"text": np.repeat(np.arange(len(good)), n), "start": s[:-1]}) for n, s in zip(counts, starts)]
    la, lb = overlaps(*frames)
    ends_a, ends_b = (s[1:][x] for s, x in zip(starts, (la, lb)))
    la, lb, place = la[ends_a == ends_b], lb[ends_a == ends_b], np.argsort(ends_a[ends_a == ends_b], kind="stable")
    la, lb, (a_ids, b_ids) = la[place], lb[place], ids
    sides = [_joined(side.names.take(pa.array(ids)), np.concatenate([[0], last + 1]), ",") for side, ids, last in ((a, a_ids, la), (b, b_ids, lb))]
    per_text = np.concatenate([[0], np.cumsum(np.bincount(frames[0]["text"].to_numpy()[la], minlength=len(good)))])
    groups = _joined(pc.binary_join_element_wise(*sides, "|"), per_text, ";")
    numbers = np.searchsorted(pairs, a_ids[la] * len(b.entries) + b_ids[lb])
    links = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.array(numbers, pa.int32()))
    return [pa.array(counts[0], pa.int64()), pa.array(counts[1], pa.int64()), groups, links]


def align(docs: DataFrame, byte_level: str, pieces: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers give every text, special tokens left out.

    `byte_level` is a file of the tokenizers library, whose ids are called a
    and are those of the text behind a space. `pieces` is a sentencepiece model
    that adds this space itself; its ids are called b. Columns: the id, n_a and
    n_b (tokens), groups (ids that end at the same byte, as "a1,a2|b1;a3|b2"),
    and links, one for each group: the last tokens of both sides, as places in
    `possible_pairs`.

    A text that is null or empty, or whose tokens don't spell it, has no
    tokens. Rows with null or repeated ids are texts of their own.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, pairs = byte_level_side(byte_level), piece_side(pieces), possible_pairs(byte_level, pieces)
        for batch in batches:
            for first, _, offsets in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([part.column(0), *_align(_spaced(part.column(1)), a, b, pairs)], names=["id", "n_a", "n_b", "groups", "links"])

    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, n_a long, n_b long, groups string, links array<int>")
    return found.withColumnRenamed("id", id)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, SLICE_TEXTS) for batch in batches for i in range(0, len(batch), SLICE_TEXTS))


def count_links(aligned: DataFrame, byte_level: str, pieces: str) -> tuple[np.ndarray, np.ndarray]:
    """How many links of all texts hold each of the possible pairs, and whether no other pair with the same b id has more."""
    pairs, width = possible_pairs(byte_level, pieces), len(piece_side(pieces).entries)
    size = len(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in _parts(batches):
            total += np.bincount(part.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["pair", "links"])

    found = aligned.select("links").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).toArrow()
    counts, most = np.zeros(size, np.int64), np.zeros(width, np.int64)
    counts[found.column("pair").to_numpy()] = found.column("links").to_numpy()
    np.maximum.at(most, pairs % width, counts)
    return counts, counts == most[pairs % width]


def score_links(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Replace links by n_links, n_best (those whose pair is the most frequent one of its b id, ties included) and count_sum (the frequencies of all their pairs).

    `aligned` is read twice, so it should be a stored table.
    """
    shared = aligned.sparkSession.sparkContext.broadcast(count_links(aligned, byte_level, pieces))
    kept = [f for f in aligned.schema if f.name != "links"]
    new = ["n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in _parts(batches):
            links = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            pairs = links.flatten().to_numpy()
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (np.ones(len(pairs), np.int64), best[pairs].astype(np.int64), counts[pairs])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *map(pa.array, sums)], names=[*(f.name for f in kept), *new])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{n} long" for n in new])
    return aligned.mapInArrow(run, schema)
