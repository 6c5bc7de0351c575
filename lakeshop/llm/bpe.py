"""Byte-pair encoding and decoding with a public vocabulary file.

Each piece of a word becomes a doubly linked list of symbols. A priority queue
holds the merge rank of every neighbouring pair; the lowest rank merges first,
and entries whose symbols have changed since are skipped. Decoding joins the
vocabulary's strings.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshop.llm.vocabulary import WordIds, load_tokenizer
from lakeshop.llm.words import add_from_text

# How the supported files split plain ASCII words: contractions, letters, single digits, the rest.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PRINTABLE = re.compile(r"[!-~]*")


class BytePairCoder:
    """Encodes and decodes as the vocabulary file says.

    The tokenizers library runs the file's normalizer and word splitter (those
    of plain ASCII words are simple enough to run here); merging and decoding
    are done here.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        plain = [t for t in spec["added_tokens"] if not (t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"])]
        if spec["decoder"] or len(plain) < len(spec["added_tokens"]) or not model["end_of_word_suffix"]:
            raise ValueError(f"{vocabulary}: only word-end vocabularies with plain added tokens and no decoder are supported")
        tools = load_tokenizer(vocabulary)
        self.normalize, self.split = tools.normalizer.normalize_str, tools.pre_tokenizer.pre_tokenize_str
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in plain}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.tokens = [b""] * (max([*self.ids.values(), *self.added.values()]) + 1)
        for token, i in (self.ids | self.added).items():
            self.tokens[i] = token.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece, merged in the order of the ranks, leftmost first among equals."""
        ids, merges = self.ids, self.merges
        if (whole := ids.get(piece + self.suffix)) is not None and len(piece) == 1:
            return [whole]
        symbols = [ids[c] for c in piece[:-1] if c in ids]
        if (last := ids.get(piece[-1] + self.suffix)) is not None:
            symbols.append(last)
        n = len(symbols)
        queue = [(*found, i) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, merged, i = heappop(queue)
            j = after[i]
            if j >= n or merges.get((symbols[i], symbols[j])) != (rank, merged):
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(queue, (*found, i))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(queue, (*found, h))
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> list[int]:
        """The ids of any text; made for words without white space."""
        if PRINTABLE.fullmatch(word) and "<|" not in word:
            pieces = ASCII_PIECES.findall(word.lower())
            return self.merge(pieces[0]) if len(pieces) == 1 else [i for p in pieces for i in self.merge(p)]
        out: list[int] = []
        for part in self.special.split(word) if self.special else [word]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                for piece, _ in self.split(self.normalize(part)):
                    out += self.merge(piece)
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encode_word, words))

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings with a space between, special tokens included, as UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache
def _coder(vocabulary: str) -> tuple[BytePairCoder, WordIds]:
    """A worker's coder and the words it has encoded."""
    coder = BytePairCoder(vocabulary)
    return coder, WordIds(coder.encode_words)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """Add n_tokens and the ids of every whole text, as little-endian unsigned 32-bit integers.

    Special tokens within a text count as such; none are added. A null or
    empty text has no ids.
    """

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        found, ends = _coder(vocabulary)[1](data, offsets)
        arrays = [pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(found.astype("<u4"))]
        return [pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *arrays]), np.diff(ends)]

    return add_from_text(docs, text, f"`{ids}` binary, n_tokens long", work, keep_text)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded", keep_ids: bool = True) -> DataFrame:
    """Add the text that ids stand for. No ids, or null, give an empty text."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        coder, found = _coder(vocabulary)[0], np.frombuffer(data.tobytes(), "<u4")
        return [pa.array([coder.decode(found[a:b]) for a, b in zip(offsets[:-1] // 4, offsets[1:] // 4)], pa.binary()).cast(pa.string())]

    return add_from_text(encoded, ids, f"`{text}` string", work, keep_ids)
