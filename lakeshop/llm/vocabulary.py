"""Token ids of the distinct words that a worker meets, kept for later texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from lakeshop.llm.words import find_words

CACHE_WORDS = 2_000_000


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def load_tokenizer(file: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread: Spark runs one worker per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class HashTable:
    """64-bit keys to integers in two sorted arrays: 16 bytes an entry, searched and extended in bulk."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and the values of those that are."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.values[at]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add sorted keys that are not there yet."""
        at = np.searchsorted(self.keys, keys)
        self.keys, self.values = np.insert(self.keys, at, keys), np.insert(self.values, at, values)


def distinct_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> list[str]:
    """The chosen words of a slice as text."""
    raw = data.tobytes()
    return [raw[s : s + n].decode("utf-8", "replace") for s, n in zip(starts[chosen].tolist(), sizes[chosen].tolist())]


class WordIds:
    """Encodes whole slices of texts; only words not met before reach `encode`.

    Right for tokenizers that never join or change characters across white
    space. With `spaces`, a word takes the white space before it along. Words
    are told apart by 64-bit hashes. Beyond `cache` words it starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], spaces: bool = False, cache: int = CACHE_WORDS):
        self.encode, self.spaces, self.cache = encode, spaces, cache
        self.clear()

    def clear(self) -> None:
        self.known = HashTable(np.empty(0, np.uint64), np.empty(0, np.int64))
        self.ends, self.ids, self.words, self.used = np.zeros(1024, np.int64), np.empty(1024, np.uint32), 0, 0

    def _learn(self, texts: list[str]) -> np.ndarray:
        """Encode and keep new words; their numbers."""
        found = self.encode(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while self.words + len(found) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used : self.used + len(new)] = new
        self.ends[self.words + 1 : self.words + 1 + len(found)] = self.used + np.cumsum(sizes)
        numbers = np.arange(self.words, self.words + len(found))
        self.words, self.used = self.words + len(found), self.used + len(new)
        return numbers

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's n + 1 offsets in them."""
        if self.words > self.cache:
            self.clear()
        starts, sizes, hashes, before = find_words(data, offsets, self.spaces)
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        there, number = self.known.find(keys)
        if not there.all():
            number = np.where(there, number, 0)
            number[~there] = self._learn(distinct_words(data, starts, sizes, first[~there]))
            self.known.add(keys[~there], number[~there])
        begin = self.ends[number]
        count = (self.ends[number + 1] - begin)[place]
        ends = np.concatenate([[0], np.cumsum(count)])
        take = np.repeat(begin[place] - ends[:-1], count) + np.arange(ends[-1])
        return self.ids[take], ends[before]
