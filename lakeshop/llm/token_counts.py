"""Token counts by a two-tier lookup of word lengths.

Most words of a corpus are frequent. A compact table of the token counts of
frequent words goes to every worker; words it lacks are encoded once by each
worker and kept there. No text and no word is ever shuffled: to find the
frequent words, every task sends the hashes and counts of its own most frequent
ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.vocabulary import CACHE_WORDS, HashTable, distinct_words, load_tokenizer
from lakeshop.llm.words import add_from_text, find_words, slices

TASK_WORDS = 1 << 13
FREQUENT_WORDS = 1 << 16


def _lengths(file: str, words: list[str]) -> np.ndarray:
    return np.fromiter(map(len, load_tokenizer(file).encode_batch_fast(words, add_special_tokens=False)), np.int64, len(words))


@lru_cache
def _worker_table(file: str) -> HashTable:
    return HashTable(np.empty(0, np.uint64), np.empty(0, np.int64))


def frequent_word_lengths(docs: DataFrame, vocabulary: str, text: str = "text", words: int = FREQUENT_WORDS, task_words: int = TASK_WORDS) -> HashTable:
    """Token counts of the `words` most frequent words of all texts.

    Every task counts its words and names its `task_words` most frequent ones.
    A task with many different words forgets its rarest now and then. Both
    decide only how often the first tier hits, never a count.
    """

    best = lambda seen, most: sorted(seen, key=lambda k: (-seen[k][1], k))[:most]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list] = {}
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                starts, sizes, hashes, _ = find_words(data, offsets)
                keys, first, count = np.unique(hashes, return_index=True, return_counts=True)
                # Words that a slice has only once are seldom frequent; a slice of few words keeps all.
                often = np.flatnonzero(count > 1) if len(keys) > task_words else np.arange(len(keys))
                for k, w, n in zip(keys[often].tolist(), distinct_words(data, starts, sizes, first[often]), count[often].tolist()):
                    seen.setdefault(k, [w, 0])[1] += n
                if len(seen) > 8 * task_words:
                    seen = {k: seen[k] for k in best(seen, 4 * task_words)}
        top = best(seen, task_words)
        columns = [np.array(top, np.uint64).view(np.int64), _lengths(vocabulary, [seen[k][0] for k in top]), np.array([seen[k][1] for k in top], np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "tokens", "times"])

    found = docs.select(text).mapInArrow(run, "word long, tokens long, times long").groupBy("word").agg(F.min("tokens").alias("tokens"), F.sum("times").alias("times"))
    rows = found.orderBy(F.desc("times"), "word").limit(words).select("word", "tokens").toArrow().to_pydict()
    keys, tokens = np.array(rows["word"], np.int64).view(np.uint64), np.array(rows["tokens"], np.int64)
    order = np.unique(keys, return_index=True)[1]
    return HashTable(keys[order], tokens[order])


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 2048, keep_text: bool = True) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than `limit` tokens) to every text.

    `vocabulary` is a file of the tokenizers library whose tokens never reach
    across white space. Counts are those of the library for the whole text,
    without added special tokens. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((lambda t: (t.keys, t.values))(frequent_word_lengths(docs, vocabulary, text)))

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        starts, sizes, hashes, before = find_words(data, offsets)
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        there, count = HashTable(*shared.value).find(keys)
        if len(missed := np.flatnonzero(~there)):
            table = _worker_table(vocabulary)
            known, count[missed] = table.find(keys[missed])
            if len(new := missed[~known]):
                count[new] = _lengths(vocabulary, distinct_words(data, starts, sizes, first[new]))
                if len(table.keys) > CACHE_WORDS:
                    table.__init__(np.empty(0, np.uint64), np.empty(0, np.int64))
                    new = missed
                table.add(keys[new], count[new])
        total = np.concatenate([[0], np.cumsum(count[place])])[before]
        tokens = np.diff(total)
        return [np.diff(offsets), tokens, tokens > limit]

    return add_from_text(docs, text, "n_bytes long, n_tokens long, over_limit boolean", work, keep_text)
