"""Quality rules: plain text statistics, then a log-likelihood ratio of n-grams.

Two multinomials over hashed byte n-grams are fitted: one to trusted documents
(labelled good and not toxic), one to the whole raw corpus. A document's score
is its mean log ratio of the two an n-gram, so that length doesn't matter.
Documents that score under a threshold read unlike the trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.words import add_from_text, find_words, hash_shingles, hash_spans, mix, slices

GRAM_BYTES = 3
BUCKETS = 1 << 14
LABELLED_DOCUMENTS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)

_SPREAD = np.uint32(0x9E3779B1)
_ROW = np.uint64(0xD6E8FEB86659FD93)


class QualityModel(NamedTuple):
    """A log ratio for each bucket of n-grams, and the least mean ratio that passes."""

    ratios: np.ndarray
    threshold: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram that starts at every byte, and which of them lie within one text."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES - 1, np.uint8)]).astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    for k in range(GRAM_BYTES):
        code = (code << np.uint32(8)) | padded[k : k + len(data)]
    within = np.ones(len(data), bool)
    for k in range(1, GRAM_BYTES):
        ends = offsets[1:] - k
        within[ends[ends >= offsets[:-1]]] = False
    return (code * _SPREAD) >> np.uint32(32 - (BUCKETS.bit_length() - 1)), within


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of a value per byte over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def scores(ratios: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean log ratio of each text; 0 for texts too short for an n-gram."""
    buckets, within = _grams(data, offsets)
    return _sums(ratios[buckets] * within, offsets) / np.maximum(_sums(within, offsets), 1)


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", labelled: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Fit both multinomials and the threshold.

    Up to `labelled` rows of `labels` (quality, toxic: 0 or 1), drawn by a hash
    of their id, give the trusted documents and the threshold; the raw corpus
    is every document. The threshold is the one that best tells good from poor
    labelled documents, the lowest among equals. Without documents of both
    kinds nothing is rejected.
    """
    sample = labels.where("quality is not null").select(F.col(id).alias("labelled_id"), (F.col("quality") == 1).alias("good"), (F.coalesce("toxic", F.lit(0)) == 0).alias("clean"))
    sample = sample.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(labelled)
    marked = docs.select(id, text).join(F.broadcast(sample), F.col(id) == F.col("labelled_id"), "left").select(text, "good", F.coalesce(F.expr("good and clean"), F.lit(False)).alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            trusted = batch.column(2).to_numpy(zero_copy_only=False)
            for first, data, offsets in slices(batch.column(0)):
                buckets, within = _grams(data, offsets)
                raw += np.bincount(buckets[within], minlength=BUCKETS)
                within &= np.repeat(trusted[first : first + len(offsets) - 1].astype(bool), np.diff(offsets))
                target += np.bincount(buckets[within], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])

    counts = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counts.collect():  # BUCKETS rows at most
        raw[r.bucket], target[r.bucket] = r.raw, r.target
    ratios = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    judged = marked.where("good is not null").select(text, "good")
    judged = add_from_text(judged, text, "score double", lambda data, offsets: [scores(ratios, data, offsets)], keep_text=False).collect()
    good = np.sort([r.score for r in judged if r.good])
    poor = np.sort([r.score for r in judged if not r.good])
    if not len(good) or not len(poor) or not target.any():
        return QualityModel(ratios, -np.inf)
    cuts = np.unique(np.concatenate([good, poor]))
    gain = np.searchsorted(poor, cuts) / len(poor) - np.searchsorted(good, cuts) / len(good)
    best = int(np.argmax(gain))
    return QualityModel(ratios, float((cuts[best] + cuts[max(best - 1, 0)]) / 2))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines, and words in 3-word runs that occur twice or more."""
    _, _, hashes, before = find_words(data, offsets)
    inside = (data != 32) & ((data < 9) | (data > 13))
    words = np.diff(before)
    out = {"n_words": words, "word_chars": _sums(inside & ((data & 0xC0) != 0x80), offsets), "n_symbols": _sums(np.isin(data, SYMBOLS), offsets)}

    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[offsets] = True
    begins = np.flatnonzero(begins[:-1])
    rows = np.searchsorted(offsets, begins, "right") - 1
    repeated = np.zeros(len(words), np.int64)
    if len(begins):
        worded = np.add.reduceat(inside.astype(np.int64), begins) > 0
        sizes = np.diff(begins, append=len(data))
        content = hash_spans(data, begins, sizes - (data[begins + sizes - 1] == 10))
        key = mix(content + rows.astype(np.uint64) * _ROW)[worded]
        first = np.unique(key, return_index=True)[1]
        repeated = np.bincount(rows[worded], minlength=len(words)) - np.bincount(rows[worded][first], minlength=len(words))
    out["n_dup_lines"] = repeated

    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        text = np.repeat(np.arange(len(words)), words)
        runs = np.flatnonzero(text[2:] == text[:-2])
        key = mix(hash_shingles(hashes, 3)[runs] + text[runs].astype(np.uint64) * _ROW)
        _, place, count = np.unique(key, return_inverse=True, return_counts=True)
        again = runs[count[place] > 1]
        for k in range(3):
            covered[again + k] = True
    out["n_repeat_words"] = np.diff(np.concatenate([[0], np.cumsum(covered)])[before])
    return out


def judge(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the statistics, the score, base_failed and kept to every document.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT
    of them in repeated 3-word runs. kept: not base_failed, and a score at the
    threshold or above. A null text has no words.
    """

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        found, score = text_statistics(data, offsets), scores(model.ratios, data, offsets)
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        return [*(found[k].astype(np.int64) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), score, failed, ~failed & (score >= model.threshold)]

    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double, base_failed boolean, kept boolean"
    return add_from_text(docs, text, columns, work, keep_text)
