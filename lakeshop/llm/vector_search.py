"""Exact top-k search by inner product over an impact-ordered index.

Components are quantised to LEVELS of equal width. A posting segment holds the
vectors of one dimension and level. A query goes through the segments by
descending impact, the most that a segment can add to a score, and sums them
up for all vectors at once. It stops only when bounds prove that few vectors
can still be among the best; these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshop.session import new_run_dir

SCALE = 1024
LEVELS = 8
ROUNDS = 8
QUERY_BLOCK = 4_096


def quantise(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold finite numbers only, and their components as floor(SCALE * x); shorter vectors end in zeros."""
    rows = np.flatnonzero(np.array(vectors.is_valid()))
    lists = vectors.take(pa.array(rows))
    sizes, flat = np.array(lists.value_lengths(), np.int64), lists.flatten()
    values = np.floor(flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * SCALE)
    owner = np.repeat(np.arange(len(rows)), sizes)
    good = (np.bincount(owner, ~np.isfinite(values), len(rows)) == 0) & (sizes > 0)
    out = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    fine = np.isfinite(values)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[owner[fine], place[fine]] = values[fine].astype(np.int64)
    return rows[good], out[good]


class ImpactIndex:
    """An index over the rows of a matrix of integers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.width = (high - low) // LEVELS + 1
        level = (vectors - low) // self.width
        segment = (level + LEVELS * np.arange(vectors.shape[1])).T.ravel()
        self.postings = np.argsort(segment, kind="stable") % len(ids)
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(segment, minlength=LEVELS * vectors.shape[1]))])
        self.least = low[:, None] + self.width[:, None] * np.arange(LEVELS)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors but those with the id `own`; equal scores by smaller id."""
        others = self.ids != own
        k = min(k, int(others.sum()))
        if k == 0:
            return self.ids[:0], self.ids[:0]
        most = np.maximum(query[:, None] * self.least, query[:, None] * (self.least + self.width[:, None] - 1))
        base = most.min(axis=1)
        impact = most - base[:, None]
        order = np.argsort(-impact, axis=None, kind="stable")
        sizes = np.diff(self.begin)[order]
        ends = np.searchsorted(np.cumsum(sizes), np.linspace(0, sizes.sum(), ROUNDS + 1)[1:]) + 1
        total, left = np.full(len(self.ids), float(base.sum())), impact.astype(float)
        proven, done, maybe = -np.inf, 0, np.flatnonzero(others)
        for end in ends:
            part, count = order[done:end], sizes[done:end]
            spans = np.repeat(self.begin[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
            total += np.bincount(self.postings[spans], np.repeat(impact.ravel()[part], count), len(total))
            left.ravel()[part], done = 0, end
            best = maybe[np.argpartition(-total[maybe], k - 1)[:k]]
            proven = max(proven, (self.vectors[best] @ query).min())
            maybe = maybe[total[maybe] + left.max(axis=1).sum() >= proven]
            if len(maybe) <= 4 * k:
                break
        scores = self.vectors[maybe] @ query
        top = np.lexsort([self.ids[maybe], -scores])[:k]
        return self.ids[maybe][top], scores[top]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors of the highest inner product with each query, itself excluded.

    Columns: query_id, rank (from 1), the id, score. Scores are integers, of
    components floor(1024 * x); equal scores rank by smaller id. Vectors that
    are null, empty, or hold null or non-finite components take no part. Every
    vector is searched for every query: queries go out QUERY_BLOCK at a time,
    and each block's result is written before the next. Of queries with equal
    ids one is used.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "top_k")
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    asked = queries.select(F.col(id).alias("id"), F.col(vector).alias("vector")).dropDuplicates(["id"])
    last, parts = None, []
    while True:
        block = (asked if last is None else asked.where(F.col("id") > last)).where("id is not null").orderBy("id").limit(QUERY_BLOCK).toArrow()
        if not len(block):
            break
        last = block.column("id")[-1].as_py()
        valid, numbers = quantise(block.column("vector").combine_chunks())
        shared = spark.sparkContext.broadcast((block.column("id").to_numpy()[valid], numbers))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, numbers = shared.value
            for batch in batches:
                valid, found = quantise(batch.column(1))
                if not len(valid) or not len(query_ids):
                    continue
                width = max(found.shape[1], numbers.shape[1])
                found, asked = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (found, numbers))
                index = ImpactIndex(batch.column(0).to_numpy(zero_copy_only=False)[valid].astype(np.int64), found)
                results = [index.search(q, own, k) for own, q in zip(query_ids, asked)]
                count = [len(x) for x, _ in results]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, count)), *(pa.array(np.concatenate(x)) for x in zip(*results))], names=["query_id", "id", "score"])

        found = rows.where("id is not null").mapInArrow(run, "query_id long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        parts.append(f"{folder}/{len(parts)}")
        found.withColumn("rank", rank).where(F.col("rank") <= k).write.parquet(parts[-1])
    if not parts:
        return spark.createDataFrame([], f"query_id long, rank int, `{id}` long, score long")
    return spark.read.parquet(*parts).select("query_id", "rank", F.col("id").alias(id), "score")
