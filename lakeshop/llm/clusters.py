"""Exact k-means in integers, with distances summed from tables of subvectors.

Vectors are cut into blocks of BLOCK dimensions and stored in chunks. A chunk
holds the distinct subvectors of each block once, and the vectors as codes of
them, without loss. In every round the distance of each distinct subvector to
the same block of every centroid is computed once a chunk. A vector's distance
is the sum of those of its codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.session import new_run_dir

SCALE = 256
BLOCK = 2
CHUNK_VECTORS = 1 << 14


def encode(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct subvectors of each block, and every vector's codes of them."""
    entries, codes = [], []
    for block in (vectors[:, i : i + BLOCK] for i in range(0, vectors.shape[1], BLOCK)):
        code = np.zeros(len(block), np.int64)
        for column in block.T:
            values, place = np.unique(column, return_inverse=True)
            _, first, code = np.unique(code * len(values) + place, return_index=True, return_inverse=True)
        entries.append(block[first])
        codes.append(code)
    return entries, codes


class Chunk:
    """Some encoded vectors."""

    def __init__(self, row: dict):
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["entries"]), -1)
        self.entries = [np.frombuffer(x, np.int64).reshape(-1, width) for x, width in zip(row["entries"], row["widths"])]
        self.begins = np.cumsum([0, *row["widths"]]).tolist()

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for code, entry, begin in zip(self.codes, self.entries, self.begins):
            apart = entry[:, None, :] - centroids[None, :, begin : begin + entry.shape[1]]
            total += (apart * apart).sum(axis=2)[code]
        nearest = total.argmin(axis=1)
        return nearest, total[np.arange(len(total)), nearest]

    def sums(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """The sum of the vectors of each cluster, from how often it holds each distinct subvector."""
        often = (np.bincount(clusters * len(e) + code, minlength=k * len(e)).reshape(k, -1) @ e for code, e in zip(self.codes, self.entries))
        return np.concatenate(list(often), axis=1)


def whole_numbers(vector: Column, dimensions: int) -> Column:
    """The components as floor(SCALE * x); null for vectors of another size or with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when((F.size(vector) == dimensions) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of `k` centroids, after some rounds of k-means.

    Components are taken as floor(256 * x), and all sums are exact for those
    below 2 ** 20. Vectors that are null, hold null or non-finite components, or
    have another number of `dimensions` are left out. The first centroids are
    the vectors with the smallest sha256 of "seed:id", fewer if there are fewer
    vectors; a null id comes last, and equal ids are ordered by their vectors.
    Each round moves every centroid to the floor of its vectors' mean; one
    without vectors stays. Equally near centroids: the first one.

    Columns: the id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid. Every row with
    a repeated id is a vector of its own.
    """
    spark, folder, kind = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters"), vectors.schema[id].dataType.simpleString()
    kept = vectors.select(F.col(id).alias("id"), whole_numbers(F.col(vector), dimensions).alias("vector")).where("vector is not null")
    drawn = kept.orderBy(F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)), "vector").limit(k)
    centroids = np.array([r.vector for r in drawn.collect()], np.int64).reshape(-1, dimensions)
    k = len(centroids)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, CHUNK_VECTORS) for i in range(0, len(batch), CHUNK_VECTORS)):
                entries, codes = encode(part.column(1).flatten().to_numpy().reshape(-1, dimensions))
                row = {"ids": part.column(0).to_pylist(), "widths": [e.shape[1] for e in entries], "entries": [e.tobytes() for e in entries], "codes": np.stack(codes).astype(np.uint16).tobytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema({"ids": pa.list_(part.schema.field(0).type), "widths": pa.list_(pa.int32()), "entries": pa.list_(pa.binary()), "codes": pa.binary()}))

    kept.mapInArrow(store, f"ids array<{kind}>, widths array<int>, entries array<binary>, codes binary").write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    def sum_up(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
            for chunk in (Chunk(row) for batch in batches for row in batch.to_pylist()):
                nearest, _ = chunk.assign(centroids)
                count += np.bincount(nearest, minlength=k)
                total += chunk.sums(nearest, k)
            yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], names=["cluster", "size", "total"])
        return run

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row in zip(batch.column("ids"), batch.drop_columns("ids").to_pylist()):
                nearest, distance = Chunk(row).assign(centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(nearest, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    for _ in range(rounds if k else 0):
        found = chunks.drop("ids").mapInArrow(sum_up(centroids), "cluster int, size long, total array<long>")
        # One row a cluster reaches the driver.
        sums = found.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(dimensions))).alias("total"))
        for row in sums.where("size > 0").collect():
            centroids[row.cluster] = [x // row.size for x in row.total]
    chunks.mapInArrow(assign, f"id {kind}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    described = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select(F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
