"""Keyed state tables in hashed key buckets, with numbered versions.

A micro-batch rewrites only the buckets that hold its keys:

    data/version=N/bucket=B/   the rows of bucket B as batch N left them
    versions/N.json            for every bucket, the batch that wrote it last
                               and its visible rows; and the table's columns

A version's small file is written last and names everything that belongs to
it, so readers look at one file, whatever the number of batches, and every
version can still be read by its number.  Batch N starts from the newest
version below N.  A replay of N therefore sees the same input and rewrites
the same files.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..operators import apply as M
from .sinks import file_system

BUCKETS = 16


class BucketedState:
    """The change states of a table's keys (see :mod:`lakeshop.operators.apply`).

    ``buckets`` counts when the table is first written; size it so that a
    bucket takes about a gigabyte.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def versions(self) -> list[int]:
        fs, path = file_system(self.spark, f"{self.root}/versions")
        if not fs.exists(path):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(path)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def latest(self, before: int | None = None) -> int | None:
        return max((v for v in self.versions() if before is None or v < before), default=None)

    def _version(self, version: int) -> dict:
        fs, path = file_system(self.spark, f"{self.root}/versions/{version}.json")
        stream = fs.open(path)
        try:
            found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        # Versions written by earlier releases list only their buckets.
        return found if isinstance(found, dict) else {"buckets": found, "schema": None}

    def contents(self, version: int) -> dict[int, tuple[int | None, int]]:
        """For every bucket, the batch that wrote it last (none if it is empty) and its visible rows."""
        return {b: tuple(x) for b, x in enumerate(self._version(version)["buckets"])}

    def _publish(self, version: int, held: dict[int, tuple[int | None, int]], schema: dict | None) -> None:
        fs, path = file_system(self.spark, f"{self.root}/versions/{version}.json")
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(json.dumps({"buckets": [held[b] for b in sorted(held)], "schema": schema}).encode()))
        finally:
            stream.close()

    def rows(self, version: int | None) -> int:
        """Visible rows of a version; 0 before the first one."""
        return 0 if version is None else sum(n for _, n in self.contents(version).values())

    def read(self, version: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The states of a version, by default the newest; of some buckets only, if asked.
        None where nothing is stored.  Columns that later versions gained are null in older rows."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        found = self._version(version)
        held, schema = found["buckets"], found["schema"]
        paths = [f"{self.root}/data/version={held[b][0]}/bucket={b}"
                 for b in (range(len(held)) if only is None else only) if held[b][0] is not None]
        if not paths:
            return None
        reader = self.spark.read
        return (reader.schema(T.StructType.fromJson(schema)) if schema else reader.option("mergeSchema", "true")).parquet(*paths)

    def keep(self, version: int) -> None:
        """Give the newest contents below ``version`` this number as well."""
        base = self.latest(before=version)
        self._publish(version, self.contents(base), self._version(base)["schema"])

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")

    def merge(self, changes: DataFrame, version: int, seed: DataFrame | None = None) -> int:
        """Merge a batch's states as ``version``; returns the table's visible rows.

        ``changes`` is read twice.  The first batch starts from ``seed``, or
        from nothing.
        """
        base, changes = self.latest(before=version), changes.where(F.col("key").isNotNull())
        if base is None:
            held = {b: (None, 0) for b in range(self.buckets)}
            merged = M.merge_states(changes if seed is None else seed.unionByName(changes, True))
        else:
            held = self.contents(base)
            # One small number a bucket reaches the driver, never a key.
            touched = [r[0] for r in changes.select(self.bucket(len(held))).distinct().collect()]
            if not touched:
                self.keep(version)
                return self.rows(version)
            stored = self.read(base, touched)
            if stored is None:
                known = self._version(base)["schema"]
                stored = self.spark.createDataFrame([], T.StructType.fromJson(known)) if known else None
            merged = M.merge_states(changes) if stored is None else M.merge_into(stored, changes)
        path = f"{self.root}/data/version={version}"
        (merged.withColumn("bucket", self.bucket(len(held))).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        written = self.spark.read.schema("cd_op string, in_start boolean, bucket int").parquet(path)
        counts = written.groupBy("bucket").agg(F.count_if(M.ordered_exists()).alias("n")).collect()
        self._publish(version, held | {r.bucket: (version, r.n) for r in counts}, merged.schema.jsonValue())
        return self.rows(version)
