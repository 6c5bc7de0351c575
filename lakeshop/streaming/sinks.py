"""Retry-safe Parquet logs for micro-batches.

Plain Parquet has no transactions, so every write is keyed by the micro-batch
id and a replayed batch rewrites exactly what it wrote before.
:func:`append_once` adds rows of an append-only log partitioned by a date and
the batch id.  Rows whose id an earlier batch already stored are dropped with
an anti-join that touches only the date partitions the batch itself has (copies
of a message share its date), then the batch's own partitions are overwritten.
Keyed tables are in :mod:`lakeshop.streaming.state`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH_COL = "batch_id"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in its form."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def append_once(rows: DataFrame, root: str, id_cols: list[str], date_col: str,
                batch_id: int, part_rows: int = 250_000) -> None:
    """Append a batch's rows to a log partitioned by ``date_col`` and batch id,
    keeping each id once across batches and replays.

    A task sorts and writes about ``part_rows`` rows at most, however large the batch.
    """
    spark = rows.sparkSession
    # Copies of an id share its date, so deduplicating on (date, id) keeps each
    # id once; range partitioning on the same columns gives each task a run of
    # dates, so a task writes few files, and splits a hot date by id.
    keys = [date_col, *id_cols]
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("first"), F.max(date_col).alias("last")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size.rows / part_rows))
    fresh = rows.repartitionByRange(parts, *keys).dropDuplicates(keys)
    if path_exists(spark, root):
        # A declared schema: earlier batches may have left no files. The dates of
        # this batch limit the scan to the partitions that can hold its ids.
        stored = rows.select(*id_cols, date_col).withColumn(BATCH_COL, F.lit(0).cast("long")).schema
        near = F.col(date_col).isNull() | F.col(date_col).between(F.lit(size.first), F.lit(size.last))
        prior = spark.read.schema(stored).parquet(root).where((F.col(BATCH_COL) < batch_id) & near)
        prior = prior.select(*(F.col(c).alias(f"stored_{c}") for c in keys))
        same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in keys]
        fresh = fresh.join(prior, same, "left_anti")
    (fresh.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col, BATCH_COL).parquet(root))


def read_log(spark: SparkSession, root: str, schema_ddl: str | None = None) -> DataFrame:
    """Read an append-once log; an absent log reads as empty when a schema is given."""
    if not path_exists(spark, root):
        if schema_ddl is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema_ddl)
    return (spark.read.schema(schema_ddl) if schema_ddl else spark.read).parquet(root)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows in place of earlier ones and give them as stored.

    What several later steps read is then computed once, and their plans stay
    small.  Unlike those of a cached table, its tasks fit its size.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
