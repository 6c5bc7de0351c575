"""Reading and writing lake tables under their declared schemas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..tables import Table, table


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"


def conform(df: DataFrame, t: Table, with_evolving: bool = False) -> DataFrame:
    """Select a table's declared columns in order, cast to their declared types.

    Columns the input lacks come back NULL, so an older file still reads
    under a newer declaration.
    """
    present = set(df.columns)
    cols = []
    for f in t.schema(with_evolving).fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               path: str | None = None) -> DataFrame:
    """Scan one lake table under its declared schema (column pruning and filter
    pushdown still reach the scan, since the select only renames and casts)."""
    t = table(name)
    df = spark.read.format(fmt).load(path or table_path(folder, t.name, fmt))
    return conform(df, t)


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table as it is stored, for tables without a declaration."""
    return spark.read.format(fmt).load(table_path(folder, name, fmt))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace a lake table's contents."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly before CPU-heavy per-row work, in parts of a size that
    adaptive execution chooses: a large file written as one row group scans as one task."""
    return df.hint("rebalance")


def spread_by_size(messages: DataFrame, part_bytes: int = 32 << 20) -> DataFrame:
    """Spread messages evenly before they are decoded and cached.

    Adaptive execution leaves the partitions of a cached table as they are, so
    their number follows from the size of the values here: at least one for each
    core, and one for every ``part_bytes``.  Decoded messages take several times that room.
    A scan with as many partitions is dealt out too, as few of them may hold all
    rows: those of a topic that has a file of its own, say.
    """
    size = messages.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    parts = max(messages.sparkSession.sparkContext.defaultParallelism, math.ceil(size / part_bytes))
    return messages.repartition(parts)
