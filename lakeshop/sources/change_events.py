"""Change-message sources: a batch scan, a file stream, or a Kafka subscription.

All three produce the same columns (:data:`RAW_SCHEMA`): topic, partition,
offset, key, value and the broker timestamp.  Files hold messages as a
broker delivers them, so the same decoding serves every source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import RAW_SCHEMA


def read_changes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of stored change messages."""
    return spark.read.schema(RAW_SCHEMA).format(fmt).load(path)


def read_change_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None,
                       options: dict | None = None) -> DataFrame:
    """A file stream of change messages under a declared schema.

    ``path`` may be a folder that receives new files or a single file; a
    single file is read through its folder with a name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str] | None = None,
                      pattern: str | None = None, starting_offsets: str = "latest",
                      options: dict | None = None) -> DataFrame:
    """Subscribe to change topics; lost offsets are tolerated.  Needs the Kafka
    connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in RAW_SCHEMA.fields])


def topic_name(prefix: str, source: str) -> str:
    """The change topic of a source table, e.g. ``shopcdc.store.Orders``."""
    return f"{prefix}.{source}"


def read_table_topic(spark: SparkSession, bootstrap_servers: str, prefix: str, source: str,
                     starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to one table's topic only, so each per-table stream reads its
    own messages rather than the whole topic set."""
    return read_kafka_stream(spark, bootstrap_servers, topics=[topic_name(prefix, source)],
                             starting_offsets=starting_offsets, options=options)
