"""Batch jobs over the change log: decoding, quarantine, counts, latest
changes, table states at a point in time, and the apply modes.

Each job takes a session and the folder holding ``change_events`` and the
snapshot tables.  Repeated copies of a message (same topic, partition and
offset) count once; state computations are idempotent under copies, so they
skip that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import millis_to_utc_ntz
from ..operators import apply as M
from ..operators.changes import (MESSAGE_ID, decode, decoded_view, for_table, ingest_date,
                                 rejects, table_events, valid)
from ..operators.scd import DIMENSIONS, dimension_events, history_rows
from ..session import new_run_dir
from ..sources.change_events import read_changes
from ..sources.snapshot import conform, read_table, spread
from ..tables import PRODUCTS, SHOP_ORDERS, STREAMED_TABLES, Table, table


def changes_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/change_events.parquet"


def raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, changes_path(folder))


def distinct_messages(decoded: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; copies are identical, so any one serves."""
    return decoded.dropDuplicates(MESSAGE_ID)


def _decoded(spark: SparkSession, folder: str, t: Table | None = None) -> DataFrame:
    """Decoded messages: one table's with full images, or every table's with
    key-only images (enough for routing, validation and counts)."""
    raw = raw_changes(spark, folder)
    if t is not None:
        return decode(spread(for_table(raw, t)), [t])
    return decode(spread(raw), keys_only=True)


def decoded_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_view(distinct_messages(_decoded(spark, folder)))


def change_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejects(distinct_messages(_decoded(spark, folder)))


def change_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per (source table, op) and all messages per source table."""
    d = distinct_messages(_decoded(spark, folder))
    agg = [F.count(F.lit(1)).alias("events"), F.min("ts_ms").alias("first_ts_ms"),
           F.max("ts_ms").alias("last_ts_ms")]
    by_op = valid(d).groupBy("source_table", "op").agg(*agg)
    all_ = d.groupBy("source_table").agg(*agg).select(
        "source_table", F.lit(None).cast("string").alias("op"), "events", "first_ts_ms", "last_ts_ms")
    return by_op.unionByName(all_)


def change_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and UTC ingest day: counts by op, distinct keys, event-time span."""
    d = valid(distinct_messages(_decoded(spark, folder)))
    op = F.col("op")
    return (d.groupBy("source_table", ingest_date().alias("ingest_date"))
            .agg(F.count_if(op.isin("c", "r")).alias("inserts"),
                 F.count_if(op == "u").alias("updates"),
                 F.count_if(op == "d").alias("deletes"),
                 F.count_distinct("entity_key").alias("distinct_keys"),
                 millis_to_utc_ntz(F.min("ts_ms")).alias("min_event_time"),
                 millis_to_utc_ntz(F.max("ts_ms")).alias("max_event_time")))


def deduplicate_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid change of every (source table, key), with its image as JSON."""
    d = valid(_decoded(spark, folder))
    order = F.struct("ts_ms", "offset", "partition")
    last = (d.groupBy("source_table", "entity_key")
            .agg(F.max_by(F.struct("op", "ts_ms", "partition", "offset", "wrapped", "raw_value"),
                          order).alias("e"))
            .select("source_table", "entity_key", "e.*"))
    wrapped_img = F.when(F.col("op") == "d", F.get_json_object("raw_value", "$.payload.before")) \
        .otherwise(F.get_json_object("raw_value", "$.payload.after"))
    bare_img = F.when(F.col("op") == "d", F.get_json_object("raw_value", "$.before")) \
        .otherwise(F.get_json_object("raw_value", "$.after"))
    return last.select("source_table", "entity_key", "op", "ts_ms", "partition", "offset",
                       F.when(F.col("wrapped"), wrapped_img).otherwise(bare_img).alias("image_json"))


def _events(spark: SparkSession, folder: str, t: Table, with_evolving: bool = False) -> DataFrame:
    return table_events(_decoded(spark, folder, t), t, with_evolving)


def _snapshot(spark: SparkSession, folder: str, t: Table, with_evolving: bool = False) -> DataFrame:
    df = read_table(spark, folder, t.name)
    return conform(df, t, with_evolving) if with_evolving else df


def ordered_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table after replaying its whole log in event order on the snapshot."""
    t = table(name)
    return M.apply_ordered(_snapshot(spark, folder, t), _events(spark, folder, t), t.key)


def latest_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = table(name)
    return M.apply_latest(_snapshot(spark, folder, t), _events(spark, folder, t), t.key)


def phased_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = table(name)
    return M.apply_phased(_snapshot(spark, folder, t), _events(spark, folder, t), t.key)


def stored_latest_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The latest rows of a table, read from a stored state that keeps the
    sequence of every key and the markers of deleted ones."""
    t, path = table(name), new_run_dir(spark, "latest_state")
    M.change_state(_snapshot(spark, folder, t), _events(spark, folder, t), t.key).write.parquet(path)
    return M.read_latest(spark.read.parquet(path))


def latest_state_products(spark: SparkSession, folder: str) -> DataFrame:
    return stored_latest_table(spark, folder, PRODUCTS.name)


def latest_state_orders(spark: SparkSession, folder: str) -> DataFrame:
    return stored_latest_table(spark, folder, SHOP_ORDERS.name)


def phased_apply_customers(spark: SparkSession, folder: str) -> DataFrame:
    return phased_table(spark, folder, "customers")


def phased_apply_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return phased_table(spark, folder, "sellers")


def phased_apply_products(spark: SparkSession, folder: str) -> DataFrame:
    return phased_table(spark, folder, "products")


def merge_evolving_products(spark: SparkSession, folder: str) -> DataFrame:
    """Current products with fields that appear later in the log as new nullable columns."""
    t = PRODUCTS
    return M.apply_ordered(_snapshot(spark, folder, t, True), _events(spark, folder, t, True), t.key)


def _epoch_ms(instant: str) -> int:
    ts = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def products_as_of_time(spark: SparkSession, folder: str,
                        instant: str = "2025-02-15T00:00:00Z") -> DataFrame:
    """Products as of an event-time instant: events with ts_ms at or before it."""
    t = PRODUCTS
    ev = _events(spark, folder, t).where(F.col("ts_ms") <= F.lit(_epoch_ms(instant)))
    return M.apply_ordered(_snapshot(spark, folder, t), ev, t.key)


def products_as_of_ingest(spark: SparkSession, folder: str, day: str = "2025-02-28") -> DataFrame:
    """Products as a reader saw them after an ingest day: messages the broker
    stored on or before that UTC date, applied in event order."""
    t = PRODUCTS
    # The cut-off is an instant on the raw broker timestamp (midnight UTC after
    # the day), so it reaches the scan as a pushed filter and skips row groups.
    cutoff = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    raw = raw_changes(spark, folder).where(F.col("timestamp") < F.lit(cutoff))
    d = decode(spread(for_table(raw, t)), [t])
    return M.apply_ordered(_snapshot(spark, folder, t), table_events(d, t), t.key)


def scd4_current(spark: SparkSession, folder: str, dim_name: str) -> DataFrame:
    dim = DIMENSIONS[dim_name]
    start = dim.from_snapshot(read_table(spark, folder, dim.table.name))
    ev = dimension_events(_decoded(spark, folder, dim.table), dim)
    return M.apply_ordered(start, ev, dim.key)


def scd4_history(spark: SparkSession, folder: str, dim_name: str) -> DataFrame:
    dim = DIMENSIONS[dim_name]
    return history_rows(distinct_messages(_decoded(spark, folder, dim.table)), dim)


def mirror_table_batch(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return ordered_table(spark, folder, STREAMED_TABLES[source].name)
