"""Structured Streaming jobs over change messages.

Every job is ``readStream`` -> (stateless filter) -> ``foreachBatch`` that
writes through the retry-safe sinks in :mod:`lakeshop.streaming.sinks`.
State lives in the written tables, not in the streaming state store, so a
restart from the checkpoint resumes with the next batch and a replayed batch
id rewrites the same folders.  Each micro-batch runs a fixed number of Spark
jobs whatever its size, and never brings rows to the driver.

``trigger`` is ``{"availableNow": True}`` to drain what is there and stop,
or ``{"processingTime": "10 seconds"}`` to keep a table up to date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import instant_utc_date
from ..operators import apply as M
from ..operators.changes import (batch_counts, decode, decoded_view, for_table, rejects,
                                 table_events)
from ..operators.scd import Dimension, dimension_events, history_rows
from ..tables import STREAMED_TABLES, Table
from ..sources.snapshot import spread_by_size
from .sinks import append_once, read_log
from .state import BucketedState

DRAIN = {"availableNow": True}


@dataclass
class StreamPaths:
    """Where one stream keeps its checkpoint and tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"


def run_together(*writes) -> list:
    """Run a micro-batch's independent writes as concurrent Spark jobs and give
    their results; any failure fails the batch, so the stream retries it as a whole."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        return [f.result() for f in [pool.submit(w) for w in writes]]


def merge_batch(state: BucketedState, decoded: DataFrame, t: Table, batch_id: int,
                snapshot: DataFrame | None = None) -> int:
    """Merge one table's events of a micro-batch into its state; returns the table's rows."""
    seed = None if snapshot is None else M.snapshot_states(snapshot, t.key)
    return state.merge(M.event_states(table_events(decoded, t)), batch_id, seed)


def _start(stream: DataFrame, handler, paths: StreamPaths, trigger: dict, name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", paths.checkpoint).trigger(**trigger).start())


def start_mirror(spark: SparkSession, stream: DataFrame, t: Table, paths: StreamPaths,
                 snapshot: DataFrame | None = None, trigger: dict = DRAIN,
                 keep_rejects: bool = True) -> StreamingQuery:
    """Keep a current-state table up to date from its change topic.

    Routing keeps the table's topic only; messages that cannot be applied go
    to the rejects log and the stream continues.  The first batch starts from
    ``snapshot`` (or an empty table); later batches rewrite only the key
    buckets that they touch (see :mod:`lakeshop.streaming.state`).
    """
    state = BucketedState(spark, paths.state)
    src = for_table(stream, t)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = decode(spread_by_size(batch), [t]).persist()
        try:
            writes = [lambda: merge_batch(state, decoded, t, batch_id, snapshot)]
            if keep_rejects:
                writes.append(lambda: append_once(rejects(decoded, with_ingest_date=True), paths.rejects,
                                                  ["topic", "partition", "offset"], "ingest_date", batch_id))
            rows_after = run_together(*writes)[0]
            # One row of counts per batch: its messages by op and the visible rows after it.
            (batch_counts(decoded)
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*",
                     F.lit(rows_after).cast("bigint").alias("rows_after"))
             .coalesce(1).write.mode("overwrite").parquet(f"{paths.metrics}/batch_id={batch_id}"))
        finally:
            decoded.unpersist()

    return _start(src, handle, paths, trigger, f"mirror_{t.name}_{id(paths)}")


def start_mirrors(spark: SparkSession, stream: DataFrame, root: str, snapshots: dict[str, DataFrame] | None = None,
                  trigger: dict = DRAIN, tables: dict[str, Table] = STREAMED_TABLES) -> StreamingQuery:
    """Keep many current-state tables up to date from one stream of all topics.

    Every message is read and parsed once.  Every batch gives each table a
    version with the batch's number, so equal numbers belong together; tables
    without messages keep their files.  ``snapshots`` holds the start rows by
    table name; without it all tables start empty.
    """
    states = {source: BucketedState(spark, f"{root}/{t.name}") for source, t in tables.items()}
    topics = F.substring_index("topic", ".", -1).isin(*tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(spread_by_size(batch), list(tables.values())).persist()
        try:
            found = {r[0] for r in decoded.select("source_table").distinct().collect()}

            def write(source: str) -> None:
                t, state = tables[source], states[source]
                if source in found or state.latest(before=batch_id) is None:
                    merge_batch(state, decoded, t, batch_id, (snapshots or {}).get(t.name))
                else:
                    state.keep(batch_id)

            run_together(*[lambda source=source: write(source) for source in tables])
        finally:
            decoded.unpersist()

    return _start(stream.where(topics), handle, StreamPaths(root), trigger, f"mirrors_{root}")


def batch_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per micro-batch of a mirror: messages by op, rejects, and visible rows
    before and after the batch."""
    from pyspark.sql import Window
    m = read_log(spark, paths.metrics,
                 "batch_id bigint, messages bigint, inserts bigint, updates bigint, deletes bigint, "
                 "tombstones bigint, rejects bigint, rows_after bigint")
    before = F.lag("rows_after").over(Window.orderBy("batch_id"))
    return m.select("batch_id", "messages", "inserts", "updates", "deletes", "tombstones", "rejects",
                    before.alias("rows_before"), "rows_after")


def current_rows(spark: SparkSession, paths: StreamPaths, mode: str = "ordered",
                 version: int | None = None) -> DataFrame | None:
    """The current-state table after a micro-batch, by default the newest;
    delete markers are hidden."""
    st = BucketedState(spark, paths.state).read(version)
    if st is None:
        return None
    return M.read_ordered(st) if mode == "ordered" else M.read_latest(st)


def start_scd4(spark: SparkSession, stream: DataFrame, dim: Dimension, paths: StreamPaths,
               start: DataFrame | None = None, trigger: dict = DRAIN) -> StreamingQuery:
    """Keep a type-4 dimension: current rows by ordered replay and an
    append-only history of before images, both written under the batch id."""
    state = BucketedState(spark, paths.state)
    src = for_table(stream, dim.table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = decode(spread_by_size(batch), [dim.table]).persist()
        try:
            hist = history_rows(decoded, dim).withColumn("change_date", F.to_date("change_time"))
            ev = M.event_states(dimension_events(decoded, dim))
            seed = None if start is None else M.snapshot_states(start, dim.key)
            run_together(
                lambda: append_once(hist, paths.history, ["partition", "offset"], "change_date", batch_id),
                lambda: state.merge(ev, batch_id, seed))
        finally:
            decoded.unpersist()

    return _start(src, handle, paths, trigger, f"scd4_{dim.name}_{id(paths)}")


def history_table(spark: SparkSession, paths: StreamPaths, dim: Dimension) -> DataFrame:
    cols = dim.columns + ["change_type", "change_time", "partition", "offset"]
    ddl = ", ".join([f"{c} {dim.table.column(s).rest_type.simpleString()}" for _, c, s in dim.mapping]
                    + ["change_type string", "change_time timestamp_ntz", "partition int",
                       "offset bigint"])
    return read_log(spark, paths.history, ddl).select(*cols)


def start_archive(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                  trigger: dict = DRAIN) -> StreamingQuery:
    """Keep every raw message once in an append-only log partitioned by UTC ingest date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(
            "topic", "partition", "offset",
            F.col("key").cast("string").alias("key_text"),
            F.col("value").cast("string").alias("value_text"),
            F.col("timestamp").alias("broker_time"),
            instant_utc_date("timestamp").alias("ingest_date"))
        append_once(rows, paths.log, ["topic", "partition", "offset"], "ingest_date", batch_id)

    return _start(stream, handle, paths, trigger, f"archive_{id(paths)}")


def start_decoder(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                  trigger: dict = DRAIN) -> StreamingQuery:
    """Decode every message once into typed fields, and quarantine the ones the
    warehouse cannot apply in a rejects log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = decode(spread_by_size(batch), keys_only=True).persist()
        try:
            view = decoded_view(decoded).withColumn("ingest_date", instant_utc_date("broker_time"))
            run_together(
                lambda: append_once(view, paths.log, ["topic", "partition", "offset"], "ingest_date",
                                    batch_id),
                lambda: append_once(rejects(decoded, with_ingest_date=True), paths.rejects,
                                    ["topic", "partition", "offset"], "ingest_date", batch_id))
        finally:
            decoded.unpersist()

    return _start(stream, handle, paths, trigger, f"decoder_{id(paths)}")


def await_all(queries: dict[str, StreamingQuery]) -> dict[str, Exception | None]:
    """Wait for every query; one failure does not stop the others."""
    errors: dict[str, Exception | None] = {}
    for name, q in queries.items():
        try:
            q.awaitTermination()
            errors[name] = q.exception()
        except Exception as e:
            errors[name] = e
    return errors

