"""Streaming jobs over a data folder, run to completion and read back.

Each job reads ``change_events`` as a file stream, drains it with an
``availableNow`` trigger into tables under a fresh folder inside the shared
working folder (``spark.checkpoint.dir``), and returns what it wrote.  The
same functions with another trigger keep the tables up to date continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.scd import DIMENSIONS
from ..session import new_run_dir
from ..sources.change_events import read_change_stream
from ..sources.snapshot import read_table
from ..streaming import jobs as J
from ..streaming.sinks import read_log
from ..tables import STREAMED_TABLES
from .changes import changes_path

_REJECTS_DDL = "topic string, partition int, offset bigint, raw_value string, reason string"


def _stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_change_stream(spark, changes_path(folder), max_files_per_trigger=max_files_per_trigger)


def run_mirror(spark: SparkSession, folder: str, source: str, run_dir: str | None = None,
               stream: DataFrame | None = None) -> J.StreamPaths:
    """Drain one table's change topic into its current-state table."""
    t = STREAMED_TABLES[source]
    paths = J.StreamPaths(run_dir or new_run_dir(spark, f"mirror_{t.name}"))
    q = J.start_mirror(spark, stream if stream is not None else _stream(spark, folder), t, paths,
                       snapshot=read_table(spark, folder, t.name))
    q.awaitTermination()
    return paths


def mirror_result(spark: SparkSession, folder: str, source: str, paths: J.StreamPaths) -> DataFrame:
    t = STREAMED_TABLES[source]
    rows = J.current_rows(spark, paths)
    return rows if rows is not None else read_table(spark, folder, t.name)


def mirror(spark: SparkSession, folder: str, source: str) -> DataFrame:
    paths = run_mirror(spark, folder, source)
    return mirror_result(spark, folder, source, paths)


def mirror_batch_report(spark: SparkSession, folder: str, source: str = "Orders") -> DataFrame:
    """Counts per micro-batch of a mirror stream: messages by op, tombstones,
    rejects, and the table's visible rows before and after each batch.  The
    first batch's rows before are the snapshot's."""
    t = STREAMED_TABLES[source]
    paths = run_mirror(spark, folder, source)
    start = read_table(spark, folder, t.name).select(F.count(F.lit(1))).scalar()
    report = J.batch_report(spark, paths)
    return report.select("batch_id", "messages", "inserts", "updates", "deletes", "tombstones",
                         "rejects", F.coalesce("rows_before", start).alias("rows_before"), "rows_after")


def state_as_of_batch(spark: SparkSession, folder: str, archive: J.StreamPaths, source: str,
                      batch_id: int) -> DataFrame:
    """A table as it stood after an archived micro-batch: the snapshot plus every
    archived message of batches up to ``batch_id``, replayed in event order."""
    from ..operators import apply as M
    from ..operators.changes import archive_messages, decode, for_table, table_events
    t = STREAMED_TABLES[source]
    msgs = archive_messages(archive_table(spark, archive).where(F.col("batch_id") <= batch_id))
    events = table_events(decode(for_table(msgs, t), [t]), t)
    return M.apply_ordered(read_table(spark, folder, t.name), events, t.key)


def mirror_customers(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "Customers")


def mirror_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "Sellers")


def mirror_categories(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "ProductCategories")


def mirror_products(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "Products")


def mirror_order_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "OrderStatus")


def mirror_orders(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "Orders")


def mirror_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "OrderItems")


def mirror_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "Reasons")


def mirror_payments(spark: SparkSession, folder: str) -> DataFrame:
    return mirror(spark, folder, "Payments")


def silver_stream_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One independent current-state stream per warehouse table, each with its
    own checkpoint, run side by side; reports each mirror's row count.  A
    failed table reports no count and does not stop the others."""
    root = new_run_dir(spark, "silver")
    queries, paths = {}, {}
    for source, t in STREAMED_TABLES.items():
        paths[source] = J.StreamPaths(f"{root}/{t.name}")
        try:
            queries[source] = J.start_mirror(spark, _stream(spark, folder), t, paths[source],
                                             snapshot=read_table(spark, folder, t.name))
        except Exception:
            queries[source] = None
    errors = J.await_all({k: q for k, q in queries.items() if q is not None})
    parts = []
    for source in STREAMED_TABLES:
        ok = queries[source] is not None and errors.get(source) is None
        rows = mirror_result(spark, folder, source, paths[source]) if ok else None
        count = rows.select(F.count(F.lit(1)).alias("row_count")) if rows is not None else \
            spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        parts.append(count.select(F.lit(source).alias("source_table"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_scd4(spark: SparkSession, folder: str, dim_name: str, run_dir: str | None = None,
             stream: DataFrame | None = None) -> J.StreamPaths:
    dim = DIMENSIONS[dim_name]
    paths = J.StreamPaths(run_dir or new_run_dir(spark, f"scd4_{dim_name}"))
    start = dim.from_snapshot(read_table(spark, folder, dim.table.name))
    q = J.start_scd4(spark, stream if stream is not None else _stream(spark, folder), dim, paths,
                     start=start)
    q.awaitTermination()
    return paths


def scd4_current_result(spark: SparkSession, folder: str, dim_name: str,
                        paths: J.StreamPaths) -> DataFrame:
    dim = DIMENSIONS[dim_name]
    rows = J.current_rows(spark, paths)
    return rows if rows is not None else dim.from_snapshot(read_table(spark, folder, dim.table.name))


def scd4_current(spark: SparkSession, folder: str, dim_name: str) -> DataFrame:
    return scd4_current_result(spark, folder, dim_name, run_scd4(spark, folder, dim_name))


def scd4_history(spark: SparkSession, folder: str, dim_name: str) -> DataFrame:
    return J.history_table(spark, run_scd4(spark, folder, dim_name), DIMENSIONS[dim_name])


def scd4_customer_current(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_current(spark, folder, "customer")


def scd4_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_history(spark, folder, "customer")


def scd4_seller_current(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_current(spark, folder, "seller")


def scd4_seller_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_history(spark, folder, "seller")


def scd4_category_current(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_current(spark, folder, "category")


def scd4_category_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_history(spark, folder, "category")


def scd4_product_current(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_current(spark, folder, "product")


def scd4_product_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_history(spark, folder, "product")


def scd4_order_status_current(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_current(spark, folder, "order_status")


def scd4_order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return scd4_history(spark, folder, "order_status")


def gold_stream_all_dims(spark: SparkSession, folder: str) -> DataFrame:
    """The five type-4 dimension streams side by side, one checkpoint each;
    reports current and history row counts per dimension."""
    root = new_run_dir(spark, "gold")
    queries, paths = {}, {}
    for name, dim in DIMENSIONS.items():
        paths[name] = J.StreamPaths(f"{root}/{name}")
        start = dim.from_snapshot(read_table(spark, folder, dim.table.name))
        queries[name] = J.start_scd4(spark, _stream(spark, folder), dim, paths[name], start=start)
    errors = J.await_all(queries)
    parts = []
    for name, dim in DIMENSIONS.items():
        if errors.get(name) is not None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("dimension"), F.lit(None).cast("bigint").alias("current_rows"),
                F.lit(None).cast("bigint").alias("history_rows")))
            continue
        cur = scd4_current_result(spark, folder, name, paths[name]).select(F.count(F.lit(1))).scalar()
        hist = J.history_table(spark, paths[name], dim).select(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("dimension"),
                                           cur.alias("current_rows"), hist.alias("history_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_archive(spark: SparkSession, folder: str, run_dir: str | None = None,
                stream: DataFrame | None = None) -> J.StreamPaths:
    paths = J.StreamPaths(run_dir or new_run_dir(spark, "archive"))
    J.start_archive(spark, stream if stream is not None else _stream(spark, folder), paths).awaitTermination()
    return paths


def archive_table(spark: SparkSession, paths: J.StreamPaths) -> DataFrame:
    ddl = ("topic string, partition int, offset bigint, key_text string, value_text string, "
           "broker_time timestamp, ingest_date date, batch_id bigint")
    return read_log(spark, paths.log, ddl).select(
        "topic", "partition", "offset", "key_text", "value_text", "broker_time", "ingest_date",
        F.col("batch_id").cast("bigint").alias("batch_id"))


def change_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    return archive_table(spark, run_archive(spark, folder))


def change_history_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """What each micro-batch of the archive stream stored: messages, valid
    inserts, updates and deletes, rejects, and its broker and event time spans."""
    from ..operators.changes import batch_history
    return batch_history(archive_table(spark, run_archive(spark, folder)))


def run_decoder(spark: SparkSession, folder: str, run_dir: str | None = None,
                stream: DataFrame | None = None) -> J.StreamPaths:
    paths = J.StreamPaths(run_dir or new_run_dir(spark, "decoded"))
    J.start_decoder(spark, stream if stream is not None else _stream(spark, folder), paths).awaitTermination()
    return paths


def decoded_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded once, read as a stream and stored as a log."""
    ddl = ("topic string, partition int, offset bigint, source_table string, op string, "
           "ts_ms bigint, entity_key bigint, wrapped boolean, status string, broker_time timestamp")
    paths = run_decoder(spark, folder)
    return read_log(spark, paths.log, ddl).select(
        "topic", "partition", "offset", "source_table", "op", "ts_ms", "entity_key", "wrapped",
        "status", "broker_time")


def change_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages, written by the decoding stream to their own table."""
    paths = run_decoder(spark, folder)
    return read_log(spark, paths.rejects, _REJECTS_DDL).select(
        "topic", "partition", "offset", "raw_value", "reason")
