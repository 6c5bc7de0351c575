"""Jobs that use the change log as history: sales with the product as it was,
differences between versions of a table, the life of every order, and tables
rebuilt from the log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import instant_utc_date, millis_to_utc_ntz, money
from ..operators import apply as M
from ..operators import history as H
from ..operators.changes import decode, for_table, table_events
from ..session import new_run_dir
from ..sources.snapshot import read_table, spread
from ..tables import PRODUCTS, SHOP_ORDERS, STREAMED_TABLES, Table
from .batch import _per_table
from .changes import ordered_table, raw_changes, scd4_current, scd4_history


def sales_with_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Paid order lines with the product's name, category and seller at the time of the order.

    A later rename or change of category leaves earlier sales as they were.
    Lines of deleted products stay.
    """
    orders = ordered_table(spark, folder, "shop_orders").select("order_id", F.col("created_at").alias("ordered_at"))
    paid = ordered_table(spark, folder, "payments").select("order_id").distinct()
    items = ordered_table(spark, folder, "order_items").select(
        "order_item_id", "order_id", "product_id", money(F.col("quantity") * F.col("current_price")).alias("revenue"))
    lines = items.join(orders, "order_id").join(paid, "order_id", "left_semi")
    held = H.superseded_after(lines, scd4_history(spark, folder, "product"), "product_id", "ordered_at",
                              "change_time", ["offset", "partition"])
    names = ["product_name", "category_id", "seller_id"]
    current = scd4_current(spark, folder, "product").select("product_id", F.struct(*names).alias("current"))
    then = F.when(F.col("superseded").isNotNull(), F.struct(*(F.col(f"superseded.{n}").alias(n) for n in names))).otherwise(F.col("current"))
    return (held.join(current, "product_id", "left").withColumn("then", then)
            .select("order_item_id", "order_id", "product_id", "ordered_at", "then.*", "revenue"))


def version_days(spark: SparkSession, folder: str) -> list:
    """The UTC days with messages, in order: the n-th one makes version n of every table."""
    days = raw_changes(spark, folder).select(instant_utc_date("timestamp").alias("day")).distinct()
    return [r.day for r in days.orderBy("day").collect()]


def _dated_events(spark: SparkSession, folder: str, t: Table) -> DataFrame:
    decoded = decode(spread(for_table(raw_changes(spark, folder), t)), [t])
    return table_events(decoded, t, keep=(instant_utc_date("broker_time").alias("day"),))


def _until(days: list, version: int):
    """The condition for events of a version; a number above the last one means the last."""
    if version < 0:
        raise ValueError("versions count from 0")
    return F.lit(False) if version == 0 or not days else F.col("day") <= F.lit(days[min(version, len(days)) - 1])


def table_at_version(spark: SparkSession, folder: str, source: str, version: int) -> DataFrame:
    """A whole table as of a version number; version 0 is the snapshot."""
    t = STREAMED_TABLES[source]
    events = _dated_events(spark, folder, t).where(_until(version_days(spark, folder), version))
    return M.apply_ordered(read_table(spark, folder, t.name), events, t.key)


def orders_version_diff(spark: SparkSession, folder: str, from_version: int = 30, to_version: int = 60) -> DataFrame:
    """Orders inserted, deleted or changed between two versions of the orders table."""
    days, t = version_days(spark, folder), SHOP_ORDERS
    both = H.table_versions(read_table(spark, folder, t.name), _dated_events(spark, folder, t), t.key,
                            {"a": _until(days, from_version), "b": _until(days, to_version)})
    return H.version_diff(both, t.key, "a", "b", ["status_id", "total_amount"])


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """When each order was placed, shipped, delivered, returned or cancelled, by the change log."""
    return H.order_lifecycle(decode(spread(for_table(raw_changes(spark, folder), SHOP_ORDERS)), [SHOP_ORDERS]))


def rebuild_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Rebuild every mirrored table in ``out`` from the change log alone.

    What a table held before is replaced once, when all of the log has been
    applied.  The last event of a key wins.  Tables have their full columns and
    last_event_time.
    """
    def rebuild(source: str) -> None:
        t = STREAMED_TABLES[source]
        events = table_events(decode(spread(for_table(raw_changes(spark, folder), t)), [t]), t)
        state = M.change_state(None, events, t.key).where(M.latest_exists())
        rows = state.select("image.*", millis_to_utc_ntz("last_seq.ts_ms").alias("last_event_time"))
        rows.write.mode("overwrite").parquet(f"{out}/{t.name}.parquet")

    _per_table(rebuild, STREAMED_TABLES)


def rebuild_tables_from_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the nine mirrored tables from the log alone, and list the rows that they hold."""
    out = out or new_run_dir(spark, "rebuilt")
    rebuild_tables(spark, folder, out)
    parts = [spark.read.parquet(f"{out}/{t.name}.parquet").select(
        F.lit(source).alias("source_table"), F.col(t.key).alias("entity_key"), "created_at", "updated_at", "last_event_time")
        for source, t in STREAMED_TABLES.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which price and cost each product had, and from when to when."""
    events = table_events(decode(spread(for_table(raw_changes(spark, folder), PRODUCTS)), [PRODUCTS]), PRODUCTS)
    return H.value_periods(read_table(spark, folder, PRODUCTS.name), events, PRODUCTS.key, ["price", "cost"])
