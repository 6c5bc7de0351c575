"""Looking at changed rows over time: the row that held at an instant, two
versions of a table side by side, and the statuses that an order went through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import millis_to_utc_ntz, utc_text_to_ntz
from .apply import SNAPSHOT_OP
from .changes import INSERT_OPS, valid

# Order statuses and the column that says when an order entered them.
STATUS_TIMES = {2: "in_transit_at", 3: "delivered_at", 4: "returned_at", 5: "cancelled_at"}


def superseded_after(rows: DataFrame, history: DataFrame, key: str, at: str, changed: str,
                     order: list[str]) -> DataFrame:
    """Add column ``superseded``: the first ``history`` row of the same key that
    was superseded after the row's time, as a struct; null if there is none.

    ``history`` holds superseded rows with the time of their change in
    ``changed``; of rows changed at the same time the one with the lowest
    ``order`` counts.  Rows with a null key or time get null.

    A key may hold a large share of all rows, so nothing is sorted by key
    alone.  Rows meet the history of their own day in one window per key and
    day; where that day has no later change, the next day's first change is
    taken from a table with one row per key and day.
    """
    day = lambda c: F.col(c).cast("date")
    old = history.where(F.col(key).isNotNull() & F.col(changed).isNotNull()).select(
        F.col(key).alias("_key"), day(changed).alias("_day"), F.col(changed).alias("_at"),
        F.struct(*order).alias("_order"), F.struct(*history.columns).alias("_old"))
    asked = rows.select(F.col(key).alias("_key"), day(at).alias("_day"), F.col(at).alias("_at"),
                        F.struct(*rows.columns).alias("_row"))

    # Latest first, and rows before changes of the same instant, so that only later changes come before a row.
    both = asked.withColumn("_asked", F.lit(True)).unionByName(old.withColumn("_asked", F.lit(False)), True)
    same_day = (Window.partitionBy("_key", "_day")
                .orderBy(F.desc("_at"), F.desc("_asked"), F.desc("_order"))
                .rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn("_found", F.last("_old", True).over(same_day)).where("_asked")

    firsts = old.groupBy("_key", "_day").agg(F.min_by("_old", F.struct("_at", "_order")).alias("_first"))
    days = (asked.select("_key", "_day").where("_key is not null and _day is not null").distinct()
            .join(firsts, ["_key", "_day"], "full"))
    later = Window.partitionBy("_key").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    next_day = days.select("_key", "_day", F.last("_first", True).over(later).alias("_next")).where("_next is not null")
    return (found.join(next_day, ["_key", "_day"], "left")
            .select("_row.*", F.when(F.col("_at").isNotNull() & F.col("_key").isNotNull(),
                                     F.coalesce("_found", "_next")).alias("superseded")))


def table_versions(snapshot: DataFrame, events: DataFrame, key: str, versions: dict[str, Column]) -> DataFrame:
    """Several versions of a table side by side, from one pass over its events.

    ``versions`` gives, for each name, the condition for events that belong to
    the version; all start from ``snapshot``.  Columns: the key, and for each
    version the key's row after an ordered replay, null if it has none.
    """
    event = F.struct(F.lit(1).alias("source"), "ts_ms", "offset", "partition")
    none = [F.lit(None).cast(t).alias(n) for n, t in (("ts_ms", "long"), ("offset", "long"), ("partition", "int"))]
    changed = events.select("key", "op", "image", event.alias("seq"), *(c.alias(f"in_{n}") for n, c in versions.items()))
    start = snapshot.select(F.col(key).alias("key"), F.lit(SNAPSHOT_OP).alias("op"), F.struct(*snapshot.columns).alias("image"),
                            F.struct(F.lit(0).alias("source"), *none).alias("seq"), *(F.lit(True).alias(f"in_{n}") for n in versions))
    op, found = F.col("op"), []
    for n in versions:
        at = F.when(F.col(f"in_{n}"), F.col("seq"))
        found += [F.max_by("image", at).alias(f"image_{n}"),
                  F.max_by("op", F.when(op != "u", at)).alias(f"op_{n}")]
    # The last insert, delete or snapshot row decides whether the key has a row.
    exists = {n: F.col(f"op_{n}").isin(SNAPSHOT_OP, *INSERT_OPS) for n in versions}
    merged = start.unionByName(changed).where(F.col("key").isNotNull()).groupBy("key").agg(*found)
    return merged.select(F.col("key").alias(key), *(F.when(exists[n], F.col(f"image_{n}")).alias(n) for n in versions))


def version_diff(versions: DataFrame, key: str, old: str, new: str, columns: list[str]) -> DataFrame:
    """Keys whose row differs between two versions of :func:`table_versions`:
    inserted, deleted or changed, with the old and new values of some columns."""
    change = (F.when(F.col(old).isNull(), "inserted").when(F.col(new).isNull(), "deleted").otherwise("changed"))
    values = [F.col(f"{v}.{c}").alias(f"{prefix}_{c}") for c in columns for prefix, v in (("old", old), ("new", new))]
    return versions.where(~F.col(old).eqNullSafe(F.col(new))).select(key, change.alias("change"), *values)


def order_lifecycle(decoded: DataFrame) -> DataFrame:
    """When each order was placed and first entered its later statuses.

    ``decoded`` holds messages of the orders topic, in any order and with any
    copies.  An order enters a status when it is inserted with it, or when an
    update changes the status to it.
    """
    op, before, after = F.col("op"), F.col("before.StatusID"), F.col("after.StatusID")
    entered = (op == "c") | ((op == "u") & ~before.eqNullSafe(after))
    created = F.when(op == "d", F.col("before.CreatedAt")).otherwise(F.col("after.CreatedAt"))
    times = [F.min(F.when(entered & (after == s), F.col("ts_ms"))).alias(name) for s, name in STATUS_TIMES.items()]
    last = F.max_by(created, F.struct("ts_ms", "offset", "partition")).alias("created")
    orders = valid(decoded).groupBy(F.col("entity_key").alias("order_id")).agg(last, *times)
    # With its zone, the text is an instant, whatever the session's time zone.
    placed = F.unix_micros(F.concat(F.regexp_replace("created", "Z$", ""), F.lit("Z")).try_cast("timestamp"))
    return orders.select("order_id", utc_text_to_ntz("created").alias("placed_at"),
                         *(millis_to_utc_ntz(name).alias(name) for name in STATUS_TIMES.values()),
                         ((F.col("delivered_at") * 1000 - placed) / 3_600_000_000).alias("hours_to_deliver"))


def beside(rows: DataFrame, key: str, at: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add column ``name``: the value (never null) of the row before, or after, by time ``at`` among those of the same key.

    ``at`` holds epoch milliseconds, different ones within a key.  A key may hold
    a large share of all rows, so they are sorted by key and day; across days
    they meet in a table with one row per key and day.
    """
    nearest, order = (F.min_by, F.desc) if later else (F.max_by, F.asc)
    dated = rows.withColumn("_day", F.floor(F.col(at) / 86_400_000)).withColumn("_value", value)
    days = dated.groupBy(key, "_day").agg(nearest("_value", at).alias("_edge"))
    other_day = F.lag("_edge").over(Window.partitionBy(key).orderBy(order("_day")))
    days = days.select(key, "_day", other_day.alias("_other_day"))
    same_day = F.lag("_value").over(Window.partitionBy(key, "_day").orderBy(order(at)))
    return (dated.withColumn("_same_day", same_day).join(days, [key, "_day"])
            .select(*rows.columns, F.coalesce("_same_day", "_other_day").alias(name)))


def value_periods(snapshot: DataFrame, events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The longest periods in which all of ``columns`` stay the same for a key.

    Every insert or update sets them, a delete ends them, and the snapshot holds
    until a key's first event.  Of events at the same time the last one counts.
    ``valid_from`` is null for a period that began with the snapshot,
    ``valid_to`` for one that still holds.
    """
    start = F.lit(-1 << 60)
    state = lambda prefix, alive: F.struct(alive.alias("alive"), *(F.when(alive, F.col(f"{prefix}{c}")).alias(c) for c in columns))
    first = snapshot.select(F.col(key).alias("key"), start.alias("at"), F.lit(0).cast("long").alias("offset"), F.lit(0).alias("partition"),
                            state("", F.lit(True)).alias("state"))
    then = events.select("key", F.col("ts_ms").alias("at"), "offset", "partition", state("image.", F.col("op") != "d").alias("state"))
    states = (first.unionByName(then).where(F.col("key").isNotNull()).groupBy("key", "at")
              .agg(F.max_by("state", F.struct("offset", "partition")).alias("state")))
    changes = beside(states, "key", "at", F.col("state"), "before").where(~F.col("state").eqNullSafe(F.col("before")))
    periods = beside(changes, "key", "at", F.col("at"), "next", later=True).where("state.alive")
    return periods.select(F.col("key").alias(key), *(F.col(f"state.{c}") for c in columns),
                          millis_to_utc_ntz(F.when(F.col("at") != start, F.col("at"))).alias("valid_from"),
                          millis_to_utc_ntz("next").alias("valid_to"))
