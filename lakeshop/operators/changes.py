"""Decoding change messages into typed, validated change events.

A message carries ``topic``, ``partition``, ``offset``, ``key``, ``value`` and
``timestamp`` (the broker's append time).  The value is JSON of a change event
- ``before`` and ``after`` row images, ``op`` and ``ts_ms`` - either inside a
``payload`` wrapper or at the top level.  Both shapes are read with one
``from_json`` call under a schema derived from the table declarations; a
value that does not parse under it lands in a corrupt-record field.

Money arrives as base64 of the unscaled integer and timestamps as ISO text;
both are converted to the snapshot types, so an applied change looks exactly
like a snapshot row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..functions.columns import base64_decimal, instant_utc_date, utc_text_to_ntz
from ..tables import MONEY, STREAMED_TABLES, TS, Table, TOPIC_TABLES, union_image_schema

RAW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

OPS = ("c", "u", "d", "r")
INSERT_OPS = ("c", "r")
MESSAGE_ID = ["topic", "partition", "offset"]
_CORRUPT = "_corrupt_value"


def envelope_schema(image: T.StructType) -> T.StructType:
    """Both message shapes in one schema: a ``payload`` wrapper or top-level fields."""
    env = [T.StructField("before", image), T.StructField("after", image),
           T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())]
    return T.StructType([T.StructField("payload", T.StructType(env))] + env
                        + [T.StructField(_CORRUPT, T.StringType())])


def source_table(topic: Column | str = "topic") -> Column:
    """The source table named by the last dotted part of the topic."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(topic, ".", -1)


def _key_of(tables: list[Table], image: str) -> Column:
    """The entity key inside an image, chosen by the message's source table."""
    if len(tables) == 1:
        return F.col(f"{image}.{tables[0].key_source}")
    expr = None
    for t in tables:
        k = F.col(f"{image}.{t.key_source}")
        expr = F.when(F.col("source_table") == t.source, k) if expr is None else \
            expr.when(F.col("source_table") == t.source, k)
    return expr


def key_image_schema(tables: list[Table]) -> T.StructType:
    """An image schema holding only the tables' key fields: enough to validate
    and route messages, and narrow enough to keep the parse in generated code."""
    seen: dict[str, T.StructField] = {}
    for t in tables:
        c = t.columns[0]
        seen[c.source] = T.StructField(c.source, c.json_type, True)
    return T.StructType(list(seen.values()))


def decode(raw: DataFrame, tables: list[Table] | None = None, keys_only: bool = False,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message; keep the message id and add typed envelope fields.

    Output columns: topic, partition, offset, source_table, op, ts_ms,
    entity_key, before_key, after_key, wrapped, status, broker_time, before,
    after (images with source field names and JSON types), raw_value.
    With ``keys_only`` the images hold only the key fields, which is all that
    routing, validation and counting need.  Columns named in ``keep`` are
    carried through unchanged.

    ``status`` is ``ok``, ``tombstone`` (NULL value), ``malformed`` (does not
    parse), ``null_key`` (the image has no key), ``key_change`` (an update
    whose keys differ) or ``bad_op``.  Messages are not deduplicated here.
    """
    tables = tables or list(TOPIC_TABLES.values())
    if keys_only:
        image = key_image_schema(tables)
    else:
        image = union_image_schema(tables) if len(tables) > 1 else tables[0].image_schema()
    text = F.col("value").cast("string")
    # The corrupt field is also set where only a field has another type; such a
    # value still parses, so the text itself decides, and only in these cases.
    broken = (F.col("j").isNull() | ~F.ltrim("raw_value").startswith("{")
              | (F.col(f"j.{_CORRUPT}").isNotNull() & F.try_parse_json("raw_value").isNull()))
    j = F.from_json(text, envelope_schema(image), {"columnNameOfCorruptRecord": _CORRUPT})
    # The parse sits in a one-row generator: filters on fields derived from it
    # (such as status = 'ok') cannot be pushed below a generator, so each value
    # is parsed once instead of once per field the filter reads.
    parsed = raw.select(
        "topic", "partition", "offset", "value", "timestamp", *keep,
        source_table("topic").alias("source_table"), text.alias("raw_value"),
        F.explode(F.array(j)).alias("j"))
    wrapped = F.col("j.payload").isNotNull()
    env = F.when(wrapped, F.col("j.payload")).otherwise(
        F.struct(F.col("j.before").alias("before"), F.col("j.after").alias("after"),
                 F.col("j.op").alias("op"), F.col("j.ts_ms").alias("ts_ms")))
    d = parsed.select(
        "topic", "partition", "offset", *keep, "source_table", "raw_value", "value",
        F.col("timestamp").alias("broker_time"),
        F.when(F.col("value").isNotNull(), wrapped).alias("wrapped"),
        broken.alias("broken"), env.alias("env"))
    d = d.withColumn("env", F.when(~F.col("broken"), F.col("env")))
    d = d.select("*", F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
                 F.col("env.before").alias("before"), F.col("env.after").alias("after")).drop("env")
    d = d.withColumn("before_key", _key_of(tables, "before")) \
         .withColumn("after_key", _key_of(tables, "after"))
    key = F.when(F.col("op") == "d", F.col("before_key")).otherwise(
        F.coalesce("after_key", "before_key"))
    # Malformed: not JSON, cut off, or not an object.  A field of the wrong type
    # reads as NULL instead, so the result does not depend on how many image
    # fields the schema declares.
    status = (F.when(F.col("value").isNull(), "tombstone")
              .when(F.col("broken"), "malformed")
              .when(F.col("entity_key").isNull(), "null_key")
              .when((F.col("op") == "u") & ~F.col("before_key").eqNullSafe(F.col("after_key")),
                    "key_change")
              .when(~F.col("op").isin(*OPS) | F.col("op").isNull(), "bad_op")
              .otherwise("ok"))
    known = [t.source for t in tables]
    return (d.withColumn("entity_key", F.when(F.col("source_table").isin(*known), key))
             .withColumn("status", status)
             .withColumn("wrapped", F.when(F.col("status") != "malformed", F.col("wrapped")))
             .drop("broken", "value"))


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "ok")


def typed_image(t: Table, image: str, with_evolving: bool = False) -> Column:
    """A row image converted to the snapshot's column names and types."""
    cols = t.columns + (t.evolving if with_evolving else ())
    fields = []
    for c in cols:
        v = F.col(f"{image}.{c.source}")
        if c.kind == MONEY:
            v = base64_decimal(v)
        elif c.kind == TS:
            v = utc_text_to_ntz(v)
        fields.append(v.cast(c.rest_type).alias(c.name))
    return F.struct(*fields)


def table_events(decoded: DataFrame, t: Table, with_evolving: bool = False,
                 snapshot_reads_as_inserts: bool = True, keep: tuple = ()) -> DataFrame:
    """Valid events of one table: key, op, ts_ms, partition, offset and the typed
    image of the row (the after image, or the before image for a delete), and
    the columns in ``keep``.

    Snapshot reads (``r``) count as inserts; with ``snapshot_reads_as_inserts``
    off they are dropped, for start tables that already hold the snapshot.
    """
    ev = valid(decoded.where(F.col("source_table") == t.source))
    if not snapshot_reads_as_inserts:
        ev = ev.where(F.col("op") != "r")
    img = F.when(F.col("op") == "d", typed_image(t, "before", with_evolving)).otherwise(
        typed_image(t, "after", with_evolving))
    return ev.select(F.col("entity_key").alias("key"), "op", "ts_ms", "partition", "offset",
                     img.alias("image"), *keep)


def for_table(raw: DataFrame, t: Table) -> DataFrame:
    """Messages of one table's topic, filtered before the JSON parse."""
    return raw.where(F.col("topic").endswith("." + t.source))


def decoded_view(decoded: DataFrame) -> DataFrame:
    """The public columns of decoded messages."""
    return decoded.select("topic", "partition", "offset", "source_table", "op", "ts_ms",
                          "entity_key", "wrapped", "status", "broker_time")


def rejects(decoded: DataFrame, with_ingest_date: bool = False) -> DataFrame:
    """Messages of the warehouse tables that cannot be applied, with the reason.
    Tombstones are ignored and topics of other tables are skipped."""
    bad = decoded.where(F.col("source_table").isin(*STREAMED_TABLES.keys())
                        & ~F.col("status").isin("ok", "tombstone"))
    extra = [ingest_date().alias("ingest_date")] if with_ingest_date else []
    return bad.select("topic", "partition", "offset", "raw_value", F.col("status").alias("reason"),
                      *extra)


def ingest_date(col: str = "broker_time") -> Column:
    """UTC date on which the broker stored the message."""
    return instant_utc_date(col)


def split_by_op(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert rows, update rows and delete keys of table events; other ops are dropped."""
    inserts = events.where(F.col("op").isin(*INSERT_OPS)).select("key", "image.*")
    updates = events.where(F.col("op") == "u").select("key", "image.*")
    deletes = events.where(F.col("op") == "d").select("key")
    return inserts, updates, deletes


def batch_counts(decoded: DataFrame) -> DataFrame:
    """One row of counts for a batch of decoded messages, in a single aggregate."""
    status, op = F.col("status"), F.col("op")
    ok = status == "ok"
    return decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok & op.isin(*INSERT_OPS)).alias("inserts"),
        F.count_if(ok & (op == "u")).alias("updates"),
        F.count_if(ok & (op == "d")).alias("deletes"),
        F.count_if(status == "tombstone").alias("tombstones"),
        F.count_if(~status.isin("ok", "tombstone")).alias("rejects"))


def archive_messages(archive: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages from the append-only archive, back in the broker's columns."""
    return archive.select("topic", "partition", "offset", F.col("key_text").cast("binary").alias("key"),
                          F.col("value_text").cast("binary").alias("value"),
                          F.col("broker_time").alias("timestamp"), *keep)


def batch_history(archive: DataFrame) -> DataFrame:
    """What each stored micro-batch brought: per batch id, its messages, valid
    inserts, updates and deletes, rejects of the warehouse tables, and the broker
    and event time spans."""
    from ..functions.columns import millis_to_utc_ntz
    decoded = decode(archive_messages(archive, keep=("batch_id",)), keys_only=True, keep=("batch_id",))
    status, op = F.col("status"), F.col("op")
    ok = status == "ok"
    return decoded.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok & op.isin(*INSERT_OPS)).alias("inserts"),
        F.count_if(ok & (op == "u")).alias("updates"),
        F.count_if(ok & (op == "d")).alias("deletes"),
        F.count_if(F.col("source_table").isin(*STREAMED_TABLES) & ~status.isin("ok", "tombstone")).alias("rejects"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
        millis_to_utc_ntz(F.min(F.when(ok, F.col("ts_ms")))).alias("first_event_time"),
        millis_to_utc_ntz(F.max(F.when(ok, F.col("ts_ms")))).alias("last_event_time"))
