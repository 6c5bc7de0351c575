"""Mirrors that follow the source's schema.

When a field appears in the stream that a table lacks, its mirror gains a column
from that batch on; rows stored earlier read as NULL there.  A log of the fields
of every message tells when each field was in use.

A new field whose type the table declaration knows (its evolving columns) gets
that type; any other is kept as text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import instant_utc_date, millis_to_utc_ntz
from ..operators import apply as M
from ..operators.changes import decode, table_events, valid
from ..session import new_run_dir
from ..sources.snapshot import read_raw, read_table, spread_by_size
from ..streaming.jobs import DRAIN, StreamPaths, run_together
from ..streaming.sinks import append_once, read_log
from ..streaming.state import BucketedState
from ..tables import STREAMED_TABLES, Table, snake_case
from .batch import _per_table, _report
from .streams import _stream

FIELD_LOG = "topic string, partition int, offset long, source_table string, ts_ms long, fields array<string>"


def column_of(field: str) -> str:
    """The column of a field of any spelling."""
    return re.sub(r"\W", "_", snake_case(field))


def with_image_text(decoded: DataFrame) -> DataFrame:
    """Valid events of the mirrored tables with their row image as JSON in ``image_text``:
    the after image, or the before image for a delete."""
    side = lambda path: F.when(F.col("op") == "d", F.get_json_object("raw_value", f"{path}.before")).otherwise(
        F.get_json_object("raw_value", f"{path}.after"))
    events = valid(decoded).where(F.col("source_table").isin(*STREAMED_TABLES))
    return events.withColumn("image_text", F.when(F.col("wrapped"), side("$.payload")).otherwise(side("$")))


def new_columns(t: Table, fields: list[str]) -> list[Column]:
    """A column for each of a batch's fields that the table doesn't declare."""
    typed, found = {c.name: c for c in t.evolving}, {}
    for field in sorted(fields):
        name = column_of(field)
        if name not in t.column_names:
            found.setdefault(name, []).append(field)
    deleted, out = F.col("op") == "d", []
    for name, spellings in found.items():
        if name in typed:
            source = typed[name].source
            value = F.when(deleted, F.col(f"before.{source}")).otherwise(F.col(f"after.{source}")).cast(typed[name].rest_type)
        else:
            value = F.coalesce(*(F.get_json_object("image_text", f"$['{f}']") for f in spellings))
        out.append(value.alias(name))
    return out


def widened_events(events: DataFrame, t: Table, fields: list[str]) -> DataFrame:
    """A table's events with images that also hold its new fields."""
    more = new_columns(t, fields)
    if not more:
        return table_events(events, t)
    names = [f.name for f in events.select(*more).schema]
    wide = table_events(events.withColumn("more", F.struct(*more)), t, keep=("more",))
    image = F.struct(*(F.col(f"image.{c}") for c in t.column_names), *(F.col(f"more.`{c}`") for c in names))
    return wide.withColumn("image", image).drop("more")


class WideningMirrors:
    """The nine mirrored tables and the log of fields, under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark, self.folder, self.paths = spark, folder, StreamPaths(root)
        self.states = {s: BucketedState(spark, f"{root}/mirrors/{t.name}") for s, t in STREAMED_TABLES.items()}

    def start(self, stream: DataFrame, trigger: dict = DRAIN) -> StreamingQuery:
        """Take up messages; goes on where an earlier query with the same root stopped."""
        return (stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", self.paths.checkpoint)
                .trigger(**trigger).start())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; a replay leaves the same result."""
        events = with_image_text(decode(spread_by_size(batch), list(STREAMED_TABLES.values()))).persist()
        try:
            named = events.withColumn("fields", F.json_object_keys("image_text"))
            # Names of tables and fields reach the driver, never values.
            pairs = named.select("source_table", F.explode("fields").alias("field")).distinct().collect()
            log = named.select("topic", "partition", "offset", "source_table", "ts_ms", "fields",
                               instant_utc_date("broker_time").alias("ingest_date"))

            def merge(source: str) -> None:
                t, state = STREAMED_TABLES[source], self.states[source]
                if state.latest(before=batch_id) is None:
                    seed = M.snapshot_states(read_table(self.spark, self.folder, t.name), t.key)
                else:
                    seed = None
                fields = [p.field for p in pairs if p.source_table == source]
                state.merge(M.event_states(widened_events(events, t, fields)), batch_id, seed)

            run_together(lambda: append_once(log, self.paths.log, ["topic", "partition", "offset"], "ingest_date", batch_id),
                         *[lambda s=s: merge(s) for s in STREAMED_TABLES])
        finally:
            events.unpersist()

    def table(self, source: str) -> DataFrame:
        """The current rows of a table, with every column that it has gained."""
        stored = self.states[source].read()
        return read_table(self.spark, self.folder, STREAMED_TABLES[source].name) if stored is None else M.read_ordered(stored)

    def report(self) -> DataFrame:
        """Per table and field: when it was in use, whether the snapshot lacks it, and the rows that have it now."""
        log = read_log(self.spark, self.paths.log, FIELD_LOG)
        seen = log.select("source_table", "ts_ms", F.explode(F.array_distinct("fields")).alias("field")).groupBy("source_table", "field").agg(
            millis_to_utc_ntz(F.min("ts_ms")).alias("first_seen"), millis_to_utc_ntz(F.max("ts_ms")).alias("last_seen"), F.count("*").alias("messages"))
        pairs = seen.select("source_table", "field").collect()

        def describe(source: str) -> list[tuple]:
            fields = [p.field for p in pairs if p.source_table == source]
            if not fields:
                return []
            old, rows = set(read_raw(self.spark, self.folder, STREAMED_TABLES[source].name).columns), self.table(source)
            filled = rows.agg(*(F.count(f"`{c}`").alias(c) for c in rows.columns)).first().asDict()
            return [(source, f, column_of(f) not in old, filled.get(column_of(f), 0)) for f in fields]

        described = _report(self.spark, [row for rows in _per_table(describe, STREAMED_TABLES) for row in rows],
                            "source_table string, field string, is_new boolean, filled_rows long")
        return seen.join(F.broadcast(described), ["source_table", "field"])


def source_schema_changes(spark: SparkSession, folder: str, root: str | None = None,
                          stream: DataFrame | None = None) -> DataFrame:
    """Mirror the nine tables while following their schema, and report when each field was in use."""
    mirrors = WideningMirrors(spark, folder, root or new_run_dir(spark, "schema"))
    mirrors.start(_stream(spark, folder) if stream is None else stream).awaitTermination()
    return mirrors.report()
