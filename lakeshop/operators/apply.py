"""Applying change events to keyed tables.

Every mode here is a single aggregation by key over the union of the start
table and the events, so it costs one shuffle whatever the number of events,
needs no driver-side loop, and combines a hot key's events map-side (one
product receives a tenth of all messages).

The **change state** of a key is a small record that merges associatively:

* ``last_seq`` / ``last_op`` / ``image``: the key's latest row image and the
  op that produced it, ordered by ``seq = (source, ts_ms, offset, partition)``
  where snapshot rows rank below every event;
* ``cd_seq`` / ``cd_op``: the latest insert (``c`` or ``r``) or delete;
* ``in_start``: whether the key was in the start table.

Merging states is ``max``/``max_by``/``bool_or``, so the result does not
depend on how events are batched, ordered or duplicated.  Two readers turn a
state into rows:

* :func:`read_ordered` replays events in order: the row exists if the last
  insert-or-delete was an insert, or if there was none and the key was in
  the start table; updates of unknown keys are dropped.
* :func:`read_latest` lets the highest sequence win: any non-delete leaves
  its image, so a late update after a delete brings the row back.

Delete markers stay in the stored state and are hidden by the readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .changes import INSERT_OPS

SNAPSHOT_OP = "s"
STATE_COLUMNS = ["key", "last_seq", "last_op", "image", "cd_seq", "cd_op", "in_start"]


def _seq(source: int, ts_ms: Column, offset: Column, partition: Column) -> Column:
    return F.struct(F.lit(source).alias("source"), ts_ms.cast("long").alias("ts_ms"),
                    offset.cast("long").alias("offset"), partition.cast("int").alias("partition"))


def event_states(events: DataFrame) -> DataFrame:
    """One state per event (columns key, op, ts_ms, offset, partition, image)."""
    seq = _seq(1, F.col("ts_ms"), F.col("offset"), F.col("partition"))
    is_cd = F.col("op").isin(*INSERT_OPS, "d")
    return events.select(
        "key", seq.alias("last_seq"), F.col("op").alias("last_op"), "image",
        F.when(is_cd, seq).alias("cd_seq"), F.when(is_cd, F.col("op")).alias("cd_op"),
        F.lit(False).alias("in_start"))


def snapshot_states(snapshot: DataFrame, key: str) -> DataFrame:
    """One state per start-table row; it ranks below every event."""
    cols = snapshot.columns
    null_seq = _seq(0, F.lit(None), F.lit(None), F.lit(None))
    return snapshot.select(
        F.col(key).alias("key"), null_seq.alias("last_seq"), F.lit(SNAPSHOT_OP).alias("last_op"),
        F.struct(*[F.col(c) for c in cols]).alias("image"),
        F.when(F.lit(False), null_seq).alias("cd_seq"), F.lit(None).cast("string").alias("cd_op"),
        F.lit(True).alias("in_start"))


def merge_states(states: DataFrame) -> DataFrame:
    """Combine any number of states per key into one (associative, idempotent)."""
    last = F.max_by(F.struct("last_op", "image"), "last_seq")
    return (states.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.max("last_seq").alias("last_seq"), last.alias("_last"),
                 F.max("cd_seq").alias("cd_seq"), F.max_by("cd_op", "cd_seq").alias("cd_op"),
                 F.bool_or("in_start").alias("in_start"))
            .select("key", "last_seq", F.col("_last.last_op").alias("last_op"),
                    F.col("_last.image").alias("image"), "cd_seq", "cd_op", "in_start")
            .select(*STATE_COLUMNS))


def merge_into(state: DataFrame, batch_states: DataFrame) -> DataFrame:
    """Merge a batch's states into a stored state table.

    Only keys that the batch touches can change, so rows of other keys pass
    through an anti join.  Spark broadcasts the touched keys when they are few,
    and then only the rows to merge are shuffled.  Images may have gained or
    lack columns; these are null where a row has none.
    """
    keys = batch_states.select("key").where(F.col("key").isNotNull()).distinct()
    untouched = state.join(keys, "key", "left_anti")
    changed = merge_states(state.join(keys, "key", "left_semi").unionByName(batch_states, allowMissingColumns=True))
    return untouched.unionByName(changed.select(*state.columns), allowMissingColumns=True)


def change_state(snapshot: DataFrame | None, events: DataFrame, key: str) -> DataFrame:
    """The merged state of a start table and its events."""
    parts = event_states(events)
    if snapshot is not None:
        parts = snapshot_states(snapshot, key).unionByName(parts)
    return merge_states(parts)


def ordered_exists() -> Column:
    return (F.col("cd_op").isin(*INSERT_OPS)
            | (F.col("cd_op").isNull() & F.coalesce(F.col("in_start"), F.lit(False))))


def latest_exists() -> Column:
    return F.col("last_op") != "d"


def read_ordered(state: DataFrame) -> DataFrame:
    """Rows as an in-order replay leaves them."""
    return state.where(ordered_exists()).select("image.*")


def read_latest(state: DataFrame) -> DataFrame:
    """Rows where the change with the highest sequence wins."""
    return state.where(latest_exists()).select("image.*")


def apply_ordered(snapshot: DataFrame | None, events: DataFrame, key: str) -> DataFrame:
    """Replay events in (ts_ms, offset, partition) order on a start table."""
    return read_ordered(change_state(snapshot, events, key))


def apply_latest(snapshot: DataFrame | None, events: DataFrame, key: str) -> DataFrame:
    """Highest sequence wins; deletes leave markers that hide the row."""
    return read_latest(change_state(snapshot, events, key))


def apply_phased(snapshot: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Phase-by-phase batch semantics, as a mirror that applies a batch in
    three statements does: all inserts, then all updates, then all deletes,
    whatever their times.

    Per key the last insert image replaces or inserts the row, then the last
    update image replaces it only if the row exists, then any delete removes
    it - so a delete followed by a re-insert leaves no row.
    """
    seq = _seq(1, F.col("ts_ms"), F.col("offset"), F.col("partition"))
    ev = events.select("key", "op", "image", seq.alias("seq"))
    snap = snapshot.select(F.col(key).alias("key"), F.lit(SNAPSHOT_OP).alias("op"),
                           F.struct(*[F.col(c) for c in snapshot.columns]).alias("image"),
                           _seq(0, F.lit(None), F.lit(None), F.lit(None)).alias("seq"))
    op = F.col("op")
    agg = (snap.unionByName(ev).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by("image", F.when(op == SNAPSHOT_OP, F.col("seq"))).alias("s_img"),
        F.max_by("image", F.when(op.isin(*INSERT_OPS), F.col("seq"))).alias("c_img"),
        F.max_by("image", F.when(op == "u", F.col("seq"))).alias("u_img"),
        F.bool_or(op == SNAPSHOT_OP).alias("has_s"),
        F.bool_or(op.isin(*INSERT_OPS)).alias("has_c"),
        F.bool_or(op == "u").alias("has_u"),
        F.bool_or(op == "d").alias("has_d")))
    exists_after_c = F.col("has_s") | F.col("has_c")
    img = (F.when(F.col("has_u") & exists_after_c, F.col("u_img"))
           .when(F.col("has_c"), F.col("c_img")).otherwise(F.col("s_img")))
    return agg.where(exists_after_c & ~F.col("has_d")).select(img.alias("image")).select("image.*")


# Single-step primitives, for callers that apply one kind of change at a time.

def upsert(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Replace matching rows and insert the rest."""
    return target.join(rows.select(key), key, "left_anti").unionByName(rows)


def update_existing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Replace matching rows; rows for keys absent from the target are dropped."""
    matched = rows.join(target.select(key), key, "left_semi")
    return target.join(matched.select(key), key, "left_anti").unionByName(matched)


def delete_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Hard delete; unknown keys change nothing."""
    return target.join(keys.select(key), key, "left_anti")


def deduplicate_latest(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (a max_by aggregate, combined
    map-side, rather than a window that sorts each key's rows)."""
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    return (df.groupBy(*key).agg(F.max_by(F.struct(*df.columns), ordering).alias("_r"))
            .select("_r.*"))
