"""Streams: results independent of batch cuts, restarts that resume, replays that
change nothing."""

import os
import shutil

import pytest
from pyspark.sql import Window, functions as F

from lakeshop.operators.changes import RAW_SCHEMA
from lakeshop.operators.scd import DIMENSIONS
from lakeshop.plans import changes, streams
from lakeshop.streaming import jobs as J
from lakeshop.operators import apply as M
from lakeshop.streaming.sinks import append_once, write_and_read
from lakeshop.streaming.state import BucketedState


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split(spark, folder, out, parts, by):
    """Write the change log as several files: by offset range, or interleaved."""
    raw = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(folder, "change_events.parquet"))
    if by == "range":
        bucket = F.ntile(parts).over(Window.orderBy("timestamp", "offset", "partition"))
        raw = raw.withColumn("_b", bucket - 1)
    else:
        raw = raw.withColumn("_b", F.col("offset") % parts)
    for b in range(parts):
        raw.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(out, f"part={b:03d}"))
    return out


def _stream_of(spark, paths_glob_root):
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(paths_glob_root))


@pytest.mark.parametrize("by", ["range", "interleaved"])
@pytest.mark.parametrize("source,table", [("Products", "products"), ("Customers", "customers")])
def test_mirror_ignores_batch_cuts(spark, sf001, scratch, by, source, table):
    files = _split(spark, sf001, os.path.join(scratch, "in"), 4, by)
    paths = streams.run_mirror(spark, sf001, source, run_dir=os.path.join(scratch, "run"),
                               stream=_stream_of(spark, files))
    assert BucketedState(spark, paths.state).latest() is not None
    got = streams.mirror_result(spark, sf001, source, paths)
    assert _rows(got) == _rows(changes.ordered_table(spark, sf001, table))


def test_restart_resumes_without_loss_or_repeats(spark, sf001, scratch):
    files = _split(spark, sf001, os.path.join(scratch, "all"), 4, "interleaved")
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    for b in (0, 1):
        shutil.copytree(os.path.join(files, f"part={b:03d}"), os.path.join(live, f"part={b:03d}"))
    run = os.path.join(scratch, "run")
    streams.run_mirror(spark, sf001, "Products", run_dir=run, stream=_stream_of(spark, live))
    streams.run_archive(spark, sf001, run_dir=os.path.join(scratch, "arch"), stream=_stream_of(spark, live))
    for b in (2, 3):
        shutil.copytree(os.path.join(files, f"part={b:03d}"), os.path.join(live, f"part={b:03d}"))
    paths = streams.run_mirror(spark, sf001, "Products", run_dir=run, stream=_stream_of(spark, live))
    got = streams.mirror_result(spark, sf001, "Products", paths)
    assert _rows(got) == _rows(changes.ordered_table(spark, sf001, "products"))
    arch = streams.archive_table(spark, streams.run_archive(
        spark, sf001, run_dir=os.path.join(scratch, "arch"), stream=_stream_of(spark, live)))
    distinct = changes.raw_changes(spark, sf001).select("topic", "partition", "offset").distinct().count()
    assert arch.count() == distinct
    assert arch.select("topic", "partition", "offset").distinct().count() == distinct
    assert arch.select("batch_id").distinct().count() >= 2


def test_replayed_batch_writes_nothing_twice(spark, scratch):
    rows = spark.createDataFrame([("t", 0, i, i % 2) for i in range(10)],
                                 "topic string, partition int, offset long, day int") \
        .withColumn("d", F.date_add(F.lit("2025-01-01").cast("date"), F.col("day"))).drop("day")
    root = os.path.join(scratch, "log")
    append_once(rows, root, ["topic", "partition", "offset"], "d", 0)
    append_once(rows.where(F.col("offset") > 4), root, ["topic", "partition", "offset"], "d", 1)
    append_once(rows.where(F.col("offset") > 4), root, ["topic", "partition", "offset"], "d", 1)
    stored = spark.read.parquet(root)
    assert stored.count() == 10
    assert stored.where(F.col("batch_id") == 1).count() == 0


def test_a_task_writes_no_more_of_a_log_for_a_larger_batch(spark, scratch):
    # Made-up rows of two days, each delivered twice.
    rows = (spark.range(0, 8000, 1, 4).select((F.col("id") % 4000).alias("id"))
            .withColumn("day", F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 2).cast("int"))))
    append_once(rows, f"{scratch}/log", ["id"], "day", 0, part_rows=200)
    held = [r["count"] for r in spark.read.parquet(f"{scratch}/log").groupBy(F.input_file_name()).count().collect()]
    assert sum(held) == 4000
    assert max(held) <= 300


def _changes(spark, rows):
    """Change states of made-up events (key, op, time, value)."""
    events = spark.createDataFrame(rows, "key long, op string, ts_ms long, v long")
    return M.event_states(events.select("key", "op", "ts_ms", F.lit(0).alias("partition"), F.col("ts_ms").alias("offset"),
                                        F.struct("key", "v").alias("image")))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    state = BucketedState(spark, os.path.join(scratch, "state"), buckets=8)
    assert state.read() is None and state.latest() is None
    assert state.merge(_changes(spark, [(k, "c", 1, 0) for k in range(200)]), 0) == 200
    before = state.contents(0)
    assert state.merge(_changes(spark, [(5, "u", 2, 9), (7, "d", 2, 0)]), 4) == 199
    after = state.contents(4)
    moved = {b for b in before if before[b][0] != after[b][0]}
    assert 1 <= len(moved) <= 2 and all(after[b][0] == 4 for b in moved)
    assert {d for d in os.listdir(os.path.join(scratch, "state", "data", "version=4")) if d.startswith("bucket")} == {f"bucket={b}" for b in moved}
    # A replay of the batch, and a batch without keys, change nothing.
    assert state.merge(_changes(spark, [(5, "u", 2, 9), (7, "d", 2, 0)]), 4) == 199
    assert state.merge(_changes(spark, [(None, "u", 3, 9)]), 5) == 199
    now = {r.key: r.v for r in M.read_ordered(state.read()).collect()}
    assert now == {k: 9 if k == 5 else 0 for k in range(200) if k != 7}
    # Every version stays readable by its number.
    assert {r.key: r.v for r in M.read_ordered(state.read(0)).collect()} == dict.fromkeys(range(200), 0)


def test_scd4_history_has_no_copies_across_batches(spark, sf001, scratch):
    # The same file delivered twice: every message arrives again in a later batch.
    files = _split(spark, sf001, os.path.join(scratch, "in"), 2, "range")
    raw = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(files, "part=000"))
    raw.coalesce(1).write.parquet(os.path.join(files, "part=002"))
    paths = streams.run_scd4(spark, sf001, "product", run_dir=os.path.join(scratch, "run"),
                             stream=_stream_of(spark, files))
    hist = J.history_table(spark, paths, DIMENSIONS["product"])
    assert _rows(hist) == _rows(changes.scd4_history(spark, sf001, "product"))
    cur = streams.scd4_current_result(spark, sf001, "product", paths)
    assert _rows(cur) == _rows(changes.scd4_current(spark, sf001, "product"))


def test_merging_batch_by_batch_gives_the_replayed_table(spark, sf001, scratch):
    from lakeshop.sources.snapshot import read_table
    from lakeshop.tables import STREAMED_TABLES
    files = _split(spark, sf001, os.path.join(scratch, "in"), 3, "interleaved")
    t = STREAMED_TABLES["Orders"]
    paths = J.StreamPaths(os.path.join(scratch, "run"))
    J.start_mirror(spark, _stream_of(spark, files), t, paths, snapshot=read_table(spark, sf001, t.name)).awaitTermination()
    assert _rows(J.current_rows(spark, paths)) == _rows(changes.ordered_table(spark, sf001, "shop_orders"))


def test_reading_a_version_starts_no_job(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    state = BucketedState(spark, scratch)
    state.merge(M.snapshot_states(rows, "id"), 0)
    spark.sparkContext.setJobGroup("read a version", "")
    try:
        found = M.read_ordered(state.read())
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("read a version")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in found.collect()} == {(1, "a"), (2, "b")}


def test_stored_rows_are_read_in_parts_that_fit_their_size(spark, scratch):
    keys = spark.range(0, 100, 1, 4).select((F.col("id") % 50).alias("id")).distinct()
    stored = write_and_read(keys, f"{scratch}/keys")
    assert stored.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stored.count() == 50
