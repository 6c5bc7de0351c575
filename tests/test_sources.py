"""JDBC extraction and publishing, per-batch reports, and state as of a batch."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshop.operators.changes import batch_counts, decode, split_by_op, table_events
from lakeshop.operators.scd import DIMENSIONS, history_rows
from lakeshop.plans import changes, streams
from lakeshop.sources.snapshot import read_table
from lakeshop.streaming import jobs as J
from lakeshop.tables import CUSTOMERS

from .messages import events, frame
from .test_streaming import _split, _stream_of


def test_split_by_op_and_batch_counts(spark):
    msgs = events([("c", None, "A"), ("u", "A", "B"), ("d", "B", None), ("r", None, "C")])
    decoded = decode(frame(spark, msgs), [CUSTOMERS])
    ins, upd, dels = split_by_op(table_events(decoded, CUSTOMERS))
    assert (ins.count(), upd.count(), dels.count()) == (2, 1, 1)
    c = batch_counts(decoded).collect()[0]
    assert (c.messages, c.inserts, c.updates, c.deletes, c.rejects) == (4, 2, 1, 1, 0)
    without_reads = table_events(decoded, CUSTOMERS, snapshot_reads_as_inserts=False)
    assert without_reads.where(F.col("op") == "r").count() == 0


def test_history_processing_time_stamp(spark):
    msgs = events([("c", None, "A"), ("u", "A", "B")])
    decoded = decode(frame(spark, msgs), [CUSTOMERS])
    row = history_rows(decoded, DIMENSIONS["customer"], stamp="processing").collect()[0]
    assert row.change_time.year >= 2025 and row.change_type == "UPDATE"


def test_state_as_of_batch_and_batch_report(spark, sf001, scratch):
    files = _split(spark, sf001, os.path.join(scratch, "in"), 4, "range")
    archive = streams.run_archive(spark, sf001, run_dir=os.path.join(scratch, "arch"),
                                  stream=_stream_of(spark, files))
    last = streams.archive_table(spark, archive).agg(F.max("batch_id")).collect()[0][0]
    assert last == 3
    full = streams.state_as_of_batch(spark, sf001, archive, "Products", last)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(full) == rows(changes.ordered_table(spark, sf001, "products"))
    first = streams.state_as_of_batch(spark, sf001, archive, "Products", 0)
    assert rows(first) != rows(full)

    paths = streams.run_mirror(spark, sf001, "Products", run_dir=os.path.join(scratch, "mirror"),
                               stream=_stream_of(spark, files))
    report = J.batch_report(spark, paths).orderBy("batch_id").collect()
    assert [r.batch_id for r in report] == [0, 1, 2, 3]
    for a, b in zip(report, report[1:]):
        assert b.rows_before == a.rows_after
    assert report[-1].rows_after == changes.ordered_table(spark, sf001, "products").count()
    decoded = changes.decoded_change_events(spark, sf001).where(F.col("source_table") == "Products")
    assert sum(r.messages for r in report) >= decoded.count()


@pytest.mark.parametrize("source", ["Orders"])
def test_mirror_batch_report_query(spark, sf001, source):
    rep = streams.mirror_batch_report(spark, sf001, source).collect()
    assert len(rep) == 1
    r = rep[0]
    assert r.rows_before == read_table(spark, sf001, "shop_orders").count()
    assert r.rows_after == changes.ordered_table(spark, sf001, "shop_orders").count()


def test_history_options(spark):
    msgs = events([("c", None, "A"), ("u", "A", "A"), ("u", "A", "B"), ("d", "B", None)])
    decoded = decode(frame(spark, msgs), [CUSTOMERS])
    dim = DIMENSIONS["customer"]
    plain = history_rows(decoded, dim).orderBy("offset").collect()
    assert [(r.change_type, r.customer_name) for r in plain] == \
        [("UPDATE", "A"), ("UPDATE", "A"), ("DELETE", "B")]
    full = history_rows(decoded, dim, include_inserts=True, skip_unchanged=True).orderBy("offset").collect()
    assert [(r.change_type, r.customer_name) for r in full] == \
        [("INSERT", "A"), ("UPDATE", "A"), ("DELETE", "B")]


def test_change_history_by_batch(spark, sf001, scratch):
    from lakeshop.operators.changes import batch_history
    files = _split(spark, sf001, os.path.join(scratch, "in"), 3, "range")
    archive = streams.run_archive(spark, sf001, run_dir=os.path.join(scratch, "arch"),
                                  stream=_stream_of(spark, files))
    hist = batch_history(streams.archive_table(spark, archive)).orderBy("batch_id").collect()
    assert [r.batch_id for r in hist] == [0, 1, 2]
    decoded = changes.decoded_change_events(spark, sf001)
    assert sum(r.messages for r in hist) == decoded.count()
    ok = decoded.where(F.col("status") == "ok")
    assert sum(r.updates for r in hist) == ok.where(F.col("op") == "u").count()
    assert sum(r.rejects for r in hist) == changes.change_event_rejects(spark, sf001).count()


def test_work_folder_comes_from_the_session(spark):
    from lakeshop.session import new_run_dir, work_dir
    folder = work_dir(spark)
    named = spark.conf.get("spark.checkpoint.dir", None)
    assert folder == (named or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(folder + "/job/") and b.startswith(folder + "/job/")


def test_messages_are_cut_into_parts_by_size(spark):
    from lakeshop.sources.snapshot import spread_by_size
    # 100 made-up messages of 1000 bytes.
    messages = spark.range(100).select(F.repeat(F.lit("x"), 1000).cast("binary").alias("value")).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert spread_by_size(messages).rdd.getNumPartitions() == cores
    assert spread_by_size(messages, part_bytes=5000).rdd.getNumPartitions() == 20
    assert spread_by_size(messages, part_bytes=5000).count() == 100


def test_messages_are_spread_when_few_partitions_hold_them(spark):
    from lakeshop.sources.snapshot import spread_by_size
    # 100 made-up messages in the first of 40 partitions.
    messages = (spark.range(0, 4000, 1, 40).where(F.col("id") < 100)
                .select(F.repeat(F.lit("x"), 1000).cast("binary").alias("value")))
    held = [r["count"] for r in spread_by_size(messages).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 100
    assert max(held) <= 2 * 100 / spark.sparkContext.defaultParallelism
