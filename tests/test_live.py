"""The warehouse kept current from a stream: new files, stops and restarts."""

import os
import threading

from pyspark.sql import functions as F

from lakeshop.operators.changes import RAW_SCHEMA
from lakeshop.plans import batch, changes, history_sql
from lakeshop.plans.live import LiveWarehouse, live_warehouse_refresh
from lakeshop.tables import STREAMED_TABLES

from .oracle import assert_same


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_live_refresh_matches_reference_sql(spark, sf0001):
    assert_same(live_warehouse_refresh(spark, sf0001), sf0001, history_sql.LIVE_WAREHOUSE_REFRESH)


def test_messages_that_arrive_while_it_runs_and_after_a_restart(spark, sf0001, scratch):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf0001}/change_events.parquet")
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "live")
    deliver = lambda part: raw.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(source)
    warehouse = lambda: LiveWarehouse(spark, sf0001, root, spark.readStream.schema(RAW_SCHEMA).parquet(source))

    deliver(0)
    live = warehouse()
    live.start("1 second")
    live.catch_up()
    first = live.version()
    deliver(1)
    live.catch_up()
    live.stop()
    assert live.version() > first

    deliver(2)
    live, stopped = warehouse(), threading.Event()
    worker = threading.Thread(target=live.run, args=(stopped, "1 second", 1))
    worker.start()
    while live.query is None:
        stopped.wait(0.1)
    live.catch_up()
    stopped.set()
    worker.join()

    mirrored = live.tables()
    for t in STREAMED_TABLES.values():
        assert _rows(mirrored[t.name]) == _rows(changes.ordered_table(spark, sf0001, t.name)), t.name
    star = batch.build_star({t.name: changes.ordered_table(spark, sf0001, t.name) for t in STREAMED_TABLES.values()})
    assert set(os.listdir(f"{root}/star")) == set(batch.STAR_TABLES) == set(star)
    for name in ("dim_date", "fact_sales", "fact_order_reason"):
        assert _rows(spark.read.parquet(f"{root}/star/{name}")) == _rows(star[name]), name


def test_without_messages_the_star_is_that_of_the_snapshot(spark, sf0001, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    stream = spark.readStream.schema(RAW_SCHEMA).parquet(os.path.join(scratch, "in"))
    live = LiveWarehouse(spark, sf0001, os.path.join(scratch, "live"), stream)
    assert live.refresh()["dim_product"] == spark.read.parquet(f"{sf0001}/products.parquet").count()
    assert LiveWarehouse(spark, sf0001, os.path.join(scratch, "empty"), stream, from_log=True).refresh()["fact_sales"] == 0
