"""Jobs that use the change log as history: against SQL, and on small hand-worked cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshop.operators import history as H
from lakeshop.operators.changes import decode
from lakeshop.plans import changes, history, history_sql
from lakeshop.tables import SHOP_ORDERS
from .oracle import assert_same


@pytest.mark.parametrize("name", ["sales_with_product_history", "orders_version_diff", "order_lifecycle", "rebuild_tables_from_log", "product_price_history"])
def test_matches_reference_sql(spark, sf0001, name):
    assert_same(getattr(history, name)(spark, sf0001), sf0001, getattr(history_sql, name.upper()))


def test_superseded_rows_by_hand(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    old = spark.createDataFrame([
        (1, "a", at(3, 9), 5, 0), (1, "b", at(3, 12), 7, 0), (1, "c", at(3, 12), 6, 1), (1, "d", at(3, 12), 6, 0), (1, "e", at(8), 9, 0),
        (None, "x", at(9), 1, 0), (2, None, at(5), 2, 0)], "k long, name string, changed timestamp_ntz, o long, p int")
    asked = [(1, at(1), "a"), (1, at(3, 8), "a"), (1, at(3, 9), "d"), (1, at(3, 11), "d"), (1, at(3, 12), "e"), (1, at(7), "e"), (1, at(8), None),
             (2, at(1), None), (3, at(1), None), (None, at(1), None), (1, None, None)]
    rows = spark.createDataFrame([(i, k, t) for i, (k, t, _) in enumerate(asked)], "i int, k long, t timestamp_ntz")
    found = {r.i: r for r in H.superseded_after(rows, old, "k", "t", "changed", ["o", "p"]).collect()}
    assert [found[i].superseded and found[i].superseded.name for i in range(len(asked))] == [n for *_, n in asked]
    assert found[7].superseded is not None  # a superseded row whose name is null is still the row that held


def test_versions_by_number(spark, sf0001):
    diff = lambda a, b: {r.order_id: tuple(r)[1:] for r in history.orders_version_diff(spark, sf0001, a, b).collect()}
    assert diff(40, 40) == {} and diff(9_000, 8_000) == {}
    there, back = diff(0, 50), diff(50, 0)
    swap = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert there and back == {i: (swap[c], b, a, d, e) for i, (c, a, b, e, d) in there.items()}
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(history.table_at_version(spark, sf0001, "Orders", 9_000)) == rows(changes.ordered_table(spark, sf0001, "shop_orders"))
    assert history.table_at_version(spark, sf0001, "Orders", 0).count() == spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()


def test_lifecycle_ignores_message_order_and_copies(spark):
    """Made-up messages of one order: placed, shipped twice, delivered; and one order that the log only deletes."""
    def message(offset, op, ts, before, after):
        image = lambda s: "null" if s is None else f'{{"OrderID":{7 if op != "d" else 8},"StatusID":{s},"CreatedAt":"2025-01-01T00:00:00Z"}}'
        return ("shop.Orders", 0, offset, None, bytearray(f'{{"before":{image(before)},"after":{image(after)},"op":"{op}","ts_ms":{ts}}}'.encode()), None)
    start = 1_735_689_600_000
    log = [message(0, "c", start, None, 1), message(1, "u", start + 10, 1, 2), message(2, "u", start + 20, 2, 2),
           message(3, "u", start + 30, 3, 2), message(4, "u", start + 5_400_000, 2, 3), message(5, "r", start + 1, None, 5), message(6, "d", start, 4, None)]
    ddl = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    for messages in (log, log[::-1] + log):
        rows = {r.order_id: r for r in H.order_lifecycle(decode(spark.createDataFrame(messages, ddl), [SHOP_ORDERS])).collect()}
        assert rows[7].in_transit_at == dt.datetime(2025, 1, 1, 0, 0, 0, 10_000) and rows[7].hours_to_deliver == 1.5
        assert rows[7].cancelled_at is None and rows[8].placed_at == dt.datetime(2025, 1, 1) and rows[8].returned_at is None


def test_rebuilding_twice_gives_the_same_tables(spark, sf0001, scratch):
    rows = lambda: sorted(map(tuple, history.rebuild_tables_from_log(spark, sf0001, scratch).collect()), key=repr)
    # What a table held before goes.
    spark.range(3).write.parquet(os.path.join(scratch, "customers.parquet"))
    assert rows() == rows()
    stored = spark.read.parquet(os.path.join(scratch, "shop_orders.parquet"))
    assert stored.columns == SHOP_ORDERS.column_names + ["last_event_time"] and stored.where(F.col("order_id").isNull()).count() == 0


def test_price_periods_by_hand(spark):
    day = 86_400_000
    # Made up for the test: a price kept over several updates and days, a deletion, and two events at once.
    rows = [(1, "u", day, 0, 5), (1, "u", day + 1, 1, 5), (1, "u", 3 * day, 2, 5), (1, "u", 3 * day + 7, 3, 8), (1, "d", 4 * day, 4, 8), (1, "c", 6 * day, 5, 8),
            (1, "u", 7 * day, 6, 1), (1, "u", 7 * day, 7, 8), (2, "d", day, 0, None), (3, "c", day, 0, None), (None, "c", day, 0, 1)]
    events = spark.createDataFrame([(k, op, at, o, 0, (p,)) for k, op, at, o, p in rows], "key long, op string, ts_ms long, offset long, partition int, image struct<price:int>")
    snapshot = spark.createDataFrame([(1, 5), (2, 9), (4, 3)], "id long, price int")
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    found = sorted(map(tuple, H.value_periods(snapshot, events, "id", ["price"]).collect()), key=lambda r: (r[0], r[2] or at(0)))
    assert found == [(1, 5, None, at(3 * day + 7)), (1, 8, at(3 * day + 7), at(4 * day)), (1, 8, at(6 * day), None),
                     (2, 9, None, at(day)), (3, None, at(day), None), (4, 3, None, None)]
