"""Mirrors that gain columns in mid-stream, against a plain-Python model of the log."""

import os

from lakeshop.operators.changes import RAW_SCHEMA
from lakeshop.plans import schema
from lakeshop.tables import STREAMED_TABLES

from . import changefold as R
from .messages import customer, frame, message


def test_fields_in_use_against_a_plain_fold(spark, sf0001):
    found = {(r.source_table, r.field): tuple(r)[2:] for r in schema.source_schema_changes(spark, sf0001).collect()}
    messages, wanted = R.messages(sf0001), {}
    for source, t in STREAMED_TABLES.items():
        events, start = R.events_of(messages, source), R.snapshot(sf0001, t.name, t.key)
        old = set(next(iter(start.values())))
        images = [(e["ts_ms"], e["before"] if e["op"] == "d" else e["after"]) for e in events]
        fields = {f for _, image in images for f in image}
        rows = R.fold_ordered(start, events, sorted(old | {R.snake(f) for f in fields})).values()
        for f in fields:
            times = [at for at, image in images if f in image]
            filled = sum(r.get(R.snake(f)) is not None for r in rows)
            wanted[source, f] = (R.millis(min(times)), R.millis(max(times)), len(times), R.snake(f) not in old, filled)
    assert found == wanted
    assert any(w[3] for w in wanted.values())


def test_a_column_appears_in_mid_stream_and_after_a_restart(spark, sf0001, scratch):
    # Made up for the test: customers, of whom later ones have a loyalty level, then also a shoe size.
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "schema")
    sizes = {"LoyaltyLevel": "gold", "ShoeSize": None}
    parts = [[message("c", None, customer(900_001, "A"), 1, 1)],
             [message("c", None, customer(900_002, "B") | {"LoyaltyLevel": "gold"}, 2, 2)],
             [message("u", customer(900_001, "A"), customer(900_001, "A") | sizes, 3, 3),
              message("u", customer(900_002, "B"), customer(900_002, "C"), 4, 4), message("c", None, customer(900_002, "B") | {"LoyaltyLevel": "gold"}, 2, 2)]]
    widths = []
    for part in parts:
        frame(spark, part).coalesce(1).write.mode("append").parquet(source)
        report = schema.source_schema_changes(spark, sf0001, root, spark.readStream.schema(RAW_SCHEMA).parquet(source))
        rows = schema.WideningMirrors(spark, sf0001, root).table("Customers")
        widths.append(len(rows.columns))
    assert [w - widths[0] for w in widths] == [0, 1, 2]
    new = {r.customer_id: (r.name, r.loyalty_level, r.shoe_size) for r in rows.where("customer_id > 900000").collect()}
    assert new == {900_001: ("A", "gold", None), 900_002: ("C", None, None)}
    assert rows.where("loyalty_level is null").count() == rows.count() - 1 > 1
    found = {r.field: (r.messages, r.is_new, r.filled_rows) for r in report.collect()}
    assert found["LoyaltyLevel"] == (2, True, 1) and found["ShoeSize"] == (1, True, 0)
    assert found["CustomerID"] == (4, False, rows.count())
