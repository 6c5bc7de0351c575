"""Builders for small, made-up change messages used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from lakeshop.operators.changes import RAW_SCHEMA

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def customer(key, name, email="x@example.test"):
    """A made-up Customers row image."""
    return {"CustomerID": key, "Name": name, "Email": email, "PhoneNumber": "0900000000",
            "CreatedAt": "2024-01-01T00:00:00Z", "UpdatedAt": "2024-01-01T00:00:00Z"}


def message(op, before=None, after=None, ts_ms=1, offset=0, partition=0, source="Customers",
            wrapped=True, raw=None):
    """One broker message; ``raw`` overrides the JSON value (e.g. cut-off text)."""
    env = {"before": before, "after": after, "op": op, "ts_ms": ts_ms}
    value = raw if raw is not None else json.dumps({"payload": env} if wrapped else env)
    return (f"shopcdc.store.{source}", partition, offset, b"{}",
            None if value is None else value.encode("utf-8"),
            BASE + dt.timedelta(milliseconds=ts_ms))


def frame(spark, msgs):
    return spark.createDataFrame(msgs, RAW_SCHEMA)


def events(ops, key=1, start_offset=0):
    """Messages for one key from a compact list such as [("c", None, "A"), ("u", "A", "B")]."""
    out = []
    for i, (op, b, a) in enumerate(ops):
        out.append(message(op, customer(key, b) if b else None, customer(key, a) if a else None,
                           ts_ms=10 * (i + 1), offset=start_offset + i))
    return out
