"""Change-log jobs against a plain-Python model of the log (tests/changefold.py)."""

import collections

import pytest

from lakeshop.plans import changes, changes_sql, streams
from lakeshop.tables import STREAMED_TABLES

from . import changefold as R
from .oracle import assert_same

TABLES = sorted(STREAMED_TABLES)


def _by_key(rows):
    return {r[0]: r.asDict() for r in rows}


def _assert_states(got_rows, want):
    got = _by_key(got_rows)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from .conftest import data_root
    import os
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def msgs(folder):
    return R.messages(folder)


def test_decoded_statuses(spark, folder, msgs):
    got = changes.decoded_change_events(spark, folder).collect()
    want = {(m["topic"], m["partition"], m["offset"]): m for m in msgs}
    assert len(got) == len(want)
    for r in got:
        m = want[(r.topic, r.partition, r.offset)]
        assert (r.status, r.op, r.ts_ms, r.entity_key, r.wrapped, r.source_table) == \
            (m["status"], m["op"], m["ts_ms"], m["entity_key"], m["wrapped"], m["source_table"])


def test_rejects(spark, folder, msgs):
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in changes.change_event_rejects(spark, folder).collect()}
    want = {(m["topic"], m["partition"], m["offset"]): m["status"] for m in msgs
            if m["source_table"] in STREAMED_TABLES and m["status"] not in ("ok", "tombstone")}
    assert got == want


def test_counts(spark, folder, msgs):
    got = {(r.source_table, r.op): (r.events, r.first_ts_ms, r.last_ts_ms)
           for r in changes.change_event_counts(spark, folder).collect()}
    want = {}
    groups = collections.defaultdict(list)
    for m in msgs:
        groups[(m["source_table"], None)].append(m)
        if m["status"] == "ok":
            groups[(m["source_table"], m["op"])].append(m)
    for k, ms in groups.items():
        ts = [m["ts_ms"] for m in ms if m["ts_ms"] is not None]
        want[k] = (len(ms), min(ts) if ts else None, max(ts) if ts else None)
    assert got == want


def test_deduplicate(spark, folder, msgs):
    import json
    got = {(r.source_table, r.entity_key): r for r in changes.deduplicate_change_events(spark, folder).collect()}
    last = {}
    for m in msgs:
        if m["status"] != "ok":
            continue
        k = (m["source_table"], m["entity_key"])
        if k not in last or (m["ts_ms"], m["offset"], m["partition"]) > \
                (last[k]["ts_ms"], last[k]["offset"], last[k]["partition"]):
            last[k] = m
    assert set(got) == set(last)
    for k, m in last.items():
        r = got[k]
        assert (r.op, r.ts_ms, r.offset, r.partition) == (m["op"], m["ts_ms"], m["offset"], m["partition"])
        image = m["before"] if m["op"] == "d" else m["after"]
        assert json.loads(r.image_json) == image


@pytest.mark.parametrize("source", TABLES)
@pytest.mark.parametrize("mode", ["ordered", "latest", "phased"])
def test_apply_modes(spark, folder, msgs, source, mode):
    t = STREAMED_TABLES[source]
    start = R.snapshot(folder, t.name, t.key)
    events = R.events_of(msgs, source)
    fold = {"ordered": R.fold_ordered, "latest": R.fold_latest, "phased": R.fold_phased}[mode]
    job = {"ordered": changes.ordered_table, "latest": changes.latest_table,
           "phased": changes.phased_table}[mode]
    _assert_states(job(spark, folder, t.name).collect(), fold(start, events, t.column_names))


def test_products_as_of_time(spark, folder, msgs):
    t = STREAMED_TABLES["Products"]
    cut = R.epoch_ms("2025-02-15T00:00:00Z")
    events = [e for e in R.events_of(msgs, "Products") if e["ts_ms"] <= cut]
    want = R.fold_ordered(R.snapshot(folder, t.name, t.key), events, t.column_names)
    _assert_states(changes.products_as_of_time(spark, folder).collect(), want)


def test_products_as_of_ingest(spark, folder, msgs):
    import datetime as dt
    t = STREAMED_TABLES["Products"]
    day = dt.date(2025, 2, 28)
    events = [e for e in R.events_of(msgs, "Products")
              if e["broker_time"].astimezone(dt.timezone.utc).date() <= day]
    want = R.fold_ordered(R.snapshot(folder, t.name, t.key), events, t.column_names)
    _assert_states(changes.products_as_of_ingest(spark, folder).collect(), want)


def test_merge_evolving_products(spark, folder, msgs):
    t = STREAMED_TABLES["Products"]
    cols = t.column_names + ["weight_kg"]
    start = {k: {**v, "weight_kg": None} for k, v in R.snapshot(folder, t.name, t.key).items()}
    want = R.fold_ordered(start, R.events_of(msgs, "Products"), cols)
    _assert_states(changes.merge_evolving_products(spark, folder).collect(), want)


@pytest.mark.parametrize("dim,source,cols", [
    ("customer", "Customers", [("CustomerID", "customer_id"), ("Name", "customer_name")]),
    ("product", "Products", [("ProductID", "product_id"), ("Name", "product_name"),
                             ("CategoryID", "category_id"), ("SellerID", "seller_id")]),
    ("order_status", "OrderStatus", [("StatusID", "status_id"), ("StatusName", "status_name")]),
])
def test_scd4_history(spark, folder, msgs, dim, source, cols):
    got = sorted((tuple(r) for r in changes.scd4_history(spark, folder, dim).collect()), key=repr)
    want = []
    for m in msgs:
        if m["source_table"] == source and m["status"] == "ok" and m["op"] in ("u", "d"):
            b = m["before"]
            want.append(tuple(b.get(s) for s, _ in cols)
                        + ("UPDATE" if m["op"] == "u" else "DELETE", R.millis(m["ts_ms"]),
                           m["partition"], m["offset"]))
    assert got == sorted(want, key=repr)


SQL_JOBS = sorted(n.lower() for n in dir(changes_sql)
                  if n.isupper() and not n.startswith("_") and n != "MESSAGES"
                  and isinstance(getattr(changes_sql, n), str)
                  and getattr(changes_sql, n).lstrip().startswith(("WITH", "SELECT")))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_reference_sql(spark, folder, name):
    """Each change-log job against SQL that decodes and applies the log in DuckDB."""
    job = getattr(streams, name, None) or getattr(changes, name)
    assert_same(job(spark, folder), folder, getattr(changes_sql, name.upper()))
