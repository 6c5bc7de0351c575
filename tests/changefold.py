"""A plain-Python model of the change log, used as the brute-force reference.

It decodes messages with ``json`` and ``base64`` and applies changes with
literal loops over events sorted by (ts_ms, offset, partition), independently
of the Spark code under test.
"""

from __future__ import annotations

import base64
import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq

OPS = {"c", "u", "d", "r"}


def snake(name):
    s = re.sub(r"ID$", "Id", name)
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", s).lower()


def money(text):
    if text is None:
        return None
    raw = base64.b64decode(text)
    return decimal.Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-2)


def ts(text):
    if text is None:
        return None
    return dt.datetime.strptime(text.rstrip("Z"), "%Y-%m-%dT%H:%M:%S")


KEYS = {"Customers": "CustomerID", "Sellers": "SellerID", "ProductCategories": "CategoryID",
        "Products": "ProductID", "OrderStatus": "StatusID", "Orders": "OrderID",
        "OrderItems": "OrderItemID", "Reasons": "ReasonID", "Payments": "PaymentID",
        "Reviews": "ReviewID"}
MONEY = {"Price", "Cost", "TotalAmount", "CurrentPrice", "Amount"}


def messages(folder):
    t = pq.read_table(os.path.join(folder, "change_events.parquet")).to_pylist()
    seen = set()
    out = []
    for m in t:
        mid = (m["topic"], m["partition"], m["offset"])
        if mid in seen:
            continue
        seen.add(mid)
        out.append(decode(m))
    return out


def decode(m):
    src = m["topic"].split(".")[-1]
    d = {"topic": m["topic"], "partition": m["partition"], "offset": m["offset"],
         "source_table": src, "broker_time": m["timestamp"], "op": None, "ts_ms": None,
         "entity_key": None, "wrapped": None, "status": None, "before": None, "after": None}
    if m["value"] is None:
        d["status"] = "tombstone"
        return d
    try:
        j = json.loads(m["value"].decode("utf-8"))
        if not isinstance(j, dict):
            raise ValueError
    except ValueError:
        d["status"] = "malformed"
        d["wrapped"] = None
        return d
    d["wrapped"] = "payload" in j and j["payload"] is not None
    env = j["payload"] if d["wrapped"] else j
    d.update(op=env.get("op"), ts_ms=env.get("ts_ms"), before=env.get("before"),
             after=env.get("after"))
    key = KEYS.get(src)
    bk = (d["before"] or {}).get(key) if key else None
    ak = (d["after"] or {}).get(key) if key else None
    d["entity_key"] = bk if d["op"] == "d" else (ak if ak is not None else bk)
    if d["entity_key"] is None:
        d["status"] = "null_key"
    elif d["op"] == "u" and bk != ak:
        d["status"] = "key_change"
    elif d["op"] not in OPS:
        d["status"] = "bad_op"
    else:
        d["status"] = "ok"
    return d


def row_of(image, columns):
    """A typed snapshot-shaped row from an image (fields mapped by snake_case)."""
    by_name = {snake(k): (k, v) for k, v in (image or {}).items()}
    row = {}
    for c in columns:
        if c not in by_name:
            row[c] = None
            continue
        k, v = by_name[c]
        if k in MONEY:
            v = money(v)
        elif k in ("CreatedAt", "UpdatedAt"):
            v = ts(v)
        row[c] = v
    return row


def events_of(msgs, source):
    ev = [m for m in msgs if m["source_table"] == source and m["status"] == "ok"]
    return sorted(ev, key=lambda m: (m["ts_ms"], m["offset"], m["partition"]))


def fold_ordered(start, events, columns):
    """Literal in-order replay: c/r upsert, u replaces an existing row, d deletes."""
    state = dict(start)
    for e in events:
        k = e["entity_key"]
        if e["op"] in ("c", "r"):
            state[k] = row_of(e["after"], columns)
        elif e["op"] == "u":
            if k in state:
                state[k] = row_of(e["after"], columns)
        elif e["op"] == "d":
            state.pop(k, None)
    return state


def fold_latest(start, events, columns):
    state = dict(start)
    for e in events:
        k = e["entity_key"]
        if e["op"] == "d":
            state.pop(k, None)
        else:
            state[k] = row_of(e["after"], columns)
    return state


def fold_phased(start, events, columns):
    ins, upd, dels = {}, {}, set()
    for e in events:
        k = e["entity_key"]
        if e["op"] in ("c", "r"):
            ins[k] = row_of(e["after"], columns)
        elif e["op"] == "u":
            upd[k] = row_of(e["after"], columns)
        elif e["op"] == "d":
            dels.add(k)
    state = dict(start)
    state.update(ins)
    for k, r in upd.items():
        if k in state:
            state[k] = r
    for k in dels:
        state.pop(k, None)
    return state


def snapshot(folder, name, key):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return {r[key]: r for r in rows}


def epoch_ms(instant):
    return int(dt.datetime.fromisoformat(instant.replace("Z", "+00:00")).timestamp() * 1000)


def millis(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
