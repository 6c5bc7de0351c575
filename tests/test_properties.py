"""Randomized logs: every apply mode equals its plain fold, and merged batch
states equal the one-batch result under any cut, order or duplication."""

import random

import pytest

from lakeshop.operators import apply as M
from lakeshop.operators.changes import decode, table_events
from lakeshop.tables import CUSTOMERS

from . import changefold as R
from .messages import customer, frame, message

COLS = CUSTOMERS.column_names


def _random_log(seed: int, n: int = 40, keys: int = 4):
    """A made-up log over a few keys with shared timestamps and every op."""
    rnd = random.Random(seed)
    msgs = []
    for i in range(n):
        k = rnd.choice([1, 1, 1] + list(range(2, keys + 1)))   # key 1 is hot
        op = rnd.choice(["c", "u", "u", "d", "r"])
        ts = rnd.randint(1, n // 3)                              # many ties
        before = customer(k, f"b{i}") if op in ("u", "d") else None
        after = customer(k, f"a{i}") if op != "d" else None
        msgs.append(message(op, before, after, ts_ms=ts, offset=i, partition=rnd.randint(0, 2)))
    start = {k: R.row_of(customer(k, f"s{k}"), COLS) for k in range(1, keys + 1) if rnd.random() < 0.5}
    return msgs, start


def _snapshot(spark, start):
    rows = [tuple(r[c] for c in COLS) for r in start.values()]
    return spark.createDataFrame(rows, CUSTOMERS.schema())


def _fold_events(msgs):
    decoded = [R.decode({"topic": m[0], "partition": m[1], "offset": m[2], "value": m[4],
                         "timestamp": m[5]}) for m in msgs]
    return sorted((d for d in decoded if d["status"] == "ok"),
                  key=lambda d: (d["ts_ms"], d["offset"], d["partition"]))


def _as_dict(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("seed", range(6))
def test_modes_equal_their_folds(spark, seed):
    msgs, start = _random_log(seed)
    ev = table_events(decode(frame(spark, msgs), [CUSTOMERS]), CUSTOMERS)
    snap = _snapshot(spark, start)
    folded = _fold_events(msgs)
    assert _as_dict(M.apply_ordered(snap, ev, "customer_id")) == R.fold_ordered(start, folded, COLS)
    assert _as_dict(M.apply_latest(snap, ev, "customer_id")) == R.fold_latest(start, folded, COLS)
    assert _as_dict(M.apply_phased(snap, ev, "customer_id")) == R.fold_phased(start, folded, COLS)


@pytest.mark.parametrize("seed", range(4))
def test_merged_batches_equal_one_batch(spark, seed):
    msgs, start = _random_log(100 + seed)
    rnd = random.Random(seed)
    delivered = msgs + rnd.sample(msgs, len(msgs) // 4)     # redelivered copies
    rnd.shuffle(delivered)                                    # late and out of order
    cuts = sorted(rnd.sample(range(1, len(delivered)), 3))
    batches = [delivered[a:b] for a, b in zip([0] + cuts, cuts + [len(delivered)])]
    state = M.snapshot_states(_snapshot(spark, start), "customer_id")
    for batch in batches:
        ev = table_events(decode(frame(spark, batch), [CUSTOMERS]), CUSTOMERS)
        state = M.merge_states(state.unionByName(M.event_states(ev)))
    folded = _fold_events(msgs)
    assert _as_dict(M.read_ordered(state)) == R.fold_ordered(start, folded, COLS)
    assert _as_dict(M.read_latest(state)) == R.fold_latest(start, folded, COLS)
