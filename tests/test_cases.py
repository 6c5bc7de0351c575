"""Hand-written cases for the change semantics, the pricing rules, dates and CSV."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from lakeshop.functions.columns import base64_decimal, date_key
from lakeshop.operators import apply as M
from lakeshop.operators import star as S
from lakeshop.operators.analytics import return_rate
from lakeshop.operators.changes import decode, rejects, table_events
from lakeshop.operators.scd import DIMENSIONS, history_rows
from lakeshop.sources.landing import parse_records, read_csv, write_csv
from lakeshop.tables import CUSTOMERS, LANDING_TABLES

from .messages import customer, events, frame, message



def _start(spark, names):
    rows = [(1, n, "x@example.test", "0900000000", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))
            for n in names]
    return spark.createDataFrame(rows, CUSTOMERS.schema())


def _names(df):
    return sorted(r.name for r in df.collect())


# (case, start rows, events, phased, ordered, latest, history) - letters are names.
CASES = [
    ("full life", [], [("c", None, "A"), ("u", "A", "B"), ("d", "B", None)], [], [], [],
     [("UPDATE", "A"), ("DELETE", "B")]),
    ("single insert", [], [("c", None, "A")], ["A"], ["A"], ["A"], []),
    ("insert over a row", ["A"], [("c", None, "B")], ["B"], ["B"], ["B"], []),
    ("re-insert", ["A"], [("d", "A", None), ("c", None, "B")], [], ["B"], ["B"], [("DELETE", "A")]),
    ("two updates", ["A"], [("u", "A", "B"), ("u", "B", "C")], ["C"], ["C"], ["C"],
     [("UPDATE", "A"), ("UPDATE", "B")]),
    ("unknown key", [], [("u", "A", "B")], [], [], ["B"], [("UPDATE", "A")]),
    ("update after delete", ["A"], [("d", "A", None), ("u", "A", "B")], [], [], ["B"],
     [("DELETE", "A"), ("UPDATE", "A")]),
    ("delete of unknown key", [], [("d", "A", None)], [], [], [], [("DELETE", "A")]),
    ("nothing tracked changes", ["A"], [("u", "A", "A")], ["A"], ["A"], ["A"], [("UPDATE", "A")]),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_apply_modes_and_history(spark, case):
    _, start, ops, phased, ordered, latest, history = case
    decoded = decode(frame(spark, events(ops)), [CUSTOMERS])
    ev = table_events(decoded, CUSTOMERS)
    snap = _start(spark, start)
    assert _names(M.apply_phased(snap, ev, "customer_id")) == sorted(phased)
    assert _names(M.apply_ordered(snap, ev, "customer_id")) == sorted(ordered)
    assert _names(M.apply_latest(snap, ev, "customer_id")) == sorted(latest)
    hist = history_rows(decoded, DIMENSIONS["customer"]).orderBy("change_time").collect()
    assert [(h.change_type, h.customer_name) for h in hist] == history


def test_update_to_null_stays_null(spark):
    before, after = customer(1, "A"), customer(1, "A")
    after["Email"] = None
    ev = table_events(decode(frame(spark, [message("u", before, after)]), [CUSTOMERS]), CUSTOMERS)
    row = M.apply_ordered(_start(spark, ["A"]), ev, "customer_id").collect()[0]
    assert row.email is None


def test_shared_timestamp_higher_offset_wins(spark):
    msgs = [message("u", customer(1, "A"), customer(1, "B"), ts_ms=5, offset=7),
            message("u", customer(1, "A"), customer(1, "C"), ts_ms=5, offset=3)]
    ev = table_events(decode(frame(spark, msgs), [CUSTOMERS]), CUSTOMERS)
    assert _names(M.apply_ordered(_start(spark, ["A"]), ev, "customer_id")) == ["B"]


def test_state_merge_ignores_batching_order_and_copies(spark):
    """Merging per-batch states gives the one-batch result for any cut, order or copy."""
    msgs = events([("c", None, "A"), ("u", "A", "B"), ("d", "B", None), ("u", "B", "C"),
                   ("c", None, "D"), ("u", "D", "E")])
    whole = M.change_state(_start(spark, []), table_events(
        decode(frame(spark, msgs), [CUSTOMERS]), CUSTOMERS), "customer_id")
    late_first = [msgs[4], msgs[1], msgs[1], msgs[5]], [msgs[0], msgs[3], msgs[2]]
    state = M.snapshot_states(_start(spark, []), "customer_id")
    for batch in late_first:
        ev = M.event_states(table_events(decode(frame(spark, batch), [CUSTOMERS]), CUSTOMERS))
        state = M.merge_states(state.unionByName(ev))
    for reader in (M.read_ordered, M.read_latest):
        assert _names(reader(state)) == _names(reader(whole))


def test_wrapped_and_bare_messages_give_the_same_row(spark):
    a = message("c", None, customer(1, "A"), wrapped=True)
    b = message("c", None, customer(1, "A"), wrapped=False, offset=1)
    rows = table_events(decode(frame(spark, [a, b]), [CUSTOMERS]), CUSTOMERS).collect()
    assert rows[0].image == rows[1].image


def test_rejects_leave_the_table_unchanged(spark):
    # Made-up bad messages: cut-off JSON, a null key, a key-changing update, an unknown op.
    bad = [message("c", raw='{"payload":{"before":null,"after":{"CustomerID":3,"Na', offset=1),
           message("c", None, customer(None, "N"), offset=2),
           message("u", customer(1, "A"), customer(2, "A"), offset=3),
           message("x", None, customer(1, "Z"), offset=4),
           message("d", raw=None, offset=5)]
    bad[-1] = bad[-1][:4] + (None,) + bad[-1][5:]
    decoded = decode(frame(spark, bad), [CUSTOMERS])
    reasons = {r.offset: r.reason for r in rejects(decoded).collect()}
    assert reasons == {1: "malformed", 2: "null_key", 3: "key_change", 4: "bad_op"}
    ev = table_events(decoded, CUSTOMERS)
    assert _names(M.apply_ordered(_start(spark, ["A"]), ev, "customer_id")) == ["A"]


def test_base64_decimals(spark):
    df = spark.createDataFrame([("AeA=",), ("AIA=",), ("/w==",), ("not base64!",)], "s string")
    got = [r[0] for r in df.select(base64_decimal("s", 2)).collect()]
    assert got == [decimal.Decimal("4.80"), decimal.Decimal("1.28"), decimal.Decimal("-0.01"), None]
    got0 = [r[0] for r in df.select(base64_decimal("s", 0)).collect()]
    assert got0[:3] == [480, 128, -1]


def _shop(spark, payments):
    items = spark.createDataFrame([(1, 10, 100, 2, decimal.Decimal("11.00"), None, None)],
                                  "order_item_id long, order_id long, product_id long, quantity int, "
                                  "current_price decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz")
    orders = spark.createDataFrame([(10, "SO-1", decimal.Decimal("22"), 3, 5, dt.datetime(2024, 1, 7, 23, 59), None)],
                                   "order_id long, order_number string, total_amount decimal(18,2), status_id long, "
                                   "customer_id long, created_at timestamp_ntz, updated_at timestamp_ntz")
    products = spark.createDataFrame([(100, "P", None, decimal.Decimal("12.00"), decimal.Decimal("10.00"), 1, 7, None, None)],
                                     "product_id long, name string, description string, price decimal(18,2), "
                                     "cost decimal(18,2), category_id long, seller_id long, "
                                     "created_at timestamp_ntz, updated_at timestamp_ntz")
    pays = spark.createDataFrame(payments, "payment_id long, order_id long, payment_method_id long, "
                                 "amount decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz")
    return items, orders, products, pays


def test_revenue_uses_product_price_by_default(spark):
    t = _shop(spark, [(1, 10, 2, decimal.Decimal("22"), dt.datetime(2024, 1, 8), None)])
    row = S.fact_sales(*t).collect()[0]
    assert (row.revenue, row.profit) == (decimal.Decimal("24.00"), decimal.Decimal("4.00"))
    row = S.fact_sales(*t, price_from="item").collect()[0]
    assert (row.revenue, row.profit) == (decimal.Decimal("22.00"), decimal.Decimal("2.00"))


def test_two_payments_give_one_line_with_the_first_time(spark):
    t = _shop(spark, [(1, 10, 2, None, dt.datetime(2024, 1, 9), None),
                      (2, 10, 2, None, dt.datetime(2024, 1, 8), None)])
    rows = S.fact_sales(*t).collect()
    assert len(rows) == 1 and rows[0].created_at == dt.datetime(2024, 1, 8)
    assert S.fact_sales_per_payment(*t).count() == 2


def test_order_date_key_and_weekday(spark):
    t = _shop(spark, [(1, 10, 2, None, dt.datetime(2024, 1, 8), None)])
    assert S.fact_sales(*t).collect()[0].order_date_key == 20240107
    d = S.dim_date(t[1]).collect()[0]
    assert (d.date_key, d.day_of_week, d.quarter) == (20240107, 1, 1)
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    assert df.select(date_key("d")).collect()[0][0] == 20240107


def test_returns_without_deliveries_give_null_rate(spark):
    lines = spark.createDataFrame([(1, 10, 4), (1, 11, 4), (2, 12, 3)], "seller_id long, order_id long, status_id long")
    got = {r.seller_id: r.return_rate for r in return_rate(lines).collect()}
    assert got == {1: None, 2: 0.0}


def test_csv_round_trip(spark, scratch):
    # Made-up rows with a quote, a line break, NULL text, an empty string and a leading zero.
    rows = [(1, 'say "hi"', "line one\nline two", "01234", None, None),
            (2, "NULL", "", " padded ", None, None)]
    df = spark.createDataFrame(rows, CUSTOMERS.schema())
    path = os.path.join(scratch, "customers")
    write_csv(df, path)
    back = read_csv(spark, path, CUSTOMERS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_landing_records_parse_strictly(spark):
    # Made-up landing records, including a bare quote and a short record.
    header = '"ReviewID","ProductID","CustomerID","Rating","Comment","CreatedAt","UpdatedAt"'
    recs = [("Reviews_0000.csv", 0, header),
            ("Reviews_0000.csv", 1, '"1","2","3","5","Great ""value""","2024-01-01 10:00:00","2024-01-01 10:00:00"'),
            ("Reviews_0000.csv", 2, '"2","2","3","0","NULL","2024-01-01 10:00:00","NULL"'),
            ("Reviews_0000.csv", 3, '"3","2","3","4","bad " quote","2024-01-01 10:00:00","2024-01-01 10:00:00"'),
            ("Reviews_0000.csv", 4, '"4","2","3"'),
            ("Reviews_0000.csv", 5, '"5","2","3","4","two\nlines","2024-01-01 10:00:00","2024-01-01 10:00:00"')]
    df = spark.createDataFrame(recs, "file_name string, record_no long, record_text string")
    rows, bad = parse_records(df, LANDING_TABLES["Reviews"])
    got = {r.review_id: r for r in rows.collect()}
    assert set(got) == {1, 2, 5}
    assert got[1].comment == 'Great "value"' and got[2].comment is None and got[2].updated_at is None
    assert got[5].comment == "two\nlines" and got[2].rating == 0
    assert {(r.record_no, r.reason) for r in bad.collect()} == {(3, "unparseable"), (4, "field_count")}


def test_landing_keeps_zip_leading_zeros(spark):
    header = ('"AddressID","CustomerID","AddressLine","City","State","ZipCode","Country",'
              '"IsBillingAddress","IsShippingAddress","CreatedAt","UpdatedAt"')
    rec = '"1","2","1 Main St","Town","North","01234","Land","1","0","2024-01-01 00:00:00","2024-01-01 00:00:00"'
    df = spark.createDataFrame([("Addresses_0000.csv", 0, header), ("Addresses_0000.csv", 1, rec)],
                               "file_name string, record_no long, record_text string")
    rows, bad = parse_records(df, LANDING_TABLES["Addresses"])
    r = rows.collect()[0]
    assert (r.zip_code, r.is_billing_address, r.is_shipping_address) == ("01234", True, False)
    assert bad.count() == 0


def test_key_only_and_full_decoding_agree(spark):
    msgs = [message("c", None, customer(1, "A")), message("u", customer(1, "A"), customer(2, "B"), offset=1),
            message("c", raw="[1, 2]", offset=2), message("c", raw="{}", offset=3)]
    a = decode(frame(spark, msgs), [CUSTOMERS]).select("offset", "status", "entity_key").collect()
    b = decode(frame(spark, msgs), keys_only=True).select("offset", "status", "entity_key").collect()
    assert sorted(a) == sorted(b)
    assert {r.offset: r.status for r in a} == {0: "ok", 1: "key_change", 2: "malformed", 3: "null_key"}


@pytest.mark.parametrize("name", ["dim_date", "change_history_daily", "mirror_orders",
                                  "products_as_of_ingest", "loyal_customers"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    from lakeshop.plans import changes_sql, changes, streams, warehouse, warehouse_sql
    from .oracle import assert_same
    job = getattr(streams, name, None) or getattr(changes, name, None) or getattr(warehouse, name)
    sql = getattr(changes_sql, name.upper(), None) or getattr(warehouse_sql, name.upper())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_single_step_primitives(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    rows = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    got = lambda df: sorted(map(tuple, df.collect()))
    assert got(M.upsert(target, rows, "k")) == [(1, "a"), (2, "B"), (3, "C")]
    assert got(M.update_existing(target, rows, "k")) == [(1, "a"), (2, "B")]
    assert got(M.delete_keys(target, rows.select("k"), "k")) == [(1, "a")]
    assert got(M.delete_keys(target, spark.createDataFrame([(9,)], "k long"), "k")) == got(target)


def test_deduplicate_latest_keeps_the_greatest(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 7, "y"), (2, 1, "z"), (1, 7, "w")],
                               "k long, t long, v string")
    got = {r.k: (r.t, r.v) for r in M.deduplicate_latest(df, ["k"], [F.col("t"), F.col("v")]).collect()}
    assert got == {1: (7, "y"), 2: (1, "z")}


def test_overwrite_table_replaces(spark, scratch):
    from lakeshop.sources.snapshot import overwrite_table
    path = os.path.join(scratch, "t")
    overwrite_table(spark.range(5), path)
    overwrite_table(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2
