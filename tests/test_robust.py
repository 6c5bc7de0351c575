"""Streams over clean batches, long fields, odd money, and rows without a seller."""

import base64
import datetime
import decimal
import json
import shutil

import pytest
from pyspark.sql import functions as F

from lakeshop.functions.columns import base64_decimal
from lakeshop.operators import analytics as A
from lakeshop.operators.changes import RAW_SCHEMA, decode
from lakeshop.plans import batch, warehouse
from lakeshop.sources import landing
from lakeshop.sources.snapshot import read_table
from lakeshop.streaming.sinks import append_once, read_log
from lakeshop.tables import SNAPSHOT_TABLES

LOG = "id long, day date, note string"


def test_log_goes_on_after_batches_without_rows(spark, scratch):
    day = datetime.date(2025, 1, 2)
    batches = [[], [], [(1, day, "a"), (2, None, "b")], [], [(1, day, "a"), (2, None, "b"), (3, day, "c")]]
    for number, rows in enumerate(batches):
        append_once(spark.createDataFrame(rows, LOG), f"{scratch}/log", ["id"], "day", number)
    assert sorted(r.id for r in read_log(spark, f"{scratch}/log", LOG).collect()) == [1, 2, 3]


def test_empty_log_reads_as_empty(spark, scratch):
    append_once(spark.createDataFrame([], LOG), f"{scratch}/log", ["id"], "day", 0)
    assert read_log(spark, f"{scratch}/log", LOG).count() == 0


def test_fields_of_a_megabyte_parse(spark):
    record = '"1","' + 'long ""quoted"" text ' * 50_000 + '"'
    row = spark.createDataFrame([(record,), ('"1","a"b"',)], "r string")
    assert [r[0] for r in row.select(F.col("r").rlike(landing._VALID_RECORD)).collect()] == [True, False]


def test_money_beyond_its_range_and_with_repeated_signs(spark):
    texts = [base64.b64encode(n.to_bytes(size, "big", signed=True)).decode() for n, size in ((480, 9), (-1, 12), (0, 10), (10**18, 8), (-(10**20), 9), (-128, 1), (128, 2))]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(base64_decimal("t")).collect()
    assert [None if r[0] is None else float(r[0]) for r in found] == [4.8, -0.01, 0.0, None, None, -1.28, 1.28]


def test_sales_without_a_seller_keep_their_segment(spark, odd):
    assert warehouse.seller_segments(spark, odd).count() == warehouse.seller_revenue_percentile(spark, odd).count()


def test_text_that_reads_like_the_null_marker_survives(spark, scratch):
    texts = [None, "\\N", "\\\\N", "\\N\n", "N", "\\n", "", "NULL", 'a "b"\nc']
    df = spark.createDataFrame(list(enumerate(texts)), "category_id long, name string")
    landing.write_csv(df, f"{scratch}/c")
    back = spark.read.options(**landing.CSV_OPTIONS).schema(df.schema).csv(f"{scratch}/c")
    assert back.where("name is null").count() == 1
    found = landing.read_csv(spark, f"{scratch}/c").orderBy("category_id").collect()
    assert [r.name for r in found] == texts


def test_census_goes_on_after_a_damaged_file(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/sellers.parquet")
    spark.range(5).write.parquet(f"{scratch}/reasons.parquet")
    with open(f"{scratch}/reasons.parquet/part-damaged.parquet", "wb") as f:
        f.write(b"not a table")  # deliberately damaged for this test
    found = {r.table_name: r.row_count for r in batch.layer_census(spark, scratch, ["sellers", "reasons", "payments"]).collect()}
    assert found == {"sellers": 5, "reasons": 0, "payments": 0, None: 5}


def test_refresh_with_a_table_that_became_empty(spark, sf0001, scratch):
    for name in SNAPSHOT_TABLES:
        rows = read_table(spark, sf0001, name)
        rows.write.parquet(f"{scratch}/full/{name}.parquet")
        rows.limit(0 if name == "reasons" else 10**9).write.parquet(f"{scratch}/less/{name}.parquet")
    for folder, some in (("full", True), ("less", False)):
        counts = {r.table_name: r.row_count for r in batch.warehouse_refresh(spark, f"{scratch}/{folder}", f"{scratch}/out").collect()}
        assert (counts["fact_order_reason"] > 0) == (counts["dim_reason"] > 0) == some
        assert counts["fact_sales"] > 0


@pytest.mark.parametrize("keys_only", [False, True])
def test_values_cut_off_anywhere_are_malformed(spark, keys_only):
    row = {"SellerID": 7, "StoreName": "made up for this test"}
    messages = []
    for op, images in (("c", {"before": None, "after": row}), ("u", {"before": row, "after": row}), ("d", {"before": row, "after": None})):
        event = images | {"op": op, "ts_ms": 1}
        for whole in json.dumps(event), json.dumps({"payload": event}):
            messages += [(whole[:n], "malformed") for n in range(len(whole))]
    messages += [("{}", "null_key"), ("[]", "malformed"), ("7", "malformed"), (None, "tombstone")]
    raw = spark.createDataFrame([("a.b.Sellers", 0, n, None, v and v.encode() if v != "" else b"", None) for n, (v, _) in enumerate(messages)], RAW_SCHEMA)
    found = decode(raw, keys_only=keys_only).orderBy("offset").select("status").collect()
    assert [(v, r.status) for (v, _), r in zip(messages, found)] == messages


def test_damaged_data_counts_nothing_and_added_columns_stay(spark, sf0001, scratch):
    payments = f"{scratch}/payments.parquet"
    shutil.copyfile(f"{sf0001}/payments.parquet", payments)
    with open(payments, "r+b") as f:  # damage the data, not the footer with its row count
        f.seek(200)
        f.write(b"\xff" * 2_000)
    spark.range(3).withColumn("added", F.lit("x")).write.parquet(f"{scratch}/sellers.parquet")
    census = {r.table_name: r.row_count for r in batch.layer_census(spark, scratch, ["payments", "sellers"]).collect()}
    assert census["payments"] == 0 and census["sellers"] == 3
    batch.bronze_to_silver(spark, scratch, f"{scratch}/silver", ["sellers"])
    assert spark.read.parquet(f"{scratch}/silver/sellers.parquet").columns == ["id", "added"]


def test_equal_months_are_perfectly_stable(spark):
    rows = [(s, 20230100 + 100 * m + 1, 10 * s + m, decimal.Decimal(f"{97 * s + 1}.{s:02d}")) for s in range(1, 41) for m in range(7)]
    sales = spark.createDataFrame(rows, "seller_id long, order_date_key int, order_id long, revenue decimal(18,2)")
    assert {r.stddev_monthly_revenue for r in A.seller_revenue_stability(sales).collect()} == {0.0}
