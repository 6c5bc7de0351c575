"""Star schema and analytics jobs against their reference SQL in DuckDB."""

import pytest

from lakeshop.plans import checks_sql, warehouse, warehouse_sql
from lakeshop.plans import batch

from .oracle import assert_same

WAREHOUSE = sorted(n.lower() for n in dir(warehouse_sql) if n.isupper() and not n.startswith("_"))
CHECKS = ["check_primary_keys", "check_foreign_keys", "check_columns", "check_order_rules",
          "layer_census", "rewrite_clustered_order_items", "snapshot_to_landing_csv",
          "bronze_to_silver", "warehouse_refresh", "publish_warehouse", "landing_to_bronze"]


@pytest.mark.parametrize("name", WAREHOUSE)
def test_matches_reference_sql(spark, sf001, name):
    if name == "approx_distinct_buyers_per_seller":
        pytest.skip("approximate; checked against exact counts in test_approx")
    df = getattr(warehouse, name)(spark, sf001)
    assert_same(df, sf001, getattr(warehouse_sql, name.upper()))


@pytest.mark.parametrize("name", [n for n in WAREHOUSE if n != "approx_distinct_buyers_per_seller"])
def test_odd_rows(spark, odd, name):
    """Nulls, repeated rows and repeated keys give the same answers as the SQL."""
    df = getattr(warehouse, name)(spark, odd)
    assert_same(df, odd, getattr(warehouse_sql, name.upper()))


@pytest.mark.parametrize("name", CHECKS)
def test_checks_match_reference_sql(spark, sf001, name):
    df = getattr(batch, name)(spark, sf001)
    assert_same(df, sf001, getattr(checks_sql, name.upper()))


@pytest.mark.parametrize("name", CHECKS)
def test_checks_on_odd_rows(spark, odd, name):
    df = getattr(batch, name)(spark, odd)
    assert_same(df, odd, getattr(checks_sql, name.upper()))


def test_clustered_rewrite_bounds_files_and_groups_products(spark, sf001, scratch):
    out = scratch + "/clustered"
    df = batch.rewrite_clustered_order_items(spark, sf001, out=out, max_files=4)
    import glob
    files = glob.glob(out + "/*.parquet")
    assert 1 <= len(files) <= 4
    # Each file holds a contiguous range of products.
    ranges = []
    for f in sorted(files):
        ids = [r[0] for r in spark.read.parquet(f).select("product_id").collect()]
        ranges.append((min(ids), max(ids)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert df.count() == spark.read.parquet(sf001 + "/order_items.parquet").count()


def test_csv_to_bronze_reports_empty_and_missing_tables(spark, sf001, scratch):
    landing = scratch + "/landing"
    batch.extract_to_landing(spark, sf001, landing, ["sellers", "reasons"])
    from lakeshop.sources.landing import write_csv
    from lakeshop.sources.snapshot import read_table
    write_csv(read_table(spark, sf001, "categories").limit(0), landing + "/categories")
    got = {r.table_name: (r.loaded_rows, r.status) for r in batch.csv_to_bronze(
        spark, landing, scratch + "/bronze", ["sellers", "reasons", "categories", "payments"]).collect()}
    sellers = read_table(spark, sf001, "sellers").count()
    assert got["sellers"] == (sellers, "ok")
    assert got["categories"] == (0, "empty")
    assert got["payments"] == (0, "failed")


def test_ratings_by_hand(spark):
    from lakeshop.operators.analytics import seller_ratings
    # Made-up reviews: ratings outside 1 to 5, no rating, a missing product, and a product without a seller.
    reviews = spark.createDataFrame([(1, 5), (1, 2), (1, 0), (1, None), (2, 4), (3, 1), (3, 1), (9, 5), (None, 5), (1, 6)], "product_id long, rating int")
    products = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 11)], "product_id long, seller_id long")
    assert {tuple(r) for r in seller_ratings(reviews, products).collect()} == {(10, 3, 11 / 3), (None, 2, 1.0)}
