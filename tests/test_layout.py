"""Stored layouts: rows stay the same, and filters can skip files."""

from pyspark.sql import functions as F

from lakeshop.plans import batch, warehouse


def test_sales_in_a_grid_let_both_filters_skip_files(spark, sf001, scratch):
    sales = warehouse.fact_sales(spark, sf001)
    rows = lambda df: sorted(map(tuple, df.select(*sales.columns).collect()), key=repr)
    report = {r.filter_column: r for r in batch.optimize_fact_sales(spark, sf001, scratch).collect()}
    stored = spark.read.parquet(scratch)
    assert rows(stored) == rows(sales)
    by_row = f"{scratch}-clustered"
    batch.rewrite_clustered(sales, by_row, [F.col("product_id"), F.col("order_date_key"), F.col("order_item_id")])
    usual = {r.filter_column: r for r in batch.read_shares(spark.read.parquet(by_row), list(report)).collect()}
    for column, r in report.items():
        spans = [(x.low, x.high) for x in stored.groupBy(F.input_file_name()).agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()]
        values = [x[0] for x in stored.select(column).distinct().collect() if x[0] is not None]
        share = sum(low is not None and low <= v <= high for v in values for low, high in spans) / len(values) / len(spans)
        assert abs(r.read_share - share) < 1e-9 and share <= 0.3
        assert r.files == len(spans) <= 64 and r.row_count == sales.count()
    assert report["order_date_key"].read_share < usual["order_date_key"].read_share
    empty = batch.rewrite_in_grid(sales.where("false"), f"{scratch}-empty", ["product_id"])
    none = batch.read_shares(spark.read.schema(sales.schema).parquet(f"{scratch}-empty"), ["product_id"]).first()
    assert empty is None and tuple(none) == ("product_id", 0, 0, None)
