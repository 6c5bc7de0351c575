"""Star-schema and analytics jobs over a folder of snapshot tables.

Each job takes a session and the folder holding the tables, reads what it
needs under the declared schemas and returns a DataFrame; nothing is
collected.  Jobs that read a small aggregate several times (orders per category
and month, sales per seller and month, features per seller or customer) run it up
front and checkpoint it to the session's checkpoint folder.
Parameters that shape a result (top n, grain, cut-offs) are keyword
arguments with the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import analytics as A
from ..operators import star as S
from ..session import work_dir
from ..sources.landing import parse_records, source_of
from ..sources.snapshot import read_table
from ..tables import REVIEWS


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _sales(spark: SparkSession, folder: str, with_order_time: bool = False) -> DataFrame:
    return S.fact_sales(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                        _t(spark, folder, "products"), _t(spark, folder, "payments"),
                        with_order_time=with_order_time)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.order_lines(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                         _t(spark, folder, "products"))


def _reason_fact(spark: SparkSession, folder: str) -> DataFrame:
    return S.fact_order_reason(_t(spark, folder, "reasons"), _t(spark, folder, "shop_orders"),
                               _t(spark, folder, "order_items"), _t(spark, folder, "products"))


# Dimensions and facts.

def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_product(_t(spark, folder, "products"))


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_category(_t(spark, folder, "categories"))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_seller(_t(spark, folder, "sellers"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_customer(_t(spark, folder, "customers"))


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_order_status(_t(spark, folder, "order_statuses"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_date(_t(spark, folder, "shop_orders"))


def dim_reason(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_reason(_t(spark, folder, "reasons"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder)


def fact_sales_per_payment(spark: SparkSession, folder: str) -> DataFrame:
    return S.fact_sales_per_payment(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                                    _t(spark, folder, "products"), _t(spark, folder, "payments"))


def fact_order_reason(spark: SparkSession, folder: str) -> DataFrame:
    return _reason_fact(spark, folder)


def paid_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.paid_order_lines(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                              _t(spark, folder, "products"), _t(spark, folder, "payments"))


# Business questions.

def sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    return A.sales_performance(_sales(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.top_products(_sales(spark, folder), _t(spark, folder, "products"), n)


def top_products_by_period(spark: SparkSession, folder: str, grain: str = "month",
                           n: int = 20) -> DataFrame:
    return A.top_products_by_period(_sales(spark, folder), grain, n)


def top_sellers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return A.top_sellers(_sales(spark, folder), _t(spark, folder, "sellers"), n)


def top_seller_mix(spark: SparkSession, folder: str, by: str = "category", n: int = 10) -> DataFrame:
    return A.top_seller_mix(_sales(spark, folder), _t(spark, folder, "sellers"), by, n)


def seller_revenue_orders(spark: SparkSession, folder: str) -> DataFrame:
    return A.seller_revenue_orders(_sales(spark, folder))


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return A.category_growth(_sales(spark, folder))


def seller_revenue_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return A.seller_revenue_percentile(_sales(spark, folder))


def seller_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return A.seller_order_trend(_sales(spark, folder))


def seller_revenue_stability(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return A.seller_revenue_stability(_sales(spark, folder))


def return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.return_rate(_lines(spark, folder))


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.cancellation_rate(_lines(spark, folder))


def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return A.seller_segments(_sales(spark, folder), _lines(spark, folder))


def loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return A.loyal_customers(_sales(spark, folder, with_order_time=True))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_retention(_sales(spark, folder))


def reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return A.reason_breakdown(_reason_fact(spark, folder), _t(spark, folder, "reasons"))


def stockout_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return A.stockout_cancellations(_reason_fact(spark, folder), _t(spark, folder, "reasons"))


def refused_returns(spark: SparkSession, folder: str) -> DataFrame:
    return A.refused_returns(_t(spark, folder, "reasons"), _t(spark, folder, "shop_orders"))


def approx_distinct_buyers_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_buyers_per_seller(_sales(spark, folder))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_order_value_percentiles(_sales(spark, folder))


def seller_return_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why orders of each seller were returned or cancelled."""
    return A.seller_return_reasons(_reason_fact(spark, folder), _t(spark, folder, "reasons"))


def customer_first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month's newcomers ordered again."""
    return A.first_order_cohorts(_sales(spark, folder))


def seller_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per seller from the reviews that arrive as landing CSV."""
    records = spark.read.parquet(f"{folder.rstrip('/')}/landing_records.parquet").dropDuplicates(["file_name", "record_no"])
    reviews, _ = parse_records(records.where(source_of(F.col("file_name")) == REVIEWS.source), REVIEWS)
    return A.seller_ratings(reviews, _t(spark, folder, "products"))


def category_revenue_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of monthly paid revenue."""
    work_dir(spark)
    return A.category_revenue_share(_sales(spark, folder))
