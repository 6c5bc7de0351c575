"""The warehouse star schema: seven dimensions and two facts.

Joins are plain equi-joins and Spark chooses the strategy: with adaptive
execution on, a side whose measured size is under the broadcast threshold is
broadcast, any other side is shuffled on the key, and a hot key (one product
takes a tenth of all lines) is split by the skew-join rule.  The three joins
keyed by ``order_id`` run first and share one partitioning, so lines, orders
and payments are shuffled once each before the lines meet the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import date_key, money

FAILED_STATUSES = (4, 5)
STATUS_DELIVERED, STATUS_RETURNED, STATUS_CANCELLED = 3, 4, 5


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.col("name").alias("product_name"),
                           "category_id", "seller_id")


def dim_category(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name")


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", F.col("name").alias("seller_name"))


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("name").alias("customer_name"))


def dim_order_status(statuses: DataFrame) -> DataFrame:
    return statuses.select("status_id", "status_name")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per UTC calendar day that has an order (days without orders are absent).

    The distinct runs on the date before the calendar parts are derived, so
    the shuffle carries one small value per order and is combined map-side.
    """
    days = (orders.where(F.col("created_at").isNotNull())
            .select(F.col("created_at").cast("date").alias("date")).distinct())
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.dayofweek("date").alias("day_of_week"),
    )


def dim_reason(reasons: DataFrame) -> DataFrame:
    return reasons.select("reason_id", "reason_type", "reason_description")


def order_lines(items: DataFrame, orders: DataFrame, products: DataFrame,
                paid: DataFrame | None = None, paid_how: str = "inner") -> DataFrame:
    """Order lines inner-joined to their order and product; orphan lines vanish.

    ``paid`` (one row per order_id) is joined before the products, so the
    joins keyed by order_id share one partitioning of the lines and the lines
    are shuffled once more, by product, only at the end.
    """
    o = orders.select("order_id", "customer_id", "status_id",
                      F.col("created_at").alias("order_created_at"))
    p = products.select("product_id", "seller_id", "category_id",
                        F.col("price").alias("product_price"), F.col("cost").alias("product_cost"))
    i = items.select("order_item_id", "order_id", "product_id", "quantity",
                     F.col("current_price").alias("line_price"))
    lines = i.join(o, "order_id")
    if paid is not None:
        lines = lines.join(paid, "order_id", paid_how)
    return lines.join(p, "product_id")


def first_payments(payments: DataFrame) -> DataFrame:
    """One row per paid order with its earliest payment time (aggregated map-side)."""
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.min("created_at").alias("paid_at")))


def paid_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Every surviving order line, flagged by whether its order has a payment."""
    paid = first_payments(payments).select("order_id", F.lit(True).alias("paid"))
    return (order_lines(items, orders, products, paid, "left")
            .select("order_item_id", "order_id", "customer_id", "status_id", "seller_id",
                    "category_id", "order_created_at", "quantity", "line_price",
                    "product_price", F.coalesce("paid", F.lit(False)).alias("paid")))


def _sales_columns(price_col: str) -> list:
    revenue = money(F.col("quantity") * F.col(price_col))
    return [
        "order_item_id", "order_id", "product_id", "seller_id", "customer_id", "category_id",
        date_key("order_created_at").alias("order_date_key"), "status_id", "quantity",
        F.col(price_col).alias("current_price"), F.col("product_cost").alias("cost"),
        revenue.alias("revenue"),
        money(revenue - F.col("quantity") * F.col("product_cost")).alias("profit"),
    ]


def fact_sales(items: DataFrame, orders: DataFrame, products: DataFrame, payments: DataFrame,
               price_from: str = "product", with_order_time: bool = False) -> DataFrame:
    """Lines of paid orders with revenue and profit; one row per line.

    ``created_at`` is the order's earliest payment.  Revenue uses the
    product's current price by default; ``price_from="item"`` uses the price
    recorded on the line.  Any NULL operand makes revenue or profit NULL.
    ``with_order_time`` appends the order's ``order_created_at`` for analyses
    that need more than the date key.
    """
    lines = order_lines(items, orders, products, first_payments(payments))
    if price_from == "item":
        lines = lines.withColumn("product_price", F.col("line_price"))
    extra = ["order_created_at"] if with_order_time else []
    return lines.select(*_sales_columns("product_price"), F.col("paid_at").alias("created_at"), *extra)


def fact_sales_per_payment(items: DataFrame, orders: DataFrame, products: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Lines of paid orders repeated once per payment of the order."""
    pays = payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_id", F.col("created_at").alias("paid_at"))
    cols = _sales_columns("product_price")
    return (order_lines(items, orders, products, pays)
            .select(cols[0], "payment_id", *cols[1:], F.col("paid_at").alias("created_at")))


def failed_orders(orders: DataFrame) -> DataFrame:
    """Returned or cancelled orders; the filter reaches the orders scan."""
    return orders.where(F.col("status_id").isin(*FAILED_STATUSES))


def fact_order_reason(reasons: DataFrame, orders: DataFrame, items: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Each line of a returned or cancelled order, once per reason of the order.

    The status filter runs before the joins and reaches the orders scan.
    """
    failed = failed_orders(orders).select("order_id", "status_id",
                                          F.col("created_at").alias("order_created_at"))
    r = reasons.select("reason_id", "order_id")
    i = items.select("order_item_id", "order_id", "product_id")
    p = products.select("product_id", "seller_id")
    return (r.join(failed, "order_id").join(i, "order_id").join(p, "product_id")
            .select("order_item_id", "reason_id", "order_id", "seller_id",
                    date_key("order_created_at").alias("order_date_key"), "status_id"))
