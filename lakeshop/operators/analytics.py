"""Business questions answered from the star schema.

Most take ``sales``, the rows of the sales fact (one per line of a paid
order, see :func:`lakeshop.operators.star.fact_sales`).  Sums skip NULLs and
order counts are distinct order ids.  Every ranking ends with the id as a
tie-breaker so results are deterministic.

Scale notes: per-key aggregates are partially combined before the shuffle,
so a seller or product holding a third of all lines costs one row per map
task.  Distinct order counts first reduce to distinct (group, order) pairs.
Top-k per group uses a ``row_number`` filter, which Spark turns into a
per-partition limit before the shuffle.  Global ranks use
:mod:`lakeshop.functions.ranking` instead of a window over one partition,
and zero-filled monthly statistics are computed from sums over the months
that have sales, so no seller x month grid is built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import money
from ..functions.ranking import exact_median, with_percent_rank
from .star import STATUS_CANCELLED, STATUS_DELIVERED, STATUS_RETURNED

GRAINS = ("day", "month", "quarter")


def _order_date(sales: DataFrame):
    k = F.col("order_date_key")
    return F.make_date((k / 10000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int"))


def _month(sales: DataFrame):
    return F.trunc(_order_date(sales), "month")


def _measures():
    return [money(F.sum("revenue")).alias("revenue"), money(F.sum("profit")).alias("profit"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("order_id").alias("orders")]


def sales_performance(sales: DataFrame) -> DataFrame:
    """Revenue, profit, units and orders by seller, product, category and
    seller x product, as four grouping sets computed in one pass.

    Every line counts in four groups, and each group's orders must be told
    apart.  Lines are therefore dealt by order first: an order's groups meet in
    one task, and a task holds the orders of one shuffle partition only.
    """
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = sales.select("order_id", "seller_id", "product_id", "category_id", "revenue", "profit", "quantity").repartition(parts, "order_id")
    # grouping_id sets a bit for each column rolled up: seller 4, product 2, category 1.
    gid = F.grouping_id("seller_id", "product_id", "category_id")
    agg = lines.groupingSets(
        [["seller_id"], ["product_id"], ["category_id"], ["seller_id", "product_id"]],
        "seller_id", "product_id", "category_id",
    ).agg(*_measures(), gid.alias("_gid"))
    return agg.select(
        F.when(F.col("_gid") == 3, "seller").when(F.col("_gid") == 5, "product")
         .when(F.col("_gid") == 6, "category").when(F.col("_gid") == 1, "seller_product")
         .alias("grouping"),
        "seller_id", "product_id", "category_id", "revenue", "profit", "units", "orders")


def top_products(sales: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The n best sellers by units, then revenue, then product id."""
    per = sales.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), money(F.sum("revenue")).alias("revenue"))
    order = [F.col("units").desc_nulls_last(), F.col("revenue").desc_nulls_last(),
             F.col("product_id").asc()]
    top = per.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (ranked.join(names, "product_id", "left")
            .select("rank", "product_id", "product_name", "units", "revenue"))


def top_products_by_period(sales: DataFrame, grain: str = "month", n: int = 20) -> DataFrame:
    """The n best sellers by units within each day, month or quarter."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    period = F.trunc(_order_date(sales), grain) if grain != "day" else _order_date(sales)
    per = (sales.withColumn("period_start", period)
           .groupBy("period_start", "product_id")
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                money(F.sum("revenue")).alias("revenue")))
    w = Window.partitionBy("period_start").orderBy(
        F.col("units").desc_nulls_last(), F.col("revenue").desc_nulls_last(), "product_id")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("period_start", F.col("rank").cast("int").alias("rank"), "product_id",
                    "units", "revenue"))


def seller_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("seller_id").agg(*_measures(), F.count(F.lit(1)).alias("lines"))


def top_sellers(sales: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """The n sellers with the highest paid revenue (NULL last), then by id."""
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()]
    top = seller_totals(sales).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = sellers.select("seller_id", F.col("name").alias("seller_name"))
    return (ranked.join(names, "seller_id", "left")
            .select("rank", "seller_id", "seller_name", "revenue", "profit", "units", "orders"))


def top_seller_mix(sales: DataFrame, sellers: DataFrame, by: str = "category", n: int = 10) -> DataFrame:
    """For the top sellers, revenue and units per category (or product) and the
    share of the seller's revenue.  A NULL category is its own group."""
    group_col = {"category": "category_id", "product": "product_id"}[by]
    top = top_sellers(sales, sellers, n).select("seller_id")
    top = F.broadcast(top.withColumnRenamed("seller_id", "top_seller"))
    per = (sales.join(top, F.col("seller_id").eqNullSafe(F.col("top_seller")), "left_semi")
           .groupBy("seller_id", F.col(group_col).alias("group_id"))
           .agg(money(F.sum("revenue")).alias("revenue"),
                F.sum("quantity").cast("bigint").alias("units")))
    total = F.sum("revenue").over(Window.partitionBy("seller_id"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per.select("seller_id", "group_id", "revenue", "units", share.alias("share"))


def seller_revenue_orders(sales: DataFrame) -> DataFrame:
    return seller_totals(sales).select("seller_id", "revenue", "orders", "lines")


def _calendar_bounds(months: DataFrame):
    """The first and last ``month`` of a frame, from one scalar subquery."""
    bounds = months.select(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    first, last = bounds.getField("first"), bounds.getField("last")
    n_months = (F.months_between(last, first).cast("int") + 1)
    return first, last, n_months


def category_growth(sales: DataFrame) -> DataFrame:
    """Month-on-month distinct paid orders per category, months without orders as 0.

    The orders per category and month are checkpointed, so that the sales are
    joined once.  Each category's calendar is generated from the global first
    and last month with ``sequence``; the window that computes the previous
    month is partitioned by category and holds one row per month.
    """
    monthly = (sales.select("category_id", _month(sales).alias("month"), "order_id").distinct()
               .groupBy("category_id", "month").agg(F.count(F.lit(1)).alias("orders"))).checkpoint()
    first, last, _ = _calendar_bounds(monthly)
    cats = monthly.select("category_id").distinct()
    grid = cats.select("category_id", F.explode(
        F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    m = monthly.withColumnRenamed("category_id", "m_category").withColumnRenamed("month", "m_month")
    on = F.col("category_id").eqNullSafe(F.col("m_category")) & (F.col("month") == F.col("m_month"))
    filled = (grid.join(m, on, "left")
              .select("category_id", "month",
                      F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))
    prev = F.lag("orders").over(Window.partitionBy("category_id").orderBy("month"))
    out = filled.withColumn("prev_orders", prev)
    change = F.col("orders") - F.col("prev_orders")
    growth = F.when(F.col("prev_orders") != 0,
                    change.cast("double") / F.col("prev_orders").cast("double"))
    return out.select("category_id", "month", "orders", "prev_orders",
                      change.alias("change"), growth.alias("growth"))


def seller_months(sales: DataFrame) -> DataFrame:
    """Distinct orders and revenue per seller and month, checkpointed: a table of a
    few rows per seller that revenue, trend and stability are read from."""
    return (sales.groupBy("seller_id", _month(sales).alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue"))).checkpoint()


def seller_revenue_percentile(sales: DataFrame, top_band: float = 0.90) -> DataFrame:
    """Each seller's ascending percent rank of revenue among sellers with sales.
    ``sales`` may be their :func:`seller_months`."""
    per = sales.groupBy("seller_id").agg(money(F.sum("revenue")).alias("revenue"))
    ranked = with_percent_rank(per, "revenue", "percentile")
    return ranked.select("seller_id", "revenue", "percentile",
                         (F.col("percentile") >= top_band).alias("top_band"))


def _seller_month_sums(monthly: DataFrame) -> DataFrame:
    """Per seller: sums over its months with sales of y and x*y, where x is the
    month index from the global first month and y the month's distinct orders, and
    of its revenue in cents and that squared.  Empty months contribute 0 to every
    sum, and all sums are exact."""
    first, _, n_months = _calendar_bounds(monthly)
    x = F.months_between(F.col("month"), first).cast("long")
    cents = (F.col("revenue") * 100).cast("decimal(19,0)")
    # Lines without an order date belong to no calendar month: the seller is
    # kept, but they add nothing to the monthly sums.
    total = lambda value: F.coalesce(F.sum(F.when(F.col("month").isNotNull(), value)), F.lit(0))
    return (monthly.withColumn("x", x)
            .groupBy("seller_id")
            .agg(total(F.col("x") * F.col("orders")).alias("sxy"), total(F.col("orders")).alias("sy"),
                 total(cents).alias("cents"), total(cents * cents).alias("squares"))
            .withColumn("months", n_months))


def seller_order_trend(sales: DataFrame) -> DataFrame:
    """Least-squares slope of each seller's zero-filled monthly paid orders.

    With x = 0..M-1 over the global calendar, slope = (M*Sxy - Sx*Sy) /
    (M*Sxx - Sx^2); the numerator is an exact integer, so the trend's sign is
    exact.  One month gives slope 0.
    """
    return _order_trend(_seller_month_sums(seller_months(sales)))


def _order_trend(s: DataFrame) -> DataFrame:
    m = F.col("months").cast("long")
    sx = m * (m - 1) / 2
    sxx = (m - 1) * m * (2 * m - 1) / 6
    num = m * F.col("sxy") - (m * (m - 1) / 2).cast("long") * F.col("sy")
    den = m * sxx - sx * sx
    slope = F.when(m <= 1, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
    trend = (F.when(num > 0, "rising").when(num < 0, "falling").otherwise("flat"))
    return s.select("seller_id", F.col("months").cast("int").alias("months"),
                    slope.alias("slope"),
                    F.when(m <= 1, F.lit("flat")).otherwise(trend).alias("trend"))


def seller_revenue_stability(sales: DataFrame) -> DataFrame:
    """Population standard deviation over mean of zero-filled monthly revenue;
    exactly 0 for a seller with equal months."""
    return _revenue_stability(_seller_month_sums(seller_months(sales)))


def _revenue_stability(s: DataFrame) -> DataFrame:
    m, cents = F.col("months"), F.col("cents").cast("decimal(19,0)")
    mean = cents.cast("double") / 100 / m
    # The squared deviations times the number of months, as a whole number.
    spread = m.cast("decimal(5,0)") * F.col("squares").cast("decimal(32,0)") - cents * cents
    sd = F.sqrt(spread.cast("double")) / 100 / m
    return s.select("seller_id", mean.alias("mean_monthly_revenue"),
                    sd.alias("stddev_monthly_revenue"),
                    F.when(mean != 0, sd / mean).alias("instability"))


def _seller_orders(lines: DataFrame) -> DataFrame:
    """Distinct (seller, order, status) from order lines: one shuffle, combined map-side."""
    return lines.select("seller_id", "order_id", "status_id").distinct()


def return_rate(lines: DataFrame) -> DataFrame:
    """Returned over delivered distinct orders per seller (NULL when none delivered)."""
    per = _seller_orders(lines).groupBy("seller_id").agg(
        F.count_if(F.col("status_id") == STATUS_DELIVERED).alias("delivered_orders"),
        F.count_if(F.col("status_id") == STATUS_RETURNED).alias("returned_orders"))
    rate = F.when(F.col("delivered_orders") > 0,
                  F.col("returned_orders") / F.col("delivered_orders"))
    return per.select("seller_id", "delivered_orders", "returned_orders",
                      rate.cast("double").alias("return_rate"))


def cancellation_rate(lines: DataFrame) -> DataFrame:
    """Cancelled over all distinct orders per seller."""
    per = _seller_orders(lines).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status_id") == STATUS_CANCELLED).alias("cancelled_orders"))
    return per.select("seller_id", "orders", "cancelled_orders",
                      (F.col("cancelled_orders") / F.col("orders")).cast("double")
                      .alias("cancellation_rate"))


def seller_segments(sales: DataFrame, lines: DataFrame, risk_rate: float = 0.03,
                    top_rate: float = 0.015, top_percentile: float = 0.90,
                    premium_percentile: float = 0.50, low_percentile: float = 0.25,
                    checkpoint_features: bool = True) -> DataFrame:
    """Top, Premium, Risk or Unclassified per seller with sales; first match wins.

    Risk: return rate above ``risk_rate``, or low revenue standing with a
    falling trend and above-median instability.  Top: high standing, rising,
    return rate under ``top_rate``.  Premium: at least median standing and a
    return rate within ``risk_rate``.  A NULL satisfies no condition.

    The per-seller features (one row per seller) are checkpointed to the
    session's checkpoint folder, so the classification and the median read
    them once instead of recomputing the sales joins for each.
    """
    monthly = seller_months(sales)
    sums = _seller_month_sums(monthly)
    pct = seller_revenue_percentile(monthly).select("seller_id", "percentile")
    trend = _order_trend(sums).select("seller_id", "slope")
    stab = _revenue_stability(sums).select("seller_id", "instability")
    rate = return_rate(lines).select("seller_id", "return_rate")
    base = pct
    for feature, how in ((trend, "inner"), (stab, "inner"), (rate, "left")):
        other = feature.withColumnRenamed("seller_id", "other_seller")
        base = base.join(other, F.col("seller_id").eqNullSafe(F.col("other_seller")), how).drop("other_seller")
    if checkpoint_features:
        base = base.checkpoint()
    median = exact_median(base, "instability")
    p, s, i, r = (F.col(c) for c in ("percentile", "slope", "instability", "return_rate"))
    is_risk = F.coalesce(r > risk_rate, F.lit(False)) | F.coalesce(
        (p < low_percentile) & (s < 0) & (i > median), F.lit(False))
    is_top = F.coalesce((p >= top_percentile) & (s > 0) & (r < top_rate), F.lit(False))
    is_premium = F.coalesce((p >= premium_percentile) & (r <= risk_rate), F.lit(False))
    seg = (F.when(is_risk, "Risk").when(is_top, "Top").when(is_premium, "Premium")
           .otherwise("Unclassified"))
    return base.select("seller_id", "percentile", "slope", "instability", "return_rate",
                       seg.alias("segment"))


def _customer_orders(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 money(F.sum("revenue")).alias("spend"),
                 F.min("order_created_at").alias("first_order"),
                 F.max("order_created_at").alias("last_order")))


def loyal_customers(sales: DataFrame, cut: float = 0.80, checkpoint_features: bool = True) -> DataFrame:
    """Paid orders, spend and mean days between orders per customer; loyal when
    both the orders and the spend percent ranks reach ``cut``.

    ``sales`` must carry ``order_created_at``.  The per-customer table is
    checkpointed to the session's checkpoint folder, so the two ranks read it
    instead of recomputing the sales joins.
    """
    per = _customer_orders(sales)
    span = F.timestamp_diff("MICROSECOND", "first_order", "last_order").cast("double") / 86_400_000_000
    per = per.withColumn(
        "mean_days_between",
        F.when(F.col("orders") > 1, span / (F.col("orders") - 1).cast("double")))
    if checkpoint_features:
        per = per.checkpoint()
    ranked = with_percent_rank(with_percent_rank(per, "orders", "pr_orders"), "spend", "pr_spend")
    loyal = (F.col("pr_orders") >= cut) & (F.col("pr_spend") >= cut)
    return ranked.select("customer_id", "orders", "spend", "mean_days_between",
                         F.coalesce(loyal, F.lit(False)).alias("loyal"))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Repeat (two or more paid orders) against one-time customers; always two rows."""
    per = (sales.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders")))
    totals = per.agg(F.count_if(F.col("orders") >= 2).alias("repeat"),
                     F.count_if(F.col("orders") == 1).alias("one_time"),
                     F.count(F.lit(1)).alias("all"))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit("repeat").alias("segment"), F.col("repeat").alias("customers"), "all"),
        F.struct(F.lit("one_time").alias("segment"), F.col("one_time").alias("customers"), "all"),
    )).alias("r")).select("r.*")
    share = F.when(F.col("all") > 0, F.col("customers") / F.col("all")).otherwise(F.lit(0.0))
    return rows.select("segment", F.col("customers").cast("bigint").alias("customers"),
                       share.cast("double").alias("share"))


def _cause(col: str = "reason_description"):
    return F.lower(F.trim(F.col(col)))


def reason_breakdown(reason_fact: DataFrame, reasons: DataFrame) -> DataFrame:
    """Distinct orders per (reason type, cause) among reasons in the reason fact,
    with the share of the type's distinct orders."""
    used = reason_fact.select("reason_id").distinct()
    r = (reasons.join(used, "reason_id", "left_semi")
         .select("reason_type", _cause().alias("cause"), "order_id"))
    per = r.groupBy("reason_type", "cause").agg(F.count_distinct("order_id").alias("orders"))
    per_type = r.groupBy("reason_type").agg(F.count_distinct("order_id").alias("type_orders"))
    return (per.join(per_type, "reason_type")
            .select("reason_type", "cause", "orders",
                    (F.col("orders") / F.col("type_orders")).cast("double").alias("share")))


def stockout_cancellations(reason_fact: DataFrame, reasons: DataFrame,
                           prefix: str = "out of stock") -> DataFrame:
    """Cancelled and out-of-stock cancelled distinct orders per seller."""
    r = reasons.select("reason_id", "reason_type", _cause().alias("cause"))
    rows = (reason_fact.where(F.col("status_id") == STATUS_CANCELLED)
            .select("seller_id", "order_id", "reason_id").join(r, "reason_id"))
    stockout = (F.col("reason_type") == "Cancellation") & F.col("cause").startswith(prefix)
    per = rows.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("cancelled_orders"),
        F.count_distinct(F.when(stockout, F.col("order_id"))).alias("stockout_orders"))
    return per.select("seller_id", "cancelled_orders", "stockout_orders",
                      (F.col("stockout_orders") / F.col("cancelled_orders")).cast("double")
                      .alias("share"))


def refused_returns(reasons: DataFrame, orders: DataFrame, word: str = "refused") -> DataFrame:
    """Per customer with a return: returned orders and orders whose return reason
    says the buyer refused the parcel."""
    ret = reasons.where(F.col("reason_type") == "Return").select("order_id", "reason_description")
    o = orders.where(F.col("status_id") == STATUS_RETURNED).select("order_id", "customer_id")
    rows = ret.join(o, "order_id")
    refused = F.lower(F.col("reason_description")).contains(word)
    return rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("returned_orders"),
        F.count_distinct(F.when(refused, F.col("order_id"))).alias("refused_orders"))


def approx_distinct_buyers_per_seller(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying customers per seller, with relative standard error ``rsd``.

    A sketch grows with the customers that it has seen, so many small sellers take little memory.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return sales.groupBy("seller_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("buyers"))


def approx_order_value_percentiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of paid order value per month;
    ``accuracy`` bounds the rank error at 1/accuracy of the month's orders."""
    orders = sales.groupBy("order_id", _month(sales).alias("month")).agg(
        F.sum("revenue").alias("value"))
    qs = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = orders.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), qs.alias("q"))
    return per.select("month", "orders", *[money(F.col("q")[i]).alias(n)
                                           for i, n in enumerate(("p25", "p50", "p75", "p99"))])


def seller_return_reasons(reason_fact: DataFrame, reasons: DataFrame) -> DataFrame:
    """Distinct orders per seller, reason type and cause, with their share of the
    seller's distinct orders of that type.  An order with two causes counts under both."""
    named = reasons.select("reason_id", "reason_type", _cause().alias("cause"))
    orders = reason_fact.select("reason_id", "seller_id", "order_id").join(named, "reason_id")
    per = (orders.select("seller_id", "reason_type", "cause", "order_id").distinct()
           .groupBy("seller_id", "reason_type", "cause").agg(F.count(F.lit(1)).alias("orders")))
    total = orders.groupBy(F.col("seller_id").alias("s"), F.col("reason_type").alias("t")).agg(
        F.count_distinct("order_id").alias("all_orders"))
    return (per.join(total, F.col("seller_id").eqNullSafe(F.col("s")) & (F.col("reason_type") == F.col("t")))
            .select("seller_id", "reason_type", "cause", "orders",
                    (F.col("orders") / F.col("all_orders")).cast("double").alias("share")))


def first_order_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first paid order, and how many of them ordered again."""
    known = sales.where(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
    customers = (known.groupBy("customer_id")
                 .agg(F.min(_month(known)).alias("cohort_month"), F.count_distinct("order_id").alias("orders")))
    again = F.count_if(F.col("orders") > 1)
    return customers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"), again.alias("repeat_customers"),
        (again / F.count(F.lit(1))).cast("double").alias("repeat_rate"))


def seller_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Number and mean of the ratings from 1 to 5 of each seller's products."""
    counted = reviews.where(F.col("rating").between(1, 5)).select("product_id", "rating")
    return (counted.join(products.select("product_id", "seller_id"), "product_id").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")))


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's revenue and share of all revenue per month, months without sales as 0.

    The share is NULL in months without any revenue.  Sales are joined once: the
    rest works on the checkpointed revenue per category and month.
    """
    monthly = (sales.where(F.col("order_date_key").isNotNull()).groupBy("category_id", _month(sales).alias("month"))
               .agg(F.sum("revenue").alias("revenue"))).checkpoint()
    first, last, _ = _calendar_bounds(monthly)
    grid = monthly.select("category_id").distinct().select(
        "category_id", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    m = monthly.withColumnRenamed("category_id", "m_category").withColumnRenamed("month", "m_month")
    on = F.col("category_id").eqNullSafe(F.col("m_category")) & (F.col("month") == F.col("m_month"))
    totals = monthly.groupBy("month").agg(F.sum("revenue").cast("double").alias("total"))
    filled = F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")
    share = F.when(F.col("total") != 0, filled.cast("double") / F.col("total"))
    return (grid.join(m, on, "left").join(totals, "month", "left")
            .select("category_id", "month", filled.alias("revenue"), share.alias("share")))
