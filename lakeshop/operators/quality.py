"""Checks of the source database's rules, run over extracted tables.

The rules come from the table declarations: primary keys, foreign keys,
NOT NULL, enumerations and length limits.  Each check is one pass per table
(one aggregate, or one anti join per relation) and returns only violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..tables import SNAPSHOT_TABLES, Table
from .star import STATUS_CANCELLED, STATUS_DELIVERED, STATUS_RETURNED

CASH_ON_DELIVERY = 1


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated keys per table: table_name, key_value (text), occurrences."""
    parts = []
    for name, df in tables.items():
        key = SNAPSHOT_TABLES[name].key
        parts.append(
            df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("k").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(name).alias("table_name"), F.col("k").cast("string").alias("key_value"),
                    "occurrences"))
    return _union(parts)


def relations(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(child table, child column, parent table) for every declared foreign key."""
    return [(name, col, parent) for name in tables
            for col, parent in SNAPSHOT_TABLES[name].foreign_keys if parent in tables]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parts = []
    for child, col, parent in relations(tables):
        ct, pt = SNAPSHOT_TABLES[child], SNAPSHOT_TABLES[parent]
        keys = tables[parent].select(F.col(pt.key).alias(col)).where(F.col(col).isNotNull())
        orphans = (tables[child].where(F.col(col).isNotNull()).select(ct.key, col)
                   .join(keys, col, "left_anti"))
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    F.col(ct.key).cast("bigint").alias("child_key"),
                                    F.col(col).cast("bigint").alias("missing_value")))
    return _union(parts)


def _column_rules(t: Table) -> list[tuple[str, str, F.Column]]:
    rules = []
    for c in t.columns:
        col = F.col(c.name)
        if c.not_null:
            rules.append((c.name, "not_null", col.isNull()))
        if c.enum:
            rules.append((c.name, "enum", col.isNotNull() & ~col.isin(*c.enum)))
        if c.max_length:
            rules.append((c.name, "max_length", F.length(col) > c.max_length))
    return rules


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count NOT NULL, enum and length violations per (table, column, rule);
    one aggregate per table, only rules with violations are returned."""
    parts = []
    for name, df in tables.items():
        rules = _column_rules(SNAPSHOT_TABLES[name])
        if not rules:
            continue
        counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                     F.col(f"r{i}").alias("violations"))
            for i, (c, r, _) in enumerate(rules)])).alias("x")).select("x.*")
        parts.append(rows.where(F.col("violations") > 0)
                     .select(F.lit(name).alias("table_name"), "column_name", "rule", "violations"))
    return _union(parts)


def check_order_rules(orders: DataFrame, payments: DataFrame, reasons: DataFrame) -> DataFrame:
    """Order-level rule breaks, one row per (rule, order_id):

    * ``paid_failed``: a returned or cancelled order with a payment;
    * ``cash_not_delivered``: cash on delivery on an order not delivered;
    * ``amount_mismatch``: a payment amount differs from the order total, or
      either is NULL;
    * ``reason_status``: a Return reason on an order not returned, or a
      Cancellation reason on an order not cancelled.

    Payments and reasons of missing orders are not reported.
    """
    o = orders.select("order_id", "status_id", "total_amount")
    p = payments.select("order_id", "payment_method_id", "amount").join(o, "order_id")
    r = reasons.select("order_id", "reason_type").join(o, "order_id")
    status = F.col("status_id")
    paid_failed = p.where(status.isin(STATUS_RETURNED, STATUS_CANCELLED))
    cash = p.where((F.col("payment_method_id") == CASH_ON_DELIVERY)
                   & F.coalesce(status != STATUS_DELIVERED, F.lit(True)))
    mismatch = p.where(F.col("amount").isNull() | F.col("total_amount").isNull()
                       | (F.col("amount") != F.col("total_amount")))
    contradicts = r.where(
        ((F.col("reason_type") == "Return") & F.coalesce(status != STATUS_RETURNED, F.lit(True)))
        | ((F.col("reason_type") == "Cancellation")
           & F.coalesce(status != STATUS_CANCELLED, F.lit(True))))
    parts = [df.select(F.lit(rule).alias("rule"), "order_id") for rule, df in (
        ("paid_failed", paid_failed), ("cash_not_delivered", cash),
        ("amount_mismatch", mismatch), ("reason_status", contradicts))]
    return _union(parts).distinct()


def layer_census(counts: list[DataFrame]) -> DataFrame:
    """Row count per table plus a total row with a NULL table name.  ``counts``
    holds one-row frames (table_name, row_count)."""
    return (_union(counts).rollup("table_name")
            .agg(F.sum("row_count").cast("bigint").alias("row_count")))
