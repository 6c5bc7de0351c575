"""Reference SQL for the checks and batch-path reports, over views named
after the snapshot tables.  The tests run it in DuckDB and compare with the
Spark jobs of the same name."""

from .warehouse_sql import (DIM_CATEGORY, DIM_CUSTOMER, DIM_DATE, DIM_ORDER_STATUS, DIM_PRODUCT,
                            DIM_REASON, DIM_SELLER, FACT_ORDER_REASON, FACT_SALES)

_TABLE_KEYS = [("categories", "category_id"), ("order_statuses", "status_id"),
               ("payment_methods", "payment_method_id"), ("sellers", "seller_id"),
               ("customers", "customer_id"), ("products", "product_id"),
               ("shop_orders", "order_id"), ("order_items", "order_item_id"),
               ("payments", "payment_id"), ("reasons", "reason_id")]

CHECK_PRIMARY_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1" for t, k in _TABLE_KEYS)

_RELATIONS = [("products", "category_id", "categories", "category_id"),
              ("products", "seller_id", "sellers", "seller_id"),
              ("shop_orders", "status_id", "order_statuses", "status_id"),
              ("shop_orders", "customer_id", "customers", "customer_id"),
              ("order_items", "order_id", "shop_orders", "order_id"),
              ("order_items", "product_id", "products", "product_id"),
              ("payments", "order_id", "shop_orders", "order_id"),
              ("payments", "payment_method_id", "payment_methods", "payment_method_id"),
              ("reasons", "order_id", "shop_orders", "order_id")]
_CHILD_KEY = dict(_TABLE_KEYS)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, c.{_CHILD_KEY[c]} AS child_key, "
    f"c.{col} AS missing_value FROM {c} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} p WHERE p.{pk} = c.{col})" for c, col, p, pk in _RELATIONS)

# (table, column, rule, condition that breaks the rule)
_COLUMN_RULES = [
    ("categories", "category_name", "not_null", "category_name IS NULL"),
    ("categories", "category_name", "max_length", "length(category_name) > 50"),
    ("order_statuses", "status_name", "not_null", "status_name IS NULL"),
    ("order_statuses", "status_name", "max_length", "length(status_name) > 50"),
    ("payment_methods", "method_name", "not_null", "method_name IS NULL"),
    ("payment_methods", "method_name", "max_length", "length(method_name) > 50"),
    ("sellers", "name", "max_length", "length(name) > 100"),
    ("sellers", "email", "max_length", "length(email) > 100"),
    ("sellers", "phone_number", "max_length", "length(phone_number) > 20"),
    ("customers", "name", "max_length", "length(name) > 100"),
    ("customers", "email", "max_length", "length(email) > 100"),
    ("customers", "phone_number", "max_length", "length(phone_number) > 20"),
    ("products", "name", "max_length", "length(name) > 100"),
    ("shop_orders", "order_number", "max_length", "length(order_number) > 50"),
    ("reasons", "order_id", "not_null", "order_id IS NULL"),
    ("reasons", "reason_type", "not_null", "reason_type IS NULL"),
    ("reasons", "reason_type", "enum", "reason_type NOT IN ('Cancellation', 'Return')"),
    ("reasons", "reason_description", "not_null", "reason_description IS NULL"),
]

CHECK_COLUMNS = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    f"count(*) FILTER (WHERE {cond}) AS violations FROM {t}" for t, c, r, cond in _COLUMN_RULES
) + "\n) WHERE violations > 0"

CHECK_ORDER_RULES = """
SELECT DISTINCT 'paid_failed' AS rule, o.order_id FROM payments p JOIN shop_orders o USING (order_id)
WHERE o.status_id IN (4, 5)
UNION
SELECT 'cash_not_delivered', o.order_id FROM payments p JOIN shop_orders o USING (order_id)
WHERE p.payment_method_id = 1 AND (o.status_id IS NULL OR o.status_id <> 3)
UNION
SELECT 'amount_mismatch', o.order_id FROM payments p JOIN shop_orders o USING (order_id)
WHERE p.amount IS NULL OR o.total_amount IS NULL OR p.amount <> o.total_amount
UNION
SELECT 'reason_status', o.order_id FROM reasons r JOIN shop_orders o USING (order_id)
WHERE (r.reason_type = 'Return' AND (o.status_id IS NULL OR o.status_id <> 4))
   OR (r.reason_type = 'Cancellation' AND (o.status_id IS NULL OR o.status_id <> 5))"""

_COUNTS = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
                               for t, _ in _TABLE_KEYS)

LAYER_CENSUS = f"""WITH c AS ({_COUNTS})
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNION ALL SELECT NULL, CAST(sum(row_count) AS BIGINT) FROM c"""

BRONZE_TO_SILVER = f"""SELECT table_name, CAST(row_count AS BIGINT) AS rows_written, 'ok' AS status
FROM ({_COUNTS})"""

_STAR = [("dim_product", DIM_PRODUCT), ("dim_category", DIM_CATEGORY), ("dim_seller", DIM_SELLER),
         ("dim_customer", DIM_CUSTOMER), ("dim_order_status", DIM_ORDER_STATUS),
         ("dim_date", DIM_DATE), ("dim_reason", DIM_REASON), ("fact_sales", FACT_SALES),
         ("fact_order_reason", FACT_ORDER_REASON)]

WAREHOUSE_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({q}) AS {n}"
    for n, q in _STAR)

PUBLISH_WAREHOUSE = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS lake_rows, "
    f"CAST(count(*) AS BIGINT) AS database_rows FROM ({q}) AS {n}" for n, q in _STAR)

# The clustered rewrite changes only the file layout: the rows are the input rows.
REWRITE_CLUSTERED_ORDER_ITEMS = """SELECT order_item_id, order_id, product_id, quantity, current_price,
       created_at, updated_at FROM order_items"""

_EXTRACTED = ["sellers", "customers", "products", "shop_orders", "order_items", "payments", "reasons"]

# The CSV round trip reads back every row of each extracted table, none of them changed.
SNAPSHOT_TO_LANDING_CSV = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read_back, "
    f"CAST(0 AS BIGINT) AS rows_differing FROM {t}" for t in _EXTRACTED)

_FIELD = '"((?:[^"]|"")*)"'
_RECORD = '"(?:[^"]|"")*"(?:,"(?:[^"]|"")*")*'


def _landing_value(c) -> str:
    text = (f"CASE WHEN fields[list_position(header, '{c.source}')] <> 'NULL' "
            f"THEN fields[list_position(header, '{c.source}')] END")
    if c.kind == "bool":
        return f"CASE WHEN ({text}) = '1' THEN true WHEN ({text}) = '0' THEN false END"
    if c.kind == "ts":
        return f"TRY_CAST(({text}) AS TIMESTAMP)"
    if c.kind in ("id", "int", "money", "double"):
        sql_type = {"id": "BIGINT", "int": "INTEGER", "money": "DECIMAL(18,2)", "double": "DOUBLE"}[c.kind]
        return f"TRY_CAST(({text}) AS {sql_type})"
    return f"({text})"


def _landing_failed(t) -> str:
    conds = []
    for c in t.columns:
        text = (f"CASE WHEN fields[list_position(header, '{c.source}')] <> 'NULL' "
                f"THEN fields[list_position(header, '{c.source}')] END")
        conds.append(f"(({text}) IS NOT NULL AND ({_landing_value(c)}) IS NULL)")
    return " OR ".join(conds)


def _landing_to_bronze() -> str:
    from ..tables import LANDING_TABLES
    ok_by_table = " ".join(
        f"WHEN '{src}' THEN NOT ({_landing_failed(t)})" for src, t in LANDING_TABLES.items())
    return f"""
WITH r AS (SELECT DISTINCT ON (file_name, record_no) * FROM landing_records),
t AS (SELECT *, regexp_extract(file_name, '^([^_.]+)', 1) AS source_table FROM r),
h AS (SELECT file_name, list_transform(regexp_extract_all(record_text, '{_FIELD}', 1),
                                       lambda x: replace(x, '""', '"')) AS header
      FROM t WHERE record_no = 0),
b AS (SELECT t.source_table, h.header, regexp_full_match(t.record_text, '{_RECORD}') AS well_formed,
             list_transform(regexp_extract_all(t.record_text, '{_FIELD}', 1),
                            lambda x: replace(x, '""', '"')) AS fields
      FROM t LEFT JOIN h USING (file_name) WHERE t.record_no > 0),
c AS (SELECT source_table,
             header IS NOT NULL AND well_formed AND len(fields) = len(header)
             AND coalesce(CASE source_table {ok_by_table} END, false) AS loaded
      FROM b),
tables AS (SELECT DISTINCT source_table FROM t)
SELECT tables.source_table, CAST(count(*) FILTER (WHERE c.loaded) AS BIGINT) AS loaded_rows,
       CAST(count(c.source_table) FILTER (WHERE NOT c.loaded) AS BIGINT) AS rejected_records,
       CASE WHEN count(c.source_table) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM tables LEFT JOIN c USING (source_table)
GROUP BY tables.source_table"""


LANDING_TO_BRONZE = _landing_to_bronze()
