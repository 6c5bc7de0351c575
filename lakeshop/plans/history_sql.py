"""Reference SQL for the history jobs, over views named after the tables."""

from __future__ import annotations

from ..tables import PRODUCTS, SHOP_ORDERS, STREAMED_TABLES
from . import changes_sql as C

SALES_WITH_PRODUCT_HISTORY = f"""
WITH lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.created_at AS ordered_at,
         CAST(i.quantity * i.current_price AS DECIMAL(18,2)) AS revenue
  FROM ({C.MIRROR_ORDER_ITEMS}) i JOIN ({C.MIRROR_ORDERS}) o ON o.order_id = i.order_id
  WHERE i.order_id IN (SELECT order_id FROM ({C.MIRROR_PAYMENTS}) p WHERE order_id IS NOT NULL)),
old AS ({C.SCD4_PRODUCT_HISTORY}),
now AS ({C.SCD4_PRODUCT_CURRENT}),
picked AS (
  SELECT l.order_item_id, h.*, row_number() OVER (PARTITION BY l.order_item_id
                                                  ORDER BY h.change_time, h."offset", h."partition") AS rn
  FROM lines l JOIN old h ON h.product_id = l.product_id AND h.change_time > l.ordered_at)
SELECT l.order_item_id, l.order_id, l.product_id, l.ordered_at,
       CASE WHEN p.rn = 1 THEN p.product_name ELSE n.product_name END AS product_name,
       CASE WHEN p.rn = 1 THEN p.category_id ELSE n.category_id END AS category_id,
       CASE WHEN p.rn = 1 THEN p.seller_id ELSE n.seller_id END AS seller_id, l.revenue
FROM lines l LEFT JOIN picked p ON p.order_item_id = l.order_item_id AND p.rn = 1
LEFT JOIN now n ON n.product_id = l.product_id"""


def _orders_at(version: int) -> str:
    """The orders table after the first days with messages; their number is the version."""
    days = "SELECT DISTINCT CAST(timezone('UTC', \"timestamp\") AS DATE) AS day FROM change_events ORDER BY day"
    return C._ordered(SHOP_ORDERS, C._start(SHOP_ORDERS), C._table_cols(SHOP_ORDERS),
                      f"AND CAST(timezone('UTC', broker_time) AS DATE) IN ({days} LIMIT {version})")


ORDERS_VERSION_DIFF = f"""
WITH a AS ({_orders_at(30)}), b AS ({_orders_at(60)})
SELECT coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'inserted' WHEN b.order_id IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       a.status_id AS old_status_id, b.status_id AS new_status_id,
       a.total_amount AS old_total_amount, b.total_amount AS new_total_amount
FROM a FULL JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in SHOP_ORDERS.column_names)}"""

_STATUS = "CAST(json_extract_string({}, '$.StatusID') AS BIGINT)"

ORDER_LIFECYCLE = C._WITH + f""",
o AS (SELECT entity_key AS order_id, op, ts_ms, "offset", "partition", {_STATUS.format("before")} AS was, {_STATUS.format("after")} AS is_now,
             TRY_CAST(rtrim(json_extract_string(CASE WHEN op = 'd' THEN before ELSE after END, '$.CreatedAt'), 'Z') AS TIMESTAMP) AS created
      FROM msgs WHERE status = 'ok' AND source_table = 'Orders'),
entered AS (SELECT order_id, is_now, min(ts_ms) AS ts_ms FROM o
            WHERE op = 'c' OR (op = 'u' AND was IS DISTINCT FROM is_now) GROUP BY order_id, is_now),
last AS (SELECT order_id, created FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) AS rn FROM o) WHERE rn = 1)
SELECT l.order_id, l.created AS placed_at, epoch_ms(t.ts_ms) AS in_transit_at, epoch_ms(d.ts_ms) AS delivered_at,
       epoch_ms(r.ts_ms) AS returned_at, epoch_ms(c.ts_ms) AS cancelled_at,
       (d.ts_ms - epoch_us(l.created) / 1000.0) / 3600000.0 AS hours_to_deliver
FROM last l LEFT JOIN entered t ON t.order_id = l.order_id AND t.is_now = 2
LEFT JOIN entered d ON d.order_id = l.order_id AND d.is_now = 3
LEFT JOIN entered r ON r.order_id = l.order_id AND r.is_now = 4
LEFT JOIN entered c ON c.order_id = l.order_id AND c.is_now = 5"""

_CREATED, _UPDATED = (f"TRY_CAST(rtrim(json_extract_string(after, '$.{f}'), 'Z') AS TIMESTAMP)" for f in ("CreatedAt", "UpdatedAt"))

REBUILD_TABLES_FROM_LOG = C._WITH + f"""
SELECT source_table, entity_key, {_CREATED} AS created_at, {_UPDATED} AS updated_at, epoch_ms(ts_ms) AS last_event_time
FROM (SELECT *, row_number() OVER (PARTITION BY source_table, entity_key ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) AS rn
      FROM msgs WHERE status = 'ok' AND source_table IN ({", ".join(f"'{s}'" for s in STREAMED_TABLES)}))
WHERE rn = 1 AND op <> 'd'"""

# The sales fact over the mirrored tables instead of the snapshot.
LIVE_WAREHOUSE_REFRESH = f"""
WITH paid AS (SELECT order_id, min(created_at) AS created_at FROM ({C.MIRROR_PAYMENTS}) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT i.order_item_id, i.order_id, i.product_id, p.seller_id, o.customer_id, p.category_id,
       CAST(strftime(o.created_at, '%Y%m%d') AS INTEGER) AS order_date_key, o.status_id, i.quantity,
       p.price AS current_price, p.cost, CAST(i.quantity * p.price AS DECIMAL(18,2)) AS revenue,
       CAST(i.quantity * p.price - i.quantity * p.cost AS DECIMAL(18,2)) AS profit, paid.created_at
FROM ({C.MIRROR_ORDER_ITEMS}) i JOIN ({C.MIRROR_ORDERS}) o ON o.order_id = i.order_id
JOIN paid ON paid.order_id = i.order_id JOIN ({C.MIRROR_PRODUCTS}) p ON p.product_id = i.product_id"""

_PRICE, _COST = (C._typed("after", c) for c in PRODUCTS.columns if c.name in ("price", "cost"))

PRODUCT_PRICE_HISTORY = C._WITH + f""",
states AS (
  SELECT product_id, NULL AS ts_ms, true AS alive, price, cost FROM products WHERE product_id IS NOT NULL
  UNION ALL
  SELECT entity_key, ts_ms, op <> 'd', CASE WHEN op <> 'd' THEN {_PRICE} END, CASE WHEN op <> 'd' THEN {_COST} END
  FROM msgs WHERE status = 'ok' AND source_table = 'Products'
  QUALIFY row_number() OVER (PARTITION BY entity_key, ts_ms ORDER BY "offset" DESC, "partition" DESC) = 1),
compared AS (
  SELECT *, lag((alive, price, cost)) OVER (PARTITION BY product_id ORDER BY ts_ms NULLS FIRST) AS before FROM states),
changes AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY product_id ORDER BY ts_ms NULLS FIRST) AS next
  FROM compared WHERE (alive, price, cost) IS DISTINCT FROM before)
SELECT product_id, price, cost, epoch_ms(ts_ms) AS valid_from, epoch_ms(next) AS valid_to FROM changes WHERE alive"""
