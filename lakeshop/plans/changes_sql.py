"""Reference SQL for the change-log jobs, over views named after the tables.

The SQL decodes messages with DuckDB's JSON functions and applies changes
with window functions, independently of the Spark code.  Each constant is
built once from the table declarations, because every table follows the
same rules; the tests run it in DuckDB and compare with the job of the same
name.
"""

from __future__ import annotations

from ..operators.scd import DIMENSIONS, Dimension
from ..tables import DOUBLE, ID, INT, MONEY, PRODUCTS, STREAMED_TABLES, TEXT, TOPIC_TABLES, TS, Table

_KEY_FIELD = "CASE source_table " + " ".join(
    f"WHEN '{t.source}' THEN '{t.key_source}'" for t in TOPIC_TABLES.values()) + " END"


def _b64_money(s: str) -> str:
    """Base64 text of a two's-complement unscaled integer at scale 2, as decimal(18,2)."""
    h = f"hex(from_base64({s}))"
    signed = (f"(('0x' || {h})::HUGEINT - CASE WHEN substr({h}, 1, 1) >= '8' "
              f"THEN (2::HUGEINT ** (4 * length({h})))::HUGEINT ELSE 0 END)")
    return f"CASE WHEN {s} IS NULL THEN NULL ELSE CAST({signed}::DECIMAL(20,0) / 100 AS DECIMAL(18,2)) END"


def _json_long(img: str, field: str, sql_type: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type({img}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({img}, '$.{field}') AS {sql_type}) END")


def _typed(img: str, c) -> str:
    if c.kind == ID:
        return _json_long(img, c.source)
    if c.kind == INT:
        return _json_long(img, c.source, "INTEGER")
    if c.kind == MONEY:
        return _b64_money(f"json_extract_string({img}, '$.{c.source}')")
    if c.kind == TS:
        return f"TRY_CAST(rtrim(json_extract_string({img}, '$.{c.source}'), 'Z') AS TIMESTAMP)"
    if c.kind == DOUBLE:
        return (f"CASE WHEN json_type({img}, '$.{c.source}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract({img}, '$.{c.source}') AS DOUBLE) END")
    assert c.kind == TEXT
    return f"json_extract_string({img}, '$.{c.source}')"


_OBJ = "CASE WHEN json_type({env}, '$.{f}') = 'OBJECT' THEN json_extract({env}, '$.{f}') END"

# Every distinct message, decoded: status, op, ts_ms, keys and both images (JSON).
MESSAGES = f"""
raw AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
               "timestamp" FROM change_events),
txt AS (SELECT *, regexp_extract(topic, '[^.]*$') AS source_table,
               CAST(decode(value) AS VARCHAR) AS raw_value FROM raw),
obj AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(raw_value)
                         AND json_type(raw_value) = 'OBJECT' THEN CAST(raw_value AS JSON) END AS j
        FROM txt),
env AS (SELECT *, json_type(j, '$.payload') = 'OBJECT' AS has_payload,
               CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload')
                    ELSE j END AS e FROM obj),
fields AS (SELECT *, json_extract_string(e, '$.op') AS op,
                  CASE WHEN json_type(e, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                       THEN CAST(json_extract(e, '$.ts_ms') AS BIGINT) END AS ts_ms,
                  {_OBJ.format(env="e", f="before")} AS before,
                  {_OBJ.format(env="e", f="after")} AS after FROM env),
msgs AS (
  SELECT topic, "partition", "offset", source_table, raw_value, "timestamp" AS broker_time, op, ts_ms,
         before, after, before_key, after_key,
         CASE WHEN source_table IN ({", ".join(f"'{s}'" for s in TOPIC_TABLES)}) THEN
              CASE WHEN op = 'd' THEN before_key ELSE coalesce(after_key, before_key) END END AS entity_key,
         CASE WHEN value IS NULL THEN NULL
              WHEN j IS NULL THEN NULL
              ELSE coalesce(has_payload, false) END AS wrapped,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN j IS NULL THEN 'malformed'
              WHEN (CASE WHEN op = 'd' THEN before_key ELSE coalesce(after_key, before_key) END) IS NULL
                   OR source_table NOT IN ({", ".join(f"'{s}'" for s in TOPIC_TABLES)}) THEN 'null_key'
              WHEN op = 'u' AND before_key IS DISTINCT FROM after_key THEN 'key_change'
              WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
              ELSE 'ok' END AS status
  FROM (SELECT *,
          CASE WHEN json_type(before, '$.' || ({_KEY_FIELD})) IN ('BIGINT', 'UBIGINT')
               THEN CAST(json_extract(before, '$.' || ({_KEY_FIELD})) AS BIGINT) END AS before_key,
          CASE WHEN json_type(after, '$.' || ({_KEY_FIELD})) IN ('BIGINT', 'UBIGINT')
               THEN CAST(json_extract(after, '$.' || ({_KEY_FIELD})) AS BIGINT) END AS after_key
        FROM fields) f)"""

_WITH = "WITH " + MESSAGES.strip()

DECODED_CHANGE_EVENTS = _WITH + """
SELECT topic, "partition", "offset", source_table, op, ts_ms, entity_key, wrapped, status, broker_time
FROM msgs"""

CHANGE_EVENT_REJECTS = _WITH + f"""
SELECT topic, "partition", "offset", raw_value, status AS reason FROM msgs
WHERE source_table IN ({", ".join(f"'{s}'" for s in STREAMED_TABLES)})
  AND status NOT IN ('ok', 'tombstone')"""

CHANGE_EVENT_COUNTS = _WITH + """
SELECT source_table, op, count(*) AS events, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM msgs WHERE status = 'ok' GROUP BY source_table, op
UNION ALL
SELECT source_table, NULL, count(*), min(ts_ms), max(ts_ms) FROM msgs GROUP BY source_table"""

CHANGE_HISTORY_DAILY = _WITH + """
SELECT source_table, CAST(timezone('UTC', broker_time) AS DATE) AS ingest_date,
       count(*) FILTER (WHERE op IN ('c', 'r')) AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes, count(DISTINCT entity_key) AS distinct_keys,
       epoch_ms(min(ts_ms)) AS min_event_time, epoch_ms(max(ts_ms)) AS max_event_time
FROM msgs WHERE status = 'ok' GROUP BY 1, 2"""


def _events_cte(t: Table, cols, extra_where: str = "") -> str:
    img = "CASE WHEN op = 'd' THEN before ELSE after END"
    typed = ", ".join(f"{_typed('img', c)} AS {name}" for c, name in cols)
    return f"""ev AS (
  SELECT entity_key AS k, op, ts_ms, "offset", "partition", {typed}
  FROM (SELECT *, {img} AS img FROM msgs
        WHERE status = 'ok' AND source_table = '{t.source}' {extra_where}) m),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC, "offset" DESC,
                                                           "partition" DESC) AS rn_last FROM ev),
per_key AS (
  SELECT k, arg_max(op, {{'t': ts_ms, 'o': "offset", 'p': "partition"}})
              FILTER (WHERE op IN ('c', 'r', 'd')) AS last_cd,
         bool_or(op IN ('c', 'r')) AS has_c, bool_or(op = 'u') AS has_u, bool_or(op = 'd') AS has_d
  FROM ev GROUP BY k)"""


def _ordered(t: Table, start_sql: str, cols, extra_where: str = "", mode: str = "ordered") -> str:
    """Rows after applying a table's valid events to a start table (``start``)."""
    names = [n for _, n in cols]
    key = names[0]
    sel = ", ".join(f"r.{n}" for n in names)
    if mode == "ordered":
        exists = "(p.last_cd IN ('c', 'r') OR (p.last_cd IS NULL AND s.{key} IS NOT NULL))".format(key=key)
        body = f"""
SELECT {sel} FROM ranked r JOIN per_key p ON p.k = r.k LEFT JOIN start s ON s.{key} = r.k
WHERE r.rn_last = 1 AND {exists}"""
    elif mode == "latest":
        body = f"""
SELECT {sel} FROM ranked r WHERE r.rn_last = 1 AND r.op <> 'd'"""
    else:
        c_sel = ", ".join(f"c.{n}" for n in names)
        u_sel = ", ".join(f"u.{n}" for n in names)
        s_sel = ", ".join(f"s.{n}" for n in names)
        body = f"""
, last_c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC,
                 "offset" DESC, "partition" DESC) AS rn FROM ev WHERE op IN ('c', 'r')) WHERE rn = 1),
last_u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC,
                 "offset" DESC, "partition" DESC) AS rn FROM ev WHERE op = 'u') WHERE rn = 1)
SELECT {u_sel} FROM per_key p JOIN last_u u ON u.k = p.k LEFT JOIN start s ON s.{key} = p.k
WHERE NOT p.has_d AND (p.has_c OR s.{key} IS NOT NULL)
UNION ALL
SELECT {c_sel} FROM per_key p JOIN last_c c ON c.k = p.k WHERE NOT p.has_d AND NOT p.has_u
UNION ALL
SELECT {s_sel} FROM per_key p JOIN start s ON s.{key} = p.k
WHERE NOT p.has_d AND NOT p.has_c AND NOT p.has_u"""
        return (_WITH + f",\nstart AS ({start_sql}),\n" + _events_cte(t, cols, extra_where) + body
                + f"""
UNION ALL
SELECT {", ".join(f"s.{n}" for n in names)} FROM start s WHERE s.{key} NOT IN (SELECT k FROM ev)""")
    untouched = f"""
UNION ALL
SELECT {", ".join(f"s.{n}" for n in names)} FROM start s WHERE s.{key} NOT IN (SELECT k FROM ev)"""
    return _WITH + f",\nstart AS ({start_sql}),\n" + _events_cte(t, cols, extra_where) + body + untouched


def _table_cols(t: Table, with_evolving: bool = False):
    cols = t.columns + (t.evolving if with_evolving else ())
    return [(c, c.name) for c in cols]


def _start(t: Table, with_evolving: bool = False) -> str:
    extra = ", CAST(NULL AS DOUBLE) AS weight_kg" if with_evolving else ""
    return f"SELECT {', '.join(t.column_names)}{extra} FROM {t.name}"


def _mirror(source: str, mode: str = "ordered") -> str:
    t = STREAMED_TABLES[source]
    return _ordered(t, _start(t), _table_cols(t), mode=mode)


MIRROR_CUSTOMERS = _mirror("Customers")
MIRROR_SELLERS = _mirror("Sellers")
MIRROR_CATEGORIES = _mirror("ProductCategories")
MIRROR_PRODUCTS = _mirror("Products")
MIRROR_ORDER_STATUSES = _mirror("OrderStatus")
MIRROR_ORDERS = _mirror("Orders")
MIRROR_ORDER_ITEMS = _mirror("OrderItems")
MIRROR_REASONS = _mirror("Reasons")
MIRROR_PAYMENTS = _mirror("Payments")

LATEST_STATE_PRODUCTS = _mirror("Products", "latest")
LATEST_STATE_ORDERS = _mirror("Orders", "latest")

PHASED_APPLY_CUSTOMERS = _mirror("Customers", "phased")
PHASED_APPLY_SELLERS = _mirror("Sellers", "phased")
PHASED_APPLY_PRODUCTS = _mirror("Products", "phased")

MERGE_EVOLVING_PRODUCTS = _ordered(PRODUCTS, _start(PRODUCTS, True), _table_cols(PRODUCTS, True))

PRODUCTS_AS_OF_TIME = _ordered(
    PRODUCTS, _start(PRODUCTS), _table_cols(PRODUCTS),
    "AND ts_ms <= epoch_ms(TIMESTAMP '2025-02-15 00:00:00')")

PRODUCTS_AS_OF_INGEST = _ordered(
    PRODUCTS, _start(PRODUCTS), _table_cols(PRODUCTS),
    "AND CAST(timezone('UTC', broker_time) AS DATE) <= DATE '2025-02-28'")


def _dim_cols(d: Dimension):
    return [(d.table.column(s), name) for _, name, s in d.mapping]


def _dim_start(d: Dimension) -> str:
    return "SELECT " + ", ".join(f"{s} AS {name}" for _, name, s in d.mapping) + f" FROM {d.table.name}"


def _scd4_current(name: str) -> str:
    d = DIMENSIONS[name]
    return _ordered(d.table, _dim_start(d), _dim_cols(d))


def _scd4_history(name: str) -> str:
    d = DIMENSIONS[name]
    cols = ", ".join(f"{_typed('before', c)} AS {n}" for c, n in _dim_cols(d))
    return _WITH + f"""
SELECT {cols}, CASE WHEN op = 'u' THEN 'UPDATE' ELSE 'DELETE' END AS change_type,
       epoch_ms(ts_ms) AS change_time, "partition", "offset"
FROM msgs WHERE status = 'ok' AND source_table = '{d.table.source}' AND op IN ('u', 'd')
  AND before_key IS NOT NULL"""


SCD4_CUSTOMER_CURRENT = _scd4_current("customer")
SCD4_SELLER_CURRENT = _scd4_current("seller")
SCD4_CATEGORY_CURRENT = _scd4_current("category")
SCD4_PRODUCT_CURRENT = _scd4_current("product")
SCD4_ORDER_STATUS_CURRENT = _scd4_current("order_status")
SCD4_CUSTOMER_HISTORY = _scd4_history("customer")
SCD4_SELLER_HISTORY = _scd4_history("seller")
SCD4_CATEGORY_HISTORY = _scd4_history("category")
SCD4_PRODUCT_HISTORY = _scd4_history("product")
SCD4_ORDER_STATUS_HISTORY = _scd4_history("order_status")

SILVER_STREAM_ALL_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source_table, CAST(count(*) AS BIGINT) AS row_count FROM ({_mirror(source)}) AS m{i}"
    for i, source in enumerate(STREAMED_TABLES))

GOLD_STREAM_ALL_DIMS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, (SELECT CAST(count(*) AS BIGINT) FROM ({_scd4_current(name)}) c{i}) "
    f"AS current_rows, (SELECT CAST(count(*) AS BIGINT) FROM ({_scd4_history(name)}) h{i}) AS history_rows"
    for i, name in enumerate(DIMENSIONS))

DEDUPLICATE_CHANGE_EVENTS = _WITH + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_table, entity_key
                                        ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) AS rn
           FROM msgs WHERE status = 'ok')
SELECT source_table, entity_key, op, ts_ms, "partition", "offset",
       CAST(CASE WHEN op = 'd' THEN before ELSE after END AS VARCHAR) AS image_json
FROM ranked WHERE rn = 1"""

# Every distinct message once, as text.  Drained from one file, all of it is
# stored by the first micro-batch.
CHANGE_LOG_ARCHIVE = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       CAST(decode(key) AS VARCHAR) AS key_text, CAST(decode(value) AS VARCHAR) AS value_text,
       "timestamp" AS broker_time, CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date,
       CAST(0 AS BIGINT) AS batch_id
FROM change_events"""

# Per archived micro-batch; drained from one file, everything is batch 0.
CHANGE_HISTORY_BY_BATCH = _WITH + """
SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS messages,
       count(*) FILTER (WHERE status = 'ok' AND op IN ('c', 'r')) AS inserts,
       count(*) FILTER (WHERE status = 'ok' AND op = 'u') AS updates,
       count(*) FILTER (WHERE status = 'ok' AND op = 'd') AS deletes,
       count(*) FILTER (WHERE status NOT IN ('ok', 'tombstone')
                        AND source_table IN (""" + ", ".join(f"'{s}'" for s in STREAMED_TABLES) + """)) AS rejects,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
       epoch_ms(min(ts_ms) FILTER (WHERE status = 'ok')) AS first_event_time,
       epoch_ms(max(ts_ms) FILTER (WHERE status = 'ok')) AS last_event_time
FROM msgs"""

# Messages as delivered, copies included: what a micro-batch receives.
_DELIVERED = _WITH.replace('SELECT DISTINCT ON (topic, "partition", "offset") topic', "SELECT topic", 1)

# Drained from one file, the Orders mirror runs one batch: its message counts,
# the snapshot's rows before it and the mirror's rows after it.
MIRROR_BATCH_REPORT = _DELIVERED + f"""
SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS messages,
       count(*) FILTER (WHERE status = 'ok' AND op IN ('c', 'r')) AS inserts,
       count(*) FILTER (WHERE status = 'ok' AND op = 'u') AS updates,
       count(*) FILTER (WHERE status = 'ok' AND op = 'd') AS deletes,
       count(*) FILTER (WHERE status = 'tombstone') AS tombstones,
       count(*) FILTER (WHERE status NOT IN ('ok', 'tombstone')) AS rejects,
       (SELECT count(*) FROM shop_orders) AS rows_before,
       (SELECT count(*) FROM ({MIRROR_ORDERS}) m) AS rows_after
FROM msgs WHERE source_table = 'Orders'"""
