"""Reference SQL (DuckDB dialect) for the shop jobs, written independently of the Spark code.

Each constant states what one job returns over the tables registered as views under their
own names (shop_users, shop_orders, shop_order_items, shop_products, shop_changes). The
test suite runs them in DuckDB and compares with the Spark result row for row.
"""

from __future__ import annotations

_IMAGE = """CASE WHEN op = 'd' THEN "before" ELSE "after" END"""

# Every valid change once per seq, with its image text; shared by all shop statements.
VALID_CHANGES_CTE = f"""
changes_once AS (
  SELECT DISTINCT seq, source_table, op, ts, "before", "after" FROM shop_changes
),
valid_changes AS (
  SELECT seq, source_table, op, ts, {_IMAGE} AS img
  FROM changes_once
  WHERE source_table IN ('products', 'users', 'orders', 'order_items')
    AND op IN ('c', 'u', 'd')
    AND {_IMAGE} IS NOT NULL
    AND json_valid({_IMAGE})
    AND json_type(({_IMAGE})::JSON) = 'OBJECT'
    AND json_type(({_IMAGE})::JSON, '$.id') = 'VARCHAR'
)"""

_TS = "try_strptime(json_extract_string(img, '$.{c}'), '%Y-%m-%dT%H:%M:%SZ')"
_BIG = "TRY_CAST(json_extract(img, '$.{c}') AS BIGINT)"
_TXT = "json_extract_string(img, '$.{c}')"

_DECODE = {
    "users": [("name", _TXT), ("age", "TRY_CAST(json_extract(img, '$.{c}') AS INTEGER)"),
              ("gender", _TXT), ("ctime", _TS), ("utime", _TS)],
    "orders": [("amount", _BIG), ("user_id", _TXT), ("ctime", _TS), ("utime", _TS)],
    "order_items": [("product_id", _TXT), ("order_id", _TXT), ("price", _BIG),
                    ("quantity", "TRY_CAST(json_extract(img, '$.{c}') AS DECIMAL(10,0))"),
                    ("discount", _BIG), ("ctime", _TS), ("utime", _TS)],
    "products": [("title", _TXT), ("price", _BIG), ("ctime", _TS), ("utime", _TS)],
}


def _decoded_cte(table: str) -> str:
    cols = ", ".join(f"{expr.format(c=c)} AS {c}" for c, expr in _DECODE[table])
    return f"""
{table}_decoded AS (
  SELECT json_extract_string(img, '$.id') AS id, op, seq, ts, {cols}
  FROM valid_changes WHERE source_table = '{table}'
)"""


def _mirror_cte(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""{_decoded_cte(table)},
{table}_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM {table}_decoded
  ) WHERE rn = 1
),
{table}_current AS (
  SELECT {cols} FROM shop_{table} WHERE id NOT IN (SELECT id FROM {table}_last)
  UNION ALL
  SELECT {cols} FROM {table}_last WHERE op <> 'd'
)"""


def mirror_sql(table: str, columns: list[str]) -> str:
    return f"WITH {VALID_CHANGES_CTE},{_mirror_cte(table, columns)}\nSELECT * FROM {table}_current"


USERS_MIRROR_SQL = mirror_sql("users", ["id", "name", "age", "ctime", "utime"])
ORDERS_MIRROR_SQL = mirror_sql("orders", ["id", "amount", "user_id", "ctime", "utime"])
ORDER_ITEMS_MIRROR_SQL = mirror_sql("order_items", ["id", "product_id", "order_id", "price", "ctime", "utime"])
PRODUCTS_MIRROR_SQL = mirror_sql("products", ["id", "title", "price", "ctime", "utime"])

_MATCHED_CTES = (f"WITH {VALID_CHANGES_CTE},"
                 f"{_mirror_cte('orders', ['id', 'user_id'])},"
                 f"{_mirror_cte('order_items', ['id', 'product_id', 'order_id', 'price'])},"
                 """
matched AS (
  SELECT i.id AS item_id, i.order_id, i.product_id, i.price, o.user_id
  FROM order_items_current i JOIN orders_current o ON i.order_id = o.id
)""")

ITEMS_JOIN_ORDERS_SQL = _MATCHED_CTES + "\nSELECT * FROM matched"

USER_SPEND_SQL = _MATCHED_CTES + """
SELECT user_id AS id, CAST(SUM(price) AS BIGINT) AS price1 FROM matched GROUP BY user_id"""

PRODUCT_SALES_SQL = _MATCHED_CTES + """
SELECT product_id AS id, COUNT(*) AS quantity FROM matched GROUP BY product_id"""

# The salt is the first 8 hex digits of md5(line id) read as an integer, modulo 256.
USER_SPEND_BUCKETS_SQL = _MATCHED_CTES + """
SELECT user_id AS id, CAST(('0x' || substr(md5(item_id), 1, 8))::BIGINT % 256 AS INTEGER) AS bucket,
       CAST(SUM(price) AS BIGINT) AS price1
FROM matched GROUP BY 1, 2"""

SALTED_PRODUCT_SALES_SQL = PRODUCT_SALES_SQL

PRODUCT_SALES_BUCKETS_SQL = _MATCHED_CTES + """
SELECT product_id AS id, CAST(('0x' || substr(md5(item_id), 1, 8))::BIGINT % 256 AS INTEGER) AS bucket,
       COUNT(*) AS quantity
FROM matched GROUP BY 1, 2"""

PRODUCT_SALES_CROSS_SQL = (f"WITH {VALID_CHANGES_CTE},"
                           f"{_mirror_cte('orders', ['id'])},"
                           f"{_mirror_cte('order_items', ['id', 'product_id', 'order_id'])}" + """
SELECT i.product_id AS id, CAST(COUNT(*) * (SELECT COUNT(*) FROM orders_current) AS BIGINT) AS quantity
FROM order_items_current i
WHERE i.order_id IS NOT NULL AND (SELECT COUNT(*) FROM orders_current) > 0
GROUP BY i.product_id""")

USER_SPEND_SNAPSHOT_SQL = """
SELECT o.user_id AS id, CAST(SUM(i.price) AS BIGINT) AS price1
FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.id GROUP BY o.user_id"""

PRODUCT_SALES_SNAPSHOT_SQL = """
SELECT i.product_id AS id, COUNT(*) AS quantity
FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.id GROUP BY i.product_id"""

ORDER_LINE_BUCKETS_SQL = """
SELECT id, CAST(('0x' || substr(md5(id), 1, 8))::BIGINT % 256 AS INTEGER) AS bucket FROM shop_order_items"""

CONFORM_ORDER_ITEMS_SQL = """
SELECT id, order_id, product_id, price, discount, CAST(quantity AS DECIMAL(10,0)) AS quantity, ctime, utime
FROM shop_order_items"""

QUARANTINE_SQL = """
WITH once AS (SELECT DISTINCT seq, source_table, op, "before", "after" FROM shop_changes),
judged AS (
  SELECT seq, source_table, op, "after",
    CASE
      WHEN source_table IS NULL OR source_table NOT IN ('products', 'users', 'orders', 'order_items') THEN 'unknown_table'
      WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'bad_op'
      WHEN (CASE WHEN op = 'd' THEN "before" ELSE "after" END) IS NULL THEN 'bad_image'
      WHEN NOT json_valid(CASE WHEN op = 'd' THEN "before" ELSE "after" END) THEN 'bad_image'
      WHEN json_type((CASE WHEN op = 'd' THEN "before" ELSE "after" END)::JSON) <> 'OBJECT' THEN 'bad_image'
      WHEN coalesce(json_type((CASE WHEN op = 'd' THEN "before" ELSE "after" END)::JSON, '$.id'), '') <> 'VARCHAR' THEN 'bad_image'
    END AS reason
  FROM once
)
SELECT seq, source_table, op, reason, "after" FROM judged WHERE reason IS NOT NULL"""


def changelog_sql(table: str) -> str:
    cols = [c for c, _ in _DECODE[table]]
    snap_cols = ", ".join(cols)
    return (f"WITH {VALID_CHANGES_CTE},{_decoded_cte(table)}\n"
            f"SELECT id, 'r' AS op, CAST(0 AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS ts, {snap_cols} "
            f"FROM shop_{table}\nUNION ALL\nSELECT id, op, seq, ts, {snap_cols} FROM {table}_decoded")


CDC_CHANGELOG_USERS_SQL = changelog_sql("users")
CDC_CHANGELOG_ORDERS_SQL = changelog_sql("orders")
CDC_CHANGELOG_ORDER_ITEMS_SQL = changelog_sql("order_items")
CDC_CHANGELOG_PRODUCTS_SQL = changelog_sql("products")


def _compaction_part(table: str) -> str:
    return f"""
SELECT '{table}' AS source_table, id, 'r' AS op, CAST(0 AS BIGINT) AS seq FROM shop_{table}
WHERE id NOT IN (SELECT json_extract_string(img, '$.id') FROM valid_changes WHERE source_table = '{table}')"""


CHANGELOG_COMPACTION_SQL = f"""WITH {VALID_CHANGES_CTE},
last AS (
  SELECT source_table, json_extract_string(img, '$.id') AS id, op, seq,
         row_number() OVER (PARTITION BY source_table, json_extract_string(img, '$.id') ORDER BY seq DESC) AS rn
  FROM valid_changes
)
SELECT source_table, id, op, seq FROM last WHERE rn = 1
UNION ALL""" + "\nUNION ALL".join(_compaction_part(t) for t in ("products", "users", "orders", "order_items"))


# The unified change log: each table's snapshot rows and valid changes, keyed by table.
CDC_INGEST_LOG_SQL = f"""WITH {VALID_CHANGES_CTE}
SELECT source_table, json_extract_string(img, '$.id') AS id, seq, op, ts FROM valid_changes
UNION ALL SELECT 'products', id, 0, 'r', NULL::TIMESTAMPTZ FROM shop_products
UNION ALL SELECT 'users', id, 0, 'r', NULL::TIMESTAMPTZ FROM shop_users
UNION ALL SELECT 'orders', id, 0, 'r', NULL::TIMESTAMPTZ FROM shop_orders
UNION ALL SELECT 'order_items', id, 0, 'r', NULL::TIMESTAMPTZ FROM shop_order_items"""

_FIRST_IMAGE = """CASE WHEN op = 'd' THEN "before" ELSE "after" END"""

CHANGE_LAG_REPORT_SQL = f"""
WITH firsts AS (
  SELECT seq, source_table, op, {_FIRST_IMAGE} AS img, min(arrived_at) AS arrived_at
  FROM shop_changes
  WHERE source_table IN ('products', 'users', 'orders', 'order_items')
    AND op IN ('c', 'u', 'd')
    AND {_FIRST_IMAGE} IS NOT NULL
    AND json_valid({_FIRST_IMAGE})
    AND json_type(({_FIRST_IMAGE})::JSON) = 'OBJECT'
    AND json_type(({_FIRST_IMAGE})::JSON, '$.id') = 'VARCHAR'
  GROUP BY 1, 2, 3, 4
),
keyed AS (
  SELECT source_table, json_extract_string(img, '$.id') AS id, seq, arrived_at FROM firsts
),
judged AS (
  SELECT *, coalesce(seq < max(seq) OVER (PARTITION BY source_table, id ORDER BY arrived_at, seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM keyed
)
SELECT source_table, CAST(timezone('UTC', arrived_at) AS DATE) AS batch_day,
       COUNT(*) AS changes, CAST(SUM(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM judged GROUP BY 1, 2"""

ORDERS_HISTORY_SQL = f"""WITH log AS ({CDC_CHANGELOG_ORDERS_SQL}),
timed AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM log)
SELECT id, seq, amount, user_id, ctime, utime,
       CASE WHEN op <> 'r' THEN ts END AS valid_from, valid_to
FROM timed WHERE op <> 'd'"""

BROKEN_REFERENCES_SQL = f"""WITH lines AS ({ORDER_ITEMS_MIRROR_SQL}),
ends AS ({CHANGELOG_COMPACTION_SQL}),
keys AS (SELECT id, 'order_id' AS column_name, order_id AS missing_id, 'orders' AS named FROM lines
         UNION ALL SELECT id, 'product_id', product_id, 'products' FROM lines)
SELECT k.id, column_name, missing_id, CASE WHEN e.op = 'd' THEN 'deleted' ELSE 'unknown' END AS state
FROM keys k LEFT JOIN ends e ON e.source_table = k.named AND e.id = k.missing_id
WHERE missing_id IS NOT NULL AND (e.op IS NULL OR e.op = 'd')"""

ORDER_DOCUMENTS_SQL = f"""WITH orders AS ({ORDERS_MIRROR_SQL}), users AS ({USERS_MIRROR_SQL}),
products AS ({PRODUCTS_MIRROR_SQL}),
lines AS ({mirror_sql("order_items", ["id", "product_id", "order_id", "price", "quantity"])}),
nested AS (
  SELECT l.order_id, list(struct_pack(id := l.id, product_id := l.product_id, title := p.title, price := l.price,
    quantity := l.quantity::DECIMAL(10,0)) ORDER BY l.id) AS lines
  FROM lines l LEFT JOIN products p ON p.id = l.product_id GROUP BY l.order_id
)
SELECT o.id, o.amount, o.user_id, u.name AS user_name, o.ctime, o.utime, coalesce(n.lines, []) AS lines
FROM orders o LEFT JOIN users u ON u.id = o.user_id LEFT JOIN nested n ON n.order_id = o.id"""


def _read_while_changing(table: str, reads: str) -> str:
    """Current rows of ``table`` from rows read at log positions and the changes they had not seen."""
    columns = ", ".join(["id", *(column for column, _ in _DECODE[table] if column in ("order_id", "product_id", "price", "user_id"))])
    return f"""{_decoded_cte(table)},
{table}_unseen AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.id ORDER BY d.seq DESC) AS rn
  FROM {table}_decoded d LEFT JOIN shop_change_positions p USING (seq) LEFT JOIN {reads} r ON r.id = d.id
  WHERE r.id IS NULL OR p.log_file IS NULL OR p.log_file > r.log_file
    OR (p.log_file = r.log_file AND p.log_pos > r.log_pos)
),
{table}_current AS (
  SELECT {columns} FROM {reads} WHERE id NOT IN (SELECT id FROM {table}_unseen)
  UNION ALL
  SELECT {columns} FROM {table}_unseen WHERE rn = 1 AND op <> 'd'
)"""


USER_SPEND_LIVE_START_SQL = f"""WITH {VALID_CHANGES_CTE},
{_read_while_changing("orders", "shop_order_reads")},
{_read_while_changing("order_items", "shop_item_reads")}
SELECT o.user_id AS id, sum(i.price)::BIGINT AS price1
FROM order_items_current i JOIN orders_current o ON o.id = i.order_id GROUP BY o.user_id"""
