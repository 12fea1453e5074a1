"""Check SQL (DuckDB dialect) for the queries whose result plain SQL can state.

The tables are registered as views under their own names. Tests run each
statement next to the DataFrame query and compare the row multisets.
"""

from __future__ import annotations

from plantsync.operators import backlog as bl
from plantsync.operators import billing, checks, codes, merging, queue, refresh, sync
from plantsync.operators import recipes as rc
from plantsync.streaming.progress import WORK_PROGRESS_SQL

OPEN_ORDERS_SQL = bl.OPEN_ORDERS_SQL

LINES_WITHOUT_HEADER_SQL = """
SELECT l.order_id, l.line_no, l.product_id, l.qty, l.unit_price, l.line_desc
FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = l.order_id)
"""

ORDERS_MISSING_CUSTOMER_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date FROM ({bl.OPEN_ORDERS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM customer_accounts c WHERE c.customer_id = o.customer_id)
"""

UNKNOWN_ROUTE_PROCESSES_SQL = """
SELECT r.process_id, count(*) AS routing_rows, count(DISTINCT r.product_id) AS products
FROM routings r
WHERE NOT EXISTS (SELECT 1 FROM processes p WHERE rtrim(p.process_id) = rtrim(r.process_id))
GROUP BY r.process_id
"""

STORED_KEY_DUPLICATES_SQL = """
SELECT order_id, coalesce(stage, '') AS stage, count(*) AS items, min(id) AS min_id, max(id) AS max_id
FROM work_items GROUP BY order_id, coalesce(stage, '') HAVING count(*) >= 2
"""

BILLING_DOC_NUMBER_COLLISIONS_SQL = """
SELECT d.doc_id, d.doc_types, d.headers, coalesce(l.lines, 0) AS lines
FROM (SELECT doc_id, count(DISTINCT doc_type) AS doc_types, count(*) AS headers
      FROM billing_docs GROUP BY doc_id HAVING count(DISTINCT doc_type) >= 2) d
LEFT JOIN (SELECT doc_id, count(*) AS lines FROM billing_lines GROUP BY doc_id) l ON l.doc_id = d.doc_id
"""

OVER_BILLED_LINES_SQL = f"""
WITH billed AS ({bl.BILLED_TOTALS_SQL})
SELECT l.order_id, l.line_no, l.product_id, l.qty, b.billed_qty
FROM order_lines l JOIN billed b ON b.order_id = l.order_id AND b.product_id = rtrim(l.product_id)
WHERE l.order_id IN (SELECT order_id FROM sales_orders) AND l.qty < b.billed_qty
"""

BILLING_WITHOUT_ORDER_LINE_SQL = f"""
WITH billed AS ({bl.BILLED_TOTALS_SQL})
SELECT b.order_id, b.product_id, b.billed_qty FROM billed b
WHERE b.order_id IS NOT NULL AND b.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = b.order_id AND rtrim(l.product_id) = b.product_id)
"""

STAGE_WORKLOAD_SQL = f"""
SELECT stage, count(*) AS steps, count(DISTINCT order_id) AS orders, sum(pending_qty) AS pending_qty
FROM ({bl.OPEN_BACKLOG_SQL}) GROUP BY stage
"""

BACKLOG_ORDER_PROFILE_SQL = f"""
SELECT order_id, count(DISTINCT coalesce(product_id, '')) AS products, count(*) AS steps
FROM ({bl.OPEN_BACKLOG_SQL}) GROUP BY order_id
"""

_PENDING_WITH_PRICE_SQL = f"""
WITH billed AS ({bl.BILLED_TOTALS_SQL}), open_orders AS ({bl.OPEN_ORDERS_SQL})
SELECT l.order_id, l.product_id, l.unit_price, o.customer_id,
       l.qty - coalesce(b.billed_qty, 0) AS pending_qty
FROM order_lines l
JOIN open_orders o ON o.order_id = l.order_id
LEFT JOIN billed b ON b.order_id = l.order_id AND b.product_id = rtrim(l.product_id)
WHERE l.qty - coalesce(b.billed_qty, 0) > 0
"""

UNBILLED_VALUE_BY_ORDER_SQL = f"""
SELECT order_id, count(*) AS lines, sum(pending_qty) AS pending_qty, sum(pending_qty * unit_price) AS pending_value
FROM ({_PENDING_WITH_PRICE_SQL}) GROUP BY order_id
"""

PENDING_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(pending_qty) AS pending_qty
FROM ({_PENDING_WITH_PRICE_SQL}) GROUP BY product_id
"""

CUSTOMER_BACKLOG_SQL = f"""
SELECT p.customer_id, c.customer_name, count(DISTINCT p.order_id) AS orders, count(*) AS lines,
       sum(p.pending_qty) AS pending_qty
FROM ({_PENDING_WITH_PRICE_SQL}) p LEFT JOIN customer_accounts c ON c.customer_id = p.customer_id
GROUP BY p.customer_id, c.customer_name
"""

BOARD_DEMAND_SQL = f"""
SELECT s.material_id,
       CAST(sum(CAST(p.pending_qty AS DECIMAL(19,3)) * CAST(s.material_qty AS DECIMAL(18,6))) AS DECIMAL(38,6)) AS demand,
       count(DISTINCT s.product_id) AS products, count(*) AS pairs
FROM ({_PENDING_WITH_PRICE_SQL}) p JOIN ({rc.LAST_BOM_ROW_PER_KEY_SQL}) s ON rtrim(s.product_id) = rtrim(p.product_id)
GROUP BY s.material_id
"""

BOM_CODES_MISSING_ITEMS_SQL = f"""
SELECT b.product_id, b.line_no, b.material_id,
       rtrim(b.material_id) IN ({', '.join(repr(o) for o, _ in rc.BOARD_CODE_CORRECTIONS)}) AS has_correction
FROM bom_lines b
WHERE NOT EXISTS (SELECT 1 FROM item_master i WHERE rtrim(i.item_id) = rtrim(b.material_id))
"""

STORED_DUE_DATE_AUDIT_SQL = """
SELECT id, order_id, due_date,
       CASE WHEN trim(due_date, ' \t\n\r') = '' THEN 'blank' ELSE 'malformed' END AS problem
FROM work_items
WHERE due_date IS NOT NULL AND NOT (
  regexp_matches(trim(due_date, ' \t\n\r'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND TRY_CAST(trim(due_date, ' \t\n\r') AS DATE) IS NOT NULL)
"""

ORACLE_SQL: dict[str, str] = {
    "open_orders": OPEN_ORDERS_SQL,
    "billed_totals": bl.BILLED_TOTALS_SQL,
    "pending_order_lines": bl.PENDING_ORDER_LINES_SQL,
    "order_lines_enriched": bl.ORDER_LINES_ENRICHED_SQL,
    "routing_steps": bl.ROUTING_STEPS_SQL,
    "classify_processes": bl.CLASSIFY_PROCESSES_SQL,
    "backlog_without_routing": bl.BACKLOG_WITHOUT_ROUTING_SQL,
    "open_backlog": bl.OPEN_BACKLOG_SQL,
    "sorted_backlog": bl.OPEN_BACKLOG_SQL,
    "orders_missing_customer": ORDERS_MISSING_CUSTOMER_SQL,
    "stored_key_duplicates": STORED_KEY_DUPLICATES_SQL,
    "lines_without_header": LINES_WITHOUT_HEADER_SQL,
    "unknown_route_processes": UNKNOWN_ROUTE_PROCESSES_SQL,
    "billing_doc_number_collisions": BILLING_DOC_NUMBER_COLLISIONS_SQL,
    "over_billed_lines": OVER_BILLED_LINES_SQL,
    "billing_without_order_line": BILLING_WITHOUT_ORDER_LINE_SQL,
    "stage_workload": STAGE_WORKLOAD_SQL,
    "backlog_order_profile": BACKLOG_ORDER_PROFILE_SQL,
    "unbilled_value_by_order": UNBILLED_VALUE_BY_ORDER_SQL,
    "pending_by_product": PENDING_BY_PRODUCT_SQL,
    "customer_backlog": CUSTOMER_BACKLOG_SQL,
    "board_demand": BOARD_DEMAND_SQL,
    "board_items": rc.BOARD_ITEMS_SQL,
    "bom_with_items": rc.BOM_WITH_ITEMS_SQL,
    "corrected_bom_codes": rc.CORRECTED_BOM_CODES_SQL,
    "board_bom": rc.BOARD_BOM_SQL,
    "board_bom_distinct": rc.BOARD_BOM_DISTINCT_SQL,
    "last_bom_row_per_key": rc.LAST_BOM_ROW_PER_KEY_SQL,
    "recipes_only_in_target": rc.RECIPES_ONLY_IN_TARGET_SQL,
    "bom_codes_missing_items": BOM_CODES_MISSING_ITEMS_SQL,
}


# -- work-item load, state seeding, recipes and audits ---------------------------------
# These restate the aggregate-and-join-back operators with window functions.

_OUTER_WS = r"'^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$'"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_OUTER_WS}, '', 'g')"


def _narrow_int(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 0 ELSE TRY_CAST(trunc({expr}) AS INTEGER) END"


def _overflow_int(expr: str) -> str:
    return f"({expr} IS NOT NULL AND TRY_CAST(trunc({expr}) AS INTEGER) IS NULL)"


_PRICE_OVERFLOW = "(unit_price IS NOT NULL AND TRY_CAST(unit_price AS DECIMAL(10,2)) IS NULL)"

_CONFORMED_COLUMNS = f"""
  order_id,
  coalesce(status, '') AS status,
  coalesce(strftime(order_date, '%Y-%m-%d'), '1970-01-01') AS order_date,
  coalesce(strftime(due_date, '%Y-%m-%d'), '1970-01-01') AS due_date,
  coalesce(memo, '') AS memo,
  coalesce(product_id, '') AS product_id,
  {_narrow_int('ordered_qty')} AS ordered_qty,
  {_narrow_int('billed_qty')} AS billed_qty,
  {_narrow_int('pending_qty')} AS pending_qty,
  CASE WHEN unit_price IS NULL THEN 0 ELSE TRY_CAST(unit_price AS DECIMAL(10,2)) END AS unit_price,
  coalesce(line_desc, '') AS line_desc,
  coalesce(customer_name, '') AS customer_name,
  coalesce({_trim('process_id')}, '') AS process_id,
  stage,
  nullif({_trim('process_desc')}, '') AS process_desc,
  {_narrow_int('run_time')} AS run_time
"""

_BAD_ROW = (
    f"({_overflow_int('ordered_qty')} OR {_overflow_int('billed_qty')} OR {_overflow_int('pending_qty')}"
    f" OR {_PRICE_OVERFLOW} OR {_overflow_int('run_time')})"
)

CONFORM_BACKLOG_SQL = f"""
SELECT {_CONFORMED_COLUMNS}, NOT {_BAD_ROW} AS storable FROM ({bl.OPEN_BACKLOG_SQL})
"""

BACKLOG_REJECTS_SQL = f"""
SELECT order_id, coalesce(product_id, '') AS product_id, coalesce({_trim('process_id')}, '') AS process_id, stage,
       unit_price,
       CASE WHEN {_overflow_int('ordered_qty')} THEN 'ordered_qty'
            WHEN {_overflow_int('billed_qty')} THEN 'billed_qty'
            WHEN {_overflow_int('pending_qty')} THEN 'pending_qty'
            WHEN {_PRICE_OVERFLOW} THEN 'unit_price'
            ELSE 'run_time' END AS reason
FROM ({bl.OPEN_BACKLOG_SQL}) WHERE {_BAD_ROW}
"""

_STAGE_OR_BLANK = "coalesce(stage, '')"
_SKIPPED = f"upper({_trim(_STAGE_OR_BLANK)}) = 'EMBALADO'"
_LOAD_ORDER_SQL = (
    "product_id NULLS FIRST, process_id NULLS FIRST, ordered_qty NULLS FIRST, "
    "unit_price NULLS FIRST, line_desc NULLS FIRST"
)

NEW_WORK_ITEM_KEYS_SQL = f"""
SELECT DISTINCT order_id, stage FROM ({bl.OPEN_BACKLOG_SQL}) WHERE NOT {_SKIPPED}
EXCEPT
SELECT order_id, coalesce(stage, '') FROM work_items
"""

FIRST_ROW_PER_WORK_KEY_SQL = f"""
SELECT * FROM ({bl.OPEN_BACKLOG_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id, stage ORDER BY {_LOAD_ORDER_SQL}) = 1
"""

def _positioned_sql(stored_items: str = "work_items") -> str:
    return f"""
WITH b AS ({bl.OPEN_BACKLOG_SQL}),
stored AS (SELECT DISTINCT order_id, coalesce(stage, '') AS stage FROM {stored_items}),
live AS (
  SELECT b.*, {_BAD_ROW} AS bad, s.order_id IS NOT NULL AS is_stored,
         row_number() OVER (PARTITION BY b.order_id, b.stage ORDER BY {_LOAD_ORDER_SQL}) AS pos
  FROM b LEFT JOIN stored s ON s.order_id = b.order_id AND s.stage = b.stage
  WHERE NOT upper({_trim("coalesce(b.stage, '')")}) = 'EMBALADO'
),
firsts AS (SELECT order_id, stage, min(pos) FILTER (WHERE NOT bad) AS w FROM live GROUP BY order_id, stage),
decided AS (
  SELECT l.*, CASE WHEN l.is_stored THEN 'duplicate'
                   WHEN f.w IS NULL OR l.pos < f.w THEN 'rejected'
                   WHEN l.pos = f.w THEN 'inserted'
                   ELSE 'duplicate' END AS disposition
  FROM live l JOIN firsts f ON f.order_id = l.order_id AND f.stage = l.stage
)
"""


_POSITIONED_SQL = _positioned_sql()

WORK_ITEM_DISPOSITIONS_SQL = f"""
{_POSITIONED_SQL}
SELECT order_id, product_id, process_id, stage, disposition FROM decided
UNION ALL
SELECT order_id, product_id, process_id, stage, 'skipped_stage' FROM b WHERE {_SKIPPED}
"""

ASSIGN_WORK_ITEM_IDS_SQL = f"""
{_POSITIONED_SQL}
SELECT (SELECT coalesce(max(id), 0) FROM work_items)
       + row_number() OVER (ORDER BY order_id NULLS FIRST, {_LOAD_ORDER_SQL}, stage NULLS FIRST) AS id,
       order_id, stage, product_id
FROM decided WHERE disposition = 'inserted'
"""

_WORK_ITEM_COLUMNS_SQL = (
    "id, order_id, status, order_date, due_date, memo, product_id, ordered_qty, billed_qty, pending_qty, "
    "unit_price, line_desc, customer_name, process_id, stage, process_desc, run_time"
)


def _inserted_items_sql(stored_items: str) -> str:
    return f"""
{_positioned_sql(stored_items)}
SELECT (SELECT coalesce(max(id), 0) FROM {stored_items})
       + row_number() OVER (ORDER BY order_id NULLS FIRST, {_LOAD_ORDER_SQL}, stage NULLS FIRST) AS id,
       {_CONFORMED_COLUMNS}
FROM decided WHERE disposition = 'inserted'
"""


SYNC_WORK_ITEMS_SQL = f"""
SELECT {_WORK_ITEM_COLUMNS_SQL} FROM work_items
UNION ALL
SELECT * FROM ({_inserted_items_sql("work_items")})
"""

# With no stored table: the same load against an empty key set, ids from 1.
SYNC_WORK_ITEMS_FIRST_RUN_SQL = _inserted_items_sql("(SELECT * FROM work_items WHERE false)")

WORK_ITEM_LOAD_SUMMARY_SQL = f"""
WITH d AS ({WORK_ITEM_DISPOSITIONS_SQL})
SELECT count(*) AS processed,
       count(*) FILTER (WHERE disposition = 'inserted') AS inserted,
       count(*) FILTER (WHERE disposition = 'skipped_stage') AS skipped_stage,
       count(*) FILTER (WHERE disposition = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE disposition = 'rejected') AS rejected,
       round(count(*) FILTER (WHERE disposition = 'inserted') * 100.0 / nullif(count(*), 0), 2) AS insert_percent
FROM d
"""

BACKLOG_BATCH_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({bl.OPEN_BACKLOG_SQL})) AS backlog_rows,
       (SELECT count(DISTINCT order_id) FROM ({bl.OPEN_BACKLOG_SQL})) AS backlog_orders,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, coalesce(stage, '') FROM work_items)) AS stored_keys
"""

_RESET = "(i.id IS NOT NULL AND (s.produced_qty IS NULL OR s.target_qty IS NULL))"

SEED_WORK_STATE_SQL = f"""
SELECT coalesce(s.id, i.id) AS id,
       CASE WHEN s.id IS NULL THEN 'PENDIENTE' ELSE s.state END AS state,
       CASE WHEN s.id IS NULL OR {_RESET} THEN 0 ELSE s.produced_qty END AS produced_qty,
       CASE WHEN s.id IS NULL OR {_RESET} THEN i.ordered_qty ELSE s.target_qty END AS target_qty,
       s.board, s.boards_used, s.total_time, s.notes, s.user_name,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN {_RESET} THEN 'reset' ELSE 'untouched' END AS action
FROM work_state s FULL JOIN work_items i ON i.id = s.id
"""

SEED_STATE_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE action = 'inserted') AS inserted,
       count(*) FILTER (WHERE action = 'reset') AS reset,
       count(*) FILTER (WHERE action = 'untouched') AS untouched
FROM ({SEED_WORK_STATE_SQL})
"""

DEDUP_BOARD_RECIPES_SQL = """
SELECT product_id, material_id, material_desc, material_qty,
       row_number() OVER (PARTITION BY product_id, material_id
                          ORDER BY material_desc NULLS FIRST, material_qty NULLS FIRST) = 1 AS kept
FROM board_recipes
"""

_SAME_RECIPE = (
    f"{_trim('s.material_desc')} IS NOT DISTINCT FROM {_trim('t.material_desc')}"
    " AND s.qty IS NOT DISTINCT FROM t.material_qty"
)


def _recipe_diff_sql(select: str) -> str:
    return f"""
WITH src AS (
  SELECT product_id, material_id, material_desc, TRY_CAST(round(material_qty, 3) AS DECIMAL(10,3)) AS qty,
         material_qty IS NULL OR qty IS NOT NULL AS storable
  FROM ({rc.LAST_BOM_ROW_PER_KEY_SQL})
),
tgt AS (
  SELECT * FROM board_recipes
  QUALIFY row_number() OVER (PARTITION BY product_id, material_id
                             ORDER BY material_desc NULLS FIRST, material_qty NULLS FIRST) = 1
)
SELECT coalesce(s.product_id, t.product_id) AS product_id, coalesce(s.material_id, t.material_id) AS material_id,
       {select}
FROM src s FULL JOIN tgt t ON s.product_id = t.product_id AND s.material_id = t.material_id
"""


_RECIPE_ACTIONS_SQL = _recipe_diff_sql(
    "CASE WHEN t.product_id IS NULL AND NOT s.storable THEN 'rejected' WHEN t.product_id IS NULL THEN 'insert' "
    f"WHEN s.product_id IS NULL THEN 'target_only' WHEN NOT s.storable OR ({_SAME_RECIPE}) THEN 'unchanged' ELSE 'update' END AS action"
)

RECIPE_CHANGES_SQL = _RECIPE_ACTIONS_SQL

_FROM_SOURCE = f"(t.product_id IS NULL OR (s.product_id IS NOT NULL AND NOT ({_SAME_RECIPE})))"

SYNC_RECIPES_SQL = _recipe_diff_sql(
    f"CASE WHEN {_FROM_SOURCE} THEN s.material_desc ELSE t.material_desc END AS material_desc, "
    f"CASE WHEN {_FROM_SOURCE} THEN s.qty ELSE t.material_qty END AS material_qty"
)

RECIPE_CHANGE_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE action = 'insert') AS inserted,
       count(*) FILTER (WHERE action = 'update') AS updated,
       count(*) FILTER (WHERE action = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE action = 'target_only') AS target_only,
       (SELECT count(*) FILTER (WHERE NOT kept) FROM ({DEDUP_BOARD_RECIPES_SQL})) AS duplicates_removed
FROM ({_RECIPE_ACTIONS_SQL})
"""

CORRECTION_MERGES_SQL = f"""
SELECT product_id, material_id, count(DISTINCT original_id) AS codes, count(*) AS rows
FROM (
  SELECT b.product_id, {rc._case_sql('b.material_id')} AS material_id, rtrim(b.material_id) AS original_id
  FROM bom_lines b JOIN item_master i ON rtrim(i.item_id) = rtrim(b.material_id)
  WHERE upper(i.item_desc) LIKE '%PLACA%' AND upper(i.item_desc) NOT LIKE '%ADHESIVO%'
)
GROUP BY product_id, material_id HAVING count(DISTINCT original_id) >= 2
"""

STALE_WORK_ITEMS_SQL = f"""
SELECT w.id, w.order_id, w.stage FROM work_items w
WHERE NOT EXISTS (
  SELECT 1 FROM ({bl.OPEN_BACKLOG_SQL}) b WHERE b.order_id = w.order_id AND b.stage = coalesce(w.stage, '')
)
"""

TARGET_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'work_items' AS table_name, 'duplicate_key' AS rule, id, NULL::VARCHAR AS product_id,
       NULL::VARCHAR AS material_id, count(*) AS rows
FROM work_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'work_state', 'duplicate_key', id, NULL, NULL, count(*)
FROM work_state WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'board_recipes', 'duplicate_key', NULL, product_id, material_id, count(*)
FROM board_recipes WHERE product_id IS NOT NULL AND material_id IS NOT NULL
GROUP BY product_id, material_id HAVING count(*) > 1
UNION ALL
SELECT 'work_items', 'null_key', id, NULL, NULL, 1 FROM work_items WHERE id IS NULL OR order_id IS NULL
UNION ALL
SELECT 'work_state', 'null_key', id, NULL, NULL, 1 FROM work_state WHERE id IS NULL
UNION ALL
SELECT 'board_recipes', 'null_key', NULL, product_id, material_id, 1
FROM board_recipes WHERE product_id IS NULL OR material_id IS NULL
UNION ALL
SELECT 'board_recipes', 'too_long', NULL, product_id, material_id, 1
FROM board_recipes WHERE length(product_id) > 255 OR length(material_id) > 255
UNION ALL
SELECT 'work_state', 'orphan', s.id, NULL, NULL, 1
FROM work_state s WHERE s.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_items w WHERE w.id = s.id)
"""


def _validate_sql(table: str, keys: tuple[str, ...]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
        f"(SELECT count(*) FROM {table} WHERE {null_key}) AS null_key_rows"
    )


def _validate_all() -> str:
    from plantsync.schemas import ERP_KEYS

    return "\nUNION ALL\n".join(_validate_sql(t, k) for t, k in ERP_KEYS.items())


VALIDATE_ERP_EXTRACTS_SQL = _validate_all()

WORK_ITEM_PROGRESS_SQL = """
SELECT coalesce(w.stage, '') AS stage, rtrim(s.state) AS state, count(*) AS items,
       sum(s.produced_qty) AS produced_qty, sum(s.target_qty) AS target_qty
FROM work_items w LEFT JOIN work_state s ON s.id = w.id
GROUP BY coalesce(w.stage, ''), rtrim(s.state)
"""

OVERDUE_WORK_ITEMS_SQL = f"""
SELECT e.id, e.order_id, e.stage, e.due, date_diff('day', e.due, DATE '2026-12-31') AS days_late, s.state
FROM (SELECT w.*, TRY_CAST({_trim('w.due_date')} AS DATE) AS due FROM work_items w
      WHERE regexp_matches({_trim('w.due_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')) e
LEFT JOIN work_state s ON s.id = e.id
WHERE e.due < DATE '2026-12-31' AND (s.id IS NULL OR rtrim(s.state) IS DISTINCT FROM 'LISTO')
"""

# After one sync the table holds the source values, so a second comparison
# finds every source key unchanged and leaves the other stored keys alone.
REPLAY_RECIPE_SYNC_SQL = f"""
WITH src AS (SELECT DISTINCT product_id, material_id FROM ({rc.LAST_BOM_ROW_PER_KEY_SQL}))
SELECT product_id, material_id, 'unchanged' AS action FROM src
UNION ALL
SELECT DISTINCT r.product_id, r.material_id, 'target_only' FROM board_recipes r
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.product_id = r.product_id AND s.material_id = r.material_id)
"""

_DUE_OK = (
    f"regexp_matches({_trim('due_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    f"AND TRY_CAST({_trim('due_date')} AS DATE) < DATE '2026-06-30'"
)

# One cycle at as_of 2026-12-31: load, seed every item, purge on the seeded
# tables, recipe upsert; resets are counted only where they change the row.
RUN_CYCLE_SQL = f"""
WITH ins AS (SELECT * FROM ({_inserted_items_sql("work_items")})),
items AS (SELECT id, ordered_qty, due_date FROM work_items UNION ALL SELECT id, ordered_qty, due_date FROM ins),
seeded AS (
  SELECT coalesce(s.id, i.id) AS id,
         CASE WHEN s.id IS NULL THEN 'PENDIENTE' ELSE s.state END AS state,
         s.id IS NULL AS inserted,
         i.id IS NOT NULL AND s.id IS NOT NULL AND (s.produced_qty IS NULL OR s.target_qty IS NULL)
           AND NOT (s.produced_qty IS NOT DISTINCT FROM 0 AND s.target_qty IS NOT DISTINCT FROM i.ordered_qty)
           AS reset_changed
  FROM work_state s FULL JOIN items i ON i.id = s.id
),
purge AS (
  SELECT i.id FROM items i LEFT JOIN seeded s ON s.id = i.id
  WHERE {_DUE_OK.replace('due_date', 'i.due_date')} AND (s.id IS NULL OR rtrim(s.state) = 'LISTO')
),
recipe AS ({_RECIPE_ACTIONS_SQL})
SELECT (SELECT count(*) FROM ins) AS items_inserted,
       (SELECT count(*) FROM seeded WHERE inserted) AS state_inserted,
       (SELECT count(*) FROM seeded WHERE reset_changed) AS state_reset,
       (SELECT count(*) FROM purge) AS items_removed,
       (SELECT count(*) FROM seeded WHERE id IN (SELECT id FROM purge)) AS state_removed,
       (SELECT count(*) FROM recipe WHERE action = 'insert') AS recipes_inserted,
       (SELECT count(*) FROM recipe WHERE action = 'update') AS recipes_updated
"""

STAGE_WORK_HOURS_SQL = f"""
SELECT stage, count(*) AS steps, count(*) FILTER (WHERE run_time IS NULL) AS untimed_steps,
       CAST(CAST(sum(CAST(pending_qty AS DECIMAL(19,3)) * CAST(run_time AS DECIMAL(18,6))) AS DECIMAL(30,9))
            * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(38,6)) AS hours
FROM ({bl.OPEN_BACKLOG_SQL}) GROUP BY stage
"""

ORACLE_SQL.update(
    {
        "load_reporting_tables": checks.LOAD_OUTCOMES_SQL,
        "allot_billing_to_lines": billing.ALLOT_BILLING_TO_LINES_SQL,
        "line_lead_times": billing.LINE_LEAD_TIMES_SQL,
        "order_delivery_forecast": queue.ORDER_DELIVERY_FORECAST_SQL,
        "stage_flow_by_day": queue.STAGE_FLOW_BY_DAY_SQL,
        "production_queue": queue.PRODUCTION_QUEUE_SQL,
        "suggest_code_corrections": codes.SUGGEST_CODE_CORRECTIONS_SQL,
        "recover_lost_progress": sync.RECOVER_LOST_PROGRESS_SQL,
        "outdated_work_items": f"WITH first_load AS ({SYNC_WORK_ITEMS_FIRST_RUN_SQL}) {sync.OUTDATED_WORK_ITEMS_SQL}",
        "merge_duplicate_work_items": merging.MERGE_DUPLICATE_WORK_ITEMS_SQL,
        "stream_work_progress": f"WITH seeded AS ({SEED_WORK_STATE_SQL}) {WORK_PROGRESS_SQL}",
        "refresh_work_items": f"""
            WITH first_load AS ({SYNC_WORK_ITEMS_FIRST_RUN_SQL}), open_backlog AS ({bl.OPEN_BACKLOG_SQL}),
                 inserted AS (SELECT * FROM ({SYNC_WORK_ITEMS_SQL}) WHERE id NOT IN (SELECT id FROM work_items))
            SELECT * FROM ({refresh.REFRESH_WORK_ITEMS_SQL})
        """,
        "stage_work_hours": STAGE_WORK_HOURS_SQL,
        "replay_recipe_sync": REPLAY_RECIPE_SYNC_SQL,
        "run_cycle": RUN_CYCLE_SQL,
        "work_item_progress": WORK_ITEM_PROGRESS_SQL,
        "overdue_work_items": OVERDUE_WORK_ITEMS_SQL,
        "new_work_item_keys": NEW_WORK_ITEM_KEYS_SQL,
        "first_row_per_work_key": FIRST_ROW_PER_WORK_KEY_SQL,
        "work_item_dispositions": WORK_ITEM_DISPOSITIONS_SQL,
        "assign_work_item_ids": ASSIGN_WORK_ITEM_IDS_SQL,
        "work_item_load_summary": WORK_ITEM_LOAD_SUMMARY_SQL,
        "backlog_batch_totals": BACKLOG_BATCH_TOTALS_SQL,
        "seed_work_state": SEED_WORK_STATE_SQL,
        "seed_state_summary": SEED_STATE_SUMMARY_SQL,
        "dedup_board_recipes": DEDUP_BOARD_RECIPES_SQL,
        "recipe_changes": RECIPE_CHANGES_SQL,
        "recipe_change_summary": RECIPE_CHANGE_SUMMARY_SQL,
        "correction_merges": CORRECTION_MERGES_SQL,
        "stale_work_items": STALE_WORK_ITEMS_SQL,
        "target_constraint_violations": TARGET_CONSTRAINT_VIOLATIONS_SQL,
        "validate_erp_extracts": VALIDATE_ERP_EXTRACTS_SQL,
        "sync_work_items": SYNC_WORK_ITEMS_SQL,
        "replay_work_item_sync": SYNC_WORK_ITEMS_SQL,
        "sync_work_items_first_run": SYNC_WORK_ITEMS_FIRST_RUN_SQL,
        "sync_recipes": SYNC_RECIPES_SQL,
    }
)
