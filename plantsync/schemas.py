"""Declared schemas of the ERP extracts and of the reporting tables.

Every table is read with its declared schema, so a file whose column types
differ fails at read time instead of flowing wrong types into a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ERP extracts -------------------------------------------------------------

SALES_ORDERS = _schema(
    ("order_id", LongType()),
    ("status", StringType()),
    ("order_date", TimestampNTZType()),
    ("due_date", TimestampNTZType()),
    ("memo", StringType()),
    ("customer_id", LongType()),
)

CUSTOMER_ACCOUNTS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
)

ORDER_LINES = _schema(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", StringType()),
    ("qty", DecimalType(18, 3)),
    ("unit_price", DecimalType(18, 2)),
    ("line_desc", StringType()),
)

ROUTINGS = _schema(
    ("product_id", StringType()),
    ("process_id", StringType()),
)

PROCESSES = _schema(
    ("process_id", StringType()),
    ("process_desc", StringType()),
    ("run_time", DoubleType()),
)

BILLING_DOCS = _schema(
    ("doc_id", LongType()),
    ("doc_type", StringType()),
    ("order_id", LongType()),
    ("doc_date", TimestampNTZType()),
)

BILLING_LINES = _schema(
    ("doc_id", LongType()),
    ("product_id", StringType()),
    ("billed_qty", DecimalType(18, 3)),
)

BOM_LINES = _schema(
    ("product_id", StringType()),
    ("line_no", IntegerType()),
    ("material_id", StringType()),
    ("material_qty", DecimalType(18, 6)),
)

ITEM_MASTER = _schema(
    ("item_id", StringType()),
    ("item_desc", StringType()),
)

# Reporting tables ---------------------------------------------------------

WORK_ITEMS = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("status", StringType()),
    ("order_date", StringType()),
    ("due_date", StringType()),
    ("memo", StringType()),
    ("product_id", StringType()),
    ("ordered_qty", IntegerType()),
    ("billed_qty", IntegerType()),
    ("pending_qty", IntegerType()),
    ("unit_price", DecimalType(10, 2)),
    ("line_desc", StringType()),
    ("customer_name", StringType()),
    ("process_id", StringType()),
    ("stage", StringType()),
    ("process_desc", StringType()),
    ("run_time", IntegerType()),
)

WORK_STATE = _schema(
    ("id", LongType()),
    ("state", StringType()),
    ("produced_qty", IntegerType()),
    ("target_qty", IntegerType()),
    ("board", StringType()),
    ("boards_used", IntegerType()),
    ("total_time", DecimalType(10, 2)),
    ("notes", StringType()),
    ("user_name", StringType()),
)

WORK_HISTORY = _schema(
    ("history_id", LongType()),
    ("work_item_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("state", StringType()),
    ("produced_qty", IntegerType()),
    ("notes", StringType()),
    ("user_name", StringType()),
)

BOARD_RECIPES = _schema(
    ("product_id", StringType()),
    ("material_id", StringType()),
    ("material_desc", StringType()),
    ("material_qty", DecimalType(10, 3)),
)

ERP_TABLES: dict[str, StructType] = {
    "sales_orders": SALES_ORDERS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_lines": ORDER_LINES,
    "routings": ROUTINGS,
    "processes": PROCESSES,
    "billing_docs": BILLING_DOCS,
    "billing_lines": BILLING_LINES,
    "bom_lines": BOM_LINES,
    "item_master": ITEM_MASTER,
}

REPORTING_TABLES: dict[str, StructType] = {
    "work_items": WORK_ITEMS,
    "work_state": WORK_STATE,
    "work_history": WORK_HISTORY,
    "board_recipes": BOARD_RECIPES,
}

# Values of columns that a new row doesn't name. A row that names a column keeps its value, NULL too.
DEFAULTS: dict[str, dict[str, object]] = {"work_state": {"state": "PENDIENTE"}}

ALL_TABLES: dict[str, StructType] = {**ERP_TABLES, **REPORTING_TABLES}

# Key columns of each ERP extract; a row with any of them NULL is unusable.
ERP_KEYS: dict[str, tuple[str, ...]] = {
    "sales_orders": ("order_id",),
    "customer_accounts": ("customer_id",),
    "order_lines": ("order_id", "line_no"),
    "routings": ("product_id", "process_id"),
    "processes": ("process_id",),
    "billing_docs": ("doc_id", "doc_type"),
    "billing_lines": ("doc_id",),
    "bom_lines": ("product_id", "line_no", "material_id"),
    "item_master": ("item_id",),
}
