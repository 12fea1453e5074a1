"""The open backlog: order lines not yet fully invoiced, expanded into production steps.

Plan shape, chosen for large inputs:

* billing is summed per (order, product) *before* it meets the order lines,
  so the step fan-out cannot inflate it; the lines are pre-summed per
  (document, product) first, which collapses a document with very many lines
  map-side before the join on the document number;
* the step fan-out happens after the pending filter;
* the customer name joins the order header, not the (much larger) lines, and
  the header joins last: its long texts move only once, and the rows of an
  order end up side by side, so that later steps per order move little.

No join carries a broadcast hint: adaptive execution turns a join into a
broadcast only after measuring the small side, and falls back to a shuffle
join otherwise. Codes are compared with trailing spaces removed, as the ERP
does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsync.functions.numbers import null_default
from plantsync.functions.text import code_key
from plantsync.operators.classify import DEFAULT_STAGE, STAGE_RULES, classify_keywords
from plantsync.operators.idsets import only_members, write_id_set
from plantsync.sources.sinks import materialize


@dataclass(frozen=True)
class BacklogParams:
    """Site settings of the backlog extract."""

    open_status: str = "A"
    # Orders below this number predate the current production system.
    order_floor: int = 13215
    # Open orders the plant asked to leave out of the backlog.
    excluded_orders: tuple[int, ...] = (13344, 13388, 13427, 13433)
    # Invoices (F) and credit or debit notes (N); dispatch notes (S) do not bill.
    billing_doc_types: tuple[str, ...] = ("F", "N")
    stage_rules: tuple[tuple[str, str], ...] = STAGE_RULES
    default_stage: str = DEFAULT_STAGE


DEFAULT_PARAMS = BacklogParams()

BACKLOG_COLUMNS = (
    "order_id",
    "status",
    "order_date",
    "due_date",
    "memo",
    "product_id",
    "ordered_qty",
    "billed_qty",
    "pending_qty",
    "unit_price",
    "line_desc",
    "customer_name",
    "process_id",
    "stage",
    "process_desc",
    "run_time",
)


def filter_open_orders(sales_orders: DataFrame, params: BacklogParams = DEFAULT_PARAMS) -> DataFrame:
    """Headers the backlog considers: open (trailing spaces ignored), at or above
    the order floor and not excluded. The id predicates reach the Parquet scan."""
    cond = (F.col("order_id") >= F.lit(params.order_floor)) & (F.rtrim("status") == F.lit(params.open_status))
    if params.excluded_orders:
        cond = cond & ~F.col("order_id").isin(list(params.excluded_orders))
    return sales_orders.where(cond)


def filter_doc_types(billing_docs: DataFrame, doc_types: Sequence[str] = ("F", "N")) -> DataFrame:
    """Billing headers of the given document types (exact match)."""
    return billing_docs.where(F.col("doc_type").isin(list(doc_types)))


def pending_quantity(ordered: str = "qty", billed: str = "billed_qty"):
    """Ordered minus billed quantity, no billing counting as 0."""
    return F.col(ordered) - null_default(billed, 0)


def filter_pending(df: DataFrame, col: str = "pending_qty") -> DataFrame:
    """Lines with quantity still to invoice; fully or over-billed and NULL quantities drop."""
    return df.where(F.col(col) > 0)


def billed_per_document(billing_lines: DataFrame) -> DataFrame:
    """Billed quantity per (document number, product): collapses a document with very many lines before any join."""
    return billing_lines.groupBy("doc_id", code_key("product_id").alias("product_id")).agg(
        F.sum("billed_qty").alias("billed_qty")
    )


def billed_totals(billing_docs: DataFrame, billing_lines: DataFrame, doc_types: Sequence[str] = ("F", "N")) -> DataFrame:
    """Billed quantity per (order, product), credit notes with their stored sign.

    Lines join headers on the document number alone, so a number shared by an
    invoice and a credit note counts its lines under both. A header without
    lines yields a group with a NULL product. Products group ignoring
    trailing spaces.
    """
    return _billed_under(filter_doc_types(billing_docs, doc_types), billing_lines)


def _billed_under(docs: DataFrame, billing_lines: DataFrame) -> DataFrame:
    per_doc = billed_per_document(billing_lines)
    # Summing the per-document sums widens the type; the total has the width
    # of one sum over the lines, decimal(28,3).
    return (
        docs.select("doc_id", "order_id").join(per_doc, "doc_id", "left")
        .groupBy("order_id", "product_id")
        .agg(F.sum("billed_qty").cast("decimal(28,3)").alias("billed_qty"))
    )


def attach_billed(lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Lines with the quantity billed for their order and product, NULL if there is none.

    The null-safe comparison doesn't match the partitioning of the totals, so both sides are shuffled for
    this join. That lets adaptive execution split an order and product with very many lines.
    """
    b = billed.where("order_id is not null and product_id is not null").select(
        F.col("order_id").alias("_b_order_id"), F.col("product_id").alias("_b_product_id"), "billed_qty"
    )
    same = F.col("order_id").eqNullSafe(F.col("_b_order_id")) & code_key("product_id").eqNullSafe(F.col("_b_product_id"))
    return lines.join(b, same, "left").drop("_b_order_id", "_b_product_id")


def pending_order_lines(
    order_lines: DataFrame,
    open_orders: DataFrame,
    billed: DataFrame,
    header_cols: Iterable[str] = (),
) -> DataFrame:
    """Order lines of open orders whose ordered quantity exceeds the billed total.

    Two lines of one product each subtract the whole billed total of that
    (order, product); nothing is allocated between them. A NULL quantity
    drops the line. The header's columns join the pending lines only, so that
    the many billed lines are shuffled without them.
    """
    open_lines = order_lines.join(open_orders.select("order_id"), "order_id", "left_semi")
    return _pending_of_open(open_lines, billed).join(open_orders.select("order_id", *header_cols), "order_id", "inner")


def _pending_of_open(open_lines: DataFrame, billed: DataFrame) -> DataFrame:
    return filter_pending(
        attach_billed(open_lines, billed)
        .withColumn("ordered_qty", F.col("qty"))
        .withColumn("pending_qty", pending_quantity("qty", "billed_qty"))
    )


def order_lines_enriched(order_lines: DataFrame, sales_orders: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Every order line with its header and customer name; NULL where missing."""
    headers = sales_orders.select("order_id", "status", "order_date", "due_date", "memo", "customer_id").join(
        customer_accounts.select("customer_id", "customer_name"), "customer_id", "left"
    )
    return order_lines.join(headers, "order_id", "left").select(
        "order_id",
        "line_no",
        "product_id",
        "qty",
        "unit_price",
        "line_desc",
        "status",
        "order_date",
        "due_date",
        "memo",
        "customer_id",
        "customer_name",
    )


def routing_steps(routings: DataFrame, processes: DataFrame, params: BacklogParams = DEFAULT_PARAMS) -> DataFrame:
    """Every routing row with its process description, run time and stage.

    A process missing from the master keeps its code, with NULL description
    and run time and the default stage.
    """
    p = processes.select(
        code_key("process_id").alias("_p_key"), "process_desc", "run_time"
    )
    r = routings.select("product_id", "process_id")
    joined = r.join(p, code_key(r["process_id"]) == p["_p_key"], "left").drop("_p_key")
    return joined.select(
        "product_id",
        "process_id",
        "process_desc",
        "run_time",
        classify_keywords("process_desc", params.stage_rules, params.default_stage).alias("stage"),
    )


def expand_steps(lines: DataFrame, steps: DataFrame, default_stage: str = DEFAULT_STAGE) -> DataFrame:
    """One row per line and routing step of its product; a product without a
    routing keeps one row with no process and the default stage."""
    s = steps.select(
        code_key("product_id").alias("_s_product"), "process_id", "process_desc", "run_time", "stage"
    )
    joined = lines.join(s, code_key(lines["product_id"]) == s["_s_product"], "left").drop("_s_product")
    return joined.withColumn("stage", F.coalesce(F.col("stage"), F.lit(default_stage)))


def open_backlog(tables: Mapping[str, DataFrame], params: BacklogParams = DEFAULT_PARAMS) -> DataFrame:
    """Open sales-order lines not yet fully invoiced, one row per line and step."""
    open_ids = filter_open_orders(tables["sales_orders"], params).select("order_id")
    open_lines = tables["order_lines"].join(open_ids, "order_id", "left_semi")
    # What was billed for other orders can't meet an open line.
    open_docs = filter_doc_types(tables["billing_docs"].join(open_ids, "order_id", "left_semi"), params.billing_doc_types)
    doc_ids = open_docs.select(F.col("doc_id").alias("_doc_id"))
    # A null-safe join, as in attach_billed: a document with very many lines is split, and summed before it moves on.
    open_billing = tables["billing_lines"].join(doc_ids, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi")
    return _backlog_of_open(tables, open_lines, open_docs, open_billing, params)


def written_open_backlog(tables: Mapping[str, DataFrame], run_dir: str, params: BacklogParams = DEFAULT_PARAMS) -> DataFrame:
    """``open_backlog``, with the open orders' ids and their documents written under ``run_dir`` first.

    Most lines belong to closed orders. Sets of ids leave them out while the tables are read, before any shuffle. As the
    documents are read back, Spark sees no filter on them and builds no Bloom filter, which each task would send, for their lines.
    """
    open_ids = write_id_set(filter_open_orders(tables["sales_orders"], params), "order_id", run_dir, "open_order_set")
    open_lines = only_members(tables["order_lines"], "order_id", open_ids)
    open_docs = filter_doc_types(only_members(tables["billing_docs"], "order_id", open_ids), params.billing_doc_types)
    open_docs = materialize(open_docs.sparkSession, open_docs.select("doc_id", "order_id"), run_dir, "open_documents")
    doc_ids = write_id_set(open_docs, "doc_id", run_dir, "open_document_set")
    open_billing = only_members(tables["billing_lines"], "doc_id", doc_ids)
    return _backlog_of_open(tables, open_lines, open_docs, open_billing, params)


def _backlog_of_open(
    tables: Mapping[str, DataFrame], open_lines: DataFrame, open_docs: DataFrame, open_billing: DataFrame, params: BacklogParams
) -> DataFrame:
    headers = filter_open_orders(tables["sales_orders"], params).join(
        tables["customer_accounts"].select("customer_id", "customer_name"), "customer_id", "left"
    )
    billed = _billed_under(open_docs, open_billing)
    steps = routing_steps(tables["routings"], tables["processes"], params)
    expanded = expand_steps(_pending_of_open(open_lines, billed), steps, params.default_stage)
    # Every open line has its header, so a left join keeps the same rows, and needs no filter on the lines.
    return expanded.join(headers, "order_id", "left").select(*BACKLOG_COLUMNS)


def sort_backlog(backlog: DataFrame) -> DataFrame:
    """The backlog ordered by order, product and process, NULLs first."""
    return backlog.orderBy(
        F.asc_nulls_first("order_id"), F.asc_nulls_first("product_id"), F.asc_nulls_first("process_id")
    )


def pending_lines_of(tables: Mapping[str, DataFrame], params: BacklogParams = DEFAULT_PARAMS) -> DataFrame:
    """Pending order lines (before step expansion) with the header's customer id and price."""
    headers = filter_open_orders(tables["sales_orders"], params)
    billed = billed_totals(tables["billing_docs"], tables["billing_lines"], params.billing_doc_types)
    return pending_order_lines(tables["order_lines"], headers, billed, header_cols=("customer_id",))


def _stage_case_sql(column: str, rules: Sequence[tuple[str, str]] = STAGE_RULES, default: str = DEFAULT_STAGE) -> str:
    arms = " ".join(f"WHEN upper({column}) LIKE '%{k}%' THEN '{v}'" for k, v in rules)
    return f"CASE {arms} ELSE '{default}' END"


# Check SQL (DuckDB dialect) over the tables registered as views under
# their own names; tests compare the DataFrame operators with it.
BILLED_TOTALS_SQL = """
SELECT d.order_id, rtrim(l.product_id) AS product_id, sum(l.billed_qty) AS billed_qty
FROM billing_docs d LEFT JOIN billing_lines l ON d.doc_id = l.doc_id
WHERE d.doc_type IN ('F', 'N')
GROUP BY d.order_id, rtrim(l.product_id)
"""

OPEN_ORDERS_SQL = """
SELECT * FROM sales_orders
WHERE rtrim(status) = 'A' AND order_id >= 13215 AND order_id NOT IN (13344, 13388, 13427, 13433)
"""

PENDING_ORDER_LINES_SQL = f"""
WITH billed AS ({BILLED_TOTALS_SQL}), open_orders AS ({OPEN_ORDERS_SQL})
SELECT l.order_id, l.line_no, l.product_id, l.qty AS ordered_qty, b.billed_qty,
       l.qty - coalesce(b.billed_qty, 0) AS pending_qty
FROM order_lines l
JOIN open_orders o ON o.order_id = l.order_id
LEFT JOIN billed b ON b.order_id = l.order_id AND b.product_id = rtrim(l.product_id)
WHERE l.qty - coalesce(b.billed_qty, 0) > 0
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT l.order_id, l.line_no, l.product_id, l.qty, l.unit_price, l.line_desc,
       o.status, o.order_date, o.due_date, o.memo, o.customer_id, c.customer_name
FROM order_lines l
LEFT JOIN sales_orders o ON o.order_id = l.order_id
LEFT JOIN customer_accounts c ON c.customer_id = o.customer_id
"""

CLASSIFY_PROCESSES_SQL = f"""
SELECT process_id, process_desc, run_time, {_stage_case_sql('process_desc')} AS stage
FROM processes
"""

ROUTING_STEPS_SQL = f"""
SELECT r.product_id, r.process_id, p.process_desc, p.run_time, {_stage_case_sql('p.process_desc')} AS stage
FROM routings r LEFT JOIN processes p ON rtrim(p.process_id) = rtrim(r.process_id)
"""

OPEN_BACKLOG_SQL = f"""
WITH billed AS ({BILLED_TOTALS_SQL}), open_orders AS ({OPEN_ORDERS_SQL}),
pending AS (
  SELECT l.order_id, o.status, o.order_date, o.due_date, o.memo, l.product_id,
         l.qty AS ordered_qty, b.billed_qty, l.qty - coalesce(b.billed_qty, 0) AS pending_qty,
         l.unit_price, l.line_desc, c.customer_name
  FROM order_lines l
  JOIN open_orders o ON o.order_id = l.order_id
  LEFT JOIN customer_accounts c ON c.customer_id = o.customer_id
  LEFT JOIN billed b ON b.order_id = l.order_id AND b.product_id = rtrim(l.product_id)
  WHERE l.qty - coalesce(b.billed_qty, 0) > 0
),
steps AS ({ROUTING_STEPS_SQL})
SELECT p.order_id, p.status, p.order_date, p.due_date, p.memo, p.product_id, p.ordered_qty,
       p.billed_qty, p.pending_qty, p.unit_price, p.line_desc, p.customer_name, s.process_id,
       coalesce(s.stage, 'OTRO') AS stage, s.process_desc, s.run_time
FROM pending p LEFT JOIN steps s ON rtrim(s.product_id) = rtrim(p.product_id)
"""

BACKLOG_WITHOUT_ROUTING_SQL = f"""
WITH pending AS ({PENDING_ORDER_LINES_SQL})
SELECT order_id, line_no, product_id, pending_qty FROM pending p
WHERE NOT EXISTS (SELECT 1 FROM routings r WHERE rtrim(r.product_id) = rtrim(p.product_id))
"""
