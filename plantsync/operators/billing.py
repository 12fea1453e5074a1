"""What was invoiced, shared among the order lines of a product, and when each line was fully invoiced.

Lines of one product in an order are served in the order of their line numbers. A line is
identified by (order_id, line_no); exact copies count once. Should different lines share a number,
the smaller quantity comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsync.functions.text import code_key
from plantsync.operators.backlog import BILLED_TOTALS_SQL, attach_billed, billed_per_document, filter_doc_types
from plantsync.operators.running import running_totals

_KEY = ("order_id", "product_key")


def _served_lines(order_lines: DataFrame, run_dir: str) -> DataFrame:
    """Lines with a product and a positive quantity, and what must be billed of the product until a line is covered (``needed``)."""
    lines = order_lines.select("order_id", "line_no", "product_id", "qty").distinct()
    lines = lines.where(F.col("product_id").isNotNull() & (F.col("qty") > 0)).withColumn("product_key", code_key("product_id"))
    order = [F.col(c) for c in ("line_no", "qty", "product_id")]
    return running_totals(lines, _KEY, order, {"needed": ("sum", F.col("qty"))}, run_dir, "line_ranges")


def allot_billing_to_lines(order_lines: DataFrame, billed: DataFrame, run_dir: str) -> DataFrame:
    """Each line's part of the quantity invoiced for its order and product, and what of the line is still open.

    A line takes what those before it leave, up to its quantity: the overlap of its stretch on
    the running sum of quantities with the stretch from 0 to the invoiced total.
    """
    served = _served_lines(order_lines, run_dir)
    left = F.coalesce("billed_qty", F.lit(0)) - (F.col("needed") - F.col("qty"))
    allotted = attach_billed(served, billed).withColumn("allotted_qty", F.greatest(F.lit(0), F.least("qty", left)))
    others = (
        order_lines.select("order_id", "line_no", "product_id", "qty")
        .distinct()
        .where(~F.coalesce(F.col("product_id").isNotNull() & (F.col("qty") > 0), F.lit(False)))
        .withColumn("allotted_qty", F.lit(0))
    )
    columns = ["order_id", "line_no", "product_id", "qty", F.col("allotted_qty").cast("decimal(18,3)").alias("allotted_qty")]
    both = allotted.select(*columns).unionByName(others.select(*columns))
    return both.withColumn("open_qty", (F.col("qty") - F.col("allotted_qty")).cast("decimal(18,3)"))


def line_lead_times(
    order_lines: DataFrame, sales_orders: DataFrame, billing_docs: DataFrame, billing_lines: DataFrame, run_dir: str
) -> DataFrame:
    """The day on which each order line was fully invoiced, and its distance from the order and due dates.

    Lines and days are put in one order, by the quantity needed or billed up to then. The first day that covers a
    line is the earliest of those with at least as much billed, so a later credit note undoes nothing.
    """
    headers = sales_orders.select("order_id", "order_date", "due_date")
    lines = _served_lines(order_lines, run_dir).withColumnRenamed("needed", "level").join(headers, "order_id")
    docs = filter_doc_types(billing_docs).select("doc_id", "order_id", F.to_date("doc_date").alias("day"))
    per_day = (
        docs.join(billed_per_document(billing_lines), "doc_id")
        .where("order_id is not null and product_id is not null")
        .groupBy("order_id", F.col("product_id").alias("product_key"), "day")
        .agg(F.coalesce(F.sum("billed_qty"), F.lit(0)).cast("decimal(28,3)").alias("billed_qty"))
    )
    days = running_totals(per_day, _KEY, [F.col("day")], {"level": ("sum", F.col("billed_qty"))}, run_dir, "day_ranges")
    level = F.col("level").cast("decimal(38,3)").alias("level")
    both = days.where("level > 0").select(*_KEY, level, F.lit(False).alias("is_line"), "day").unionByName(
        lines.select(*_KEY, level, F.lit(True).alias("is_line"), "line_no", "order_date", "due_date"), allowMissingColumns=True
    )
    order = [F.desc("level"), F.col("is_line")]
    found = running_totals(both, _KEY, order, {"invoiced_on": ("min", F.col("day"))}, run_dir, "level_ranges")
    return found.where("is_line").select(
        "order_id", "line_no", "invoiced_on",
        F.date_diff("invoiced_on", F.to_date("order_date")).alias("lead_days"),
        F.date_diff("invoiced_on", F.to_date("due_date")).alias("late_days"),
    )


# The same results as DuckDB statements.
ALLOT_BILLING_TO_LINES_SQL = f"""
WITH billed AS ({BILLED_TOTALS_SQL}),
lines AS (SELECT DISTINCT order_id, line_no, product_id, qty FROM order_lines),
placed AS (
  SELECT *, sum(CASE WHEN qty > 0 THEN qty ELSE 0 END)
              OVER (PARTITION BY order_id, rtrim(product_id) ORDER BY line_no, qty, product_id) - qty AS before FROM lines
),
taken AS (
  SELECT p.*, CASE WHEN p.qty > 0 AND p.product_id IS NOT NULL
                   THEN greatest(0, least(p.qty, coalesce(b.billed_qty, 0) - p.before)) ELSE 0 END AS allotted_qty
  FROM placed p LEFT JOIN billed b ON b.order_id = p.order_id AND b.product_id = rtrim(p.product_id)
)
SELECT order_id, line_no, product_id, qty, allotted_qty, qty - allotted_qty AS open_qty FROM taken
"""

LINE_LEAD_TIMES_SQL = """
WITH lines AS (
  SELECT *, sum(qty) OVER (PARTITION BY order_id, rtrim(product_id) ORDER BY line_no, qty, product_id) AS needed
  FROM (SELECT DISTINCT order_id, line_no, product_id, qty FROM order_lines WHERE product_id IS NOT NULL AND qty > 0)
),
days AS (
  SELECT d.order_id, rtrim(l.product_id) AS product_id, d.doc_date::DATE AS day, sum(coalesce(l.billed_qty, 0)) AS billed
  FROM billing_docs d JOIN billing_lines l USING (doc_id) WHERE d.doc_type IN ('F', 'N') GROUP BY ALL
),
levels AS (SELECT *, sum(billed) OVER (PARTITION BY order_id, product_id ORDER BY day) AS level FROM days),
found AS (
  SELECT l.order_id, l.line_no, l.product_id, l.qty, o.order_date, o.due_date, min(v.day) AS invoiced_on
  FROM lines l JOIN sales_orders o USING (order_id)
  LEFT JOIN levels v ON v.order_id = l.order_id AND v.product_id = rtrim(l.product_id) AND v.level >= l.needed
  GROUP BY ALL
)
SELECT order_id, line_no, invoiced_on, invoiced_on - order_date::DATE AS lead_days, invoiced_on - due_date::DATE AS late_days
FROM found
"""
