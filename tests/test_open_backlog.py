"""The open backlog over rows built by hand, with the expected rows typed out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plantsync import schemas
from plantsync.operators.backlog import open_backlog

DAY = dt.datetime(2024, 5, 6)


def test_billing_and_steps_of_each_line(spark):
    line = lambda order, no, product, qty: (order, no, product, Decimal(qty), Decimal(1), None)
    rows = {
        # The last order has no lines.
        "sales_orders": [(order, "A ", DAY, DAY, None, 1) for order in (20001, 20002, 20003)],
        "customer_accounts": [(1, "Ana")],
        "order_lines": [
            line(20001, 1, "P1", 100), line(20001, 2, None, 5), line(20002, 1, "P2", 50),
            line(20002, 2, "P3", 100), line(20002, 3, "P3", 40),
        ],
        "routings": [("P1 ", "X1")],
        "processes": [("X1", "pegado especial", 2.0)],
        # An invoice and a dispatch note share number 1; document 2 is a credit note.
        "billing_docs": [(1, "F", 20001, DAY), (1, "S", 20002, DAY), (2, "N", 20001, DAY), (3, "F", 20002, DAY)],
        "billing_lines": [(1, "P1", Decimal(30)), (1, "P2", Decimal(50)), (2, "P1", Decimal(-10)), (3, "P3", Decimal(40))],
    }
    tables = {name: spark.createDataFrame(data, schemas.ALL_TABLES[name]) for name, data in rows.items()}
    found = open_backlog(tables).select("order_id", "product_id", "process_id", "stage", "billed_qty", "pending_qty")
    # Lines that nothing was billed for have no billed quantity.
    assert sorted(map(tuple, found.collect()), key=str) == [
        (20001, "P1", "X1", "PEGADO", 20, 80),
        (20001, None, None, "OTRO", None, 5),
        (20002, "P2", None, "OTRO", None, 50),
        (20002, "P3", None, "OTRO", 40, 60),
    ]
