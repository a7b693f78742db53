"""Constraint checks find planted defects and pass clean rows."""

from __future__ import annotations

from marketlens.operators import constraints
from marketlens.schema import SCHEMAS


def frame(spark, table, rows):
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_primary_keys_composite_and_null(spark):
    # Made-up order lines: a repeated composite key, a NULL key part and clean rows.
    items = frame(
        spark,
        "order_items",
        [
            {"order_id": "a", "order_item_id": 1},
            {"order_id": "a", "order_item_id": 1},
            {"order_id": "a", "order_item_id": 2},
            {"order_id": "b", "order_item_id": None},
            {"order_id": None, "order_item_id": 3},
        ],
    )
    got = {tuple(r) for r in constraints.check_primary_key(items, ["order_id", "order_item_id"], "order_items").collect()}
    assert got == {("order_items", "a|1", 2), ("order_items", None, 2)}


def test_foreign_keys_count_rows_and_skip_null(spark):
    orders = frame(spark, "shop_orders", [{"order_id": "o1"}, {"order_id": "o1"}])
    payments = frame(
        spark,
        "payments",
        [
            {"order_id": "o1", "payment_sequential": 1},
            {"order_id": "O1", "payment_sequential": 1},
            {"order_id": "O1", "payment_sequential": 2},
            {"order_id": None, "payment_sequential": 1},
        ],
    )
    got = [tuple(r) for r in constraints.check_foreign_key(payments, "order_id", orders, "order_id", "payments.order_id").collect()]
    assert got == [("payments.order_id", "O1", 2)]


def test_not_null_range_and_lengths(spark):
    customers = frame(
        spark,
        "customers",
        [
            {"customer_id": "c1", "customer_unique_id": None, "state": "SPX", "city": "x" * 61},
            {"customer_id": "c2", "customer_unique_id": "", "state": "SP", "city": "é" * 30},
        ],
    )
    orders = frame(spark, "shop_orders", [{"order_id": "o1", "order_status": None}, {"order_id": "o2", "order_status": " "}])
    got = {tuple(r) for r in constraints.not_null_violations(customers, orders).collect()}
    assert got == {("customers", "c1", "customer_unique_id"), ("shop_orders", "o1", "order_status")}
    reviews = frame(
        spark,
        "reviews",
        [{"review_id": "r", "order_id": "o", "score": s} for s in (0, 1, 5, 6, None)],
    )
    assert sorted(r["score"] for r in constraints.score_range_violations(reviews).collect()) == [0, 6]
    lengths = {
        (r["column_name"], r["length"])
        for r in constraints.check_text_lengths(customers, "customers").collect()
    }
    assert lengths == {("state", 3), ("city", 61)}


def test_check_types_reports_both_problems(spark):
    # Made-up all-text customer and order-line values.
    raw = spark.createDataFrame(
        [("c1", "u1", "01037", "x", "SPX"), ("c2", "u2", "1", "y", "SP")],
        "customer_id string, customer_unique_id string, zip_code_prefix string, city string, state string",
    )
    got = {tuple(r) for r in constraints.check_types(raw, "customers").collect()}
    assert got == {("state", "SPX", 1, "too_long")}
    lines = spark.createDataFrame([("o1", "1", "12,5"), ("o2", "2.0", "3.00")], "order_id string, order_item_id string, price string")
    got = {tuple(r) for r in constraints.check_types(lines, "order_items").collect()}
    assert got == {("price", "12,5", 1, "unconvertible")}
