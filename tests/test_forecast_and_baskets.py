"""Delivery forecasts look at the past only and stay accurate; huge baskets are counted whole."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from marketlens.functions import day_count, is_delivered
from marketlens.operators.baskets import delivered_baskets, product_bundles, product_pairs
from marketlens.operators.forecast import delivery_day_forecast
from marketlens.sources.tables import read_tables
from tests.conftest import data_dir

CUTOFF = dt.datetime(2023, 7, 1)


def test_later_rows_change_no_prediction(spark):
    orders, *rest = read_tables(spark, data_dir("odd"), "shop_orders", "customers", "order_items", "sellers")
    at = F.lit(CUTOFF).cast("timestamp_ntz")
    late = F.coalesce(F.col("purchase_timestamp") >= at, F.lit(False))
    empty = F.lit(None).cast("timestamp_ntz")
    forgotten = orders.withColumns(
        {"order_status": F.when(late, "created").otherwise(F.col("order_status"))}
        | {c: F.when(late | (F.col("delivered_customer_at") >= at), empty).otherwise(F.col(c)) for c in ("approved_at", "delivered_carrier_at", "delivered_customer_at")}
    )
    first = {tuple(r) for r in delivery_day_forecast(orders, *rest, CUTOFF).collect()}
    assert first == {tuple(r) for r in delivery_day_forecast(forgotten, *rest, CUTOFF).collect()}
    assert len(first) == orders.where(late).select("order_id").distinct().count()
    assert all(days is not None for _, days in first)
    nothing = delivery_day_forecast(orders.where(late), *rest, CUTOFF).collect()
    assert len(nothing) == len(first) and all(r.predicted_days is None for r in nothing)


def test_error_is_near_or_below_the_state_median(spark):
    tables = read_tables(spark, data_dir("sf0.1"), "shop_orders", "customers", "order_items", "sellers")
    orders, customers = tables[:2]
    states = customers.groupBy("customer_id").agg(F.upper(F.min("state")).alias("state"))
    rows = orders.where(is_delivered() & F.col("delivered_customer_at").isNotNull()).join(states, "customer_id", "left")
    rows = rows.select("order_id", "state", "purchase_timestamp", "delivered_customer_at", day_count("delivered_customer_at", "purchase_timestamp").alias("days")).collect()
    past = [r for r in rows if r.purchase_timestamp and r.purchase_timestamp < CUTOFF and r.delivered_customer_at < CUTOFF]
    by_state = {}
    for r in past:
        by_state.setdefault(r.state, []).append(r.days)
    plain = {state: median(days) for state, days in by_state.items()}
    overall = median(r.days for r in past)
    predicted = dict(tuple(r) for r in delivery_day_forecast(*tables, CUTOFF).collect())
    asked = [r for r in rows if r.purchase_timestamp and r.purchase_timestamp >= CUTOFF]
    error = sum(abs(predicted[r.order_id] - r.days) for r in asked)
    assert error <= 1.05 * sum(abs(plain.get(r.state, overall) - r.days) for r in asked)


def test_bundles_equal_a_count_of_all_pairs(spark):
    """Made-up baskets, one of them with far more products than fit in a block."""
    pick = random.Random(5)
    baskets = {f"o{i}": pick.sample(range(40), pick.randrange(1, 5)) for i in range(60)} | {"huge": list(range(150))}
    lines = [(o, f"p{p:03d}") for o, products in baskets.items() for p in products]
    items = spark.createDataFrame([*lines, *lines[:30], ("o1", None), ("unknown", "p000")], "order_id string, product_id string")
    orders = spark.createDataFrame([(o, "Delivered") for o in baskets] + [("o1", "delivered"), ("unknown", " delivered")], "order_id string, order_status string")
    single = Counter(p for _, p in set(lines))
    both = Counter(pair for products in baskets.values() for pair in itertools.combinations(sorted(f"p{p:03d}" for p in products), 2))
    expected = {(a, b, n, single[a], single[b], (200 * n * len(baskets) + single[a] * single[b]) // (2 * single[a] * single[b]) / 100) for (a, b), n in both.items()}
    for block in (10, 1000):
        assert {tuple(r) for r in product_bundles(items, orders, block).collect()} == expected


def test_baskets_are_found_by_one_shuffle_of_each_table(spark):
    """Made-up rows: repeated ones, and ones without an order or a product, change nothing."""
    lines = [("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "a"), ("o3", "c"), (None, "a"), (None, "b"), ("o2", None), ("o4", None)]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    orders = spark.createDataFrame([(o, "delivered") for o in ("o1", "o1", "o2", "o3", "o4", None)] + [("o3", None)], "order_id string, order_status string")
    assert [tuple(r) for r in product_bundles(items, orders).collect()] == [("a", "b", 1, 2, 1, 1.5)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows what is shared only after it ran
    try:
        baskets = delivered_baskets(items, orders)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (baskets, product_pairs(baskets))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plans[0].count(" Exchange ") == 2
    assert plans[1].count("Scan ExistingRDD") == 2 and "ReusedExchange" in plans[1]
