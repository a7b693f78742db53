"""Approximate KPIs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions import day_count, is_delivered
from marketlens.operators import approx, kpis
from marketlens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    folder = data_dir(request.param)
    return {t: read_table(spark, folder, t) for t in ("shop_orders", "payments", "order_items", "customers")}


def test_monthly_orders_within_five_percent(tables):
    exact = {r["month"]: r["total_orders"] for r in kpis.monthly_revenue(tables["shop_orders"], tables["payments"]).collect()}
    estimate = {r["month"]: r["approx_orders"] for r in approx.approx_monthly_orders(tables["shop_orders"], tables["payments"]).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_seller_orders_within_five_percent(tables):
    delivered = tables["shop_orders"].where(is_delivered()).select("order_id")
    exact_df = (
        tables["order_items"].join(delivered, "order_id", "left_semi").groupBy("seller_id")
        .agg(F.countDistinct("order_id").alias("n"))
    )
    exact = {r["seller_id"]: r["n"] for r in exact_df.collect()}
    estimate = {r["seller_id"]: r["approx_orders"] for r in approx.approx_seller_distinct_orders(tables["order_items"], tables["shop_orders"]).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_delivery_quantiles_within_rank_bound(tables):
    orders, customers = tables["shop_orders"], tables["customers"]
    values = (
        orders.where(is_delivered() & F.col("delivered_customer_at").isNotNull() & F.col("purchase_timestamp").isNotNull())
        .select("customer_id", day_count("delivered_customer_at", "purchase_timestamp").alias("days"))
        .join(customers.select("customer_id", F.upper("state").alias("state")), "customer_id")
    )
    per_state: dict = {}
    for r in values.collect():
        per_state.setdefault(r["state"], []).append(r["days"])
    got = approx.approx_delivery_quantiles_by_state(orders, customers).collect()
    assert {r["state"] for r in got} == set(per_state)
    for r in got:
        ordered = sorted(per_state[r["state"]])
        n = len(ordered)
        assert r["total_orders"] == n
        for q, value in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)
