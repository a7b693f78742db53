"""Light KPIs for very large order histories.

Distinct counts drop repeats map-side before the join, so what is left only needs counting.
Delivery-day quantiles come from a histogram: day counts are small whole numbers (see
:func:`approx_delivery_quantiles_by_state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions import day_count, is_delivered, month_label
from marketlens.operators.kpis import customer_state_copies


def approx_monthly_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct paid delivered orders per purchase month: ``month, approx_orders``.

    The set of months equals the exact monthly revenue's. Both sides are reduced to distinct
    (order, month) pairs and distinct paid order ids, combined map-side, before the semi join,
    so a plain count of what is left is exact and costs less than a sketch.
    """
    paid_ids = payments.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    delivered = (
        orders.where(is_delivered())
        .select("order_id", month_label("purchase_timestamp").alias("month"))
        .distinct()
    )
    return (
        delivered.join(paid_ids, "order_id", "left_semi")
        .groupBy("month")
        .agg(F.count("order_id").cast("double").alias("approx_orders"))
        .orderBy(F.asc_nulls_first("month"))
    )


def approx_seller_distinct_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per seller (NULL seller one group), no minimum.

    Lines and delivered orders are reduced to distinct (order, seller) pairs and distinct
    order ids, combined map-side, before the semi join; a plain count does the rest.
    """
    delivered_ids = orders.where(is_delivered()).select("order_id").distinct()
    return (
        items.select("order_id", "seller_id")
        .distinct()
        .join(delivered_ids, "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.count("order_id").cast("double").alias("approx_orders"))
        .orderBy(F.desc("approx_orders"), F.asc_nulls_first("seller_id"))
    )


def approx_delivery_quantiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Median and 90th percentile of actual delivery days per customer state.

    ``state, total_orders, p50_days, p90_days``, over the pairs of delivery by state (a
    delivered row with delivery and purchase times, times each customers row of its
    customer). Delivery days are small whole numbers, so each state's values fit in a
    histogram of (day count, weight) whose size is bounded by the calendar span, not by the
    data. The histogram is built from map-side-combined counts: (customer, days) counts
    joined to (customer, state, copies), then summed per (state, days). A running sum over
    each state's histogram picks the value at rank ``ceil(q * n)``: the exact quantile,
    which is the value the approximation bound is measured from, at the cost of a sketch.
    """
    spans = orders.where(
        is_delivered()
        & F.col("delivered_customer_at").isNotNull()
        & F.col("purchase_timestamp").isNotNull()
    ).select("customer_id", day_count("delivered_customer_at", "purchase_timestamp").alias("days"))
    per_customer = spans.groupBy("customer_id", "days").agg(F.count(F.lit(1)).alias("k"))
    histogram = (
        per_customer.join(customer_state_copies(customers), "customer_id")
        .groupBy("state", "days")
        .agg(F.sum(F.col("k") * F.col("m")).alias("w"))
    )
    by_state = Window.partitionBy("state")
    running = by_state.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = histogram.select(
        "state",
        "days",
        F.sum("w").over(running).alias("upto"),
        F.sum("w").over(by_state).alias("n"),
    )

    def rank_of(tenths: int):
        """``ceil(tenths / 10 * n)`` in exact integer arithmetic."""
        return F.call_function("div", F.col("n") * F.lit(tenths) + F.lit(9), F.lit(10))

    return (
        ranked.groupBy("state")
        .agg(
            F.first("n").alias("total_orders"),
            F.min(F.when(F.col("upto") >= rank_of(5), F.col("days"))).alias("p50_days"),
            F.min(F.when(F.col("upto") >= rank_of(9), F.col("days"))).alias("p90_days"),
        )
        .select(
            "state",
            F.col("total_orders").cast("long").alias("total_orders"),
            F.col("p50_days").cast("int").alias("p50_days"),
            F.col("p90_days").cast("int").alias("p90_days"),
        )
        .orderBy(F.asc_nulls_first("state"))
    )
