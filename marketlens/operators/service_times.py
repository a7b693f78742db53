"""Where time is lost: answers to reviews, sellers' handling, and carriers' transit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.functions import day_count, half_up_ratio, is_delivered, is_late
from marketlens.operators.kpis import product_categories


def _mean(days: Column) -> Column:
    return half_up_ratio(F.sum(days), F.count(days), 1)


def review_answer_delay(reviews: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, poor_score: int = 2) -> DataFrame:
    """Days from a review to its answer per product category, for all reviews and for poor ones.

    A review belongs once to each category among its order's products; copies count once.
    """
    days = day_count("answer_timestamp", "creation_date")
    copies = reviews.groupBy("review_id", "order_id").agg(F.min(F.struct("score", "answer_timestamp", "creation_date")).alias("r"))
    once = copies.select("order_id", "review_id", "r.*").select("order_id", F.col("score") <= poor_score, days, F.col("answer_timestamp").isNull()).toDF("order_id", "poor", "days", "unanswered")
    categories = items.select("order_id", "product_id").distinct().join(product_categories(products, translation), "product_id")
    rows = once.join(categories.select("order_id", "category_name").distinct(), "order_id")
    return rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        _mean(F.col("days")).alias("answer_days"),
        F.count_if("poor").alias("poor_reviews"),
        _mean(F.when(F.col("poor"), F.col("days"))).alias("poor_answer_days"),
        F.count_if(F.col("poor") & F.col("unanswered")).alias("poor_unanswered"),
    ).orderBy(F.desc_nulls_last("poor_answer_days"), F.asc_nulls_first("category_name"))


def shipping_lane_times(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Handling and transit days and late share per seller state and customer state.

    Each delivered order row counts once for every seller on its lines; exact copies count once.
    """
    sent = orders.where(is_delivered() & F.col("delivered_carrier_at").isNotNull() & F.col("delivered_customer_at").isNotNull()).distinct()
    rows = sent.select(
        "order_id",
        "customer_id",
        day_count("delivered_carrier_at", "purchase_timestamp").alias("handling"),
        day_count("delivered_customer_at", "delivered_carrier_at").alias("transit"),
        F.coalesce(is_late(), F.lit(False)).alias("late"),
    )
    from_state = sellers.groupBy("seller_id").agg(F.upper(F.min("state")).alias("seller_state"))
    to_state = customers.groupBy("customer_id").agg(F.upper(F.min("state")).alias("customer_state"))
    pairs = items.select("order_id", "seller_id").distinct().join(from_state, "seller_id").groupBy("order_id", "seller_state").agg(F.count(F.lit(1)).alias("n"))
    lanes = rows.join(to_state, "customer_id").join(pairs, "order_id").groupBy("seller_state", "customer_state")
    n = F.col("n")
    return lanes.agg(
        F.sum("n").alias("shipments"),
        *[half_up_ratio(F.sum(F.col(c) * n), F.sum(F.when(F.col(c).isNotNull(), n)), 1).alias(f"{c}_days") for c in ("handling", "transit")],
        half_up_ratio(F.sum(F.when(F.col("late"), n).otherwise(0)) * 100, F.sum("n"), 1).alias("late_pct"),
    ).orderBy(F.desc_nulls_last("transit_days"), F.asc_nulls_first("seller_state"), F.asc_nulls_first("customer_state"))
