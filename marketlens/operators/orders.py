"""Order-level operators: calendar labels, delivery facts, canonical rows and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.functions import day_count, is_delivered, is_late, month_label, week_label
from marketlens.schema import SCHEMAS

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
LIFECYCLE = ["purchase_timestamp", "approved_at", "delivered_carrier_at", "delivered_customer_at"]


def purchase_week_labels(orders: DataFrame) -> DataFrame:
    """Every order row with the reporting ``month`` and ``week`` of its purchase.

    A narrow projection: no shuffle, one output row per input row.
    """
    return orders.select(
        "order_id",
        "purchase_timestamp",
        month_label("purchase_timestamp").alias("month"),
        week_label("purchase_timestamp").alias("week"),
    )


def delivered_order_facts(orders: DataFrame) -> DataFrame:
    """One fact row per delivered order row with a delivery time.

    ``order_id, week, actual_days, promised_days, days_early_late, is_late``: calendar-day
    differences ignoring time of day (NULL when a side is NULL) and the strict timestamp
    lateness test (false when the estimate is NULL).
    """
    return orders.where(is_delivered() & F.col("delivered_customer_at").isNotNull()).select(
        "order_id",
        week_label("purchase_timestamp").alias("week"),
        day_count("delivered_customer_at", "purchase_timestamp").alias("actual_days"),
        day_count("estimated_delivery", "purchase_timestamp").alias("promised_days"),
        day_count("estimated_delivery", "delivered_customer_at").alias("days_early_late"),
        F.coalesce(is_late(), F.lit(False)).alias("is_late"),
    )


def currency_key(columns: list[str] | None = None) -> Column:
    """Sort key of an order row's currency; the largest key is the current row.

    Ranks by the latest non-NULL lifecycle time (a row with none ranks lowest), then by
    fewest NULL columns, then by every column so that only exact copies tie and the pick
    is deterministic.
    """
    columns = columns or ORDER_COLUMNS
    latest = F.greatest(*[F.col(c) for c in LIFECYCLE])
    nulls = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return F.struct(
        latest.isNotNull().alias("has_time"),
        latest.alias("latest"),
        (-nulls).alias("filled"),
        *[F.col(c).alias(f"k_{c}") for c in columns],
    )


def order_dedup_canonical(orders: DataFrame) -> DataFrame:
    """One current row per ``order_id``, all eight columns unchanged.

    ``max_by`` is an ordinary aggregate, so Spark combines candidates map-side before the
    shuffle: an order id repeated a million times sends one partial row per task. Running
    the operator on its own output returns it unchanged.
    """
    picked = orders.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in ORDER_COLUMNS]), currency_key()).alias("row")
    )
    return picked.select(*[F.col(f"row.{c}").alias(c) for c in ORDER_COLUMNS])


def merge_orders(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` order rows into ``stored`` by ``order_id``.

    Each order id of ``incoming`` takes its current row among the incoming rows; every
    other stored order id keeps its stored row. Stored rows of replaced ids are removed
    with an anti join on the de-duplicated incoming ids, so merging the same incoming rows
    again returns the same table.
    """
    fresh = order_dedup_canonical(incoming.select(*ORDER_COLUMNS))
    kept = stored.select(*ORDER_COLUMNS).join(fresh.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(fresh)
