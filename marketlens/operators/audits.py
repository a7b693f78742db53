"""Data-quality audits over orders, lines, payments and reviews.

Audits accept unvalidated data: rows count as the tables hold them, repeated rows each
time. Row-level audits are filters that Spark pushes into the Parquet scan where the
predicate allows. Per-order audits aggregate each child table by ``order_id`` with
map-side partial aggregation, so a hot order id never gathers its raw rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions.exact import from_cents, half_up_ratio, to_cents

TOLERANCE = Decimal("0.05")


def order_null_audit(orders: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and the NULL counts of customer, purchase time and status.

    The counts are sums of 1/0 flags, so on an empty table they are NULL while
    ``total_rows`` is 0.
    """
    flag = lambda c: F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long")
    return orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        flag("customer_id").alias("null_customer"),
        flag("purchase_timestamp").alias("null_timestamp"),
        flag("order_status").alias("null_status"),
    )


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids held by two or more order rows, with ``dupes`` = rows holding each."""
    return (
        orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("dupes"))
        .where(F.col("dupes") > 1)
        .orderBy(F.desc("dupes"), F.asc_nulls_first("order_id"))
    )


def approval_before_purchase(orders: DataFrame) -> DataFrame:
    """Order rows approved strictly before purchase; equal or NULL times pass."""
    return orders.where(F.col("approved_at") < F.col("purchase_timestamp")).select(
        "order_id", "purchase_timestamp", "approved_at"
    )


def invalid_item_prices(items: DataFrame) -> DataFrame:
    """Lines with price at or below zero or negative freight; free freight is valid."""
    return items.where((F.col("price") <= 0) | (F.col("freight_value") < 0)).select(
        "order_id", "product_id", "price", "freight_value"
    )


def _order_sides(orders: DataFrame | None, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Stack each source's per-row contribution under its ``order_id``.

    One union and one aggregation reconcile any number of sides with a single shuffle,
    where chained full outer joins would shuffle again after each join. Amounts travel as
    exact ``long`` cents.
    """
    no_money = F.lit(None).cast("long")
    parts = []
    if orders is not None:
        parts.append(
            orders.select(
                "order_id",
                F.lit(True).alias("o"),
                F.lit(False).alias("i"),
                F.lit(False).alias("p"),
                no_money.alias("billed"),
                no_money.alias("paid"),
            )
        )
    parts.append(
        items.select(
            "order_id",
            F.lit(False).alias("o"),
            F.lit(True).alias("i"),
            F.lit(False).alias("p"),
            (to_cents(F.col("price")) + to_cents(F.col("freight_value"))).alias("billed"),
            no_money.alias("paid"),
        )
    )
    parts.append(
        payments.select(
            "order_id",
            F.lit(False).alias("o"),
            F.lit(False).alias("i"),
            F.lit(True).alias("p"),
            no_money.alias("billed"),
            to_cents(F.col("payment_value")).alias("paid"),
        )
    )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("order_id").agg(
        F.max("o").alias("in_orders"),
        F.max("i").alias("has_items"),
        F.max("p").alias("has_payments"),
        F.sum("billed").alias("billed"),
        F.sum("paid").alias("paid"),
    )


def _tolerance_cents(tolerance: Decimal):
    return F.lit(Decimal(tolerance) * 100)


def payment_mismatches(
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = TOLERANCE,
    limit: int | None = 20,
) -> DataFrame:
    """Orders whose payments differ from their lines' price + freight by more than ``tolerance``.

    Columns ``order_id, items_total, pay_total, diff`` with ``diff = pay_total - items_total``
    in exact decimals (exactly 0.05 passes). Only orders with both lines and payments, and
    both sums non-NULL; a line with a NULL price or freight adds nothing. Sorted by ``diff``
    descending (overpayments first), ties by order id; ``limit=None`` keeps all.
    """
    sides = _order_sides(None, items, payments)
    diff = F.col("paid") - F.col("billed")
    found = sides.where(
        F.col("billed").isNotNull() & F.col("paid").isNotNull() & (F.abs(diff) > _tolerance_cents(tolerance))
    ).select("order_id", "billed", "paid", diff.alias("diff"))
    ordered = found.orderBy(F.desc_nulls_last("diff"), F.asc_nulls_first("order_id"))
    cut = ordered.limit(limit) if limit is not None else ordered
    return cut.select(
        "order_id",
        from_cents(F.col("billed")).alias("items_total"),
        from_cents(F.col("paid")).alias("pay_total"),
        from_cents(F.col("diff")).alias("diff"),
    )


def order_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Every order id seen in orders, lines or payments, with totals and mismatch flags.

    ``mismatch`` is true when ``|diff| > tolerance``, false when within it, NULL when
    ``diff`` is NULL (a side missing or with no counted value).
    """
    sides = _order_sides(orders, items, payments)
    diff = F.col("paid") - F.col("billed")
    return sides.select(
        "order_id",
        "in_orders",
        "has_items",
        "has_payments",
        from_cents(F.col("billed")).alias("items_total"),
        from_cents(F.col("paid")).alias("pay_total"),
        from_cents(diff).alias("diff"),
        (F.abs(diff) > _tolerance_cents(tolerance)).alias("mismatch"),
    )


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per score (NULL and out-of-range scores included) and the share of all rows.

    ``pct`` is exact to one place. The grouped result has at most 257 rows (a tinyint
    and NULL), so the whole-result window that supplies the grand total is small.
    """
    counts = reviews.groupBy("score").agg(F.count(F.lit(1)).alias("total"))
    everything = Window.partitionBy()
    return counts.select(
        "score",
        "total",
        half_up_ratio(F.col("total") * F.lit(100), F.sum("total").over(everything), 1).alias("pct"),
    ).orderBy(F.asc_nulls_first("score"))


def score_distribution_from_counts(counts: DataFrame) -> DataFrame:
    """``score, total, pct`` from per-score running counts (``score, total``)."""
    everything = Window.partitionBy()
    return counts.select(
        "score",
        F.col("total").cast("long").alias("total"),
        half_up_ratio(F.col("total") * F.lit(100), F.sum("total").over(everything), 1).alias("pct"),
    ).orderBy(F.asc_nulls_first("score"))


def quality_audit_report(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Eight rows, ``audit_name, flagged``: how much each audit flags, zero allowed.

    Each count is one aggregate over its table; the eight single-row results are stacked.
    """
    order_counts = orders.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("purchase_timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("order_status").isNull()).alias("null_status"),
        F.count_if(F.col("approved_at") < F.col("purchase_timestamp")).alias("approval_before_purchase"),
    )
    duplicates = duplicate_order_ids(orders).agg(F.count(F.lit(1)).alias("flagged"))
    prices = invalid_item_prices(items).agg(F.count(F.lit(1)).alias("flagged"))
    mismatches = payment_mismatches(items, payments, limit=None).agg(F.count(F.lit(1)).alias("flagged"))
    review_rows = reviews.agg(F.count(F.lit(1)).alias("flagged"))
    stacked_orders = order_counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("audit_name"), F.col(name).cast("long").alias("flagged"))
                    for name in ("null_customer", "null_timestamp", "null_status", "approval_before_purchase")
                ]
            )
        ).alias("a")
    ).select("a.audit_name", "a.flagged")
    named = lambda df, name: df.select(F.lit(name).alias("audit_name"), F.col("flagged").cast("long"))
    return (
        stacked_orders.unionByName(named(duplicates, "duplicate_order_ids"))
        .unionByName(named(prices, "invalid_item_prices"))
        .unionByName(named(mismatches, "payment_mismatches"))
        .unionByName(named(review_rows, "review_rows"))
    )
