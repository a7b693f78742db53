"""The five marketplace KPIs and the delivery reports built on the same rules.

Monthly revenue, delivery by state, the seller scorecard, category performance and the
weekly late rate, plus the late rate by state and by seller, the monthly delivery trend per
state, review scores of late versus on-time orders and the monthly payment mix.

All of them keep delivered orders only (status ``delivered`` in any case). Results count
rows as the tables hold them: a repeated order row, payment, line or review multiplies
the pairs it joins, exactly as an inner join of the raw tables would.

Plan shape, chosen for very large, skewed tables:

- No raw row is shuffled into a join on an order or customer key. Every side is first
  folded with map-side partial aggregation: payments, reviews and delivered-row counts to
  one row per ``order_id``; lines to one row per (order, seller) or (order, category);
  delivered rows to one row per (order, month); customer copies to one row per (customer,
  state). A hot order, seller, customer or group of copies therefore costs one partial row
  per task, never a task holding a third of the table. The one raw join, lines to product
  categories, is salted so that a hot product spreads over many tasks
  (``marketlens.operators.skew``).
- Repeats are carried as weights: a line total joined to an order with ``d`` delivered rows
  and ``r`` reviews counts ``d * max(r, 1)`` times, exactly as the joined raw rows would.
- After the join, rows are already one per (group, order), so distinct order counts are a
  plain count in the final, small aggregation by group.
- Money is summed as exact ``long`` cents (fast, unlike wide decimal sums) and means are
  carried as exact integer sums and counts, rounded once (``marketlens.functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions import (
    day_count,
    from_cents,
    half_up_ratio,
    is_delivered,
    is_late,
    mean_from_cents,
    month_label,
    to_cents,
    week_label,
)
from marketlens.operators.skew import spread_join


def delivered_multiplicity(orders: DataFrame) -> DataFrame:
    """``order_id, d``: how many delivered order rows each order id has."""
    return orders.where(is_delivered()).groupBy("order_id").agg(F.count(F.lit(1)).alias("d"))


def review_summary(reviews: DataFrame, poor_score: int = 2) -> DataFrame:
    """Per ``order_id``: review rows ``r``, score sum ``s``, scored rows ``c``, poor rows ``poor``."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r"),
        F.sum(F.col("score").cast("long")).alias("s"),
        F.count("score").alias("c"),
        F.count_if(F.col("score") <= F.lit(poor_score)).alias("poor"),
    )


def line_totals(lines: DataFrame, group: str) -> DataFrame:
    """Per (``order_id``, ``group``): price cents ``p`` (NULL prices skipped) and line count ``n``."""
    return lines.groupBy("order_id", group).agg(
        F.sum(to_cents(F.col("price"))).alias("p"), F.count(F.lit(1)).alias("n")
    )


def fanned_lines(
    totals: DataFrame,
    group: str,
    orders: DataFrame,
    reviews: DataFrame,
    poor_score: int,
    per_order: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Line totals of delivered orders with their review fan-out as weights instead of rows.

    ``n`` lines of an order with ``d`` delivered rows and ``r`` reviews stand for
    ``n * d * max(r, 1)`` joined pairs: their price total counts ``d * max(r, 1)`` times and
    each review's score ``n * d`` times. One output row per (order, group). ``per_order``
    may supply ``(delivered_multiplicity(orders), review_summary(reviews, poor_score))``
    already computed, to share them between KPIs.
    """
    delivered, summaries = per_order or (delivered_multiplicity(orders), review_summary(reviews, poor_score))
    joined = totals.join(delivered, "order_id").join(summaries, "order_id", "left")
    d, n = F.col("d"), F.col("n")
    return joined.select(
        "order_id",
        group,
        (F.col("p") * d * F.coalesce(F.col("r"), F.lit(1))).alias("w_price"),
        (n * d * F.col("s")).alias("w_score"),
        (n * d * F.col("c")).alias("w_scored"),
        (n * d * F.col("poor")).alias("w_poor"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per ``order_id``: paid cents ``paid`` (NULL values skipped) and valued payment rows ``n_paid``."""
    return payments.groupBy("order_id").agg(
        F.sum(to_cents(F.col("payment_value"))).alias("paid"), F.count("payment_value").alias("n_paid")
    )


def monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders that have payments.

    Columns ``month, total_orders, gross_revenue, avg_order_value``: distinct orders, the
    sum of ``payment_value`` over order-row x payment-row pairs, and the mean payment
    (per payment row, so 60 + 40 averages 50). Month ascending, NULL first.
    """
    delivered = (
        orders.where(is_delivered())
        .groupBy("order_id", month_label("purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    per_order = delivered.join(payment_totals(payments), "order_id")
    return monthly_figures(
        per_order.groupBy("month").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(F.col("k") * F.col("paid")).alias("paid"),
            F.sum(F.col("k") * F.col("n_paid")).alias("n_paid"),
        )
    )


def monthly_figures(sums: DataFrame) -> DataFrame:
    """Monthly revenue from ``month, total_orders, paid`` (cents) and ``n_paid`` (payments)."""
    return sums.select(
        "month",
        "total_orders",
        from_cents(F.col("paid")).alias("gross_revenue"),
        mean_from_cents(F.col("paid"), F.col("n_paid")).alias("avg_order_value"),
    ).orderBy(F.asc_nulls_first("month"))


def _delivered_with_time(orders: DataFrame) -> DataFrame:
    return orders.where(is_delivered() & F.col("delivered_customer_at").isNotNull())


def customer_state_copies(customers: DataFrame) -> DataFrame:
    """``customer_id, state, m``: upper-cased state and how many customers rows carry it.

    Repeated customer rows multiply the orders they join; carrying the count ``m`` instead
    of the copies lets a group of copies, however large, collapse map-side.
    """
    return customers.groupBy("customer_id", F.upper("state").alias("state")).agg(F.count(F.lit(1)).alias("m"))


def delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean delivery days per customer state over delivered orders with a delivery time.

    Columns ``state, total_orders, actual_days, promised_days, days_early_late``; the means
    are of calendar-day differences (delivered - purchase, estimate - purchase,
    estimate - delivered; positive last value means early), one place, exact.
    States compare case-insensitively and show upper-case. ``actual_days`` descending.
    """
    spans = _delivered_with_time(orders).select(
        "customer_id",
        day_count("delivered_customer_at", "purchase_timestamp").alias("actual"),
        day_count("estimated_delivery", "purchase_timestamp").alias("promised"),
        day_count("estimated_delivery", "delivered_customer_at").alias("margin"),
    )
    measures = DAY_MEASURES
    per_customer = spans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(m).alias(f"{m}_sum") for m in measures],
        *[F.count(m).alias(f"{m}_cnt") for m in measures],
    )
    copies = F.col("m")
    per_state = (
        per_customer.join(customer_state_copies(customers), "customer_id")
        .groupBy("state")
        .agg(
            F.sum(F.col("n") * copies).alias("total_orders"),
            *[F.sum(F.col(f"{m}_sum") * copies).alias(f"{m}_sum") for m in measures],
            *[F.sum(F.col(f"{m}_cnt") * copies).alias(f"{m}_cnt") for m in measures],
        )
    )
    return state_figures(per_state)


#: Day counts of a delivery, and the columns that hold their means.
DAY_MEASURES = {"actual": "actual_days", "promised": "promised_days", "margin": "days_early_late"}


def state_figures(sums: DataFrame) -> DataFrame:
    """Delivery by state from ``state, total_orders`` and a ``_sum`` and ``_cnt`` for each day count."""
    return sums.select(
        "state",
        F.col("total_orders").cast("long").alias("total_orders"),
        *[half_up_ratio(F.col(f"{m}_sum"), F.col(f"{m}_cnt"), 1).alias(name) for m, name in DAY_MEASURES.items()],
    ).orderBy(F.desc_nulls_last("actual_days"), F.asc_nulls_first("state"))


def seller_scorecard(
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    min_orders: int = 10,
    poor_score: int = 2,
    per_order: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Per seller with at least ``min_orders`` distinct delivered orders.

    Columns ``seller_id, total_orders, total_revenue, avg_review_score, poor_reviews``.
    Reviews fan out across lines: every line pairs with every review of its order, so two
    reviews double the revenue and ``poor_reviews`` counts pairs scoring ``poor_score`` or
    less. Revenue is price only. Mean score ascending, NULL first.
    """
    fanned = fanned_lines(line_totals(items, "seller_id"), "seller_id", orders, reviews, poor_score, per_order)
    per_seller = fanned.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("w_price").alias("rev"),
        F.sum("w_score").alias("ss"),
        F.sum("w_scored").alias("sc"),
        F.sum("w_poor").alias("pr"),
    )
    return seller_figures(per_seller, min_orders)


def seller_figures(sums: DataFrame, min_orders: int = 10) -> DataFrame:
    """The scorecard from ``seller_id, total_orders``, price cents ``rev``, score sum ``ss`` and count ``sc``, and poor pairs ``pr``."""
    return (
        sums.where(F.col("total_orders") >= F.lit(min_orders))
        .select(
            "seller_id",
            "total_orders",
            from_cents(F.col("rev")).alias("total_revenue"),
            half_up_ratio(F.col("ss"), F.col("sc"), 2).alias("avg_review_score"),
            F.coalesce(F.col("pr"), F.lit(0)).cast("long").alias("poor_reviews"),
        )
        .orderBy(F.asc_nulls_first("avg_review_score"), F.asc_nulls_first("seller_id"))
    )


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id, category_name``: English name, else the stored name, lower-cased.

    The translation matches ignoring case and has no key, so a repeated translation row
    yields two rows for the product (and doubles its lines downstream). The translation is
    a small dimension; the planner broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    names = translation.select(
        F.lower("category_name_portuguese").alias("pt_key"), "category_name_english"
    )
    joined = products.select("product_id", "category_name").join(
        names, F.lower(F.col("category_name")) == F.col("pt_key"), "left"
    )
    return joined.select(
        "product_id",
        F.lower(F.coalesce("category_name_english", "category_name")).alias("category_name"),
    )


def categorised_lines(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Order lines of known products with their ``category_name``; hot products are spread over many tasks."""
    priced = items.select("order_id", "order_item_id", "product_id", "price")  # the line number tells copies of a line apart
    return spread_join(priced, product_categories(products, translation), "product_id")


def category_totals(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    translation: DataFrame,
    per_order: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Every category's distinct delivered orders, item revenue and mean review score.

    Category use is skewed, so lines meet their product's category through a salted join:
    a product on a large share of all lines is spread over many tasks.
    """
    lines = categorised_lines(items, products, translation)
    fanned = fanned_lines(line_totals(lines, "category_name"), "category_name", orders, reviews, 2, per_order)
    return category_figures(
        fanned.groupBy("category_name").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("w_price").alias("rev"),
            F.sum("w_score").alias("ss"),
            F.sum("w_scored").alias("sc"),
        )
    )


def category_figures(sums: DataFrame) -> DataFrame:
    """Category performance from ``category_name, total_orders``, price cents ``rev``, score sum ``ss`` and count ``sc``."""
    return sums.select(
        "category_name",
        "total_orders",
        from_cents(F.col("rev")).alias("revenue"),
        half_up_ratio(F.col("ss"), F.col("sc"), 2).alias("avg_score"),
    )


def category_performance_all(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    translation: DataFrame,
    per_order: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """All categories: ``category_name, total_orders, revenue, avg_score``, revenue descending."""
    return by_revenue(category_totals(items, products, orders, reviews, translation, per_order))


def by_revenue(categories: DataFrame) -> DataFrame:
    """Categories with the highest revenue first, ties by name (NULL first)."""
    return categories.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category_name"))


def top_categories(categories: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` categories with the highest revenue."""
    return by_revenue(categories).limit(limit)


def category_performance(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    translation: DataFrame,
    limit: int = 20,
    per_order: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The ``limit`` categories with the highest item revenue, ties by name (NULL first)."""
    return category_performance_all(items, products, orders, reviews, translation, per_order).limit(limit)


def weekly_late_rate(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Late-delivery rate per purchase week with at least ``min_orders`` delivered orders.

    Columns ``week, total_orders, late_orders, late_pct``. Only delivered rows with a
    delivery time count; late means delivered strictly after the estimate (a NULL estimate
    is on time but stays in the count). ``late_pct`` is exact to one place. Week ascending.
    """
    return weekly_figures(weekly_late_counts(orders), min_orders)


def weekly_figures(counts: DataFrame, min_orders: int = 10) -> DataFrame:
    """The weekly late rate from ``week, total_orders, late_orders``."""
    return (
        counts.where(F.col("total_orders") >= F.lit(min_orders))
        .select(
            "week",
            "total_orders",
            "late_orders",
            half_up_ratio(F.col("late_orders") * F.lit(100), F.col("total_orders"), 1).alias("late_pct"),
        )
        .orderBy(F.asc_nulls_first("week"))
    )


def weekly_late_counts(orders: DataFrame) -> DataFrame:
    """``week, total_orders, late_orders`` for every purchase week, with no minimum."""
    return (
        _delivered_with_time(orders)
        .select(week_label("purchase_timestamp").alias("week"), is_late().alias("late"))
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("late")).alias("late_orders"))
    )


def late_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late-delivery rate per customer state, no minimum: ``state, total_orders, late_orders, late_pct``."""
    per_customer = (
        _delivered_with_time(orders)
        .select("customer_id", is_late().alias("late"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("late")).alias("nl"))
    )
    per_state = (
        per_customer.join(customer_state_copies(customers), "customer_id")
        .groupBy("state")
        .agg(
            F.sum(F.col("n") * F.col("m")).alias("total_orders"),
            F.sum(F.col("nl") * F.col("m")).alias("late_orders"),
        )
    )
    return per_state.select(
        "state",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("late_orders").cast("long").alias("late_orders"),
        half_up_ratio(F.col("late_orders") * F.lit(100), F.col("total_orders"), 1).alias("late_pct"),
    ).orderBy(F.desc_nulls_last("late_pct"), F.asc_nulls_first("state"))


def review_score_by_lateness(orders: DataFrame, reviews: DataFrame, poor_score: int = 2) -> DataFrame:
    """Review scores of delivered orders, late versus on time.

    Over delivered order rows with a delivery time (late as in the weekly late rate, a NULL
    estimate counting as on time), each paired with every review row of its order. One row
    per ``lateness`` (``late``, ``on_time``): ``delivered_orders``, order rows; ``reviewed_orders``,
    order rows with at least one review; ``scored_reviews``, pairs with a score; ``avg_score``,
    their mean (two places, exact); ``poor_pct``, the share of scored pairs at or below
    ``poor_score`` (one place, exact).
    """
    facts = (
        _delivered_with_time(orders)
        .groupBy(
            "order_id",
            F.when(F.coalesce(is_late(), F.lit(False)), F.lit("late")).otherwise(F.lit("on_time")).alias("lateness"),
        )
        .agg(F.count(F.lit(1)).alias("k"))
    )
    joined = facts.join(review_summary(reviews, poor_score), "order_id", "left")
    k = F.col("k")
    grouped = joined.groupBy("lateness").agg(
        F.sum(k).alias("delivered_orders"),
        F.sum(F.when(F.col("r").isNotNull(), k).otherwise(F.lit(0))).alias("reviewed_orders"),
        F.sum(k * F.col("c")).alias("c"),
        F.sum(k * F.col("s")).alias("s"),
        F.sum(k * F.col("poor")).alias("poor"),
    )
    return grouped.select(
        "lateness",
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        F.col("reviewed_orders").cast("long").alias("reviewed_orders"),
        F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("scored_reviews"),
        half_up_ratio(F.col("s"), F.col("c"), 2).alias("avg_score"),
        half_up_ratio(F.col("poor") * F.lit(100), F.col("c"), 1).alias("poor_pct"),
    ).orderBy("lateness")


def seller_late_rate(items: DataFrame, orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Late-delivery rate per seller over the distinct delivered orders it shipped in.

    An order counts once per seller that has a line in it; it is late when any of its
    delivered rows with a delivery time arrived after the estimate. Columns ``seller_id,
    total_orders, late_orders, late_pct`` for sellers with at least ``min_orders`` orders,
    worst rate first. Separates sellers that ship late from states that receive late.
    """
    lateness = (
        _delivered_with_time(orders)
        .groupBy("order_id")
        .agg(F.max(F.coalesce(is_late(), F.lit(False))).alias("late"))
    )
    seller_orders = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"))
    per_order = seller_orders.join(lateness, "order_id").select("seller_id", "order_id", "late")
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("late")).alias("late_orders")
    )
    return (
        per_seller.where(F.col("total_orders") >= F.lit(min_orders))
        .select(
            "seller_id",
            "total_orders",
            "late_orders",
            half_up_ratio(F.col("late_orders") * F.lit(100), F.col("total_orders"), 1).alias("late_pct"),
        )
        .orderBy(F.desc_nulls_last("late_pct"), F.asc_nulls_first("seller_id"))
    )


def state_delivery_trend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean actual delivery days per customer state and purchase month.

    The pairs of ``delivery_by_state`` (delivered rows with a delivery time, times each
    customers row of the order's customer) grouped by upper-cased state and ``yyyy-MM``
    purchase month: ``state, month, total_orders, actual_days`` (one place, exact). Shows
    whether slow states catch up over time.
    """
    spans = _delivered_with_time(orders).select(
        "customer_id",
        month_label("purchase_timestamp").alias("month"),
        day_count("delivered_customer_at", "purchase_timestamp").alias("actual"),
    )
    per_customer = spans.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("actual").alias("s"), F.count("actual").alias("c")
    )
    copies = F.col("m")
    per_state = (
        per_customer.join(customer_state_copies(customers), "customer_id")
        .groupBy("state", "month")
        .agg(
            F.sum(F.col("n") * copies).alias("total_orders"),
            F.sum(F.col("s") * copies).alias("s"),
            F.sum(F.col("c") * copies).alias("c"),
        )
    )
    return per_state.select(
        "state",
        "month",
        F.col("total_orders").cast("long").alias("total_orders"),
        half_up_ratio(F.col("s"), F.col("c"), 1).alias("actual_days"),
    ).orderBy(F.asc_nulls_first("state"), F.asc_nulls_first("month"))


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How delivered orders pay, per purchase month and payment type.

    Over the pairs of monthly revenue (each delivered order row with each payment row of its
    order). Columns ``month, payment_type, payments, payment_value, value_pct,
    avg_installments``: pair count, sum of ``payment_value``, its share of the month's value
    (one place, exact; NULL when the month's value is 0 or NULL) and the mean of non-NULL
    ``payment_installments`` (two places, exact). Payments are combined per (order, type) and
    delivered rows per (order, month) before the join; the share uses a window over one
    month's few payment types.
    """
    per_type = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(to_cents(F.col("payment_value"))).alias("cents"),
        F.sum(F.col("payment_installments").cast("long")).alias("inst"),
        F.count("payment_installments").alias("inst_n"),
    )
    delivered = (
        orders.where(is_delivered())
        .groupBy("order_id", month_label("purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    k = F.col("k")
    mix = (
        delivered.join(per_type, "order_id")
        .groupBy("month", "payment_type")
        .agg(
            F.sum(k * F.col("cnt")).alias("payments"),
            F.sum(k * F.col("cents")).alias("cents"),
            F.sum(k * F.col("inst")).alias("inst"),
            F.sum(k * F.col("inst_n")).alias("inst_n"),
        )
    )
    month_total = F.sum("cents").over(Window.partitionBy("month"))
    return mix.select(
        "month",
        "payment_type",
        F.col("payments").cast("long").alias("payments"),
        from_cents(F.col("cents")).alias("payment_value"),
        half_up_ratio(F.col("cents") * F.lit(100), month_total, 1).alias("value_pct"),
        half_up_ratio(F.col("inst"), F.col("inst_n"), 2).alias("avg_installments"),
    ).orderBy(F.asc_nulls_first("month"), F.desc_nulls_last("payment_value"), F.asc_nulls_first("payment_type"))
