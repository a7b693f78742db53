"""Dashboard rankings and headline figures derived from KPI results.

KPI results are small (one row per month, week, state, category or qualifying seller),
so these operators sort, cut and summarise them. Cuts are ordered ``limit``s, which Spark
plans as ``TakeOrderedAndProject`` (a per-partition top-k and one merge); summaries are
single global aggregates with ``min_by``/``max_by``, so no result is paired with another
by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.functions.exact import half_up_ratio

STATE_COLUMNS = ["state", "total_orders", "actual_days", "promised_days", "days_early_late"]
CATEGORY_COLUMNS = ["category_name", "total_orders", "revenue", "avg_score"]
SELLER_COLUMNS = ["seller_id", "total_orders", "total_revenue", "avg_review_score", "poor_reviews"]


def _nulls_first(c: str) -> Column:
    """Sort key for a nullable text column that places NULL before any value."""
    return F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("value"))


def slowest_states(by_state: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the longest mean actual delivery, ties by state (NULL first)."""
    return (
        by_state.select(*STATE_COLUMNS)
        .orderBy(F.desc_nulls_last("actual_days"), F.asc_nulls_first("state"))
        .limit(n)
    )


def top_categories_by_revenue(top_categories: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue rows of a category result, ties by name (NULL first)."""
    return (
        top_categories.select(*CATEGORY_COLUMNS)
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category_name"))
        .limit(n)
    )


def top_categories_by_score(top_categories: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated rows of a category result (NULL score last), ties by name.

    Applied to the revenue top twenty, so a well-rated but small category is not listed.
    """
    return (
        top_categories.select(*CATEGORY_COLUMNS)
        .orderBy(F.desc_nulls_last("avg_score"), F.asc_nulls_first("category_name"))
        .limit(n)
    )


def worst_sellers(scorecard: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lowest-rated sellers; a seller with no score counts as lowest."""
    return (
        scorecard.select(*SELLER_COLUMNS)
        .orderBy(F.asc_nulls_first("avg_review_score"), F.asc_nulls_first("seller_id"))
        .limit(n)
    )


def anonymize_sellers(worst: DataFrame) -> DataFrame:
    """Replace ``seller_id`` by ``Seller 1``, ``Seller 2``, ... in rank order.

    The input is a top-``n`` cut, so the single-partition window sees at most ``n`` rows.
    """
    order = Window.orderBy(F.asc_nulls_first("avg_review_score"), F.asc_nulls_first("seller_id"))
    return worst.select(
        F.row_number().over(order).alias("rank"),
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "poor_reviews",
    ).orderBy("rank").select(
        F.concat(F.lit("Seller "), F.col("rank").cast("string")).alias("seller_label"),
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "poor_reviews",
    )


def _cents(c: Column) -> Column:
    """A one- or two-place value as an integral number of hundredths."""
    return (c.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def _mean4(kind: str, value: str = "v") -> Column:
    """Exact unweighted mean of ``value`` over rows of ``kind``, rounded to four places."""
    picked = F.when(F.col("kind") == F.lit(kind), F.col(value))
    return half_up_ratio(F.sum(_cents(picked)), F.count(picked) * F.lit(100), 4)


def dashboard_headlines(monthly: DataFrame, by_state: DataFrame, weekly: DataFrame) -> DataFrame:
    """One row: total revenue and orders, and unweighted means of the KPI rows.

    ``mean_order_value`` averages the monthly averages, ``mean_delivery_days`` the state
    averages and ``mean_late_rate`` the weekly rates, each row weighing the same whatever
    its size. Sums of an empty result are 0; means of nothing are NULL. The three results
    are stacked and summarised by one aggregate.
    """
    empty_money = F.lit(None).cast("decimal(38,2)")
    stacked = (
        monthly.select(
            F.lit("month").alias("kind"),
            F.col("gross_revenue").cast("decimal(38,2)").alias("revenue"),
            F.col("total_orders").cast("long").alias("orders"),
            F.col("avg_order_value").cast("double").alias("v"),
        )
        .unionByName(
            by_state.select(
                F.lit("state").alias("kind"),
                empty_money.alias("revenue"),
                F.lit(None).cast("long").alias("orders"),
                F.col("actual_days").alias("v"),
            )
        )
        .unionByName(
            weekly.select(
                F.lit("week").alias("kind"),
                empty_money.alias("revenue"),
                F.lit(None).cast("long").alias("orders"),
                F.col("late_pct").alias("v"),
            )
        )
    )
    return stacked.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
        _mean4("month").alias("mean_order_value"),
        _mean4("state").alias("mean_delivery_days"),
        _mean4("week").alias("mean_late_rate"),
    )


def total_revenue(monthly: DataFrame) -> DataFrame:
    """One row, ``total_revenue``: the sum of monthly gross revenue (0 when there is none)."""
    return monthly.agg(F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))


def total_orders(monthly: DataFrame) -> DataFrame:
    """One row, ``total_orders``: the sum of monthly order counts (0 when there is none)."""
    return monthly.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders"))


def _plain_mean(rows: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the exact unweighted mean of a one- or two-place column, to four places."""
    value = F.col(column)
    return rows.agg(half_up_ratio(F.sum(_cents(value)), F.count(value) * F.lit(100), 4).alias(name))


def mean_order_value(monthly: DataFrame) -> DataFrame:
    """One row, ``mean_order_value``: the plain mean of the monthly average order values."""
    return _plain_mean(monthly, "avg_order_value", "mean_order_value")


def mean_delivery_days(by_state: DataFrame) -> DataFrame:
    """One row, ``mean_delivery_days``: the plain mean of the state delivery averages."""
    return _plain_mean(by_state, "actual_days", "mean_delivery_days")


def mean_late_rate(weekly: DataFrame) -> DataFrame:
    """One row, ``mean_late_rate``: the plain mean of the weekly late rates."""
    return _plain_mean(weekly, "late_pct", "mean_late_rate")


def revenue_growth_peak(monthly: DataFrame) -> DataFrame:
    """First, peak and last month revenue and the growth multiple last / first.

    Months with a NULL label or NULL revenue are ignored. The peak goes to the earliest
    month on ties. All fields are NULL when no month remains.
    """
    months = monthly.where(F.col("month").isNotNull() & F.col("gross_revenue").isNotNull())
    row = F.struct("month", "gross_revenue")
    picked = months.agg(
        F.min_by(row, F.col("month")).alias("first"),
        F.min_by(row, F.struct((-F.col("gross_revenue")).alias("neg"), F.col("month"))).alias("peak"),
        F.max_by(row, F.col("month")).alias("last"),
    )
    return picked.select(
        F.col("first.month").alias("first_month"),
        F.col("first.gross_revenue").cast("decimal(38,2)").alias("first_revenue"),
        F.col("peak.month").alias("peak_month"),
        F.col("peak.gross_revenue").cast("decimal(38,2)").alias("peak_revenue"),
        F.col("last.month").alias("last_month"),
        F.col("last.gross_revenue").cast("decimal(38,2)").alias("last_revenue"),
        half_up_ratio(_cents(F.col("last.gross_revenue")), _cents(F.col("first.gross_revenue")), 2).alias(
            "growth_multiple"
        ),
    )


def delivery_vs_base_state(by_state: DataFrame, base_state: str | None = None) -> DataFrame:
    """Each state's mean delivery days against a base state's, as a rounded ratio.

    Without ``base_state`` the base is the state with the most orders (ties by state, NULL
    first). ``base_days`` and ``ratio`` are NULL when the base is absent; ``ratio`` is NULL
    when a side is NULL or the base is 0. The input has one row per state, so the
    whole-result window that carries the base value to every row stays small.
    """
    everything = Window.partitionBy()
    if base_state is None:
        base = F.min_by(
            F.col("actual_days"), F.struct((-F.col("total_orders")).alias("neg"), _nulls_first("state"))
        ).over(everything)
    else:
        base = F.max(F.when(F.col("state") == F.lit(base_state), F.col("actual_days"))).over(everything)
    rows = by_state.select("state", "total_orders", "actual_days", base.alias("base_days"))
    tenths = lambda c: (F.col(c).cast("decimal(38,1)") * F.lit(10)).cast("decimal(38,0)")
    return rows.select(
        "state",
        "total_orders",
        "actual_days",
        "base_days",
        half_up_ratio(tenths("actual_days"), tenths("base_days"), 2).alias("ratio"),
    ).orderBy(F.desc_nulls_last("ratio"), F.asc_nulls_first("state"))


def at_risk_sellers(
    scorecard: DataFrame, min_orders: int = 100, max_score: float = 2.5, poor_share: float = 0.5
) -> DataFrame:
    """Sellers with many orders, a low mean score and poor reviews above a share of orders.

    Adds ``poor_share = poor_reviews / total_orders`` rounded to two places.
    """
    return (
        scorecard.where(
            (F.col("total_orders") >= F.lit(min_orders))
            & (F.col("avg_review_score") < F.lit(max_score))
            & (F.col("poor_reviews") > F.col("total_orders") * F.lit(poor_share))
        )
        .select(
            *SELLER_COLUMNS,
            half_up_ratio(F.col("poor_reviews"), F.col("total_orders"), 2).alias("poor_share"),
        )
        .orderBy(F.asc_nulls_first("avg_review_score"), F.asc_nulls_first("seller_id"))
    )


def seller_probation(scorecard: DataFrame, min_orders: int = 50, max_score: float = 3.0) -> DataFrame:
    """Sellers with at least ``min_orders`` orders and a mean score below ``max_score``."""
    return (
        scorecard.where(
            (F.col("total_orders") >= F.lit(min_orders)) & (F.col("avg_review_score") < F.lit(max_score))
        )
        .select(*SELLER_COLUMNS)
        .orderBy(F.asc_nulls_first("avg_review_score"), F.asc_nulls_first("seller_id"))
    )


def best_worst_category(top_categories: DataFrame) -> DataFrame:
    """Revenue leader and lowest-rated category of a category result, in one aggregate.

    Ties go to the smaller category name, NULL first; a NULL category can be chosen. Rows
    with NULL revenue (or NULL score) are not candidates, because ``min_by`` skips NULL keys.
    """
    name = _nulls_first("category_name")
    leader_key = F.when(F.col("revenue").isNotNull(), F.struct((-F.col("revenue")).alias("neg"), name))
    lowest_key = F.when(F.col("avg_score").isNotNull(), F.struct(F.col("avg_score"), name))
    picked = top_categories.agg(
        F.min_by(F.struct("category_name", "revenue", "avg_score"), leader_key).alias("l"),
        F.min_by(F.struct("category_name", "avg_score"), lowest_key).alias("w"),
    )
    return picked.select(
        F.col("l.category_name").alias("leader_category"),
        F.col("l.revenue").cast("decimal(38,2)").alias("leader_revenue"),
        F.col("l.avg_score").alias("leader_score"),
        F.col("w.category_name").alias("lowest_category"),
        F.col("w.avg_score").alias("lowest_score"),
    )
