"""Report jobs: read the marketplace tables from a folder and run one operator chain.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet file per table
(``<folder>/shop_orders.parquet`` and so on), and returns a lazy DataFrame. They are what a
scheduler, notebook or dashboard calls; the operators they chain live in
``marketlens.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import alerts, approx, audits, baskets, constraints, customers, forecast, kpis, orders, rankings, service_times
from marketlens.schema import TABLES
from marketlens.sources import catalog, tables as _tables

#: What the sellers of each state sell: lines of delivered orders, summed by seller and order first.
SALES_BY_STATE = """
SELECT upper(s.state) AS state,
       count(DISTINCT s.seller_id) AS sellers,
       count(DISTINCT sold.order_id) AS total_orders,
       CAST(coalesce(sum(sold.price), 0) AS DECIMAL(38, 2)) AS revenue
FROM sellers s
LEFT JOIN (
    SELECT seller_id, order_id, sum(price) AS price
    FROM order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE lower(order_status) = 'delivered')
    GROUP BY seller_id, order_id
) sold ON sold.seller_id = s.seller_id
GROUP BY upper(s.state)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, with the session prepared for skewed joins."""
    return _tables.read_table(spark, folder, name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables of ``folder``, with the session prepared for skewed joins."""
    return _tables.read_tables(spark, folder, *names)


# KPIs ---------------------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue trend of delivered orders."""
    return kpis.monthly_revenue(*read_tables(spark, folder, "shop_orders", "payments"))


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean actual and promised delivery days and margin per customer state."""
    return kpis.delivery_by_state(*read_tables(spark, folder, "shop_orders", "customers"))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-seller orders, revenue, mean score and poor reviews (ten orders or more)."""
    return kpis.seller_scorecard(*read_tables(spark, folder, "order_items", "shop_orders", "reviews"))


def _category_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "order_items", "products", "shop_orders", "reviews", "category_translation")


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty categories by item revenue with distinct orders and mean score."""
    return kpis.category_performance(*_category_inputs(spark, folder))


def category_performance_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every category's item revenue, distinct orders and mean score."""
    return kpis.category_performance_all(*_category_inputs(spark, folder))


def weekly_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery rate per purchase week with at least ten delivered orders."""
    return kpis.weekly_late_rate(read_table(spark, folder, "shop_orders"))


def late_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery rate per customer state."""
    return kpis.late_rate_by_state(*read_tables(spark, folder, "shop_orders", "customers"))


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores of late versus on-time delivered orders."""
    return kpis.review_score_by_lateness(*read_tables(spark, folder, "shop_orders", "reviews"))


def seller_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery rate per seller with ten or more delivered orders."""
    return kpis.seller_late_rate(*read_tables(spark, folder, "order_items", "shop_orders"))


def state_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery days per customer state and purchase month."""
    return kpis.state_delivery_trend(*read_tables(spark, folder, "shop_orders", "customers"))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows, value, value share and mean installments per month and payment type."""
    return kpis.payment_mix_by_month(*read_tables(spark, folder, "shop_orders", "payments"))


# Order facts ----------------------------------------------------------------------------


def purchase_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with its purchase month and week labels."""
    return orders.purchase_week_labels(read_table(spark, folder, "shop_orders"))


def delivered_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery fact row per delivered order row."""
    return orders.delivered_order_facts(read_table(spark, folder, "shop_orders"))


def order_dedup_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per order id."""
    return orders.order_dedup_canonical(read_table(spark, folder, "shop_orders"))


# Rankings and headline figures ---------------------------------------------------------------


def slowest_states(spark: SparkSession, folder: str) -> DataFrame:
    """The ten states with the longest mean delivery."""
    return rankings.slowest_states(delivery_by_state(spark, folder))


def top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue categories."""
    return rankings.top_categories_by_revenue(category_performance(spark, folder))


def top_categories_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated categories among the revenue top twenty."""
    return rankings.top_categories_by_score(category_performance(spark, folder))


def worst_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty lowest-rated qualifying sellers."""
    return rankings.worst_sellers(seller_scorecard(spark, folder))


def worst_sellers_anonymized(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty lowest-rated sellers labelled by rank instead of id."""
    return rankings.anonymize_sellers(worst_sellers(spark, folder))


def dashboard_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue and orders and the unweighted KPI means."""
    return rankings.dashboard_headlines(
        monthly_revenue(spark, folder), delivery_by_state(spark, folder), weekly_late_rate(spark, folder)
    )


def revenue_growth_peak(spark: SparkSession, folder: str) -> DataFrame:
    """First, peak and last monthly revenue and the growth multiple."""
    return rankings.revenue_growth_peak(monthly_revenue(spark, folder))


def delivery_vs_base_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's delivery time relative to the largest state's."""
    return rankings.delivery_vs_base_state(delivery_by_state(spark, folder))


def at_risk_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """High-volume sellers with very poor reviews."""
    return rankings.at_risk_sellers(seller_scorecard(spark, folder))


def seller_probation(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with fifty or more orders and a mean score under 3."""
    return rankings.seller_probation(seller_scorecard(spark, folder))


def best_worst_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue leader and lowest-rated category of the top twenty."""
    return rankings.best_worst_category(category_performance(spark, folder))


# Alerting -------------------------------------------------------------------------------


def late_weeks_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """All qualifying weeks, worst late rate first."""
    return alerts.rank_late_weeks(weekly_late_rate(spark, folder))


def breaching_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks above the 10% late-rate threshold, worst first."""
    return alerts.breaching_weeks(weekly_late_rate(spark, folder))


def alert_status(spark: SparkSession, folder: str) -> DataFrame:
    """One-row verdict of the late-delivery check."""
    return alerts.alert_status(weekly_late_rate(spark, folder))


def late_alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The notification record of a breach; no row when all is clear."""
    return alerts.alert_payload(weekly_late_rate(spark, folder))


# Audits and checks ----------------------------------------------------------------------


def order_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows and their NULL customer, purchase time and status counts."""
    return audits.order_null_audit(read_table(spark, folder, "shop_orders"))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids held by more than one order row."""
    return audits.duplicate_order_ids(read_table(spark, folder, "shop_orders"))


def approval_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows approved before purchase."""
    return audits.approval_before_purchase(read_table(spark, folder, "shop_orders"))


def invalid_item_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a non-positive price or negative freight."""
    return audits.invalid_item_prices(read_table(spark, folder, "order_items"))


def payment_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest signed payment differences beyond five cents."""
    return audits.payment_mismatches(*read_tables(spark, folder, "order_items", "payments"))


def payment_mismatches_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment difference beyond five cents."""
    return audits.payment_mismatches(*read_tables(spark, folder, "order_items", "payments"), limit=None)


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order id with billed and paid totals and missing-side flags."""
    return audits.order_reconciliation(*read_tables(spark, folder, "shop_orders", "order_items", "payments"))


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows per score and each score's share."""
    return audits.review_score_distribution(read_table(spark, folder, "reviews"))


def quality_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows or values each data-quality audit flags."""
    return audits.quality_audit_report(
        *read_tables(spark, folder, "shop_orders", "order_items", "payments", "reviews")
    )


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in TABLES}


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated primary keys in every keyed table."""
    return constraints.primary_key_violations(_all_tables(spark, folder))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Child reference values with no parent row."""
    return constraints.foreign_key_orphans(_all_tables(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing a required value."""
    return constraints.not_null_violations(*read_tables(spark, folder, "customers", "shop_orders"))


def score_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews scored outside 1 to 5."""
    return constraints.score_range_violations(read_table(spark, folder, "reviews"))


def text_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared limit."""
    return constraints.text_length_violations(_all_tables(spark, folder))


# Approximate KPIs -----------------------------------------------------------------------


def approx_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paid delivered orders per month."""
    return approx.approx_monthly_orders(*read_tables(spark, folder, "shop_orders", "payments"))


def approx_seller_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct delivered orders per seller."""
    return approx.approx_seller_distinct_orders(*read_tables(spark, folder, "order_items", "shop_orders"))


def approx_delivery_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile delivery days per state."""
    return approx.approx_delivery_quantiles_by_state(*read_tables(spark, folder, "shop_orders", "customers"))


# Questions in SQL --------------------------------------------------------------------


def sql_over_tables(spark: SparkSession, folder: str, text: str = SALES_BY_STATE) -> DataFrame:
    """The result of any reading SQL statement over the eight tables, by default sales by seller state."""
    return catalog.sql_query(spark, folder, text)


# Customers, products and delivery times -----------------------------------------------


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together in one delivered order, and how much more often than by chance."""
    return baskets.product_bundles(*read_tables(spark, folder, "order_items", "shop_orders"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return customers.customer_retention(*read_tables(spark, folder, "shop_orders", "customers"))


def review_answer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a review to its answer per product category."""
    return service_times.review_answer_delay(*read_tables(spark, folder, "reviews", "order_items", "products", "category_translation"))


def shipping_lane_times(spark: SparkSession, folder: str) -> DataFrame:
    """Handling and transit days per seller state and customer state."""
    return service_times.shipping_lane_times(*read_tables(spark, folder, "shop_orders", "order_items", "sellers", "customers"))


def delivery_day_forecast(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Expected delivery days of every order purchased from ``cutoff`` on, learned from earlier deliveries."""
    return forecast.delivery_day_forecast(*read_tables(spark, folder, "shop_orders", "customers", "order_items", "sellers"), cutoff)
