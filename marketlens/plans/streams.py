"""Streaming jobs: run a monitor over a folder's tables until all rows are in.

Each job starts its monitor with an ``availableNow`` trigger on the table's files, waits
until every row has been processed, and returns the published result. State and results
live in the folder ``target``. A job that is run again with the same ``target`` resumes there
and reads new files only. Without one, it starts afresh in a new folder below the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.plans.jobs import KPI_LABELS
from marketlens.plans.long_form import stacked
from marketlens.plans.reports import read_table
from marketlens.schema import TABLES
from marketlens.session import work_dir
from marketlens.sources.tables import stream_path
from marketlens.streaming.kpi_tables import KpiTables
from marketlens.streaming.monitors import LateRateMonitor, MonthlyRevenueMonitor, ReviewScoreMonitor, read_stream


def _run_late_rate(spark: SparkSession, folder: str, target: str | None = None) -> LateRateMonitor:
    monitor = LateRateMonitor(target or work_dir(spark, "late-rate-monitor"))
    monitor.start(read_stream(spark, "shop_orders", stream_path(folder, "shop_orders"))).awaitTermination()
    return monitor


def late_rate_stream_monitor(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Weekly late rates kept by the streaming monitor over all order rows."""
    return _run_late_rate(spark, folder, target).current_rates(spark)


def alert_outbox_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Alert records the streaming monitor queued, at most one per micro-batch."""
    return _run_late_rate(spark, folder, target).outbox(spark).orderBy(F.col("batch_id"))


def monthly_revenue_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly revenue kept current from streamed order rows and the payments table."""
    monitor = MonthlyRevenueMonitor(target or work_dir(spark, "monthly-revenue-monitor"))
    orders = read_stream(spark, "shop_orders", stream_path(folder, "shop_orders"))
    for query in monitor.start(spark, orders, read_table(spark, folder, "payments")):
        query.awaitTermination()
    return monitor.current(spark)


def review_score_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Review score distribution kept current from streamed review rows."""
    monitor = ReviewScoreMonitor(target or work_dir(spark, "review-score-monitor"))
    monitor.start(read_stream(spark, "reviews", stream_path(folder, "reviews"))).awaitTermination()
    return monitor.current(spark)


def kpi_refresh_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The five KPI tables kept current from streamed order rows: one row per table, stored row and figure."""
    store = KpiTables(target or work_dir(spark, "kpi-tables"))
    orders = read_stream(spark, "shop_orders", stream_path(folder, "shop_orders"))
    store.start(orders, {t: read_table(spark, folder, t) for t in TABLES if t != "shop_orders"}).awaitTermination()
    return stacked(store.current(spark), "kpi_name", KPI_LABELS, "decimal(38,2)")
