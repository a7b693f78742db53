"""Scheduled jobs with side effects: KPI refresh, the daily alert run and order upserts.

Results are stored as tables of the session catalog inside a database the caller names,
so Spark manages their files; where that database lives is the caller's choice (its
``LOCATION`` should be shared storage on a cluster).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.operators import alerts, kpis, rankings
from marketlens.operators.orders import ORDER_COLUMNS, merge_orders
from marketlens.plans.long_form import stacked
from marketlens.sources.catalog import publish_table

#: The stored KPI tables and the column that names their rows.
KPI_LABELS = {
    "monthly_revenue": "month",
    "delivery_by_state": "state",
    "seller_scorecard": "seller_id",
    "category_performance": "category_name",
    "weekly_late_rate": "week",
}
KPI_NAMES = tuple(KPI_LABELS)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` (at ``location`` if given) unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def compute_kpis(
    tables: dict[str, DataFrame], per_order: tuple[DataFrame, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The five KPIs over one set of input frames.

    A Parquet scan fixes its file list when the frame is created, so frames read once and
    shared here give all five KPIs the same snapshot of the inputs. ``per_order`` shares
    the per-order delivered counts and review summaries between the seller and category KPIs.
    """
    orders, payments, customers = tables["shop_orders"], tables["payments"], tables["customers"]
    items, products, reviews = tables["order_items"], tables["products"], tables["reviews"]
    translation = tables["category_translation"]
    return {
        "monthly_revenue": kpis.monthly_revenue(orders, payments),
        "delivery_by_state": kpis.delivery_by_state(orders, customers),
        "seller_scorecard": kpis.seller_scorecard(items, orders, reviews, per_order=per_order),
        "category_performance": kpis.category_performance(
            items, products, orders, reviews, translation, per_order=per_order
        ),
        "weekly_late_rate": kpis.weekly_late_rate(orders),
    }


def kpi_refresh(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Compute the five KPIs once and store each as ``<database>.<kpi_name>``, replacing it.

    Each table is switched to its new version only once that version is fully written, so
    dashboard readers never see a half-written KPI.

    The per-order delivered counts and review summaries feed two KPIs; they are computed
    once and kept (memory, spilling to disk; recomputed from their lineage if an executor
    is lost) until the five tables are written. Returns ``kpi_name, row_count`` read back
    from the stored tables, so the counts are what dashboard and alert readers will see.
    """
    shared = (
        kpis.delivered_multiplicity(tables["shop_orders"]).persist(StorageLevel.MEMORY_AND_DISK),
        kpis.review_summary(tables["reviews"]).persist(StorageLevel.MEMORY_AND_DISK),
    )
    try:
        for name, frame in compute_kpis(tables, shared).items():
            publish_table(frame, f"{database}.{name}")
    finally:
        for frame in shared:
            frame.unpersist()
    counts = None
    for name in KPI_NAMES:
        part = spark.table(f"`{database}`.`{name}`").agg(
            F.lit(name).alias("kpi_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def stored_kpi(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A KPI stored by :func:`kpi_refresh`, read back instead of recomputed."""
    if name not in KPI_NAMES:
        raise ValueError(f"unknown KPI {name!r}; stored KPIs are {KPI_NAMES}")
    return spark.table(f"`{database}`.`{name}`")


def stored_dashboard(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Dashboard figures and rankings built from the stored KPIs only.

    Headline figures, slowest states, top categories by revenue and by score, the anonymized
    worst sellers, the breaching weeks and the alert status: every page reads the small
    stored tables, never the order history.
    """
    monthly = stored_kpi(spark, database, "monthly_revenue")
    by_state = stored_kpi(spark, database, "delivery_by_state")
    weekly = stored_kpi(spark, database, "weekly_late_rate")
    top = stored_kpi(spark, database, "category_performance")
    scorecard = stored_kpi(spark, database, "seller_scorecard")
    return {
        "headlines": rankings.dashboard_headlines(monthly, by_state, weekly),
        "slowest_states": rankings.slowest_states(by_state),
        "top_categories_by_revenue": rankings.top_categories_by_revenue(top),
        "top_categories_by_score": rankings.top_categories_by_score(top),
        "worst_sellers": rankings.anonymize_sellers(rankings.worst_sellers(scorecard)),
        "breaching_weeks": alerts.breaching_weeks(weekly),
        "alert_status": alerts.alert_status(weekly),
    }


#: Sections of the dashboard and the column that names their rows, if any.
SECTION_LABELS = {
    "headlines": None,
    "revenue": "month",
    "delivery": "state",
    "categories": "category_name",
    "sellers": "seller_label",
    "late_weeks": "week",
    "alert": None,
}


def dashboard_pages(spark: SparkSession, database: str) -> DataFrame:
    """Everything the dashboard shows, from the stored KPIs only: ``section, label, figure, value``."""
    pages = stored_dashboard(spark, database)
    kpi = {name: stored_kpi(spark, database, name) for name in KPI_NAMES}
    sections = {
        "headlines": pages["headlines"],
        "revenue": kpi["monthly_revenue"],
        "delivery": kpi["delivery_by_state"],
        "categories": kpi["category_performance"],
        "sellers": pages["worst_sellers"],
        "late_weeks": kpi["weekly_late_rate"],
        "alert": pages["alert_status"].select("breach_count"),
    }
    return stacked(sections, "section", SECTION_LABELS, "decimal(38,4)")


def append_new(rows: DataFrame, table: str, keys: list[str]) -> None:
    """Append the ``rows`` whose ``keys`` the catalog table doesn't hold yet; it is created if missing."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        rows = rows.join(spark.table(table).select(*keys), keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").format("parquet").saveAsTable(table)


def late_delivery_alert(
    spark: SparkSession,
    orders: DataFrame,
    database: str,
    threshold: float = alerts.DEFAULT_THRESHOLD,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Daily alert run over all order history.

    Recomputes the weekly late rate from every order row, appends the run's outcome to
    ``<database>.alert_runs`` and, when any week breaches, one record to
    ``<database>.alert_outbox`` for a mailer to send. Returns the run's one-row outcome
    ``breach_count, status, threshold, generated_at``. A run that is tried again with the same
    ``generated_at`` adds nothing that it stored before.
    """
    stamp = generated_at or dt.datetime.now().replace(microsecond=0)
    weekly = kpis.weekly_late_rate(orders).persist()
    try:
        outcome = alerts.alert_status(weekly, threshold).select(
            "breach_count",
            "status",
            F.lit(float(threshold)).alias("threshold"),
            F.lit(stamp).cast("timestamp_ntz").alias("generated_at"),
        )
        row = outcome.first()
        if row["status"] == "breach":
            payload = alerts.alert_payload(weekly, threshold, stamp)
            append_new(payload, f"`{database}`.`alert_outbox`", ["generated_at", "subject"])
        append_new(outcome, f"`{database}`.`alert_runs`", ["generated_at", "threshold"])
    finally:
        weekly.unpersist()
    return spark.createDataFrame([tuple(row)], outcome.schema)


def upsert_orders(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` order rows into the catalog table ``table`` by ``order_id``.

    The merged rows become a new version of the table (``publish_table``): the stored
    version is only read, never overwritten, so a lost executor can always recompute from
    it, and a failed run leaves the table unchanged. Rerunning with the same incoming rows
    leaves the table's rows unchanged.
    """
    stored = spark.table(table).select(*ORDER_COLUMNS)
    publish_table(merge_orders(stored, incoming), table)
    return spark.table(table)
