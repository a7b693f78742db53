"""Runnable jobs over a folder of extracts: load, KPI refresh and the daily alert.

Each takes ``(spark, folder)``, writes its tables below the cluster's shared
``spark.checkpoint.dir`` (a fresh folder per run for loads, one database per job kind for
stored KPIs and alerts) and returns its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import ingest, jobs, quarantine
from marketlens.plans.reports import read_table
from marketlens.schema import TABLES
from marketlens.session import work_dir

KPI_DATABASE = "marketlens_kpis"
ALERT_DATABASE = "marketlens_alerts"


def load_marketplace_extracts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate the eight extracts and add them all or none to the tables under ``target`` (default: a fresh folder)."""
    extracts = {t: read_table(spark, folder, t) for t in TABLES}
    return ingest.load_extracts(spark, extracts, target or work_dir(spark, "marketplace-load"))


def extract_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split the eight extracts into loadable and quarantined rows under ``target``, and count both per table."""
    extracts = {t: read_table(spark, folder, t) for t in TABLES}
    return quarantine.quarantine_extracts(spark, extracts, target or work_dir(spark, "quarantine"))


def kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five KPIs as tables of the KPI database and report their row counts."""
    jobs.ensure_database(spark, KPI_DATABASE, work_dir(spark, KPI_DATABASE))
    tables = {name: read_table(spark, folder, name) for name in TABLES}
    return jobs.kpi_refresh(spark, tables, KPI_DATABASE)


def stored_kpi_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Renew the stored KPIs once, then serve headline figures and all pages from them alone."""
    kpi_refresh(spark, folder)
    return jobs.dashboard_pages(spark, KPI_DATABASE)


def late_delivery_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily late-delivery check, record it and queue an alert on a breach."""
    jobs.ensure_database(spark, ALERT_DATABASE, work_dir(spark, ALERT_DATABASE))
    return jobs.late_delivery_alert(spark, read_table(spark, folder, "shop_orders"), ALERT_DATABASE)
