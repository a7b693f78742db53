"""The dashboard is served from stored KPIs, also when the order history is gone."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

from marketlens.plans import jobs, reports, runs
from marketlens.schema import TABLES
from tests.conftest import data_dir


def test_dashboard_needs_stored_tables_only(spark, scratch_dir):
    source = os.path.join(scratch_dir, "tables")
    os.makedirs(source)
    for name in TABLES:
        path = os.path.join(data_dir("odd"), f"{name}.parquet")
        (shutil.copytree if os.path.isdir(path) else shutil.copy)(path, os.path.join(source, f"{name}.parquet"))
    expected = {
        "headlines": (None, reports.dashboard_headlines(spark, source).collect()),
        "revenue": ("month", reports.monthly_revenue(spark, source).collect()),
        "delivery": ("state", reports.delivery_by_state(spark, source).collect()),
        "categories": ("category_name", reports.category_performance(spark, source).collect()),
        "sellers": ("seller_label", reports.worst_sellers_anonymized(spark, source).collect()),
        "late_weeks": ("week", reports.weekly_late_rate(spark, source).collect()),
        "alert": (None, reports.alert_status(spark, source).select("breach_count").collect()),
    }
    runs.kpi_refresh(spark, source)
    shutil.rmtree(source)
    rows = {(r.section, r.label, r.figure): r.value for r in jobs.dashboard_pages(spark, runs.KPI_DATABASE).collect()}
    wanted = {}
    for section, (label, table) in expected.items():
        for row in table:
            values = row.asDict()
            name = values.pop(label) if label else None
            wanted |= {(section, name, f): None if v is None else Decimal(str(v)).quantize(Decimal("0.0001")) for f, v in values.items()}
    assert rows == wanted
