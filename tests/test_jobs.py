"""Jobs with side effects: stored KPI tables, the daily alert run and its outbox."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from marketlens.operators import alerts, kpis
from marketlens.plans import jobs, reports
from marketlens.schema import TABLES
from marketlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import as_bag


def fresh_database(spark, scratch_dir) -> str:
    name = f"marketlens_test_{uuid.uuid4().hex[:8]}"
    jobs.ensure_database(spark, name, os.path.join(scratch_dir, name))
    return name


def test_kpi_refresh_stores_what_the_queries_return(spark, scratch_dir):
    folder = data_dir("odd")
    database = fresh_database(spark, scratch_dir)
    tables = {t: read_table(spark, folder, t) for t in TABLES}
    counts = {r["kpi_name"]: r["row_count"] for r in jobs.kpi_refresh(spark, tables, database).collect()}
    assert set(counts) == set(jobs.KPI_NAMES)
    for name in jobs.KPI_NAMES:
        stored = spark.table(f"{database}.{name}").collect()
        assert as_bag(stored) == as_bag(getattr(reports, name)(spark, folder).collect())
        assert counts[name] == len(stored)
    again = {r["kpi_name"]: r["row_count"] for r in jobs.kpi_refresh(spark, tables, database).collect()}
    assert again == counts


def test_alert_run_records_every_run_and_queues_only_breaches(spark, scratch_dir):
    orders = read_table(spark, data_dir("sf0.01"), "shop_orders")
    database = fresh_database(spark, scratch_dir)
    stamp = dt.datetime(2024, 3, 1, 8, 0)
    breach = jobs.late_delivery_alert(spark, orders, database, generated_at=stamp).collect()[0]
    expected = alerts.breaching_weeks(kpis.weekly_late_rate(orders)).count()
    assert breach["breach_count"] == expected > 0
    assert breach["status"] == "breach" and breach["generated_at"] == stamp
    clear = jobs.late_delivery_alert(spark, orders, database, threshold=100.0, generated_at=stamp).collect()[0]
    assert (clear["breach_count"], clear["status"]) == (0, "all_clear")
    again = jobs.late_delivery_alert(spark, orders, database, generated_at=stamp).collect()[0]
    assert again == breach  # and nothing is stored twice
    runs = spark.table(f"{database}.alert_runs").collect()
    assert sorted(r["status"] for r in runs) == ["all_clear", "breach"]
    outbox = spark.table(f"{database}.alert_outbox").collect()
    assert len(outbox) == 1 and outbox[0]["breach_count"] == expected
    assert outbox[0]["subject"] == f"⚠️ Late Delivery Alert — {expected} weeks above 10.0%"
    weeks = [w["week"] for w in outbox[0]["weeks"]]
    ranked = [r["week"] for r in alerts.breaching_weeks(kpis.weekly_late_rate(orders)).collect()]
    assert weeks == ranked


def test_dashboard_reads_stored_kpis(spark, scratch_dir):
    folder = data_dir("odd")
    database = fresh_database(spark, scratch_dir)
    jobs.kpi_refresh(spark, {t: read_table(spark, folder, t) for t in TABLES}, database).collect()
    pages = jobs.stored_dashboard(spark, database)
    assert as_bag(pages["headlines"].collect()) == as_bag(reports.dashboard_headlines(spark, folder).collect())
    assert as_bag(pages["worst_sellers"].collect()) == as_bag(reports.worst_sellers_anonymized(spark, folder).collect())
    assert as_bag(pages["breaching_weeks"].collect()) == as_bag(reports.breaching_weeks(spark, folder).collect())
    assert as_bag(pages["alert_status"].collect()) == as_bag(reports.alert_status(spark, folder).collect())


def test_command_line_lists_and_runs(capsys):
    from marketlens.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "monthly_revenue" in listed and "late_delivery_alert" in listed
    assert main(["report", "weekly_late_rate", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "late_pct" in capsys.readouterr().out
