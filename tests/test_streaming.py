"""Streaming monitors equal their batch KPIs across file splits and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import alerts, audits, kpis
from marketlens.sources.tables import read_table
from marketlens.streaming.monitors import LateRateMonitor, MonthlyRevenueMonitor, ReviewScoreMonitor, read_stream
from tests.conftest import data_dir
from tests.helpers import as_bag, bag_diff


def land_in_parts(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` files, one folder each, split by a hash of ``key``."""
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:02d}")
        df.where(F.abs(F.xxhash64(F.coalesce(F.col(key), F.lit("")))) % parts == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_into(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_late_rate_monitor_survives_restart(spark, folder, scratch_dir):
    orders = read_table(spark, folder, "shop_orders")
    parts = land_in_parts(orders, os.path.join(scratch_dir, "staged"), 4, "order_id")
    landing = os.path.join(scratch_dir, "landing")
    monitor = LateRateMonitor(os.path.join(scratch_dir, "monitor"))

    move_into(parts[:2], landing)
    monitor.start(read_stream(spark, "shop_orders", landing, max_files_per_trigger=1)).awaitTermination()
    first_batches = monitor.statuses(spark).select("batch_id").distinct().count()
    assert first_batches == 2

    move_into(parts[2:], landing)
    monitor.start(read_stream(spark, "shop_orders", landing, max_files_per_trigger=1)).awaitTermination()

    expected = kpis.weekly_late_rate(orders).collect()
    got = monitor.current_rates(spark).collect()
    assert as_bag(got) == as_bag(expected), bag_diff(got, expected)

    statuses = monitor.statuses(spark)
    assert statuses.count() == 4
    outbox = monitor.outbox(spark)
    breaching_batches = statuses.where("status = 'breach'").select("batch_id")
    assert sorted(r[0] for r in outbox.select("batch_id").collect()) == sorted(
        r[0] for r in breaching_batches.collect()
    )
    final = outbox.orderBy(F.desc("batch_id")).first()
    expected_breaches = alerts.breaching_weeks(kpis.weekly_late_rate(orders)).count()
    assert final["breach_count"] == expected_breaches


def test_monthly_revenue_stream_equals_batch(spark, folder, scratch_dir):
    orders = read_table(spark, folder, "shop_orders")
    payments = read_table(spark, folder, "payments")
    parts = land_in_parts(orders, os.path.join(scratch_dir, "staged"), 3, "customer_id")
    landing = os.path.join(scratch_dir, "landing")
    monitor = MonthlyRevenueMonitor(os.path.join(scratch_dir, "monitor"))
    move_into(parts[:1], landing)
    for q in monitor.start(spark, read_stream(spark, "shop_orders", landing, 1), payments):
        q.awaitTermination()
    move_into(parts[1:], landing)
    for q in monitor.start(spark, read_stream(spark, "shop_orders", landing, 1), payments):
        q.awaitTermination()
    expected = kpis.monthly_revenue(orders, payments).collect()
    got = monitor.current(spark).collect()
    assert as_bag(got) == as_bag(expected), bag_diff(got, expected)


def test_review_score_stream_equals_batch(spark, folder, scratch_dir):
    reviews = read_table(spark, folder, "reviews")
    parts = land_in_parts(reviews, os.path.join(scratch_dir, "staged"), 3, "review_id")
    landing = os.path.join(scratch_dir, "landing")
    monitor = ReviewScoreMonitor(os.path.join(scratch_dir, "monitor"))
    move_into(parts[:2], landing)
    monitor.start(read_stream(spark, "reviews", landing, 1)).awaitTermination()
    move_into(parts[2:], landing)
    monitor.start(read_stream(spark, "reviews", landing, 1)).awaitTermination()
    expected = audits.review_score_distribution(reviews).collect()
    got = monitor.current(spark).collect()
    assert as_bag(got) == as_bag(expected), bag_diff(got, expected)


def test_late_arrivals_update_earlier_weeks(spark, folder, scratch_dir):
    """Files arrive by delivery year, so later batches add rows to earlier purchase weeks."""
    orders = read_table(spark, folder, "shop_orders")
    staged = os.path.join(scratch_dir, "staged")
    years = [r[0] for r in orders.select(F.year("delivered_customer_at").alias("y")).distinct().collect()]
    parts = []
    for i, year in enumerate(sorted(years, key=lambda y: (y is None, y))):
        path = os.path.join(staged, f"part-{i:02d}")
        chosen = F.year("delivered_customer_at").isNull() if year is None else F.year("delivered_customer_at") == year
        orders.where(chosen).coalesce(1).write.parquet(path)
        parts.append(path)
    landing = os.path.join(scratch_dir, "landing")
    monitor = LateRateMonitor(os.path.join(scratch_dir, "monitor"))
    seen_weeks = []
    for path in parts:
        move_into([path], landing)
        monitor.start(read_stream(spark, "shop_orders", landing, max_files_per_trigger=1)).awaitTermination()
        seen_weeks.append({r["week"]: r["total_orders"] for r in monitor.current_rates(spark).collect()})
    expected = kpis.weekly_late_rate(orders).collect()
    assert as_bag(monitor.current_rates(spark).collect()) == as_bag(expected)
    grew = any(
        later.get(week, 0) > count for earlier, later in zip(seen_weeks, seen_weeks[1:]) for week, count in earlier.items()
    )
    assert grew


def test_stream_path_reads_file_or_folder_tables(spark, folder, scratch_dir):
    from marketlens.sources.tables import stream_path

    orders = read_table(spark, folder, "shop_orders")
    orders.repartition(3).write.parquet(os.path.join(scratch_dir, "shop_orders.parquet"))
    for i, source in enumerate((folder, scratch_dir)):
        monitor = LateRateMonitor(os.path.join(scratch_dir, f"monitor-{i}"))
        monitor.start(read_stream(spark, "shop_orders", stream_path(source, "shop_orders"))).awaitTermination()
        expected = kpis.weekly_late_rate(orders).collect()
        assert as_bag(monitor.current_rates(spark).collect()) == as_bag(expected)


def test_stream_job_resumes_in_its_folder(spark, folder, scratch_dir):
    from marketlens.plans import streams

    reviews = read_table(spark, folder, "reviews")
    parts = land_in_parts(reviews, os.path.join(scratch_dir, "parts"), 2, "review_id")
    tables, target = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "monitor")
    for part in parts:
        move_into([part], os.path.join(tables, "reviews.parquet"))
        result = streams.review_score_stream(spark, tables, target).collect()
    expected = audits.review_score_distribution(reviews).collect()
    assert as_bag(result) == as_bag(expected), bag_diff(result, expected)
    assert len(os.listdir(os.path.join(target, "checkpoint", "commits"))) >= 2
