"""Plan shape: filters reach the scan, columns are pruned, no Python and no Cartesian product."""

from __future__ import annotations

import pytest

from marketlens.plans import reports
from tests.conftest import data_dir

REPORTS = [
    "monthly_revenue",
    "delivery_by_state",
    "seller_scorecard",
    "category_performance",
    "weekly_late_rate",
    "payment_mismatches",
    "order_reconciliation",
    "dashboard_headlines",
    "delivery_vs_base_state",
    "best_worst_category",
    "primary_key_violations",
    "foreign_key_orphans",
    "order_dedup_canonical",
    "approx_monthly_orders",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def scans(df) -> list:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def test_status_filter_and_pruning_reach_the_scan(spark):
    df = reports.weekly_late_rate(spark, data_dir("sf0.01"))
    (scan,) = scans(df)
    assert list(scan.requiredSchema().fieldNames()) == [
        "order_status",
        "purchase_timestamp",
        "delivered_customer_at",
        "estimated_delivery",
    ]
    assert "IsNotNull(order_status)" in scan.toString()
    assert "IsNotNull(delivered_customer_at)" in scan.toString()


def test_scorecard_reads_only_needed_columns(spark):
    df = reports.seller_scorecard(spark, data_dir("sf0.01"))
    schemas = sorted(tuple(list(s.requiredSchema().fieldNames())) for s in scans(df))
    assert schemas == [("order_id", "order_status"), ("order_id", "score"), ("order_id", "seller_id", "price")]


def _node_name(node) -> str:
    return node.nodeName()


def _paths_to_scans(node, path=()):
    """Every root-to-scan path of a physical plan, as tuples of node names."""
    here = path + (_node_name(node),)
    children = node.children()
    if children.size() == 0:
        yield here
        return
    for i in range(children.size()):
        yield from _paths_to_scans(children.apply(i), here)


COMBINED = [
    "seller_scorecard",
    "monthly_revenue",
    "delivery_by_state",
    "late_rate_by_state",
    "state_delivery_trend",
    "seller_late_rate",
    "review_score_by_lateness",
    "order_reconciliation",
    "payment_mismatches",
    "duplicate_order_ids",
    "primary_key_violations",
    "foreign_key_orphans",
    "order_dedup_canonical",
    "approx_monthly_orders",
    "approx_seller_distinct_orders",
    "approx_delivery_quantiles_by_state",
    "payment_mix_by_month",
]


@pytest.mark.parametrize("name", COMBINED)
def test_rows_are_combined_before_any_exchange(spark, name):
    """From each table scan, the first exchange is preceded by a partial aggregation.

    Raw rows never cross the network, so a hot key costs one partial row per task.
    Broadcasting is switched off to see the plan that large tables get.
    """
    plan = planned_with_exchanges(spark, lambda: getattr(reports, name)(spark, data_dir("sf0.01")))
    exchanges = 0
    for path in _paths_to_scans(plan):
        if path[-1] == "ReusedExchange":
            continue
        below_first_exchange = []
        for node in reversed(path):
            if "Exchange" in node:
                break
            below_first_exchange.append(node)
        else:
            continue
        exchanges += 1
        assert "HashAggregate" in below_first_exchange or "SortAggregate" in below_first_exchange, path
    assert exchanges > 0


def planned_with_exchanges(spark, build):
    """The physical plan with its exchanges in place, for large tables (no broadcast, no AQE)."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return build()._jdf.queryExecution().executedPlan()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_plan_check_catches_raw_joins(spark):
    from marketlens.sources.tables import read_table

    folder = data_dir("sf0.01")
    plan = planned_with_exchanges(
        spark,
        lambda: read_table(spark, folder, "order_items")
        .join(read_table(spark, folder, "shop_orders"), "order_id")
        .groupBy("seller_id")
        .count(),
    )
    raw = 0
    for path in _paths_to_scans(plan):
        below = []
        for node in reversed(path):
            if "Exchange" in node:
                raw += int("HashAggregate" not in below)
                break
            below.append(node)
    assert raw == 2
