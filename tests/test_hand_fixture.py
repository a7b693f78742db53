"""A six-order marketplace built by hand, with the exact rows every operator must return.

The rows are made up for the test. They pin the semantics that an obvious implementation
gets wrong: per-payment means, review fan-out, NULL groups, timestamp lateness against
date-based day counts, Monday weeks 00 and 53, signed mismatch sorting and exact rounding.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import alerts, audits, kpis, rankings
from marketlens.schema import SCHEMAS

D = Decimal


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, table: str, rows: list[dict]):
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


@pytest.fixture(scope="module")
def shop(spark):
    def order(oid, cust, status, purchase, approved, delivered, estimate):
        return {
            "order_id": oid,
            "customer_id": cust,
            "order_status": status,
            "purchase_timestamp": ts(purchase),
            "approved_at": ts(approved),
            "delivered_customer_at": ts(delivered),
            "estimated_delivery": ts(estimate),
        }

    orders = frame(
        spark,
        "shop_orders",
        [
            order("o1", "c1", "delivered", "2017-01-01 23:59", "2017-01-01 23:59", "2017-01-02 00:01", "2017-01-10 00:00"),
            order("o2", "c1", "Delivered", "2017-01-02 10:00", "2017-01-02 09:00", "2017-01-10 09:00", "2017-01-10 00:00"),
            order("o3", "c2", "delivered", "2018-12-31 08:00", "2018-12-31 08:00", "2019-01-30 12:00", "2019-01-20 00:00"),
            order("o4", "c2", "delivered", "2017-01-03 12:00", "2017-01-03 12:00", None, "2017-01-20 00:00"),
            order("o5", "c1", "canceled", "2017-01-04 12:00", None, None, "2017-01-20 00:00"),
            order("o6", None, "delivered", "2017-01-05 12:00", "2017-01-05 12:00", "2017-01-09 12:00", None),
        ],
    )
    customers = frame(
        spark,
        "customers",
        [
            {"customer_id": "c1", "customer_unique_id": "u1", "state": "SP"},
            {"customer_id": "c2", "customer_unique_id": "u2", "state": "rr"},
        ],
    )
    products = frame(
        spark,
        "products",
        [
            {"product_id": "p1", "category_name": "beleza"},
            {"product_id": "p2", "category_name": "moveis"},
            {"product_id": "p3", "category_name": None},
        ],
    )
    translation = frame(spark, "category_translation", [{"category_name_portuguese": "beleza", "category_name_english": "beauty"}])

    def item(oid, n, pid, sid, price, freight):
        return {"order_id": oid, "order_item_id": n, "product_id": pid, "seller_id": sid, "price": D(price), "freight_value": D(freight)}

    items = frame(
        spark,
        "order_items",
        [
            item("o1", 1, "p1", "s1", "40", "10"),
            item("o1", 2, "p1", "s1", "40", "10"),
            item("o2", 1, "p2", "s1", "10", "0"),
            item("o3", 1, "p3", "s2", "200", "20"),
            item("o4", 1, "p2", "s2", "30", "5"),
            item("o5", 1, "p1", "s2", "0", "5"),
        ],
    )
    payments = frame(
        spark,
        "payments",
        [
            {"order_id": oid, "payment_sequential": n, "payment_value": D(v)}
            for oid, n, v in [("o1", 1, "60"), ("o1", 2, "40"), ("o2", 1, "10.05"), ("o3", 1, "200"), ("o4", 1, "35.06"), ("o5", 1, "5")]
        ],
    )
    reviews = frame(
        spark,
        "reviews",
        [
            {"review_id": f"r{i}", "order_id": oid, "score": s}
            for i, (oid, s) in enumerate([("o1", 1), ("o1", 2), ("o2", 5), ("o4", 4), ("o5", 1)])
        ],
    )
    return dict(
        orders=orders, customers=customers, products=products, translation=translation,
        items=items, payments=payments, reviews=reviews,
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_means_per_payment(shop):
    got = rows(kpis.monthly_revenue(shop["orders"], shop["payments"]))
    assert got == [("2017-01", 3, D("145.11"), D("36.28")), ("2018-12", 1, D("200.00"), D("200.00"))]


def test_delivery_by_state_counts_dates(shop):
    got = rows(kpis.delivery_by_state(shop["orders"], shop["customers"]))
    assert got == [("RR", 1, 30.0, 20.0, -10.0), ("SP", 2, 4.5, 8.5, 4.0)]


def test_seller_scorecard_fans_out_reviews(shop):
    got = rows(kpis.seller_scorecard(shop["items"], shop["orders"], shop["reviews"], min_orders=1))
    assert got == [("s1", 2, D("170.00"), 2.2, 4), ("s2", 2, D("230.00"), 4.0, 0)]
    assert rows(kpis.seller_scorecard(shop["items"], shop["orders"], shop["reviews"], min_orders=3)) == []


def test_category_performance_groups_null_and_untranslated(shop):
    got = rows(
        kpis.category_performance(shop["items"], shop["products"], shop["orders"], shop["reviews"], shop["translation"])
    )
    assert got == [(None, 1, D("200.00"), None), ("beauty", 1, D("160.00"), 1.5), ("moveis", 2, D("40.00"), 4.5)]


def test_weekly_late_rate_weeks_00_and_53(shop):
    got = rows(kpis.weekly_late_rate(shop["orders"], min_orders=1))
    assert got == [("2017-00", 1, 0, 0.0), ("2017-01", 2, 1, 50.0), ("2018-53", 1, 1, 100.0)]


def test_audits(shop):
    assert rows(audits.order_null_audit(shop["orders"])) == [(6, 1, 0, 0)]
    assert rows(audits.duplicate_order_ids(shop["orders"])) == []
    doubled = shop["orders"].unionByName(shop["orders"].where("order_id = 'o1'"))
    assert rows(audits.duplicate_order_ids(doubled)) == [("o1", 2)]
    assert [r[0] for r in rows(audits.approval_before_purchase(shop["orders"]))] == ["o2"]
    assert rows(audits.invalid_item_prices(shop["items"])) == [("o5", "p1", D("0.00"), D("5.00"))]
    assert rows(audits.payment_mismatches(shop["items"], shop["payments"])) == [
        ("o4", D("35.00"), D("35.06"), D("0.06")),
        ("o3", D("220.00"), D("200.00"), D("-20.00")),
    ]
    assert rows(audits.review_score_distribution(shop["reviews"])) == [(1, 2, 40.0), (2, 1, 20.0), (4, 1, 20.0), (5, 1, 20.0)]


def test_headlines_weigh_rows_equally(shop):
    k1 = kpis.monthly_revenue(shop["orders"], shop["payments"])
    k2 = kpis.delivery_by_state(shop["orders"], shop["customers"])
    k5 = kpis.weekly_late_rate(shop["orders"], min_orders=1)
    assert rows(rankings.dashboard_headlines(k1, k2, k5)) == [(D("345.11"), 4, 118.14, 17.25, 50.0)]


def test_headlines_of_nothing(spark, shop):
    empty = shop["orders"].where("false")
    k1 = kpis.monthly_revenue(empty, shop["payments"])
    k2 = kpis.delivery_by_state(empty, shop["customers"])
    k5 = kpis.weekly_late_rate(empty)
    assert rows(rankings.dashboard_headlines(k1, k2, k5)) == [(D("0.00"), 0, None, None, None)]
    assert rows(audits.order_null_audit(empty)) == [(0, None, None, None)]


def test_alerts(shop):
    k5 = kpis.weekly_late_rate(shop["orders"], min_orders=1)
    assert [r["week"] for r in alerts.breaching_weeks(k5).collect()] == ["2018-53", "2017-01"]
    assert [r["week"] for r in alerts.breaching_weeks(k5, threshold=50).collect()] == ["2018-53"]
    assert rows(alerts.alert_status(k5)) == [(2, "breach")]
    assert rows(alerts.alert_status(k5, threshold=100)) == [(0, "all_clear")]
    payload = alerts.alert_payload(k5, 10.0, dt.datetime(2024, 1, 1, 8, 0)).collect()
    assert len(payload) == 1
    assert payload[0]["subject"] == "⚠️ Late Delivery Alert — 2 weeks above 10.0%"
    assert [w["week"] for w in payload[0]["weeks"]] == ["2018-53", "2017-01"]
    assert alerts.alert_payload(k5, 100.0).count() == 0


def test_rankings_keep_ties_deterministic(shop):
    k3 = kpis.seller_scorecard(shop["items"], shop["orders"], shop["reviews"], min_orders=1)
    labelled = rows(rankings.anonymize_sellers(rankings.worst_sellers(k3)))
    assert [r[0] for r in labelled] == ["Seller 1", "Seller 2"]
    k4 = kpis.category_performance(shop["items"], shop["products"], shop["orders"], shop["reviews"], shop["translation"])
    assert rows(rankings.best_worst_category(k4)) == [(None, D("200.00"), None, "beauty", 1.5)]
    assert [r[0] for r in rows(rankings.top_categories_by_score(k4))] == ["moveis", "beauty", None]


def test_single_headline_figures(shop):
    k1 = kpis.monthly_revenue(shop["orders"], shop["payments"])
    k2 = kpis.delivery_by_state(shop["orders"], shop["customers"])
    k5 = kpis.weekly_late_rate(shop["orders"], min_orders=1)
    assert rows(rankings.total_revenue(k1)) == [(D("345.11"),)]
    assert rows(rankings.total_orders(k1)) == [(4,)]
    assert rows(rankings.mean_order_value(k1)) == [(118.14,)]
    assert rows(rankings.mean_delivery_days(k2)) == [(17.25,)]
    assert rows(rankings.mean_late_rate(k5)) == [(50.0,)]
