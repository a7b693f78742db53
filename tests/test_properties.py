"""Properties over random small marketplaces, against brute-force Python versions.

Hypothesis builds made-up order, payment and review rows with repeats, NULLs, status case
variants and timestamps on week boundaries; each KPI must equal a direct Python
computation and must not depend on how the input is partitioned.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from marketlens.operators import alerts, audits, kpis
from marketlens.schema import SCHEMAS
from tests.helpers import as_bag

STATUSES = ["delivered", "Delivered", " delivered", "shipped", "canceled", None]
BASE = dt.datetime(2020, 12, 25)

timestamps = st.one_of(
    st.none(),
    st.integers(0, 60 * 24 * 20).map(lambda m: BASE + dt.timedelta(minutes=m * 7)),
)
order_rows = st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o4", "o5", "o6"]),
    st.sampled_from(STATUSES),
    timestamps,
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.integers(0, 40)),
)
payment_rows = st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o4", "o7"]),
    st.one_of(st.none(), st.integers(-500, 50000).map(lambda c: Decimal(c).scaleb(-2))),
)
review_rows = st.tuples(st.sampled_from(["o1", "o2", "o3", "o8"]), st.one_of(st.none(), st.integers(0, 6)))


def build_orders(spark, rows):
    out = []
    for oid, status, purchase, deliver_days, estimate_days in rows:
        delivered = None if purchase is None or deliver_days is None else purchase + dt.timedelta(days=deliver_days, hours=3)
        estimate = None if purchase is None or estimate_days is None else dt.datetime.combine(
            (purchase + dt.timedelta(days=estimate_days)).date(), dt.time()
        )
        out.append((oid, "c", status, purchase, None, None, delivered, estimate))
    return spark.createDataFrame(out, SCHEMAS["shop_orders"]), out


def half_up(n, m, places):
    return float((Decimal(n) / Decimal(m)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def week(ts):
    return f"{ts.year}-{(ts.timetuple().tm_yday - ts.isoweekday() + 10) // 7:02d}"


def brute_weekly(rows, min_orders):
    groups = defaultdict(lambda: [0, 0])
    for oid, _, status, purchase, _, _, delivered, estimate in rows:
        if status is None or status.lower() != "delivered" or delivered is None:
            continue
        key = None if purchase is None else week(purchase)
        groups[key][0] += 1
        groups[key][1] += int(estimate is not None and delivered > estimate)
    return [
        (k, n, late, half_up(late * 100, n, 1)) for k, (n, late) in groups.items() if n >= min_orders
    ]


def brute_monthly(order_rows_, payments):
    by_order = defaultdict(list)
    for oid, value in payments:
        by_order[oid].append(value)
    groups = defaultdict(lambda: [set(), Decimal(0), 0, False])
    for oid, _, status, purchase, *_ in order_rows_:
        if status is None or status.lower() != "delivered" or oid not in by_order:
            continue
        key = None if purchase is None else purchase.strftime("%Y-%m")
        g = groups[key]
        g[0].add(oid)
        for v in by_order[oid]:
            if v is not None:
                g[1] += v
                g[2] += 1
                g[3] = True
    out = []
    for k, (ids, total, n, any_value) in groups.items():
        mean = (total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n else None
        out.append((k, len(ids), total if any_value else None, mean))
    return out


SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(st.lists(order_rows, max_size=40), st.integers(1, 3), st.integers(1, 5))
def test_weekly_late_rate_matches_brute_force(spark, rows, min_orders, parts):
    orders, raw = build_orders(spark, rows)
    expected = brute_weekly(raw, min_orders)
    got = kpis.weekly_late_rate(orders.repartition(parts), min_orders).collect()
    assert as_bag(got) == as_bag(expected)
    assert all(r["late_orders"] <= r["total_orders"] for r in got)
    breaching = {r["week"] for r in alerts.breaching_weeks(kpis.weekly_late_rate(orders, min_orders)).collect()}
    assert breaching <= {r["week"] for r in got}


@settings(**SETTINGS)
@given(st.lists(order_rows, max_size=30), st.lists(payment_rows, max_size=20), st.integers(1, 4))
def test_monthly_revenue_matches_brute_force(spark, rows, pays, parts):
    orders, raw = build_orders(spark, rows)
    payments = spark.createDataFrame([(o, i, None, None, v) for i, (o, v) in enumerate(pays)], SCHEMAS["payments"])
    got = kpis.monthly_revenue(orders.repartition(parts), payments.repartition(parts)).collect()
    assert as_bag(got) == as_bag(brute_monthly(raw, pays))


@settings(**SETTINGS)
@given(st.lists(review_rows, max_size=40))
def test_score_distribution_sums_to_rows(spark, rows):
    reviews = spark.createDataFrame([(f"r{i}", o, s, None, None, None, None) for i, (o, s) in enumerate(rows)], SCHEMAS["reviews"])
    got = audits.review_score_distribution(reviews).collect()
    assert sum(r["total"] for r in got) == len(rows)
    assert {r["score"] for r in got} == {s for _, s in rows}
