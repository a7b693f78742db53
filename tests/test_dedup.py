"""Canonical order rows: brute-force agreement and idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from marketlens.operators.orders import ORDER_COLUMNS, order_dedup_canonical
from marketlens.schema import SCHEMAS
from marketlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import as_bag

BASE = dt.datetime(2022, 5, 1)
moments = st.one_of(st.none(), st.integers(0, 5).map(lambda d: BASE + dt.timedelta(days=d)))
rows = st.tuples(
    st.sampled_from(["o1", "o2", "o3"]),
    st.sampled_from(["c1", None]),
    st.sampled_from(["delivered", "shipped", None]),
    moments,
    moments,
    moments,
    moments,
    moments,
)


def brute_force(raw):
    """Per order id: greatest latest lifecycle time, then fewest NULLs, then largest values."""
    def key(row):
        times = [t for t in row[3:7] if t is not None]
        latest = max(times) if times else None
        nulls = sum(v is None for v in row)
        values = tuple((v is not None, v) for v in row[1:])
        return (latest is not None, latest or BASE, -nulls, values)

    best = {}
    for row in raw:
        if row[0] not in best or key(row) > key(best[row[0]]):
            best[row[0]] = row
    return list(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, max_size=25))
def test_dedup_matches_brute_force(spark, raw):
    # Made-up order rows with ties, copies and NULL timestamps.
    df = spark.createDataFrame(raw, SCHEMAS["shop_orders"])
    got = order_dedup_canonical(df).collect()
    assert as_bag(got) == as_bag(brute_force(raw))


def test_dedup_of_its_own_output_is_unchanged(spark):
    orders = read_table(spark, data_dir("odd"), "shop_orders")
    once = order_dedup_canonical(orders)
    twice = order_dedup_canonical(once.select(*ORDER_COLUMNS))
    assert as_bag(twice.collect()) == as_bag(once.collect())
