"""Column functions against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from marketlens.functions import half_up_ratio, month_label, week_label
from marketlens.functions.exact import mean_from_cents, to_cents


def monday_week(day: dt.date) -> str:
    """Week number counting Monday weeks, week 1 being the first with four days in the year."""
    number = (day.timetuple().tm_yday - day.isoweekday() + 10) // 7
    return f"{day.year}-{number:02d}"


def test_week_label_every_day_1990_to_2030(spark):
    first, last = dt.date(1990, 1, 1), dt.date(2030, 12, 31)
    days = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("d")
    )
    got = {r["d"]: r["w"] for r in days.select("d", week_label(F.col("d").cast("timestamp_ntz")).alias("w")).collect()}
    assert len(got) == (last - first).days + 1
    wrong = [(d, w) for d, w in got.items() if w != monday_week(d)]
    assert wrong == []
    numbers = {w[-2:] for w in got.values()}
    assert "00" in numbers and "53" in numbers


def test_labels_of_null_are_null(spark):
    df = spark.createDataFrame([(None,)], "t timestamp_ntz")
    row = df.select(month_label("t").alias("m"), week_label("t").alias("w")).first()
    assert row["m"] is None and row["w"] is None


def half_up(n: int, m: int, places: int) -> float | None:
    if m == 0:
        return None
    q = (Decimal(n) / Decimal(m)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6)), min_size=1, max_size=30
    ),
    st.integers(0, 4),
)
def test_half_up_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, m long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("m"), places)).collect()]
    assert got == [half_up(n, m, places) for n, m in pairs]


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(5, 1000), (-5, 1000), (15, 1000), (1, 3)], "n long, m long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("m"), 2)).collect()]
    assert got == [0.01, -0.01, 0.02, 0.33]


def test_decimal_mean_of_a_large_group(spark):
    # 20001 payments whose exact mean is 1.00499..., which rounds down; a quotient cut to six
    # places first would round it up.
    values = [(Decimal("1.00"),)] * 10000 + [(Decimal("1.01"),)] * 10001
    df = spark.createDataFrame(values, "v decimal(10,2)")
    total = Decimal("1.00") * 10000 + Decimal("1.01") * 10001
    expected = (total / 20001).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    got = df.agg(mean_from_cents(F.sum(to_cents(F.col("v"))), F.count("v")).alias("m")).first()["m"]
    assert got == expected


def test_labels_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 31, 23, 30),), (dt.datetime(2021, 1, 1, 0, 15),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.add(tuple((r[0], r[1]) for r in df.select(month_label("t"), week_label("t")).collect()))
        assert seen == {(("2021-03", "2021-13"), ("2021-01", "2021-00"))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
