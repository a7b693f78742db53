"""Late-delivery alerting on top of the weekly late rate.

A week breaches when its late rate, already rounded to one place, is strictly above the
threshold: 10.04 rounds to 10.0 and does not breach at 10.0. Every run reports all
breaching weeks again, old ones included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

WEEK_COLUMNS = ["week", "total_orders", "late_orders", "late_pct"]
DEFAULT_THRESHOLD = 10.0


def rank_late_weeks(weekly: DataFrame) -> DataFrame:
    """All weeks, worst rate first, with a gap-free 1-based ``rank`` (ties by week, NULL first).

    A weekly result has at most 54 rows per year, so one ordered window over it is small.
    """
    order = Window.orderBy(F.desc_nulls_last("late_pct"), F.asc_nulls_first("week"))
    return weekly.select(F.row_number().over(order).alias("rank"), *WEEK_COLUMNS).orderBy("rank")


def breaching_weeks(weekly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Weeks whose rounded ``late_pct`` is strictly above ``threshold``, ranked worst first."""
    return rank_late_weeks(weekly.where(F.col("late_pct") > F.lit(float(threshold))))


def alert_status(weekly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Exactly one row: ``breach_count`` and ``status`` (``breach`` or ``all_clear``)."""
    counted = weekly.agg(F.count_if(F.col("late_pct") > F.lit(float(threshold))).alias("breach_count"))
    return counted.select(
        F.col("breach_count").cast("long").alias("breach_count"),
        F.when(F.col("breach_count") > 0, F.lit("breach")).otherwise(F.lit("all_clear")).alias("status"),
    )


def subject_line(count: Column, threshold: float) -> Column:
    """``⚠️ Late Delivery Alert — N weeks above T%`` with T written to one decimal place."""
    return F.concat(
        F.lit("⚠️ Late Delivery Alert — "),
        count.cast("string"),
        F.lit(f" weeks above {float(threshold):.1f}%"),
    )


def run_time(generated_at: dt.datetime | None) -> Column:
    """The run time as ``timestamp_ntz``; the current wall-clock time when not given."""
    if generated_at is None:
        return F.localtimestamp()
    return F.lit(generated_at).cast("timestamp_ntz")


def alert_payload(
    weekly: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The outbox record of a breach: ``subject, breach_count, weeks, generated_at``.

    ``weeks`` lists the breaching rows worst first. When nothing breaches there is no row
    at all (the global aggregate's single row is dropped), so a clear run queues nothing.
    """
    breaching = weekly.where(F.col("late_pct") > F.lit(float(threshold)))
    entry = F.struct(
        F.col("week").cast("string").alias("week"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("late_orders").cast("long").alias("late_orders"),
        F.col("late_pct").cast("double").alias("late_pct"),
    )
    # Sort key first so that sort_array orders by rate descending, then week ascending.
    keyed = F.struct(
        (-F.col("late_pct")).alias("neg_pct"),
        F.col("week").isNotNull().alias("has_week"),
        F.col("week").alias("week_key"),
        entry.alias("entry"),
    )
    gathered = breaching.agg(
        F.count(F.lit(1)).alias("breach_count"), F.sort_array(F.collect_list(keyed)).alias("keyed")
    )
    return gathered.where(F.col("breach_count") > 0).select(
        subject_line(F.col("breach_count"), threshold).alias("subject"),
        F.col("breach_count").cast("long").alias("breach_count"),
        F.transform("keyed", lambda k: k["entry"]).alias("weeks"),
        run_time(generated_at).alias("generated_at"),
    )
