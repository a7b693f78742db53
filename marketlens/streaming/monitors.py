"""Structured Streaming monitors that keep KPIs current as extract rows arrive.

Each monitor reads new files from a landing path, keeps its running counts in Spark's
checkpointed state store, and publishes per-batch snapshots from ``foreachBatch``
(``marketlens.streaming.snapshots``). A stopped monitor resumes from its checkpoint
without losing or double counting rows, and the published result after all rows have
arrived equals the batch KPI over the same rows, however the rows were split into files.

Nothing is dropped for lateness: an order joins its *purchase* week or month whenever its
row arrives, often weeks after purchase, so there is no watermark and aggregations run
in ``complete`` mode. Their state is one row per week, month or score; only the exact
distinct count of monthly orders keeps one key per (month, order) pair, which the
RocksDB state store holds on executor disk.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import from_cents, is_delivered, mean_from_cents, month_label
from marketlens.functions.exact import half_up_ratio
from marketlens.operators.alerts import DEFAULT_THRESHOLD, alert_payload, alert_status
from marketlens.operators.audits import score_distribution_from_counts
from marketlens.operators.kpis import payment_totals, weekly_late_counts
from marketlens.schema import SCHEMAS
from marketlens.streaming import snapshots

WEEKLY_SCHEMA = "week string, total_orders bigint, late_orders bigint, late_pct double"
STATUS_SCHEMA = "breach_count bigint, status string, threshold double, generated_at timestamp_ntz"
OUTBOX_SCHEMA = (
    "subject string, breach_count bigint, "
    "weeks array<struct<week:string,total_orders:bigint,late_orders:bigint,late_pct:double>>, "
    "generated_at timestamp_ntz"
)
MONTH_SUMS_SCHEMA = "month string, paid bigint, n_paid bigint"
MONTH_ORDERS_SCHEMA = "month string, total_orders bigint"
MONTHLY_SCHEMA = "month string, total_orders bigint, gross_revenue decimal(38,2), avg_order_value decimal(38,2)"
SCORES_SCHEMA = "score tinyint, total bigint, pct double"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of ``table`` arriving under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


SMALL_STATE_PARTITIONS = 4


def _start(
    frame: DataFrame,
    name: str,
    checkpoint: str,
    publish,
    available_now: bool,
    state_partitions: int | None = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Start ``frame`` in complete mode, publishing each batch.

    The query is named after its checkpoint so that several monitors can run side by side
    in one session. A stateful stream keeps as many state partitions as the shuffle
    partitions in force at its first start, and every micro-batch runs one task per state
    partition; state of one row per week, month or score needs only a few, so
    ``state_partitions`` applies while the query starts (later restarts reuse the number
    recorded in the checkpoint). ``None`` keeps the session's setting, for large state.
    """
    spark = frame.sparkSession
    suffix = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:8]
    writer = (
        frame.writeStream.outputMode("complete")
        .queryName(f"{name}_{suffix}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state on executor disk unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if key not in spark.conf.getAll:
        spark.conf.set(key, ROCKSDB)


# Weekly late rate --------------------------------------------------------------------------


@dataclass(frozen=True)
class LateRateMonitor:
    """Where the weekly late-rate monitor keeps its state and publishes its results."""

    root: str
    threshold: float = DEFAULT_THRESHOLD
    min_orders: int = 10

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def rates_path(self) -> str:
        return os.path.join(self.root, "weekly_late_rate")

    @property
    def status_path(self) -> str:
        return os.path.join(self.root, "alert_status")

    @property
    def outbox_path(self) -> str:
        return os.path.join(self.root, "alert_outbox")

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        """Write the batch's weekly rates, its alert status and, on a breach, its outbox row."""
        counts = counts.persist()
        try:
            rates = rates_from_counts(counts, self.min_orders)
            snapshots.write_batch(rates, self.rates_path, batch_id)
            stamp = dt.datetime.now()
            status = alert_status(rates, self.threshold).select(
                "breach_count",
                "status",
                F.lit(float(self.threshold)).alias("threshold"),
                F.lit(stamp).cast("timestamp_ntz").alias("generated_at"),
            )
            snapshots.write_batch(status, self.status_path, batch_id)
            snapshots.write_batch(alert_payload(rates, self.threshold, stamp), self.outbox_path, batch_id)
        finally:
            counts.unpersist()

    def start(self, orders: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the monitor on a stream of order rows."""
        return _start(weekly_late_counts(orders), "late_rate_monitor", self.checkpoint, self.publish, available_now)

    def current_rates(self, spark: SparkSession) -> DataFrame:
        return snapshots.read_latest(spark, self.rates_path, WEEKLY_SCHEMA).orderBy(F.asc_nulls_first("week"))

    def statuses(self, spark: SparkSession) -> DataFrame:
        return snapshots.read_all(spark, self.status_path, STATUS_SCHEMA)

    def outbox(self, spark: SparkSession) -> DataFrame:
        """Every batch's alert record, one per breaching batch, with its ``batch_id``."""
        return snapshots.read_all(spark, self.outbox_path, OUTBOX_SCHEMA)


def rates_from_counts(counts: DataFrame, min_orders: int = 10) -> DataFrame:
    """Weekly late rates from running ``week, total_orders, late_orders`` counts."""
    return counts.where(F.col("total_orders") >= F.lit(min_orders)).select(
        "week",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("late_orders").cast("long").alias("late_orders"),
        half_up_ratio(F.col("late_orders") * F.lit(100), F.col("total_orders"), 1).alias("late_pct"),
    )


# Monthly revenue --------------------------------------------------------------------------


@dataclass(frozen=True)
class MonthlyRevenueMonitor:
    """Keeps monthly revenue current from a stream of order rows and a payments table.

    Two streaming aggregations share the source: running payment sums per month (state:
    one row per month) and an exact distinct order count per month (streaming
    de-duplication of (month, order) keys, then a count). Exact distinct aggregates are
    not allowed on streams, and de-duplication keeps that state in one place.
    """

    root: str

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def start(self, spark: SparkSession, orders: DataFrame, payments: DataFrame, available_now: bool = True):
        use_rocksdb(spark)
        paid = payment_totals(payments)
        delivered = orders.where(is_delivered()).select(
            "order_id", month_label("purchase_timestamp").alias("month")
        )
        joined = delivered.join(paid, "order_id")
        sums = joined.groupBy("month").agg(
            F.sum("paid").cast("long").alias("paid"), F.sum("n_paid").cast("long").alias("n_paid")
        )
        distinct = joined.select("month", "order_id").dropDuplicates(["month", "order_id"])
        counts = distinct.groupBy("month").agg(F.count(F.lit(1)).alias("total_orders"))
        sums_path, counts_path = self._path("month_sums"), self._path("month_orders")
        return [
            _start(sums, "monthly_revenue_sums", self._path("checkpoint_sums"),
                   lambda df, b: snapshots.write_batch(df, sums_path, b), available_now,
                   state_partitions=None),
            _start(counts, "monthly_revenue_orders", self._path("checkpoint_orders"),
                   lambda df, b: snapshots.write_batch(df, counts_path, b), available_now,
                   state_partitions=None),
        ]

    def current(self, spark: SparkSession) -> DataFrame:
        """Monthly revenue from the newest snapshots of both aggregations (one row per month)."""
        sums = snapshots.read_latest(spark, self._path("month_sums"), MONTH_SUMS_SCHEMA)
        counts = snapshots.read_latest(spark, self._path("month_orders"), MONTH_ORDERS_SCHEMA)
        joined = counts.join(sums, counts["month"].eqNullSafe(sums["month"])).select(
            counts["month"], "total_orders", "paid", "n_paid"
        )
        return joined.select(
            "month",
            "total_orders",
            from_cents(F.col("paid")).alias("gross_revenue"),
            mean_from_cents(F.col("paid"), F.col("n_paid")).alias("avg_order_value"),
        ).orderBy(F.asc_nulls_first("month"))


# Review scores --------------------------------------------------------------------------------


@dataclass(frozen=True)
class ReviewScoreMonitor:
    """Keeps the review score distribution current from a stream of review rows."""

    root: str

    def start(self, reviews: DataFrame, available_now: bool = True) -> StreamingQuery:
        counts = reviews.groupBy("score").agg(F.count(F.lit(1)).alias("total"))
        path = os.path.join(self.root, "scores")
        return _start(
            counts,
            "review_score_monitor",
            os.path.join(self.root, "checkpoint"),
            lambda df, b: snapshots.write_batch(score_distribution_from_counts(df), path, b),
            available_now,
        )

    def current(self, spark: SparkSession) -> DataFrame:
        path = os.path.join(self.root, "scores")
        return snapshots.read_latest(spark, path, SCORES_SCHEMA).orderBy(F.asc_nulls_first("score"))
