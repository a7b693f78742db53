"""The five stored KPI tables, renewed after every batch of arriving order rows.

Order rows arrive as a stream; payments, lines, reviews, customers and products are tables. What
those say about each order, seller, category and customer is worked out once, when the stream
starts, so no batch reads them row by row again.

Revenue, day counts and late orders simply add up. Distinct orders don't: an order row may repeat,
in the same batch or years later. Two streaming de-duplications therefore remember the order ids and
the purchase months that each was delivered in, and let only new ones through, beside the rows
themselves. That state is in Spark's state store, so a batch touches only its own orders, and earlier
rows are never read again.

Each batch adds its sums to those of the batch before and writes sums and tables into a folder of
its own. One pointer then switches readers to all five tables at once. A batch that is run again
after a failure starts from the same earlier sums.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import day_count, is_delivered, is_late, month_label, week_label
from marketlens.operators import kpis
from marketlens.streaming.monitors import use_rocksdb
from marketlens.streaming.pointer import pointer_path, read_pointer, write_pointer

#: Sums behind each KPI, by table and label; what ``s1`` to ``s6`` hold depends on the table.
SUMS = ("monthly_revenue", "delivery_by_state", "seller_scorecard", "category_performance", "weekly_late_rate")
MEASURES = [f"s{i}" for i in range(1, 7)]
SUMS_SCHEMA = "kpi_name string, label string, total_orders long, " + ", ".join(f"{m} long" for m in MEASURES)
POOR_SCORE = 2


def delivered_rows(orders: DataFrame) -> DataFrame:
    """What the KPIs need of each delivered order row; ``timed`` tells whether it has a delivery time."""
    days = [("actual", "delivered_customer_at", "purchase_timestamp"), ("promised", "estimated_delivery", "purchase_timestamp"), ("margin", "estimated_delivery", "delivered_customer_at")]
    return orders.where(is_delivered()).select(
        "order_id",
        month_label("purchase_timestamp").alias("month"),
        week_label("purchase_timestamp").alias("week"),
        "customer_id",
        F.col("delivered_customer_at").isNotNull().alias("timed"),
        F.coalesce(is_late(), F.lit(False)).alias("late"),
        *[day_count(a, b).cast("double").alias(name) for name, a, b in days],
    )


def with_new_orders(rows: DataFrame) -> DataFrame:
    """A stream's rows, one more row for each order never seen before, and one for each new purchase month of an order.

    ``kind`` tells them apart: ``row``, ``new_order`` or ``new_month``. The added rows hold only these keys.
    """
    out = rows.withColumn("kind", F.lit("row"))
    for kind, keys in (("new_order", ["order_id"]), ("new_month", ["order_id", "month"])):
        new = rows.select(*keys).dropDuplicates().withColumn("kind", F.lit(kind))
        out = out.unionByName(new, allowMissingColumns=True)
    return out


def order_facts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What the other tables say about one delivered row of each order, and about each customer."""
    summaries = kpis.review_summary(tables["reviews"], POOR_SCORE)
    lines = kpis.categorised_lines(tables["order_items"], tables["products"], tables["category_translation"])
    stacked = None
    for name, rows, group in (("seller_scorecard", tables["order_items"], "seller_id"), ("category_performance", lines, "category_name")):
        totals = kpis.line_totals(rows, group)
        once = totals.select("order_id").distinct().withColumn("d", F.lit(1).cast("long"))
        part = kpis.fanned_lines(totals, group, None, None, POOR_SCORE, (once, summaries)).select(
            "order_id", F.lit(name).alias("kpi_name"), F.col(group).alias("label"),
            F.col("w_price").alias("s1"), F.col("w_score").alias("s2"), F.col("w_scored").alias("s3"), F.col("w_poor").alias("s4"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    return {"payments": kpis.payment_totals(tables["payments"]), "lines": stacked, "customers": kpis.customer_state_copies(tables["customers"])}


def batch_sums(rows: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """The sums that a batch of :func:`with_new_orders` adds, as ``SUMS_SCHEMA``; a label may have several rows."""
    arrived, new_order, new_month = (F.count_if(F.col("kind") == kind) for kind in ("row", "new_order", "new_month"))
    months = rows.where("kind <> 'new_order'").groupBy("order_id", "month").agg(arrived.alias("k"), new_month.alias("new")).join(facts["payments"], "order_id")
    monthly = months.groupBy(F.col("month").alias("label")).agg(
        F.sum("new").alias("total_orders"), F.sum(F.col("k") * F.col("paid")).alias("s1"), F.sum(F.col("k") * F.col("n_paid")).alias("s2")
    )
    timed = rows.where("timed")
    weekly = timed.groupBy(F.col("week").alias("label")).agg(F.count(F.lit(1)).alias("total_orders"), F.count_if("late").alias("s1"))
    days = [f(m).cast("long") for m in kpis.DAY_MEASURES for f in (F.sum, F.count)]
    customers = timed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), *[d.alias(m) for d, m in zip(days, MEASURES, strict=True)])
    states = customers.join(facts["customers"], "customer_id").groupBy(F.col("state").alias("label")).agg(
        F.sum(F.col("n") * F.col("m")).alias("total_orders"), *[F.sum(F.col(m) * F.col("m")).alias(m) for m in MEASURES]
    )
    orders = rows.where("kind <> 'new_month'").groupBy("order_id").agg(arrived.alias("d"), new_order.alias("new"))
    lines = orders.join(facts["lines"], "order_id").groupBy("kpi_name", "label").agg(
        F.sum("new").alias("total_orders"), *[F.sum(F.col("d") * F.col(m)).alias(m) for m in MEASURES[:4]]
    )
    named = {"monthly_revenue": monthly, "weekly_late_rate": weekly, "delivery_by_state": states}
    out = lines
    for name, part in named.items():
        out = out.unionByName(part.withColumn("kpi_name", F.lit(name)), allowMissingColumns=True)
    return out.select("kpi_name", "label", "total_orders", *MEASURES)


def tables_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The five KPI tables from all sums so far."""

    def of(name: str, *columns: str) -> DataFrame:
        return sums.where(F.col("kpi_name") == name).select("label", "total_orders", *MEASURES[: len(columns) - 1]).toDF(columns[0], "total_orders", *columns[1:])

    day_sums = [f"{m}_{part}" for m in kpis.DAY_MEASURES for part in ("sum", "cnt")]
    categories = kpis.category_figures(of("category_performance", "category_name", "rev", "ss", "sc"))
    return {
        "monthly_revenue": kpis.monthly_figures(of("monthly_revenue", "month", "paid", "n_paid")),
        "delivery_by_state": kpis.state_figures(of("delivery_by_state", "state", *day_sums)),
        "seller_scorecard": kpis.seller_figures(of("seller_scorecard", "seller_id", "rev", "ss", "sc", "pr")),
        "category_performance": kpis.top_categories(categories),
        "weekly_late_rate": kpis.weekly_figures(of("weekly_late_rate", "week", "late_orders")),
    }


@dataclass(frozen=True)
class KpiTables:
    """The folder that holds the stream's state and every published version of the five tables."""

    root: str

    def start(self, orders: DataFrame, tables: dict[str, DataFrame], available_now: bool = True) -> StreamingQuery:
        """Start on a stream of order rows; a stopped stream goes on where it was."""
        spark = orders.sparkSession
        use_rocksdb(spark)
        facts = {}
        for name, frame in order_facts(tables).items():
            path = os.path.join(self.root, "facts", uuid.uuid4().hex)
            frame.write.parquet(path)
            facts[name] = spark.read.schema(frame.schema).parquet(path)
        writer = with_new_orders(delivered_rows(orders)).writeStream.outputMode("append").option("checkpointLocation", os.path.join(self.root, "checkpoint"))
        writer = writer.foreachBatch(lambda rows, batch: self.publish(rows, batch, facts))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def publish(self, rows: DataFrame, batch: int, facts: dict[str, DataFrame]) -> None:
        """Add a batch to the sums before it, write the tables, and show them."""
        spark = rows.sparkSession
        current = read_pointer(spark, pointer_path(self.root))
        # A batch may have been shown just before the stream stopped; it is then run again.
        before = current and (current["before"] if current["batch"] == batch else current["version"])
        version = f"batch-{batch}-{uuid.uuid4().hex}"
        folder = os.path.join(self.root, "versions", version)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            added = batch_sums(rows, facts)
            if before:
                added = added.unionByName(spark.read.schema(SUMS_SCHEMA).parquet(os.path.join(self.root, "versions", before, "sums")))
            total = added.groupBy("kpi_name", "label").agg(*[F.sum(c).alias(c) for c in ("total_orders", *MEASURES)])
            total.write.parquet(os.path.join(folder, "sums"))
        finally:
            rows.unpersist()
        for name, table in tables_from_sums(spark.read.schema(SUMS_SCHEMA).parquet(os.path.join(folder, "sums"))).items():
            table.write.parquet(os.path.join(folder, name))
        write_pointer(spark, pointer_path(self.root), {"batch": batch, "version": version, "before": before})

    def current(self, spark: SparkSession) -> dict[str, DataFrame]:
        """All five tables as of the same batch; empty tables before the first one."""
        shown = read_pointer(spark, pointer_path(self.root))
        tables = tables_from_sums(spark.createDataFrame([], SUMS_SCHEMA))
        if not shown:
            return tables
        return {name: spark.read.schema(t.schema).parquet(os.path.join(self.root, "versions", shown["version"], name)) for name, t in tables.items()}
