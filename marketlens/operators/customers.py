"""Do customers come back? Cohorts of buyers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions import half_up_ratio, is_delivered


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per cohort and months since: how many of the cohort's persons bought again in that month.

    A person may have several customer records, and only delivered orders count. Columns ``cohort``
    (``yyyy-MM``), ``months_since, customers, cohort_size, retention_pct`` (one place, exact).

    Each person is reduced to the set of their purchase months, which the calendar bounds, so a person with
    very many orders costs one partial row per task.
    """
    month = F.year("purchase_timestamp") * 12 + F.month("purchase_timestamp") - 1
    bought = orders.where(is_delivered() & F.col("purchase_timestamp").isNotNull()).select("customer_id", month.alias("month")).distinct()
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id").distinct()
    months = bought.join(persons, "customer_id").groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("month")).alias("months"))
    visits = months.select(F.col("months")[0].alias("first"), F.explode("months").alias("month"))
    counts = visits.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    sized = counts.withColumn("cohort_size", size)
    cohort = F.format_string("%04d-%02d", (F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    return sized.select(
        cohort.alias("cohort"),
        F.col("months_since").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        half_up_ratio(F.col("customers") * 100, F.col("cohort_size"), 1).alias("retention_pct"),
    ).orderBy("cohort", "months_since")
