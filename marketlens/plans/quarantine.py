"""Split dirty extracts into rows that can be loaded and rows that can't, with the reasons.

Exact copies of a row collapse to one first. A row is bad if the loader would refuse it. Refusing a
customer takes their orders along, and an order its lines, payments and reviews: those rows are
orphaned. Tables are therefore judged in three steps, parents first, and each step meets the
verdicts that the one before has stored.

Every table is written once, in one folder for each verdict, so kept rows are a typed table and
refused ones stay at hand with their reasons.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from marketlens.operators.faults import distinct_rows, judge_rows, parent_entries, references, row_entries, stored_faults
from marketlens.schema import PRIMARY_KEYS, SCHEMAS, TABLES
from marketlens.session import work_dir
from marketlens.streaming.pointer import path_exists

#: Tables that refer only to tables of earlier steps.
STEPS = (("customers", "sellers", "products", "category_translation"), ("shop_orders",), ("order_items", "payments", "reviews"))

NOTES = "copies long, bad array<string>, orphaned array<string>, verdict string"


def judged_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All distinct rows of ``table`` with ``copies``, the reasons ``bad`` and ``orphaned``, and ``verdict``."""
    schema = StructType(SCHEMAS[table].fields + StructType.fromDDL(NOTES).fields)
    return spark.read.schema(schema).parquet(os.path.join(target, table))


def kept_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The typed rows of ``table`` that can be loaded."""
    path = os.path.join(target, table, "verdict=kept")
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def quarantined_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The refused rows of ``table`` with all their reasons."""
    return judged_rows(spark, target, table).where("verdict <> 'kept'").withColumn("reasons", F.concat("bad", "orphaned")).drop("bad", "orphaned")


def quarantine_extracts(spark: SparkSession, extracts: dict[str, DataFrame], target: str) -> DataFrame:
    """Judge all eight extracts, store their rows under ``target``, and count them.

    Returns ``table_name, rows_read, repeated_rows, bad_rows, orphaned_rows, kept_rows``; the last four add
    up to ``rows_read``. Kept rows pass the loader, and judging them again keeps them all.
    """
    for step in STEPS:
        entries = [row_entries(t, extracts[t], copies_allowed=True) for t in step if t in PRIMARY_KEYS]
        for parent in sorted({p for t in step for _, p in references(t)}):
            entries.append(parent_entries(parent, judged_rows(spark, target, parent), kept=F.col("verdict") == "kept"))
        faults = stored_faults(entries, work_dir(spark, "row-faults"), copies_allowed=True)
        for table in step:
            rows = distinct_rows(table, extracts[table].select(*SCHEMAS[table].fieldNames()), faults)
            verdict = F.when(F.size("bad") > 0, "bad").when(F.size("orphaned") > 0, "orphaned").otherwise("kept")
            judged = judge_rows(table, rows, faults).withColumn("verdict", verdict)
            judged.write.partitionBy("verdict").parquet(os.path.join(target, table))
    report = None
    for table in TABLES:
        counted = judged_rows(spark, target, table).agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            *[F.count_if(F.col("verdict") == v).alias(f"{v}_rows") for v in ("bad", "orphaned", "kept")],
        )
        report = counted if report is None else report.unionByName(counted)
    return report
