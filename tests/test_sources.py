"""CSV extracts, text conversion and the all-or-nothing loader."""

from __future__ import annotations

import pytest

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.plans import ingest
from marketlens.schema import PRIMARY_KEYS, SCHEMAS, TABLES
from marketlens.sources.conform import conform_types, conversion_failures
from marketlens.sources.csv_extract import read_extract, write_extract
from marketlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import as_bag


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_cases(spark, scratch_dir):
    # Made-up review extract: padded and BOM-marked headers, columns out of order, quoted
    # commas, doubled quotes, a CR LF inside a comment, the text NA and an empty timestamp.
    text = (
        "﻿ review_id , order_id ,review_score,review_comment_message,review_comment_title,"
        "review_creation_date,review_answer_timestamp\n"
        '"r1","o1",5,"fast, ""great"" service\r\nthanks","  spaced  ",2018-01-02 00:00:00,\n'
        '"r2","o2",,"NA","é👍",,2018-01-03 10:11:12.123456\n'
    )
    path = write_text(os.path.join(scratch_dir, "reviews.csv"), text)
    got = read_extract(spark, path, "reviews").orderBy("review_id").collect()
    assert [tuple(r) for r in got] == [
        ("r1", "o1", 5, "  spaced  ", 'fast, "great" service\r\nthanks', dt.datetime(2018, 1, 2), None),
        ("r2", "o2", None, "é👍", "NA", None, dt.datetime(2018, 1, 3, 10, 11, 12, 123456)),
    ]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    reviews = read_table(spark, data_dir("odd"), "reviews")
    path = os.path.join(scratch_dir, "extract")
    write_extract(reviews, path)
    back = read_extract(spark, path, "reviews")
    assert as_bag(back.collect()) == as_bag(reviews.collect())


def test_text_conversion_rules(spark):
    # Made-up all-text product rows: ZIP-like text, tokens, integral decimals and overflow.
    raw = spark.createDataFrame(
        [("01037", "NA", "40.0", "1.005", "12.50"), ("x", " n/a ", "40.5", "100000000.00", "abc")],
        "product_id string, category_name string, name_length string, weight_g string, length_cm string",
    )
    typed = conform_types(raw, SCHEMAS["products"]).collect()
    assert typed[0]["product_id"] == "01037" and typed[0]["category_name"] == "NA"
    assert typed[0]["name_length"] == 40 and typed[0]["weight_g"] == Decimal("1.01")
    assert typed[1]["name_length"] is None and typed[1]["weight_g"] is None
    failures = {(r["column_name"], r["value"]) for r in conversion_failures(raw, SCHEMAS["products"], "products").collect()}
    assert failures == {("name_length", "40.5"), ("weight_g", "100000000.00"), ("length_cm", "abc")}


def clean_extracts(spark):
    """Made-up extracts that satisfy every load rule: one row or two per table."""
    def frame(table, rows):
        names = [f.name for f in SCHEMAS[table].fields]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])

    return {
        "customers": frame("customers", [{"customer_id": "c1", "customer_unique_id": "u1", "state": "SP"}]),
        "sellers": frame("sellers", [{"seller_id": "s1", "state": "RJ"}]),
        "products": frame("products", [{"product_id": "p1", "category_name": "beleza"}]),
        "category_translation": frame(
            "category_translation", [{"category_name_portuguese": "beleza", "category_name_english": "beauty"}]
        ),
        "shop_orders": frame("shop_orders", [{"order_id": "o1", "customer_id": "c1", "order_status": "delivered"}]),
        "order_items": frame(
            "order_items",
            [{"order_id": "o1", "order_item_id": i, "product_id": "p1", "seller_id": "s1"} for i in (1, 2)],
        ),
        "payments": frame("payments", [{"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher"}]),
        "reviews": frame("reviews", [{"review_id": "r1", "order_id": "o1", "score": 5}]),
    }


def test_loader_refuses_dirty_data(spark, scratch_dir):
    target = os.path.join(scratch_dir, "target")
    dirty = ingest.load_extracts(spark, ingest.read_extracts(spark, data_dir("sf0.001")), target).collect()
    assert not any(r["loaded"] for r in dirty)
    assert sum(r["bad_rows"] for r in dirty) > 0
    assert all(r["rows_written"] == 0 for r in dirty)
    assert not os.path.exists(target)


def test_loader_writes_clean_data_once(spark, scratch_dir):
    target = os.path.join(scratch_dir, "target")
    extracts = clean_extracts(spark)
    first = {r["table_name"]: r for r in ingest.load_extracts(spark, extracts, target).collect()}
    assert all(r["loaded"] and r["bad_rows"] == 0 and r["rows_written"] == r["rows_read"] for r in first.values())
    assert ingest.stored_table(spark, target, "order_items").count() == 2
    again = {r["table_name"]: r for r in ingest.load_extracts(spark, extracts, target).collect()}
    assert not any(r["loaded"] for r in again.values())
    assert again["shop_orders"]["bad_rows"] == 1
    assert ingest.stored_table(spark, target, "order_items").count() == 2


def test_failed_load_leaves_nothing_and_can_run_again(spark, scratch_dir, monkeypatch):
    target = os.path.join(scratch_dir, "target")
    extracts = clean_extracts(spark)
    broken = dict(extracts, payments=extracts["payments"].withColumn("payment_type", F.raise_error(F.lit("disk full")).cast("string")))
    monkeypatch.setattr(ingest, "validate_extracts", lambda *a: {t: (1, 0) for t in TABLES})
    with pytest.raises(Exception, match="disk full"):
        ingest.load_extracts(spark, broken, target)
    monkeypatch.undo()
    assert ingest.stored_table(spark, target, "customers").count() == 0
    assert all(r["loaded"] for r in ingest.load_extracts(spark, extracts, target).collect())
    assert ingest.stored_table(spark, target, "customers").count() == extracts["customers"].count()


def test_second_load_refers_to_stored_parents(spark, scratch_dir):
    target = os.path.join(scratch_dir, "target")
    extracts = clean_extracts(spark)
    ingest.load_extracts(spark, extracts, target)
    order = extracts["shop_orders"].withColumn("order_id", F.lit("o2"))
    later = {t: df.limit(0) for t, df in extracts.items()} | {"shop_orders": order}
    report = {r["table_name"]: r for r in ingest.load_extracts(spark, later, target).collect()}
    assert report["shop_orders"]["loaded"] and report["shop_orders"]["rows_written"] == 1
    orphan = later | {"shop_orders": order.withColumns({"order_id": F.lit("o3"), "customer_id": F.lit("c9")})}
    assert not ingest.load_extracts(spark, orphan, target).first()["loaded"]
    assert ingest.stored_table(spark, target, "shop_orders").count() == 2


def test_loader_flags_every_copy_and_orphan(spark, scratch_dir):
    extracts = clean_extracts(spark)
    extracts["shop_orders"] = extracts["shop_orders"].unionByName(extracts["shop_orders"])
    extracts["payments"] = extracts["payments"].withColumn("order_id", F.lit("o9"))
    report = {r["table_name"]: r for r in ingest.load_extracts(spark, extracts, os.path.join(scratch_dir, "t")).collect()}
    assert report["shop_orders"]["bad_rows"] == 2
    assert report["payments"]["bad_rows"] == 1
    assert report["order_items"]["bad_rows"] == 0
    assert not report["customers"]["loaded"]


def test_csv_rows_are_judged_again_only_for_faulty_keys(spark, scratch_dir, monkeypatch):
    """Made-up deliveries: a score out of range, a clean one, and the clean one again."""
    extracts, target, judged, judge = clean_extracts(spark), os.path.join(scratch_dir, "target"), [], ingest.judge_rows
    monkeypatch.setattr(ingest, "judge_rows", lambda t, *a: judged.append(t) or judge(t, *a))
    broken = extracts | {"reviews": extracts["reviews"].withColumn("score", F.lit(9).cast("byte"))}
    manifests = []
    for name, tables in (("broken", broken), ("clean", extracts)):
        manifests.append({t: os.path.join(scratch_dir, name, t) for t in TABLES})
        for table, df in tables.items():
            write_extract(df, manifests[-1][table])
    size = {t: df.count() for t, df in extracts.items()}

    first = ingest.load_deliveries(spark, manifests, target).collect()
    assert [tuple(r)[1:] for r in first if r.delivery == 1] == [(t, size[t], int(t == "reviews") * size[t], False, 0) for t in TABLES]
    assert [tuple(r)[1:] for r in first if r.delivery == 2] == [(t, size[t], 0, True, size[t]) for t in TABLES]
    assert judged == []
    again = ingest.load_deliveries(spark, manifests[1:], target).collect()
    assert [tuple(r)[1:] for r in again] == [(t, size[t], size[t] * (t in PRIMARY_KEYS), False, size[t]) for t in TABLES]
    assert judged == [t for t in TABLES if t in PRIMARY_KEYS]

    # A load that is listed without its numbers of rows is counted.
    spark.createDataFrame([(ingest.committed_loads(spark, target)[0],)], "load_id string").write.parquet(os.path.join(target, "old", "loads"))
    for table in TABLES:
        ingest.stored_table(spark, target, table).write.parquet(ingest._load_path(os.path.join(target, "old"), table, ingest.committed_loads(spark, target)[0]))
    assert ingest.stored_counts(spark, os.path.join(target, "old")) == size


def test_catalog_tables_and_sql(spark, scratch_dir):
    from marketlens.sources.catalog import append_table, create_tables, sql_query

    create_tables(spark, "marketlens_catalog_test", os.path.join(scratch_dir, "db"))
    orders = read_table(spark, data_dir("sf0.001"), "shop_orders")
    append_table(orders.select(*reversed(orders.columns)), "marketlens_catalog_test.shop_orders")
    assert as_bag(spark.table("marketlens_catalog_test.shop_orders").collect()) == as_bag(orders.collect())
    counted = sql_query(spark, data_dir("sf0.001"), "SELECT count(*) AS n FROM shop_orders").first()["n"]
    assert counted == orders.count()


def test_csv_manifest_load_matches_parquet_verdicts(spark, scratch_dir):
    from marketlens.schema import CSV_HEADERS

    folder = data_dir("odd")
    manifest = {}
    for table in TABLES:
        df = read_table(spark, folder, table)
        headers = {v: k for k, v in CSV_HEADERS[table].items()}
        path = os.path.join(scratch_dir, "csv", table)
        write_extract(df.toDF(*[headers.get(c, c) for c in df.columns]), path)
        manifest[table] = path
    from_csv = ingest.load_csv_manifest(spark, manifest, os.path.join(scratch_dir, "t1")).collect()
    from_parquet = ingest.load_extracts(spark, ingest.read_extracts(spark, folder), os.path.join(scratch_dir, "t2")).collect()
    assert as_bag(from_csv) == as_bag(from_parquet)


def test_publishing_other_columns_leaves_the_table_alone(spark):
    from marketlens.sources.catalog import publish_table

    publish_table(spark.range(3), "published_once")
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(3).selectExpr("id AS other"), "published_once")
    assert spark.table("published_once").count() == 3
