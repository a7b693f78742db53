"""Quarantine keeps what can be loaded, says why the rest can't, and its rows load in deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.faults import distinct_rows, row_entries, stored_faults
from marketlens.plans import ingest
from marketlens.plans.quarantine import kept_rows, quarantine_extracts, quarantined_rows
from marketlens.schema import CSV_HEADERS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, TABLES, TEXT_LIMITS
from marketlens.sources.csv_extract import write_extract
from tests.conftest import data_dir


def sort_out(rows: dict[str, list[dict]]) -> dict[str, tuple]:
    """The expected report, from rules checked row by row."""
    distinct = {t: [dict(x) for x in {tuple(r.items()) for r in rows[t]}] for t in TABLES}
    kept, report = {}, {}
    for table in TABLES:
        keys, count = PRIMARY_KEYS.get(table, ()), {}
        for r in distinct[table]:
            key = tuple(r[k] for k in keys)
            count[key] = count.get(key, 0) + 1
        bad, orphaned, kept[table] = 0, 0, []
        refs = [(c, p, pc) for child, c, p, pc in FOREIGN_KEYS if child == table]
        for r in distinct[table]:
            key = tuple(r[k] for k in keys)
            broken = keys and (None in key or count[key] > 1)
            broken = broken or any(r[c] is None for c in REQUIRED_COLUMNS.get(table, ()))
            broken = broken or any(isinstance(v, str) and len(v) > TEXT_LIMITS.get(c, len(v)) for c, v in r.items())
            broken = broken or (table == "reviews" and r["score"] is not None and not 1 <= r["score"] <= 5)
            broken = broken or any(r[c] is not None and r[c] not in {x[pc] for x in distinct[p]} for c, p, pc in refs)
            if broken:
                bad += 1
            elif any(r[c] is not None and r[c] not in {x[pc] for x in kept[p]} for c, p, pc in refs):
                orphaned += 1
            else:
                kept[table].append(r)
        report[table] = (len(rows[table]), len(rows[table]) - len(distinct[table]), bad, orphaned, len(kept[table]))
    return report


@pytest.fixture(scope="module")
def small(spark):
    """A few made-up rows that break every rule, and repeat."""
    def frame(table, *rows):
        names = SCHEMAS[table].fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])

    order = {"customer_id": "c1", "order_status": "delivered"}
    line = {"order_id": "o1", "product_id": "p1", "seller_id": "s1"}
    return {
        "customers": frame("customers", *[{"customer_id": c, "customer_unique_id": u, "state": s} for c, u, s in (
            ("c1", "u", "SP"), ("c1", "u", "SP"), ("c2", None, "SP"), ("c3", "u", "SPX"), ("c4", "u", "A"), ("c4", "u", None), (None, "u", "SP"))]),
        "sellers": frame("sellers", {"seller_id": "s1"}, {"seller_id": "s2", "state": "LONG"}),
        "products": frame("products", {"product_id": "p1"}, {"product_id": "p1"}),
        "category_translation": frame("category_translation", {"category_name_portuguese": "a"}, {"category_name_portuguese": "a"}, {"category_name_portuguese": "x" * 81}),
        "shop_orders": frame("shop_orders", *[{**order, "order_id": f"o{i}", "customer_id": c} for i, c in enumerate(("c2", "c1", "c9", None, "c4", "c1"))], {**order, "order_id": "o5"}, {**order, "order_id": "o5"}, {**order, "order_id": "o6", "order_status": None}),
        "order_items": frame("order_items", *[{**line, "order_item_id": i, "order_id": o, "seller_id": s} for i, (o, s) in enumerate((("o1", "s1"), ("o1", "s2"), ("o0", "s1"), ("o2", "s1"), ("o9", "s1"), ("o3", None), ("o3", "s9")))]),
        "payments": frame("payments", {"order_id": "o1", "payment_sequential": 1}, {"order_id": "o6", "payment_sequential": 1}, {"order_id": "o1"}),
        "reviews": frame("reviews", *[{"order_id": "o1", "review_id": f"r{i}", "score": s, "comment_title": c} for i, s, c in ((1, 5, None), (2, 6, None), (3, None, "a"), (4, 1, "x"), (4, 1, None))], {"order_id": "o1", "review_id": "r5", "comment_title": "q"}, {"order_id": "o1", "review_id": "r5", "comment_message": "q"}),
    }


def test_small_rows_equal_a_row_by_row_check(spark, small, scratch_dir):
    expected = sort_out({t: [r.asDict() for r in df.collect()] for t, df in small.items()})
    report = {r[0]: tuple(r)[1:] for r in quarantine_extracts(spark, small, scratch_dir).collect()}
    assert report == expected
    reasons = {(r.order_id, r.order_item_id): r.reasons for r in quarantined_rows(spark, scratch_dir, "order_items").collect()}
    assert reasons == {("o1", 1): ["dropped_parent:seller_id"], ("o0", 2): ["dropped_parent:order_id"], ("o2", 3): ["dropped_parent:order_id"], ("o9", 4): ["no_parent:order_id"], ("o3", 6): ["no_parent:seller_id"]}


def test_kept_rows_load_in_deliveries(spark, scratch_dir):
    """Kept rows pass the loader and stay kept; as CSV files, they load in two deliveries, and not twice."""
    extracts = ingest.read_extracts(spark, data_dir("odd"))
    report = quarantine_extracts(spark, extracts, os.path.join(scratch_dir, "q")).collect()
    assert all(r[1] == sum(r[2:]) for r in report)
    kept = {t: kept_rows(spark, os.path.join(scratch_dir, "q"), t) for t in TABLES}
    again = quarantine_extracts(spark, kept, os.path.join(scratch_dir, "q2")).collect()
    assert [(r.rows_read, r.kept_rows) for r in again] == [(r.kept_rows, r.kept_rows) for r in report]

    late = kept["shop_orders"].where("order_id > '8'").select("order_id")
    deliveries = []
    for name, how in (("first", "left_anti"), ("second", "left_semi")):
        manifest = {}
        for table, rows in kept.items():
            if "order_id" in rows.columns:
                rows = rows.join(late, "order_id", how).select(*rows.columns)
            elif name == "second":
                continue
            headers = {column: header for header, column in CSV_HEADERS[table].items()}
            manifest[table] = os.path.join(scratch_dir, name, table)
            write_extract(rows.toDF(*[headers.get(c, c) for c in rows.columns]), manifest[table])
        deliveries.append(manifest)
    target, database = os.path.join(scratch_dir, "store"), "marketlens_deliveries_test"
    rows = ingest.load_deliveries(spark, [*deliveries, deliveries[1]], target, database).collect()
    assert [r.loaded for r in rows] == [True] * 16 + [False] * 8
    total = {r.table_name: r.kept_rows for r in report}
    assert {r.table_name: r.rows_stored for r in rows if r.delivery == 3} == total
    assert {t: spark.table(f"{database}.{t}").count() for t in TABLES} == total
    assert sum(r.bad_rows for r in rows if r.delivery == 3) == sum(r.rows_read for r in rows if r.delivery == 2)


def test_validation_scans_lines_twice(spark, monkeypatch):
    scans = []
    extracts = {t: df.withColumn(df.columns[0], F.col(df.columns[0])) for t, df in ingest.read_extracts(spark, data_dir("odd")).items()}
    judge, stack = ingest.judge_rows, ingest.row_entries
    monkeypatch.setattr(ingest, "judge_rows", lambda t, *a: scans.append(t) or judge(t, *a))
    monkeypatch.setattr(ingest, "row_entries", lambda t, *a: scans.append(t) or stack(t, *a))
    ingest.validate_extracts(spark, extracts)
    assert scans.count("order_items") == 2


def test_only_copied_keys_are_grouped_and_keys_travel_as_hashes(spark, small, scratch_dir):
    customers = small["customers"]
    entries = row_entries("customers", customers, copies_allowed=True)
    assert [f.name for f in entries.schema if f.dataType.simpleString() == "string"] == ["owner"]
    faults = stored_faults([entries], scratch_dir + "/faults", copies_allowed=True)
    assert faults.where("copied").count() == 2  # c1 and c4
    rows = distinct_rows("customers", customers, faults)
    assert sorted((r.customer_id or "", r.state or "", r.copies) for r in rows.collect()) == [
        ("", "SP", 1), ("c1", "SP", 2), ("c2", "SP", 1), ("c3", "SPX", 1), ("c4", "", 1), ("c4", "A", 1),
    ]
