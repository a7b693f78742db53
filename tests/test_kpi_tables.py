"""KPI tables kept from a stream equal the batch KPIs after any split, stop or repeated batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans.jobs import compute_kpis
from marketlens.schema import TABLES
from marketlens.sources.tables import read_table
from marketlens.streaming.kpi_tables import KpiTables, with_new_orders
from marketlens.streaming.monitors import read_stream
from marketlens.streaming.pointer import pointer_path, read_pointer, write_pointer
from tests.conftest import data_dir
from tests.helpers import as_bag, bag_diff


def check(spark, store: KpiTables, tables: dict) -> None:
    current = store.current(spark)
    for name, expected in compute_kpis(tables).items():
        got, wanted = current[name].collect(), expected.collect()
        assert current[name].columns == expected.columns
        assert as_bag(got) == as_bag(wanted), f"{name}: {bag_diff(got, wanted)}"


@pytest.fixture(scope="module")
def tables(spark):
    return {t: read_table(spark, data_dir("odd"), t) for t in TABLES}


def test_tables_follow_arriving_orders(spark, tables, scratch_dir):
    """Orders land in three parts that split repeated rows; the first part lands once more at the end."""
    landing, store = os.path.join(scratch_dir, "landing"), KpiTables(os.path.join(scratch_dir, "store"))
    orders = tables["shop_orders"].withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(3)))
    arrived = None
    for part in (0, 1, 2, 0):
        rows = orders.where(F.col("part") == part).drop("part")
        rows.coalesce(1).write.mode("append").parquet(landing)
        arrived = rows if arrived is None else arrived.unionByName(rows)
        if part != 1:  # two files wait for the next start, as two batches
            store.start(read_stream(spark, "shop_orders", landing, 1), tables).awaitTermination()
            check(spark, store, {**tables, "shop_orders": arrived})


def test_repeated_batch_changes_nothing(spark, tables, scratch_dir):
    store, landing = KpiTables(os.path.join(scratch_dir, "store")), os.path.join(scratch_dir, "landing")
    assert {t.count() for t in store.current(spark).values()} == {0}
    tables["shop_orders"].repartition(2).write.parquet(landing)
    store.start(read_stream(spark, "shop_orders", landing, 1), tables).awaitTermination()
    shown = read_pointer(spark, pointer_path(store.root))
    for name in (f"{shown['batch']}", f".{shown['batch']}.crc"):  # as if stopped before Spark noted the batch
        os.remove(os.path.join(store.root, "checkpoint", "commits", name))
    store.start(read_stream(spark, "shop_orders", landing, 1), tables).awaitTermination()
    assert read_pointer(spark, pointer_path(store.root))["version"] != shown["version"]
    check(spark, store, tables)


def test_new_orders_are_found_without_a_call_per_order(spark, scratch_dir):
    """Two batches; the second repeats an order and a month, and brings a new month and a new order."""
    landing, found = os.path.join(scratch_dir, "landing"), []
    for rows in ([("a", "2023-01"), ("a", "2023-01"), ("b", None)], [("a", "2023-01"), ("a", "2023-02"), ("b", None), ("c", None)]):
        spark.createDataFrame(rows, "order_id string, month string").coalesce(1).write.mode("append").parquet(landing)
        stream = with_new_orders(spark.readStream.schema("order_id string, month string").parquet(landing)).writeStream
        stream = stream.option("checkpointLocation", os.path.join(scratch_dir, "checkpoint")).trigger(availableNow=True)
        query = stream.foreachBatch(lambda df, _: found.append(sorted(tuple(r) for r in df.where("kind <> 'row'").fillna("").collect()))).start()
        query.awaitTermination()
        assert {s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]} == {"dedupe"}
    assert found == [
        [("a", "", "new_order"), ("a", "2023-01", "new_month"), ("b", "", "new_month"), ("b", "", "new_order")],
        [("a", "2023-02", "new_month"), ("c", "", "new_month"), ("c", "", "new_order")],
    ]


def test_pointer_is_replaced(spark, scratch_dir):
    path = pointer_path(scratch_dir)
    assert read_pointer(spark, path) is None
    for value in ({"a": 1}, {"a": "é"}):
        write_pointer(spark, path, value)
        assert read_pointer(spark, path) == value
