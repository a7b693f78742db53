"""The salted join returns exactly the plain join, spreads hot keys and bounds what it broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators.skew import hot_keys, spread_join
from tests.helpers import as_bag


def test_spread_join_equals_plain_join(spark):
    # Made-up lines: a third of them on one key, a NULL key and keys without a partner.
    large = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string")))
        .alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("k2", "d"), ("nobody", "e"), (None, "f")],
        "k string, name string",
    )
    for how in ("inner", "left"):
        expected = as_bag(large.join(small, "k", how).collect())
        for partitions in (1, 4, 300):
            hot = hot_keys(large, ["k"], partitions)
            assert as_bag(spread_join(large, small, "k", how, hot).collect()) == expected
        assert as_bag(spread_join(large, small, "k", how).collect()) == expected


def test_hot_key_gets_a_salt_for_each_even_share(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 500, F.lit(0)).otherwise(F.col("id")).alias("k"))
    assert [tuple(r) for r in hot_keys(df, ["k"], 10).collect()] == [(0, 5)]


def test_fewer_hot_keys_than_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 50).cast("string").alias("k"))
    assert hot_keys(df, ["k"], 50).count() == 0
    assert hot_keys(df, ["k"], 51).count() == 50


def test_null_keys_are_spread_in_a_left_join(spark):
    large = spark.range(4000).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([("a", 1)], "k string, w int")
    with_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = spread_join(large, small, "k", "left").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_limit)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 4000
