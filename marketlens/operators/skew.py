"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a product that appears on a third of
all order lines would make one task do a third of the work. ``spread_join`` counts the rows of
each key and compares them with an even share: all rows divided by the number of shuffle
partitions. A key that holds several shares is spread over as many tasks: its rows on the large
side get a salt, and its rows on the small side are repeated once for each salt. Every large row
still meets exactly the small rows of its key.

Fewer keys than there are partitions can hold more than an even share, so the table of hot keys
is small enough to broadcast whatever the data.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, functions as F


def hot_keys(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Keys that hold more than an even share of the rows, and ``_salts``: over how many tasks to spread each."""
    tasks = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    present = df.dropna(subset=keys).select(*keys)
    share = present.agg((F.count(F.lit(1)) / F.lit(tasks)).alias("_share"))
    return (
        present.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_salts", F.ceil(F.col("_rows") / share.scalar()).cast("int"))
        .where(F.col("_salts") > 1)
        .select(*keys, "_salts")
    )


def spread_join(
    large: DataFrame, small: DataFrame, keys: str | list[str], how: str = "inner", hot: DataFrame | None = None
) -> DataFrame:
    """Equi-join of ``large`` and ``small`` on ``keys`` (``inner`` or ``left``) that spreads hot keys.

    ``small`` should hold few rows per key, as its rows of hot keys are repeated. The salt is a hash
    of the other columns of ``large``, so these should tell rows apart. ``hot`` may give the hot keys
    (see :func:`hot_keys`) where ``large`` is costly to count.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"spread_join supports inner and left joins, not {how!r}")
    keys = [keys] if isinstance(keys, str) else keys
    hot = F.broadcast(hot if hot is not None else hot_keys(large, keys))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    others = [F.col(c) for c in large.columns if c not in keys] or [F.lit(0)]
    # Rows with a NULL key meet nothing, so a left join may spread them at will.
    tasks = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unkeyed = reduce(or_, [F.col(k).isNull() for k in keys])
    salted_large = large.join(hot, keys, "left").select(
        *large.columns, F.pmod(F.xxhash64(*others), F.when(unkeyed, F.lit(tasks)).otherwise(salts)).cast("int").alias("_salt")
    )
    salted_small = small.join(hot, keys, "left").select(
        *small.columns, F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
    )
    return salted_large.join(salted_small, [*keys, "_salt"], how).drop("_salt")
