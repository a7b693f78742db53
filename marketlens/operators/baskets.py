"""Products that are bought together more often than chance would have it.

A basket of n products has about n * n / 2 pairs, so one huge basket could keep a single task busy for
hours. Products of a basket are therefore dealt into blocks of limited size, and every two blocks
meet in a task of their own. Ordinary baskets are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions import half_up_ratio, is_delivered

BLOCK = 200  # products of one basket that meet in one task, about


def delivered_baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, product_id``: the distinct products of every delivered order."""
    delivered = orders.where(is_delivered()).select("order_id").distinct()
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    # Joined first, lines lie with their order already, so finding distinct ones moves nothing.
    return lines.join(delivered, "order_id", "left_semi").distinct()


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a, product_b, orders_both`` for every two products that share a basket."""
    sized = baskets.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("order_id"))).where("n > 1")
    # Few baskets have several products. Both sides of the join read these rows, instead of finding them again.
    several = sized.repartition("order_id", "product_id")
    dealt = several.select(
        "order_id", "product_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")
    ).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    first = dealt.select("order_id", F.col("product_id").alias("a"), F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    second = dealt.select("order_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"))
    # Within a block, each pair counts in one order only; between two blocks, it is met once anyway.
    pairs = first.join(second, ["order_id", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    return pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count(F.lit(1)).alias("orders_both"))


def product_bundles(items: DataFrame, orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two products that share a basket, with how many baskets hold both and each, and their lift.

    Lift is the share of baskets with both, over what the two products' own shares would give by chance;
    two places, exact. Repeated rows and several lines of a product change nothing.
    """
    baskets = delivered_baskets(items, orders)
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # Counted by their products, baskets are read from the shuffle that the pairs need too, and not from the tables again.
    total = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 0)).scalar()
    counted = (
        product_pairs(baskets, block)
        .join(sizes.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
    )
    both, a, b = (F.col(c).cast("decimal(18,0)") for c in ("orders_both", "orders_a", "orders_b"))
    lift = half_up_ratio(both * total.cast("decimal(18,0)"), a * b, 2)
    return counted.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
