"""Predict at purchase how many days an order will take.

The model adds up effects: the median of all deliveries, then what the customer's state, the lane
between the states of seller and customer, the seller, and the day of the week add to or take
from it. Each effect is the median of what the ones before leave unexplained, so single orders that took
months pull no prediction. An effect seen in few orders counts less, and one that doesn't help with the
newest orders is left out.

Spark learns each effect with one grouped aggregation. Effects are whole quarters of a day, so the
counts that exact medians need stay small however many orders there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.functions import day_count, is_delivered
from marketlens.session import work_dir

#: What is known at purchase, in the order in which its effects are learned.
FEATURES = (("state",), ("seller_state", "state"), ("seller_id",), ("weekday",))
STEADY = 5  # orders that an effect needs to count half
TRIAL = dt.timedelta(days=120)  # the newest purchases, on which effects have to prove themselves


def known_at_purchase(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row for each row of ``orders``, with the columns of ``FEATURES``; unknown ones are NULL.

    An order with several sellers goes by the first one in order of ids.
    """
    states = customers.groupBy("customer_id").agg(F.upper(F.min("state")).alias("state"))
    seller = items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
    seller_states = sellers.groupBy("seller_id").agg(F.upper(F.min("state")).alias("seller_state"))
    return (
        orders.join(states, "customer_id", "left")
        .join(seller, "order_id", "left")
        .join(seller_states, "seller_id", "left")
        .withColumn("weekday", F.weekday("purchase_timestamp"))
    )


def _quarters(days: Column) -> Column:
    return F.round(days * 4) / 4


def _effect(rest: DataFrame, feature: tuple[str, ...]) -> DataFrame:
    """The median of ``rest`` for each value of ``feature``, nearer to 0 the fewer orders it has."""
    weight = F.count(F.lit(1)) / (F.count(F.lit(1)) + STEADY)
    return rest.dropna(subset=list(feature)).groupBy(*feature).agg(_quarters(F.percentile("rest", 0.5) * weight).alias("effect"))


def learn_effects(past: DataFrame) -> tuple[float | None, list[tuple[tuple[str, ...], DataFrame]]]:
    """The median of ``days`` in ``past``, and each useful feature with its table of effects.

    An effect is first learned without the rows marked ``recent``, and kept only if it brings predictions
    for those nearer to the truth. Tables are stored in the shared folder.
    """
    spark, folder = past.sparkSession, work_dir(past.sparkSession, "delivery-effects")
    past = past.select("days", "recent", *sorted({c for f in FEATURES for c in f}))
    past.write.parquet(f"{folder}/past")
    past = spark.read.schema(past.schema).parquet(f"{folder}/past")
    middle = past.agg(F.percentile("days", 0.5)).first()[0]
    effects: list[tuple[tuple[str, ...], DataFrame]] = []
    for i, feature in enumerate(FEATURES if middle is not None else ()):
        rest = add_effects(past, middle, effects).withColumn("rest", F.col("days") - F.col("predicted"))
        trial = rest.where("recent").join(_effect(rest.where("NOT recent"), feature), list(feature), "left")
        error = F.abs(F.col("rest") - F.coalesce("effect", F.lit(0.0)))
        before, after = trial.agg(F.mean(F.abs("rest")), F.mean(error)).first()
        if before is not None and after < before:
            effect = _effect(rest, feature)
            effect.write.parquet(f"{folder}/{i}")
            effects.append((feature, spark.read.schema(effect.schema).parquet(f"{folder}/{i}")))
    return middle, effects


def add_effects(orders: DataFrame, middle: float | None, effects: list[tuple[tuple[str, ...], DataFrame]]) -> DataFrame:
    """``orders`` with ``predicted`` days: the median and the effects of what is known of each."""
    out = orders.withColumn("predicted", F.lit(middle).cast("double"))
    for feature, effect in effects:
        out = out.join(effect, list(feature), "left").withColumn("predicted", F.col("predicted") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return out


def delivery_day_forecast(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``order_id, predicted_days`` for every order purchased from ``cutoff`` on, whatever became of it.

    Only orders purchased and delivered before ``cutoff`` are learned from, and nothing that happens to an
    order after its purchase is looked at. Without any such order, predictions are NULL.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    past = orders.where(is_delivered() & (F.col("purchase_timestamp") < at) & (F.col("delivered_customer_at") < at))
    recent = F.col("purchase_timestamp") >= F.lit(cutoff - TRIAL).cast("timestamp_ntz")
    past = past.select("order_id", "customer_id", "purchase_timestamp", recent.alias("recent"), day_count("delivered_customer_at", "purchase_timestamp").alias("days"))
    new = orders.where(F.col("purchase_timestamp") >= at).groupBy("order_id").agg(F.min(F.struct("purchase_timestamp", "customer_id")).alias("first"))
    middle, effects = learn_effects(known_at_purchase(past, customers, items, sellers))
    asked = known_at_purchase(new.select("order_id", "first.*"), customers, items, sellers)
    days = F.when(F.col("predicted") < 0, 0.0).otherwise(F.col("predicted"))
    return add_effects(asked, middle, effects).select("order_id", days.alias("predicted_days"))
