"""Draw documents that resemble a target collection, by importance resampling over hashed words.

Each run of words is hashed to a bucket. A bucket's gain says how much more frequent it is in the
target than in the documents; a document's weight is its mean gain. Random noise from a hash of
the id turns the weights into draws without replacement: the highest sums of weight and noise are
the sample. It is the same in every run and however the rows are dealt.

The gains are one array with an entry for each bucket, which every task looks up. The lowest score
that is still drawn is found by narrowing a range of numbers: each job counts, over the stored
scores, the rows up to several limits, and only these counts reach the driver. No sort of all rows is needed. Only
the drawn rows are then sorted, in ranges, for their ranks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlens.llm.documents import id_and_text, read_documents
from marketlens.llm.words import words_of
from marketlens.session import work_dir

SCALE = 1000  # scores are whole thousandths
LIMITS = 31  # counted in one job: five halvings at once


@dataclass(frozen=True)
class Sampling:
    """What to draw: ``percent`` of the documents with at least ``min_words`` words."""

    percent: int = 10
    min_words: int = 20
    max_run: int = 1  # features are runs of 1 to so many words
    buckets: int = 10_000
    seed: int = 2024


def feature_buckets(text: Column, rule: Sampling) -> Column:
    """The bucket of every run of words, repeats included."""

    def runs(words: Column, n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    features = words_of(text)
    if rule.max_run > 1:
        # As the variable of a function, the words are found once and not again for every run.
        features = F.transform(F.array(features), lambda words: F.concat(words, *[runs(words, n) for n in range(2, rule.max_run + 1)]))[0]
    return F.transform(features, lambda f: (F.crc32(f) % rule.buckets).cast("int"))


def bucket_counts(docs: DataFrame, rule: Sampling) -> DataFrame:
    """``bucket, n``: how many features of ``docs`` fall into each bucket."""
    buckets = docs.select(F.explode(feature_buckets(F.col("text"), rule)).alias("bucket"))
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, rule: Sampling) -> DataFrame:
    """One row with the array ``gains``: an entry for each bucket, in thousandths of a natural logarithm."""
    spark = docs.sparkSession
    sides = bucket_counts(docs, rule).withColumn("target", F.lit(False)).unionByName(bucket_counts(target, rule).withColumn("target", F.lit(True)))
    every = spark.range(rule.buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("target"))
    own, wanted = F.when(~F.col("target"), F.col("n")), F.when(F.col("target"), F.col("n"))
    counts = sides.unionByName(every).groupBy("bucket").agg(F.sum(own).alias("s"), F.coalesce(F.sum(wanted), F.lit(0)).alias("t"))
    # As many entries as there are buckets, whatever the data.
    table = counts.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"), F.array_sort(F.collect_list(F.struct("bucket", "s", "t"))).alias("counts"))

    def gain(x: Column) -> Column:
        share = (x.t.cast("double") + 1) * (F.col("all_s") + rule.buckets) / ((x.s.cast("double") + 1) * (F.col("all_t") + rule.buckets))
        return F.floor(SCALE * F.log(share)).cast("long")

    return table.select(F.transform("counts", gain).alias("gains"))


def score_documents(docs: DataFrame, target: DataFrame, rule: Sampling) -> DataFrame:
    """``doc_id, n_features, n_words, weight, score``, stored in the shared folder, since many jobs read it.

    A text without words weighs 0. A row without an id has no noise, and so no score.
    """
    docs, target, spark = id_and_text(docs), id_and_text(target.withColumn("doc_id", F.lit(0))), docs.sparkSession
    folder = work_dir(spark, "importance")
    bucket_gains(docs, target, rule).write.parquet(f"{folder}/gains")
    gains = spark.read.schema("gains array<long>").parquet(f"{folder}/gains").scalar()
    found = docs.select("doc_id", feature_buckets(F.col("text"), rule).alias("found"), gains.alias("gains"))
    n = F.size("found").cast("long")
    total = F.aggregate("found", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get("gains", b))
    # The n words of a text have n + (n-1) + ... runs, so the number of words follows from that of runs.
    words = n if rule.max_run == 1 else F.ceil((n + rule.max_run * (rule.max_run - 1) / 2) / rule.max_run)
    weighed = found.select("doc_id", n.alias("n_features"), words.alias("n_words"), F.when(n > 0, F.floor(total / n)).otherwise(0).cast("long").alias("weight"))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scores")
    return spark.read.schema("doc_id long, n_features long, n_words long, weight long, score long").parquet(f"{folder}/scores")


def smallest_limit(rows: DataFrame, column: str, wanted: int) -> int:
    """The smallest number that at least ``wanted`` values of ``column`` don't exceed, from exact counts.

    Each job counts the rows up to evenly spaced limits and leaves one gap between two of them.
    ``wanted`` lies between 1 and the number of rows.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        limits = sorted({low + (high - low) * i // (LIMITS + 1) for i in range(LIMITS + 1)})
        counts = rows.agg(*[F.count_if(F.col(column) <= x) for x in limits]).first()
        reached = next((i for i, n in enumerate(counts) if n >= wanted), None)
        low, high = (limits[-1] + 1, high) if reached is None else (limits[reached - 1] + 1 if reached else limits[0], limits[reached])
    return low


def draw(scored: DataFrame, rule: Sampling) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 … from the highest score on, ties by smaller id, and NULL where not drawn.

    Rows that repeat an id and its score at the very limit are all drawn.
    """
    spark = scored.sparkSession
    able = scored.where((F.col("n_words") >= rule.min_words) & F.col("score").isNotNull())
    wanted = able.count() * rule.percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    lowest = -smallest_limit(able.select((-F.col("score")).alias("below")), "below", wanted)
    tied = able.where(F.col("score") == lowest)
    last_id = smallest_limit(tied, "doc_id", wanted - able.where(F.col("score") > lowest).count())
    drawn = (F.col("n_words") >= rule.min_words) & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("doc_id") <= last_id)))
    drawn = F.coalesce(drawn, F.lit(False))

    order = [F.desc("score"), F.asc("doc_id")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "drawn")
    ranges = scored.where(drawn).repartitionByRange(tasks, *order).withColumn("part", F.spark_partition_id())
    ranges.write.parquet(folder)
    stored = spark.read.schema(ranges.schema).parquet(folder)
    # One row for each range.
    before = stored.groupBy("part").count().withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = stored.join(F.broadcast(before), "part").select(*scored.columns, (F.col("before") + place).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def sample_like(docs: DataFrame, target: DataFrame, rule: Sampling = Sampling()) -> DataFrame:
    """Every document's ``doc_id, n_features, n_words, weight, score, rank`` for a sample that resembles ``target``.

    NULL and empty texts have no words and are never drawn; repeated rows are scored alike; an empty
    ``docs`` gives no rows, and an empty ``target`` makes no bucket special.
    """
    return draw(score_documents(docs, target, rule), rule)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of ``benchmark``."""
    target = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return sample_like(read_documents(spark, folder), target).drop("n_words")
