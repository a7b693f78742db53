"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.llm.documents import stored
from marketlens.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, group`` for every document in ``links`` (``a, b``); a group is named by its smallest id.

    Each step ties every document's larger neighbours to the smallest one, then every document and
    its smaller neighbours to the smallest. That turns each component into a star within a number
    of steps that grows with the logarithm of its size. Steps are written to the shared folder, and
    neither links nor components pass through the driver.
    """
    folder = work_dir(links.sparkSession, "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    # From here on, a is the larger end of a link.
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), f"{folder}/0")
    before, step = None, 0
    while (now := state(edges)) != before and now[0]:
        before, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct(), f"{folder}/{step}")
    members = edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group"))
    return members.unionByName(edges.select(F.col("b").alias("doc_id"), F.col("b").alias("group")).distinct())
