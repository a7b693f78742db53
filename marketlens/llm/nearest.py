"""Approximate nearest neighbours by cosine, with stable projections and a stopping test.

Unit vectors are projected to a few dimensions with a Gaussian matrix. For two vectors at distance
d, the squared distance of their projections, divided by d squared, follows a chi-square
distribution. So the projections' neighbours, taken nearest first, are checked on the original
vectors, and the search ends once any vector nearer than the best ones found would very likely
have shown up among the projections seen so far. The nearest few tell how far a search can come at
most, so the vectors up to there are compared with many queries in one matrix product.

Rows are dealt to shards, each indexed by a kd-tree of its projections, and queries come in
blocks. A task holds one shard and one block, so its memory doesn't grow with the tables. Every
shard answers every query, and the best answers are merged. Equal vectors are indexed once, with
as many of their smallest ids as a result can name.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

PROJECTED = 8
LEAF = 64
SHARD_ROWS = 20_000
BLOCK_QUERIES = 2_000
GROUP = 64  # queries compared with a leaf at once
CONFIDENCE = 0.97
SEED = 20_240_229
TIE_DIGITS = 12  # cosines that agree in so many digits are ties, as those of scaled copies do but for rounding


def chi_square_quantile(dimensions: int, probability: float) -> float:
    """The value that a chi-square variable with an even number of dimensions exceeds with ``1 - probability``."""
    low, high = 0.0, 100.0 * dimensions
    for _ in range(100):
        middle = (low + high) / 2
        half = middle / 2
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < probability else (low, middle)
    return high


class KdTree:
    """Boxes of at most ``leaf`` points each, made by halving the longest side again and again."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        parts, leaves = [np.arange(len(points))], []
        while parts:
            part = parts.pop()
            if len(part) <= leaf:
                leaves.append(part)
                continue
            own = points[part]
            order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(part) // 2)
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        self.points, self.leaves = points, leaves
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each of the ``points`` to the box of each leaf."""
        points = points[:, None]
        gaps = np.maximum(np.maximum(self.low - points, points - self.high), 0)
        return (gaps * gaps).sum(2)


def search_shard(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, confidence: float = CONFIDENCE
) -> list[np.ndarray]:
    """For each query, the indexes of about the ``k`` vectors with the largest cosine; ties go to smaller ``ids``."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    matrix = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTED))
    tree, projected = KdTree(unit @ matrix), queries @ matrix
    limit = chi_square_quantile(PROJECTED, confidence)

    def reach(cosines: np.ndarray) -> float:
        """The squared distance of projections at which the search ends, given the best cosines so far."""
        return limit * max(2 - 2 * cosines.min(), 10.0**-TIE_DIGITS) if len(cosines) >= k else math.inf

    # Rows of a leaf lie together, so that a leaf is compared with many queries in one product.
    rows, ends = np.concatenate(tree.leaves), np.cumsum([len(x) for x in tree.leaves])
    unit, spans = unit[rows], [slice(end - len(x), end) for x, end in zip(tree.leaves, ends, strict=True)]
    results = []
    for start in range(0, len(queries), GROUP):
        group, distances = queries[start : start + GROUP], tree.distances(projected[start : start + GROUP])
        order = np.argsort(distances, axis=1, kind="stable")
        # The best of the nearest leaves tell which other leaves the search can come to at all.
        widest = np.empty(len(group))
        for i, query in enumerate(group):
            near = order[i, : 1 + 2 * k // LEAF]
            best = np.sort(np.concatenate([unit[spans[leaf]] @ query for leaf in near]))[-k:]
            # Other products may round these cosines down a little.
            widest[i] = max(distances[i, near[-1]], reach(best - 10.0**-TIE_DIGITS))
        cosines, peaks = np.empty((len(group), len(unit))), np.empty(distances.shape)
        for leaf, span in enumerate(spans):
            asking = np.flatnonzero(distances[:, leaf] <= widest)
            if len(asking):
                cosines[asking, span] = own = group[asking] @ unit[span].T
                peaks[asking, leaf] = own.max(1).round(TIE_DIGITS)
        for i in range(len(group)):
            found, best, worst, end = np.zeros(0, dtype=np.int64), np.zeros(0), -math.inf, math.inf
            for leaf, distance, peak in zip(order[i].tolist(), distances[i, order[i]].tolist(), peaks[i, order[i]].tolist(), strict=True):
                if distance > end:
                    break
                if peak < worst:  # none of its vectors is among the best
                    continue
                found, best = np.concatenate([found, rows[spans[leaf]]]), np.concatenate([best, cosines[i, spans[leaf]]])
                rounded = best.round(TIE_DIGITS)
                chosen = np.lexsort((ids[found], -rounded))[:k]
                found, best = found[chosen], best[chosen]
                if len(found) == k:
                    worst, end = rounded[chosen[-1]], reach(best)
            results.append(found)
    return results


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (array of double) of rows that have an id and a finite vector that isn't zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def vector_counts(rows: DataFrame, *names: str) -> DataFrame:
    """``length, rows, different``: how many vectors there are of each length, and how many differ, or differ in ``names``.

    They are told apart by 128-bit hashes, so that counting moves no vectors.
    """
    hashes = F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")
    different = F.count_distinct(*names, *hashes).alias("different")
    return rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("rows"), different)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` rows of ``embeddings`` nearest to each query.

    Both tables have ``vec_id`` and ``embedding``; vectors of another length than most in
    ``embeddings`` are left out. ``score`` is the cosine in double precision. A query doesn't find rows of its own id; ties go to the smaller
    ``vec_id``. Vectors that are NULL, zero or not finite take no part; repeated rows count once.
    With fewer than ``k`` candidates all are returned; without any, no rows.
    """
    usual = vector_counts(usable_vectors(embeddings)).orderBy(F.desc("rows"), "length").first()
    same_length = F.size("vector") == (usual.length if usual else 0)
    asked = usable_vectors(queries).where(same_length)
    counts = (usual, SHARD_ROWS), (vector_counts(asked, "vec_id").first(), BLOCK_QUERIES)
    shards, blocks = (-(-counted.different // size) if counted else 1 for counted, size in counts)

    # One entry for equal vectors: no result names more than k + 1 of them, the query included.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable_vectors(embeddings).where(same_length).distinct().withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    classes = rows.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Deal rows to their own part, and send them to each part of the other side."""
        part = F.pmod(F.xxhash64("vector"), F.lit(own_count)).cast("int").alias(own)
        return df.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def search(index: pa.Table, block: pa.Table) -> pa.Table:
        names, result = ["query_id", "vec_id", "score"], ([], [], [])
        if index.num_rows and block.num_rows:
            vectors, asked = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (index, block))
            ids, lengths = index.column("ids").to_pylist(), np.linalg.norm(vectors, axis=1)
            nearest = search_shard(vectors, np.array([own[0] for own in ids]), asked, k + 1)
            for query, vector, found in zip(block.column("vec_id").to_pylist(), asked, nearest, strict=True):
                for i in found:
                    score = float(vectors[i] @ vector / (lengths[i] * np.linalg.norm(vector)))
                    for vec_id in ids[i]:
                        if vec_id != query:
                            for column, value in zip(result, (query, vec_id, score), strict=True):
                                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(result, kinds, strict=True)], names)

    index = spread(classes, "shard", shards, "block", blocks).groupBy("shard", "block")
    blocked = spread(asked.distinct(), "block", blocks, "shard", shards).groupBy("shard", "block")
    found = index.cogroup(blocked).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    return nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))
