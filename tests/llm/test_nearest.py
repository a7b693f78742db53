"""Nearest neighbours against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from marketlens.llm import nearest
from marketlens.llm.nearest import KdTree, chi_square_quantile, nearest_neighbours, search_shard, vector_counts


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, vectors[0].tolist()), rows[9]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        assert [r.rank for r in got[q]] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in got[q]} & set(np.argsort(-cosines)[:5].tolist()))
    assert hits >= 0.9 * 5 * 60
    assert got[0][0].vec_id == 5004 and got[0][0].score == pytest.approx(1)
    assert not {5000, 5001, 5002, 5003} & set(got)


def test_few_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, table.where("vec_id = 3")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 1), (2, 2)]  # a tie goes to the smaller id
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_scaled_copies_are_ties_in_any_shard(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 1)
    rng = np.random.default_rng(2)
    base = rng.standard_normal(12)
    rows = [(i, rng.standard_normal(12).tolist()) for i in range(1, 81)] + [(i, (base * i / 7).tolist()) for i in range(81, 201)]
    table = spark.createDataFrame([*rows, (500, [1.0, 2.0])], "vec_id long, embedding array<double>")  # one of another length
    queries = spark.createDataFrame([(900, base.tolist()), (83, (base * 3).tolist()), (901, [1.0, 2.0])], table.schema)
    got = nearest.nearest_neighbours(table, queries).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(83, i) for i in (81, 82, 84, 85, 86)] + [(900, i) for i in range(81, 86)]


def one_by_one(vectors, ids, queries, k):
    """The search as it is defined: leaf after leaf for one query, until the test ends it."""
    unit, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (vectors, queries))
    matrix = np.random.default_rng(nearest.SEED).standard_normal((vectors.shape[1], nearest.PROJECTED))
    tree, limit = KdTree(unit @ matrix), chi_square_quantile(nearest.PROJECTED, nearest.CONFIDENCE)
    for query in queries:
        point, found = query @ matrix, []
        gaps = (np.maximum(np.maximum(tree.low - point, point - tree.high), 0) ** 2).sum(1)
        for leaf in np.argsort(gaps, kind="stable"):
            if len(found) == k and gaps[leaf] > limit * max(2 + 2 * max(found)[0], 1e-12):
                break
            found = sorted(found + [(-round(float(unit[i] @ query), 12), ids[i], i) for i in tree.leaves[leaf]])[:k]
        yield {i for _, _, i in found}


@pytest.mark.parametrize("k", [6, 40])
def test_queries_searched_together_find_what_each_finds_alone(monkeypatch, k):
    """Made-up vectors: spread out, in tight clusters far from the queries, and scaled copies, which are ties."""
    rng, calls, distances = np.random.default_rng(3), [], KdTree.distances
    monkeypatch.setattr(KdTree, "distances", lambda self, points: calls.append(len(points)) or distances(self, points))
    few = rng.standard_normal((20, 16))[rng.integers(0, 20, 1500)]
    queries = rng.standard_normal((70, 16))
    for vectors in (rng.standard_normal((1500, 16)), few + 1e-3 * rng.standard_normal(few.shape), few * rng.integers(1, 99, (1500, 1)), few[:3]):
        ids = rng.permutation(len(vectors))
        asked = np.concatenate([queries, vectors[:30]])
        assert [set(x.tolist()) for x in search_shard(vectors, ids, asked, k)] == list(one_by_one(vectors, ids, asked, k))
    assert calls == [64, 36, 64, 36, 64, 36, 64, 9]  # not once for each query


def test_vectors_are_counted_without_moving_them(spark, capsys):
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, 0.0]), (4, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert sorted(vector_counts(table).collect()) == [(1, 1, 1), (2, 4, 2)]
    assert sorted(vector_counts(table, "vec_id").collect()) == [(1, 1, 1), (2, 4, 3)]
    vector_counts(table, "vec_id").explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) == 2 and not any("vector#" in re.sub(r"xxhash64\(.*?\)", "", columns) for columns in moved)


def test_chi_square_quantile():
    assert chi_square_quantile(8, 0.95) == pytest.approx(15.507, abs=0.001)
