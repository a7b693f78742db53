"""Weights, scores and ranks equal a plain computation over all rows at once."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from marketlens.llm.importance_sample import Sampling, sample_like, smallest_limit
from tests.llm.conftest import TEXTS


def features(text, most: int) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, rule: Sampling) -> dict[int, tuple]:
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % rule.buckets for t in texts for f in features(t, rule.max_run))

    s, t = counts(x for _, x in docs), counts(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    scored = {}
    for doc_id, text in docs:
        own = features(text, rule.max_run)
        gains = [
            math.floor(1000 * math.log((t[b] + 1) * (all_s + rule.buckets) / ((s[b] + 1) * (all_t + rule.buckets))))
            for b in (zlib.crc32(f.encode()) % rule.buckets for f in own)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{rule.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        scored[doc_id] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-scored[i][2], i) for i, text in docs if len(features(text, 1)) >= rule.min_words)
    ranks = {i: n for n, (_, i) in enumerate(able[: len(able) * rule.percent // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in scored.items()}


@pytest.mark.parametrize("rule", [Sampling(percent=40, min_words=3, buckets=50), Sampling(max_run=2, min_words=2), Sampling(percent=100, min_words=0)])
def test_sample_equals_a_plain_computation(spark, rule):
    made_up = [f"École {'mot ' * (i % 7)} words {i % 5} of Text {i % 3}" for i in range(300)]
    docs = list(enumerate([*TEXTS, *made_up]))
    target = ["words of text 1 2", None, "", "école"]
    frame = spark.createDataFrame([(i, t, 1.0, "x") for i, t in docs], "doc_id long, text string, score double, found string")
    wanted = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in sample_like(frame, wanted, rule).collect()}
    assert rows == plain(docs, target, rule)


def test_odd_tables(spark, documents, no_documents):
    assert sample_like(no_documents, documents).count() == 0
    rows = sample_like(documents, no_documents, Sampling(percent=100, min_words=1)).collect()
    assert len(rows) == len(TEXTS) + 1
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 1 + sum(r.n_words > 0 for r in rows)))


def test_limit_by_counting(spark):
    values = [5, -3, 5, 900_000, 7, 7, 7, 0]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [smallest_limit(rows, "v", n) for n in range(1, 9)] == sorted(values)
