"""Shared passages equal a search for every window of every item in every document."""

from __future__ import annotations

import random
import re

import pytest

from marketlens.llm.decontamination import shared_passages, words_covered
from tests.llm.conftest import TEXTS


def words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(docs, items, window: int) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(window, len(w))
            wanted = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in wanted:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        rows.append((doc_id, len(own), len(hit), tuple(sorted(found))))
    return sorted(rows)


def compare(spark, docs, items, window: int, run: int) -> None:
    left = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in docs], "doc_id long, text string, row long, words string, item_id int")
    right = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = shared_passages(left, right, window, run).withColumn("hit", words_covered("spans"))
    assert sorted((r.doc_id, r.n_words, r.hit, tuple(r["items"])) for r in found.collect()) == search(docs, items, window)


@pytest.mark.parametrize("window, run", [(10, 8), (4, 2), (5, 5)])
def test_every_shared_window_is_found(spark, window, run):
    """Texts of a few made-up words, so that passages, parts of them and repeats are shared all the time."""
    pick = random.Random(window)

    def text(most: int, of) -> str:
        return " ".join(pick.choice(of) for _ in range(pick.randrange(most)))

    items = [(i, text(25, "ab") if i % 2 else text(25, ["École", "x1", "É", "é", "Foo,"])) for i in range(12)]
    passages = [t for _, t in items]
    docs = [(i, f"{text(20, 'abc')} {pick.choice(passages)} {text(9, 'ab')} {pick.choice(passages).upper()}") for i in range(60)]
    compare(spark, docs, items, window, run)


def test_odd_texts(spark):
    words_in_a_row = "same " * 3000
    docs = [*enumerate(TEXTS), (50, words_in_a_row), (51, "ONE"), (51, "one"), (52, "kept apart: É")]
    items = [(1, "one"), (2, None), (3, ""), (4, "same " * 40), (4, "words of text, twice"), (5, "é"), (6, TEXTS[-1])]
    compare(spark, docs, items, 10, 8)


def test_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert shared_passages(no_documents, items).count() == 0
    assert {len(r["items"]) for r in shared_passages(documents, items.limit(0)).collect()} == {0}
