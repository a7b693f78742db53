"""Stages of the corpus pipeline on rows whose ids don't tell them apart."""

from __future__ import annotations

import corpus_pipeline


def test_rows_without_an_id_are_treated_one_by_one(spark):
    """Made-up texts and credentials; most rows have no id, and two share one."""
    texts = [
        "first of all the report names every town along the river and its password: abcdefghijkl12",
        "nothing secret stands here but a dozen quite ordinary words about bread and butter for breakfast",
        "junk",
        "a third page holds token=zyxwvutsrqpo98 right in the middle of some advice on growing tomatoes",
    ]
    rows = [(None, t) for t in [*texts, texts[1]]] + [(7, texts[1]), (8, texts[3] + " indoors"), (8, "short")]
    docs = spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, source string")
    good = corpus_pipeline.quality_rules(spark, docs, "")
    assert good.count() == 6 and good.where("text IN ('junk', 'short')").count() == 0
    single = corpus_pipeline.drop_near_duplicates(spark, good, "")
    clean = corpus_pipeline.remove_secrets(spark, single, "").collect()
    assert {(r.doc_id, r.text) for r in clean} == {
        (None, texts[0].replace("password: abcdefghijkl12", "[assign]")),
        (7, texts[1]),
        (8, texts[3].replace("token=zyxwvutsrqpo98", "[assign]") + " indoors"),
    }
    assert len(clean) == 3


def test_columns_named_like_those_of_the_stages_are_passed_on(spark):
    """Made-up texts and credentials."""
    own = ["row_key", "boilerplate", "secret_spans", "spans", "removed_lines", "document", "row", "host"]
    text = "the report names every town along the river and its password: abcdefghijkl12"
    rows = [(i, f"{text} of page {i} of {i}", "h", *[None] * len(own)) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in own))
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.drop_near_duplicates, corpus_pipeline.remove_secrets):
        docs = stage(spark, docs, "")
        assert docs.columns[: len(own) + 3] == ["doc_id", "text", "source", *own]
        assert docs.where("row_key IS NULL AND host IS NULL").count() == docs.count() > 0
    assert docs.where("text LIKE '%[assign]%'").count() == docs.count()
