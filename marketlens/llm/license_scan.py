"""Find license notices in text, whole or changed, by letting word pairs vote for diagonals.

Every pair of neighbouring words of every document is hashed and joined with the pairs of the known
notices. A match at word i of the document and word j of the notice votes for the diagonal i - j. A
notice that stands in a document unchanged has all its votes on one diagonal. Added or missing words
move the rest to a neighbouring one, so neighbouring diagonals are merged. A merged run counts if
enough of the notice is there and the run isn't stretched out.

Everything is a DataFrame expression. Only matching pairs leave the scan's tasks. One more row for
each document, made by a pair that always matches, carries its number of words, so documents
without any notice need no second scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlens.llm.documents import id_and_text, read_documents

#: Runs of digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Label and wording of phrases that must stand in a text word for word.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Label and wording of notices that may be changed a little.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

DRIFT = 3  # diagonals this near to one another are merged
COVERAGE = 0.75  # share of a notice's pairs that must be there
STRETCH = 1.5  # longest run, in lengths of the notice


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words, and of the last word alone."""
    hashes = F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    return F.transform(F.array(hashes), lambda h: F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h), F.lit(1))), _pair))[0]


def notice_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``pair, place, notice, label, exact, pairs``: each word pair of each notice, and how many the notice has."""
    rows = [(i, label, i < len(phrases), re.findall("[0-9a-z]+", text)) for i, (label, text) in enumerate((*phrases, *notices))]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, words array<string>")
    table = table.select("notice", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs(F.col("words"))).alias("place", "pair"))
    return table.where("place < pairs")


def find_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per document: ``doc_id, n_words, found``.

    ``found`` holds ``first, last, label, exact, coverage`` of every notice, with the numbers of its
    first and last word, counted from 0. Letters are compared with A-Z in lower case. A NULL or empty
    text has no words; repeated rows give repeated results; an empty table gives no rows.
    """
    spark = docs.sparkSession
    every_document = F.lit(0).cast("long")
    known = notice_pairs(spark, phrases, notices).unionByName(
        spark.range(1).select(every_document.alias("pair"), F.lit(0).alias("place"), F.lit(-1).alias("notice"), F.lit("").alias("label"), F.lit(False).alias("exact"), F.lit(1).alias("pairs"))
    )
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    pairs = rows.select("row", "doc_id", F.posexplode(F.array_append(_pairs(words), every_document)).alias("at", "pair"))
    # The notices are constants of this module or arguments, so their table is small.
    votes = pairs.join(F.broadcast(known), "pair").repartition("row")
    diagonals = votes.groupBy("row", "doc_id", "notice", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True)) | F.col("exact")
    runs = diagonals.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    runs = runs.groupBy("row", "doc_id", "notice", "label", "exact", "pairs", "run").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    coverage = F.col("votes") / F.col("pairs")
    short = F.col("last") - F.col("first") + 2 <= STRETCH * (F.col("pairs") + 1)
    good = F.when(F.col("exact"), coverage == 1).otherwise((coverage >= COVERAGE) & short) & (F.col("notice") >= 0)
    hit = F.struct(
        F.col("first").cast("long").alias("first"), (F.col("last") + 1).cast("long").alias("last"), "label", "exact", coverage.alias("coverage")
    )
    return runs.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("notice") < 0, F.col("first"))).cast("long").alias("n_words"), F.array_sort(F.collect_list(F.when(good, hit))).alias("found")
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_licenses(read_documents(spark, folder))
    exact = F.filter("found", lambda x: x.exact)
    starts = F.transform(exact, lambda x: x.first)

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.coverage)), F.lit(0.0)).alias("score"),
    )
