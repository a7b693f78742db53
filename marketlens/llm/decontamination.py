"""Find passages of benchmark items in training documents by winnowing.

A window of some consecutive words counts as shared if it stands in an item and in a document. All
shorter runs inside a window are hashed, and only the run with the smallest hash is kept as the
window's fingerprint. Neighbouring windows mostly keep the same run, so there are far fewer
fingerprints than words. Equal windows keep equal runs, so no shared window is missed.

A fingerprint of a document that some item has too is extended by the words on both sides, to the
windows around it. Those are looked up among the items' windows, whole. Neither step pairs a
frequent fingerprint with everything that has it: the first only tells whether any item knows it,
and the second finds true matches alone.

An item shorter than a window is one window of its own length. Such lengths are few, and documents
are searched for them only if the items have any.

Words are compared by 64-bit hashes. Everything is a DataFrame expression.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.documents import id_and_text, read_documents
from marketlens.llm.words import words_of

WINDOW = 10  # words
RUN = 8  # words of a window that its fingerprint covers


def _numbers(first: int, last: Column) -> Column:
    """``first`` to ``last``; empty where ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def _bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it within a function."""
    return F.transform(F.array(value), body)[0]


def fingerprints(words: Column, window: int, run: int) -> Column:
    """The fingerprints of all windows of ``words`` (hashes): ``window, run_hash, at, around``.

    ``at`` is the run's first word, from 0. ``around`` holds the ``window - run`` words before it and as
    many behind it, NULL beyond the text.
    """
    spare = window - run

    def pick(hashes: Column) -> Column:
        def smallest(i: Column) -> Column:
            near = F.slice(hashes, i, spare + 1)
            return i - 1 + F.array_position(near, F.array_min(near)).cast("int")

        places = F.array_distinct(F.transform(_numbers(1, F.size(hashes) - spare), smallest)) if spare else _numbers(1, F.size(hashes))
        return F.transform(places, lambda p: F.struct(F.lit(window).alias("window"), F.get(hashes, p - 1).alias("run_hash"), (p - 1).alias("at"), around(p - 1)))

    def around(at: Column) -> Column:
        steps = [*range(-spare, 0), *range(run, run + spare)]
        return F.array(*[F.get(words, at + s) for s in steps]).cast("array<long>").alias("around")

    hashes = F.transform(_numbers(1, F.size(words) - (run - 1)), lambda i: F.xxhash64(F.slice(words, i, run)))
    return _bound(hashes, pick)


def windows_around(run: int = RUN) -> Column:
    """All whole windows that hold a fingerprint: ``first`` and ``last`` word, and ``key``, a hash of the content."""
    spare = F.size("around") / 2

    def one(before: Column) -> Column:
        rest = F.slice("around", (spare - before + 1).cast("int"), spare.cast("int"))
        first = F.col("at") - before
        whole = F.forall(rest, lambda w: w.isNotNull())
        return F.when(whole, F.struct(first.alias("first"), (first + F.col("window")).alias("last"), F.xxhash64("window", before, "run_hash", rest).alias("key")))

    return F.filter(F.transform(F.sequence(F.lit(0), spare.cast("int")), one), lambda w: w.isNotNull())


def _hashed_words(text: str = "text") -> Column:
    return F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w))


def item_windows(items: DataFrame, lengths: list[int] | None = None, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """``item_id, run_hash, key`` for every window of every item."""
    words = items.select("item_id", _hashed_words().alias("words")).where(F.size("words") > 0)
    found = words.where(F.size("words") >= window).select("item_id", F.inline(fingerprints(F.col("words"), window, run)))
    for n in lengths or []:
        found = found.unionByName(words.where(F.size("words") == n).select("item_id", F.inline(fingerprints(F.col("words"), n, n))))
    return found.select("item_id", "run_hash", F.explode(windows_around()).alias("w")).select("item_id", "run_hash", "w.key").distinct()


def shared_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """One row per document: ``doc_id, n_words, spans, items``.

    ``spans`` holds the first and last word (numbers from 0, end exclusive) of every shared window, and
    ``items`` the ids of the items they come from. Letters are compared with A-Z in lower case. NULL and
    empty texts have no words and share nothing; repeated rows give repeated results; an empty ``docs``
    gives no rows.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    sizes = items.select(F.size(words_of(F.col("text"))).alias("n")).where((F.col("n") > 0) & (F.col("n") < window))
    short = sorted(r["n"] for r in sizes.distinct().collect())  # fewer than a window has words
    known = item_windows(items, short, window, run)

    def marks(words: Column) -> Column:
        """All fingerprints, and one more entry that no item has, to carry the number of words."""
        length = F.struct(F.lit(0).alias("window"), F.xxhash64("row", F.lit("words")).alias("run_hash"), F.size(words).alias("at"), F.array().cast("array<long>").alias("around"))
        return F.concat(F.array(length), fingerprints(words, window, run), *[fingerprints(words, n, n) for n in short])

    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    found = rows.select("row", "doc_id", F.inline(_bound(_hashed_words(), marks)))
    in_items = known.select("run_hash").distinct().withColumn("known", F.lit(True))
    length = F.col("window") == 0
    met = found.join(in_items, "run_hash", "left").where(F.col("known") | length)
    own = F.array(F.struct(F.lit(-1).alias("first"), F.col("at").alias("last"), F.col("run_hash").alias("key")))
    around = met.select("row", "doc_id", F.inline(F.when(length, own).otherwise(windows_around())))
    hits = around.join(known.select("key", "item_id").distinct(), "key", "left").where(F.col("item_id").isNotNull() | (F.col("first") < 0))
    in_text = F.col("first") >= 0
    return hits.groupBy("row", "doc_id").agg(
        F.max(F.when(~in_text, F.col("last"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(in_text, F.struct("first", "last")))).alias("spans"),
        F.array_sort(F.collect_set(F.when(in_text, F.col("item_id")))).alias("items"),
    ).drop("row")


def words_covered(spans: Column) -> Column:
    """How many words sorted ``spans`` cover together."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def add(sum_: Column, span: Column) -> Column:
        new = span.last - F.greatest(span.first, sum_.end)
        return F.struct((sum_.covered + F.greatest(new, F.lit(0))).alias("covered"), F.greatest(sum_.end, span.last).alias("end"))

    return F.aggregate(spans, start, add, lambda sum_: sum_.covered)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in ``benchmark`` items, and in which."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    found = shared_passages(read_documents(spark, folder), items)
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = words_covered(F.col("spans")).cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
