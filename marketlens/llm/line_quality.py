"""Quality rules for documents: signs of junk in a text itself, and lines that a host repeats everywhere.

Menus, notices and other boilerplate are lines that many documents of one host share. Lines are
normalised and hashed, and the distinct texts that hold them are counted for each host. Lines that reach
the limit are removed from all of these texts but one, so no line is lost altogether: of a page that was
published many times with small changes, one stays whole. A document that has hardly any text of its
own left is rejected. Lines of a few words, such as closing brackets in code, are never removed.

Everything is a DataFrame expression. Each text is split once; what is counted across documents are
hashes, summed up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.documents import id_and_text, read_documents, stored
from marketlens.operators.skew import spread_join
from marketlens.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

LINE_DOCUMENTS = 20  # a line in so many distinct texts of a host is boilerplate, however large the host
LINE_WORDS = 5  # shorter lines stay
OWN_SHARE = 0.2  # a document with less of its words left, and fewer than MIN_WORDS, is depleted


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the same text."""
    windows = F.when(
        F.size(hashes) >= width,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])),
    ).otherwise(F.array().cast("array<long>"))

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(placed: Column) -> Column:
            same = F.filter(placed, lambda x, k: (F.get(placed, k - 1)["h"] == x.h) | (F.get(placed, k + 1)["h"] == x.h))
            return F.array_sort(F.transform(same, lambda x: x.i))

        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total"))
        total = F.aggregate(
            _once(placed, repeated), start,
            lambda s, i: F.struct(i.alias("last"), (s.total + F.least(i - s["last"], F.lit(width))).alias("total")),
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(total.total)

    return _once(windows, covered)


def text_measures(docs: DataFrame, *more: str) -> DataFrame:
    """Counts for each document's text, its ``lines`` (hash and words of each) and its hash.

    Adds ``row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lines, text_hash``
    to ``doc_id`` and the columns in ``more``.
    """
    text = F.col("text")
    split = id_and_text(docs, *more).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *more,
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("whole_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.xxhash64(text).alias("text_hash"),
    )
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    line = F.transform("whole_lines", lambda x: F.struct(line_hash(x).alias("line"), F.size(F.split(F.trim(x), SPACE)).alias("words")))
    return hashed.select(
        "row", "doc_id", *more,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("whole_lines") - F.size(F.array_distinct("whole_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        line.alias("lines"),
        "text_hash",
    )


def boilerplate_lines(measures: DataFrame) -> DataFrame:
    """``host, line, keeper`` of all lines that ``LINE_DOCUMENTS`` distinct texts of a host hold.

    ``keeper`` is the hash of the one text that keeps the line.
    """
    held = measures.select("host", "text_hash", F.explode("lines").alias("x")).where(F.col("x.words") >= LINE_WORDS)
    texts = held.select("host", "x.line", "text_hash").distinct()
    counted = texts.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("keeper"))
    return counted.where(F.col("n") >= LINE_DOCUMENTS).select("host", "line", "keeper")


def line_hash(line: Column) -> Column:
    """Hash of a line, whatever its letter case, spacing and numbers."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), SPACE, " "), "[0-9]+", "0"))


def judge_documents(docs: DataFrame, host: str = "source", *more: str | Column) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``removed_lines``, ``own_words``, ``kept`` and ``more``.

    ``removed_lines`` holds hashes of the boilerplate lines in the document, ``own_words`` the words
    outside them. ``base_failed`` is true for fewer than ten words, or if more than 20% are repeated.
    A NULL or empty text has no words and fails; rows with a NULL host form one host; repeated rows
    are judged alike; an empty table gives no rows.
    """
    named = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), *more)
    added = named.columns[3:]
    measures = stored(text_measures(named, "host", *added), work_dir(docs.sparkSession, "line-quality"))

    held = measures.select("row", "host", "text_hash", F.explode("lines").alias("x")).select("row", "host", "text_hash", "x.*")
    held = held.where(F.col("words") >= LINE_WORDS)
    removed = spread_join(held, boilerplate_lines(measures), ["host", "line"], "inner").where("text_hash != keeper")
    removed = removed.groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    depleted = (own < MIN_WORDS) & (own < OWN_SHARE * F.col("n_words"))
    return measures.drop("lines", "text_hash", "host").join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), own.alias("own_words"),
        F.coalesce("removed_lines", F.array().cast("array<long>")).alias("removed_lines"), *added,
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines; ``n_chars``, if there, is updated.

    Every row is judged by its own text, whether its id is NULL, repeated or neither. Rows with a NULL
    text are dropped, and an empty table gives no rows. Columns of any other name are passed on.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    kept = judge_documents(docs, host, whole).where("kept")
    text = F.col("document.text")
    own = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("removed_lines", line_hash(x))), "\n")
    text = F.when(F.size("removed_lines") > 0, own).otherwise(text)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_documents(spark, folder)).drop("removed_lines")
