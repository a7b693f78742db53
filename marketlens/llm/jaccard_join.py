"""Find all groups of documents whose word n-grams overlap by a given Jaccard similarity.

The join is exact and works by prefix filtering:

1. Every document becomes a set of hashed word n-grams. Copies (equal sets) are one
   representative from then on.
2. The n-grams of a set are put in one global order, rare ones first. Two sets that are similar
   enough must share an n-gram among the first few of each, so only these prefixes are joined.
   How rare an n-gram is comes from counts over all documents in a fixed number of hash buckets:
   n-grams in unusually full buckets are frequent and come last, and the others go by how rare
   their words are. The order only decides how many candidates there are, not which pairs are found.
3. Candidates must pass a length filter, a positional filter (what is left of both sets after the
   shared n-gram must suffice) and a suffix filter (counts of the sets' n-grams in a few hash
   ranges differ no more than the sets may).
4. The rest are verified on the whole sets, each pair once.

To find groups, not all pairs of a large group are needed. First each document is compared, for
each n-gram of its prefix, with one document of its own size and one of each size just above. After that, just pairs in groups not joined yet are left, and
these are all verified, so no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.documents import id_and_text, read_documents, remove_own_folder, small_batches, stored
from marketlens.llm.hashing import mix, word_hashes
from marketlens.llm.links import connected_components
from marketlens.operators.skew import spread_join
from marketlens.session import work_dir

FREQUENCY_BITS = 18
ID_BITS = 20
RANGES = 64
NEXT_SIZES = 3


def ngram_sets(texts: pa.Array, words: int, weights: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """The sorted distinct hashes of each row's word n-grams; a shorter text is one n-gram, an empty one has none.

    With ``weights`` (of words by hash bucket), also the total weight of each n-gram's words.
    """
    hashes, bounds = word_hashes(texts)
    count = max(len(hashes) - words + 1, 0)
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(words):
        grams = mix(grams + hashes[i : i + count])
    if weights is not None:
        each = weights[_buckets(hashes)]
        weights = sum((each[i : i + count] for i in range(words)), np.zeros(count, dtype=each.dtype))
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words or b == a:
            own, first = np.unique(grams[a : max(a, b - words + 1)], return_index=True)
            sets.append((own, None if weights is None else weights[a + first]))
        else:
            whole = np.zeros(1, dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole + hashes[i : i + 1])
            sets.append((whole, None if weights is None else np.zeros(1, dtype=weights.dtype)))
    return sets


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def frequencies(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams, and how many words, of all documents fall into each of 2**18 hash buckets."""
    buckets = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * buckets, dtype=np.int64)
        for batch in small_batches(batches):
            grams = np.concatenate([own for own, _ in ngram_sets(batch.column("text"), words)])
            total[:buckets] += np.bincount(_buckets(grams), minlength=buckets)
            total[buckets:] += np.bincount(_buckets(word_hashes(batch.column("text"))[0]), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = id_and_text(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, found = np.zeros(2 * buckets, dtype=np.int64), counted.toArrow()
    table[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return table[:buckets], table[buckets:]


def set_summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, size, key1, key2, prefix, ranges`` of each document's set.

    Equal sets have equal keys. ``prefix`` holds the n-grams that a set must share one of with any
    set at least ``percent`` similar, rare ones first. ``ranges`` counts the set by hash range, modulo 256.
    """
    gram_counts, word_counts = frequencies(docs, words)
    usual = gram_counts.mean() + 5 * np.sqrt(gram_counts.mean()) + 1
    excess = np.ceil(np.log2(np.maximum(gram_counts / usual, 1))).astype(np.int8)
    shared = docs.sparkSession.sparkContext.broadcast((excess, np.log2(word_counts + 1).astype(np.float32)))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excess, weights = shared.value
        for batch in small_batches(batches):
            rows = []
            for grams, weight in ngram_sets(batch.column("text"), words, weights):
                size = len(grams)
                order = np.lexsort((grams, weight, excess[_buckets(grams)]))
                first = order[: size - -(-percent * size // 100) + 1] if size else order
                keys = [int(mix(grams ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]
                ranges = np.bincount((grams & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES)
                rows.append((size, *keys, grams[first].astype(np.int64), ranges.astype(np.uint8).view(np.int8)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int8()))
            arrays = [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            names = ["doc_id", "size", "key1", "key2", "prefix", "ranges"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    columns = "doc_id long, size long, key1 long, key2 long, prefix array<long>, ranges array<tinyint>"
    return id_and_text(docs).where("doc_id IS NOT NULL").mapInArrow(summarize, columns)


def _fits(percent: int) -> Column:
    """Length and positional filter for joined prefix entries ``a`` and ``b``."""
    size_a, size_b = F.col("a.size"), F.col("b.size")
    left = F.least(size_a - F.col("a.place"), size_b - F.col("b.place"))  # places count from 0, so this includes the n-gram
    return (
        (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
        & (left * (100 + percent) >= (size_a + size_b) * percent)
    )


def _near(percent: int) -> Column:
    """Suffix filter for ``a`` and ``b``: the sets differ by no less than their counts by hash range do."""

    def gap(x: Column, y: Column) -> Column:
        """The smallest difference that two counts known modulo 256 can have."""
        difference = F.abs(x.cast("int") - y.cast("int"))
        return F.least(difference, 256 - difference)

    apart = F.aggregate(F.zip_with("a.ranges", "b.ranges", gap), F.lit(0), lambda t, x: t + x)
    return apart * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)


def _similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The stored ``pairs`` (``a, b``) that are at least ``percent`` similar, compared on whole sets."""
    spark = pairs.sparkSession

    # A bitmap of bounded size finds most documents that no pair needs before their sets leave the task.
    id_bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))
    needed = pairs.selectExpr("explode(array(a, b)) AS doc_id")
    bits = np.zeros(1 << ID_BITS, dtype=bool)
    bits[needed.select(id_bit.alias("bit")).distinct().toArrow().column("bit").to_numpy()] = True
    wanted = spark.sparkContext.broadcast(np.packbits(bits))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch.column("bit").to_numpy()]))
            for part in small_batches([batch]):
                grams = pa.array([g.tobytes() for g, _ in ngram_sets(part.column("text"), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), grams], ["doc_id", "grams"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_bit = id_and_text(docs).where("doc_id IS NOT NULL").withColumn("bit", id_bit)
    grams = with_bit.mapInArrow(whole_sets, "doc_id long, grams binary")
    for side in ("a", "b"):
        pairs = pairs.join(grams.select(F.col("doc_id").alias(side), F.col("grams").alias(f"grams_{side}")), side)
    return pairs.mapInArrow(verify, "a long, b long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the Jaccard similarity of their word n-gram sets is at least
    ``percent``; ``component_id`` is the smallest ``doc_id`` reachable over links. Words are
    separated by white space and compared with A-Z in lower case; a text shorter than ``words`` is
    one n-gram. NULL, empty and blank texts are linked with nothing. Rows without a ``doc_id`` are
    left out; rows that repeat one count as one document if their texts are equal. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-join")

    def keep(df: DataFrame, name: str) -> DataFrame:
        return stored(df, f"{folder}/{name}")

    summaries = keep(set_summaries(docs, words, percent), "summaries")
    keys = ["size", "key1", "key2"]
    sets = summaries.where("size > 0").groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"), F.first("ranges").alias("ranges")
    )
    sets = keep(sets, "sets")
    entries = sets.select("doc_id", "size", F.posexplode("prefix").alias("place", "gram"))
    several = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    shared = keep(entries.join(several, "gram"), "shared")

    pair = [F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")]
    ranges = sets.select("doc_id", "ranges")
    firsts = shared.groupBy("gram", "size").agg(F.min(F.struct("doc_id", "place", "size")).alias("a"))
    sizes = F.explode(F.sequence("size", F.col("size") + NEXT_SIZES)).alias("size")
    to_first = shared.select("gram", F.struct("doc_id", "place", "size").alias("b"), sizes).join(firsts, ["gram", "size"])
    near_first = to_first.where((F.col("a.doc_id") != F.col("b.doc_id")) & _fits(percent)).select(*pair).distinct()
    sides = [sets.select(F.col("doc_id").alias(side), F.struct("size", "ranges").alias(f"set_{side}")) for side in ("a", "b")]
    near_first = near_first.join(sides[0], "a").join(sides[1], "b").select(F.struct("a", "set_a.*").alias("a"), F.struct("b", "set_b.*").alias("b"))
    near_first = keep(near_first.where(_near(percent)).select("a.a", "b.b"), "near-first")
    links = keep(_similar(near_first, docs, words, percent), "first-links")
    groups = connected_components(links)

    apart = shared.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    split = apart.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = keep(apart.join(split.select("gram"), "gram").join(ranges, "doc_id"), "apart")
    different = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.group") < F.col("b.group"))
    rest = apart.alias("a").join(apart.alias("b"), different & _fits(percent) & _near(percent))
    rest = rest.select(*pair).distinct().join(near_first, ["a", "b"], "left_anti")
    rest = keep(rest, "rest")
    links = links.unionByName(keep(_similar(rest, docs, words, percent), "more-links"))
    groups = connected_components(links)

    grouped = sets.select(*keys, "doc_id").join(groups, "doc_id", "left")
    grouped = grouped.select(*keys, F.coalesce("group", "doc_id").alias("component_id"))
    found = spread_join(summaries.select("doc_id", *keys).distinct(), grouped, keys, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    found = stored(found, work_dir(spark, "ngram-groups"))
    remove_own_folder(spark, folder)
    return found


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_groups(read_documents(spark, folder), words=3, percent=90)
