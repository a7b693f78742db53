"""Score texts with a language model learned from the corpus: context-tree weighting over bytes.

Each byte is coded as eight binary decisions. For every decision, and every context of up to five
preceding bytes, a Krichevsky-Trofimov estimator tells how likely a one is. Context-tree weighting
mixes the estimates of all depths by how well each explained the training text, so no depth has to
be chosen. The result is the probability of a whole text, byte by byte, including its end.

Contexts are rows: Spark counts every window of five bytes and the byte after them, so the tree grows
with the corpus. Below each pair of latest bytes hangs a subtree of its own, which one group weighs.
The few levels above, at most 2**16 contexts, are weighed from the subtrees' sums.

Beside it stands a word model, with add-one estimates from counts of every word in the corpus.

What makes up more than a fixed share of the training text (1 / 2**20 of its words, 1 / 2**22 of its
bytes) is limited in number, so it is broadcast. All other words and windows are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.documents import id_and_text, read_documents, small_batches, stored
from marketlens.llm.hashing import LOWER, flat_text, word_hashes
from marketlens.session import work_dir

DEPTH = 5
SUBTREE_DEPTH = 2
SUBTREE_GROUPS = 512
FREQUENT_WORD = 1 << 20
FREQUENT_WINDOW = 1 << 22
END_BYTE = 0xFF  # not part of any UTF-8 text
END_WORD = 0


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each row (A-Z lower-cased) and its end, its window; and the rows' bounds.

    A window is one number: the bytes before, latest first, then the byte itself. Ends stand before a text.
    """
    data, offsets = flat_text(texts)
    values = np.insert(LOWER[data], offsets[1:], END_BYTE).astype(np.int64)
    bounds = offsets + np.arange(len(offsets))
    windows = values.copy()
    for back in range(1, DEPTH + 1):
        windows[back:] |= values[:-back] << (8 * (DEPTH + 1 - back))
    for i in range(DEPTH):
        start = bounds[:-1] + i
        windows[start[start < len(values)]] |= (1 << (8 * (DEPTH + 1 - i))) - 256
    return windows, bounds


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function, by Stirling's series after shifting x up by eight."""
    product = x.copy()
    for i in range(1, 8):
        product *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product)


def _evidence(counts: np.ndarray) -> np.ndarray:
    """Log probability of the zeros and ones counted (last axis) under the Krichevsky-Trofimov estimator."""
    zeros, ones = counts[..., 0], counts[..., 1]
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def _estimate(counts: np.ndarray) -> np.ndarray:
    """Probability of a one after the zeros and ones counted."""
    return (counts[..., 1] + 0.5) / (counts.sum(-1) + 1)


@dataclass
class _Level:
    """Nodes of one depth: context and decision as one number, with what was counted there.

    ``weight`` is that of a node's own estimate against its children's, ``parents`` the place of each
    node of the level below in this one.
    """

    nodes: np.ndarray
    counts: np.ndarray
    evidence: np.ndarray
    weight: np.ndarray | None = None
    parents: np.ndarray | None = None


def _grow(deepest: _Level, depths: int) -> list[_Level]:
    """The level given and those above it, weighted from below."""
    levels = [deepest]
    for _ in range(depths):
        low = levels[-1]
        nodes, parents = np.unique(low.nodes >> 16 << 8 | low.nodes & 255, return_inverse=True)
        counts = np.stack([np.bincount(parents, n, len(nodes)) for n in low.counts.T], axis=-1)
        own = _evidence(counts) - np.log(2)
        evidence = np.logaddexp(own, np.bincount(parents, low.evidence, len(nodes)) - np.log(2))
        levels.append(_Level(nodes, counts, evidence, np.exp(own - evidence), parents))
    return levels


def _descend(levels: list[_Level], fixed: np.ndarray, free: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, ...]:
    """Carry the mixture from the top level to the deepest: its sum so far, the weight left, a one's probability.

    Contexts never seen in training fall back to the node above.
    """
    for low, high in zip(levels[-2::-1], levels[:0:-1], strict=True):
        fixed = (fixed + free * high.weight * _estimate(high.counts))[high.parents]
        free = (free * (1 - high.weight))[high.parents]
        one = np.where(low.counts.sum(-1) > 0, fixed + free * _estimate(low.counts), one[high.parents])
    return fixed, free, one


def _subtrees(windows: np.ndarray, n: np.ndarray) -> Iterator[tuple[list[_Level], np.ndarray, np.ndarray]]:
    """For each bit of the windows' last bytes: the levels of its subtrees, and each window's node and bit."""
    for bit in range(8):
        value = windows & 255
        nodes, at = np.unique(windows >> 8 << 8 | 1 << bit | value >> (8 - bit), return_inverse=True)
        ones = value >> (7 - bit) & 1
        counts = np.bincount(2 * at + ones, n, 2 * len(nodes)).reshape(-1, 2)
        yield _grow(_Level(nodes, counts, _evidence(counts)), DEPTH - SUBTREE_DEPTH), at, ones


def weighted_tree(windows: DataFrame) -> DataFrame:
    """Add ``log``, the log10 probability of each window's last byte after those before it.

    ``windows`` holds each ``window`` once, with its number ``n`` in the training text. Windows that only
    texts to score contain have 0, and change nothing for the others.
    """
    spark = windows.sparkSession
    group = F.pmod(F.hash(F.shiftright("window", 8 * (DEPTH + 1 - SUBTREE_DEPTH))), F.lit(SUBTREE_GROUPS))
    grouped = stored(windows.select("window", "n"), work_dir(spark, "windows")).groupBy(group)

    def sum_up(rows: pa.Table) -> pa.Table:
        tops = [levels[-1] for levels, _, _ in _subtrees(rows["window"].to_numpy(), rows["n"].to_numpy())]
        columns = [np.concatenate(c) for c in zip(*((t.nodes, *t.counts.T, t.evidence) for t in tops), strict=True)]
        return pa.table(columns, ["node", "zeros", "ones", "evidence"])

    sums = grouped.applyInArrow(sum_up, "node long, zeros double, ones double, evidence double").toArrow().sort_by("node")
    nodes, zeros, ones, evidence = (c.to_numpy() for c in sums.columns)
    levels = _grow(_Level(nodes, np.stack([zeros, ones], axis=-1), evidence), SUBTREE_DEPTH)
    root = levels[-1].counts
    shared = spark.sparkContext.broadcast((nodes, *_descend(levels, np.zeros(len(root)), np.ones(len(root)), _estimate(root))))

    def rate(rows: pa.Table) -> pa.Table:
        nodes, *mixture = shared.value
        logs = np.zeros(len(rows))
        for levels, at, ones in _subtrees(rows["window"].to_numpy(), rows["n"].to_numpy()):
            top = np.searchsorted(nodes, levels[-1].nodes)
            one = _descend(levels, *(m[top] for m in mixture))[-1][at]
            logs += np.log10(np.where(ones, one, 1 - one))
        return pa.table([rows["window"], rows["n"], logs], ["window", "n", "log"])

    return grouped.applyInArrow(rate, "window long, n long, log double")


@dataclass
class LanguageModel:
    """What scoring needs: counted byte windows (``window, n``), the vocabulary (``word`` hash, ``n``), and its totals."""

    windows: DataFrame
    vocabulary: DataFrame
    tokens: int
    words: int


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs``. An empty table gives a model that knows nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["window", "word", "n"]
        for batch in small_batches(batches, 4 << 20):
            texts = batch.column("text")
            windows, n = np.unique(byte_windows(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(windows), pa.nulls(len(n), pa.int64()), pa.array(n)], names)
            words, n = np.unique(word_hashes(texts)[0].astype(np.int64), return_counts=True)
            words, n = np.append(words, END_WORD), np.append(n, len(texts))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), pa.array(words), pa.array(n)], names)

    counted = id_and_text(docs).select("text").mapInArrow(count, "window long, word long, n long")
    counted = counted.groupBy("window", "word").agg(F.sum("n").alias("n"))
    counted = stored(counted, work_dir(docs.sparkSession, "language-model"))
    vocabulary = counted.where("word IS NOT NULL").select("word", "n")
    tokens, words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    return LanguageModel(counted.where("window IS NOT NULL").select("window", "n"), vocabulary, tokens, words)


def score(docs: DataFrame, model: LanguageModel, *more: str) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, word_score, score`` and the columns in ``more``.

    ``score`` is the log10 probability of the text under the weighted tree, and ``word_score`` that of
    its words and its end under the add-one word model; ``n_known`` counts tokens seen in training. An
    empty or NULL text is its end alone; repeated rows are scored as often as they occur.
    """
    spark = docs.sparkSession
    size = model.windows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    windows = weighted_tree(model.windows).where(F.col("n") * FREQUENT_WINDOW > size).toArrow()
    words = model.vocabulary.where(F.col("n") * FREQUENT_WORD > model.tokens).orderBy("word").toArrow()
    shared = spark.sparkContext.broadcast([t[c].to_numpy() for t, c in ((windows, "window"), (windows, "log"), (words, "word"), (words, "n"))])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, chances, known, counts = shared.value
        frequent, chances = pa.array(frequent), np.append(chances, 0)
        known, counts = np.append(known, np.iinfo(np.int64).max), np.append(counts, 0)

        def lists(values: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
            places = np.flatnonzero(chosen)
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, bounds), pa.int32()), pa.array(values[places]))

        for batch in small_batches(batches, 4 << 20):
            texts = batch.column("text")
            windows, ends = byte_windows(texts)
            found = pc.index_in(pa.array(windows), value_set=frequent).fill_null(len(frequent)).to_numpy()
            words, bounds = word_hashes(texts)
            words = np.insert(words.astype(np.int64), bounds[1:], END_WORD)
            bounds = bounds + np.arange(len(bounds))
            at = np.searchsorted(known, words)
            n = np.where(known[at] == words, counts[at], 0)
            columns = {
                "row": batch.column("row"),
                "n_tokens": np.diff(bounds),
                "n_known": np.add.reduceat((n > 0).astype(np.int64), bounds[:-1]),
                "logs": np.add.reduceat(np.log10(n + 1.0), bounds[:-1]),
                "score": np.add.reduceat(chances[found], ends[:-1]),
                "words": lists(words, n == 0, bounds),
                "windows": lists(windows, found == len(frequent), ends),
            }
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    columns = id_and_text(docs, *more).select(F.struct(F.monotonically_increasing_id().alias("key"), "doc_id", *more).alias("row"), "text")
    schema = f"row {columns.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, logs double, score double, words array<long>, windows array<long>"
    rated = stored(columns.mapInArrow(rate, schema), work_dir(spark, "scored"))
    rare = rated.select("row.key", F.explode("words").alias("word")).join(model.vocabulary, "word")
    rare = rare.groupBy("key").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    windows = rated.select("row.key", F.explode("windows").alias("window"))
    needed = model.windows.unionAll(windows.select("window", F.lit(0))).groupBy("window").agg(F.sum("n").alias("n"))
    windows = windows.join(weighted_tree(needed).select("window", "log"), "window").groupBy("key").agg(F.sum("log").alias("more_score"))
    total = F.log10(F.lit(float(model.tokens + model.words + 1)))
    return rated.select("row.*", "n_tokens", "n_known", "logs", "score").join(rare, "key", "left").join(windows, "key", "left").select(
        "doc_id",
        *more,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * total).alias("word_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def is_held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training leaves out, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on six sevenths of the documents and score all of them."""
    docs = read_documents(spark, folder).select("doc_id", "text", is_held_out(7, 2).alias("held_out"))
    model = train(docs.where("NOT held_out"))
    return score(docs, model, "held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"), "score",
    )
