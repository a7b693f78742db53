"""Tell toxic text by how well it compresses with a dictionary of toxic text.

Two zstandard dictionaries are made from labelled documents: one of ordinary words, and one that
adds the words typical of toxic documents. A window of text that becomes shorter with the second
than with the first resembles toxic text, also where a word is only a variation of one seen.

- Words are typical when toxic documents use them in many different surroundings, at a far higher
  rate than ordinary ones. Counting surroundings instead of uses makes copies count once.
- Ordinary words known from training tell nothing, so windows are built from the other words.
- Dictionaries hold raw text: without entropy tables of their own, lengths differ by matches only.
- A part of the labelled documents is kept out of the dictionaries to calibrate the score.

Training reads at most ``LABELLED_ROWS`` labelled documents; scoring covers every document whole.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.documents import id_and_text, read_documents, small_batches
from marketlens.llm.hashing import LOWER, flat_text, mix, span_hashes, word_spans
from marketlens.llm.language_model import is_held_out

LABELLED_ROWS = 12_000
WINDOW = 4
STEP = 2
KNOWN_WORDS = 1 << 18
DICTIONARY_BYTES = 16_384
MIN_SURROUNDINGS = 8
RATE_RATIO = 10

#: Everything in ASCII but letters and digits ends a word.
_NO_WORD = np.ones(256, dtype=bool)
_NO_WORD[48:58] = _NO_WORD[65:91] = _NO_WORD[97:123] = _NO_WORD[128:] = False


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flat_text(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, _NO_WORD)
    return data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _surroundings(texts: pa.Array) -> dict[int, tuple[int, bytes]]:
    """For each word's hash, in how many different surroundings it occurs, and the word."""
    data, starts, ends, hashes, bounds = _words(texts)
    around = np.zeros(len(hashes) + 2, dtype=np.uint64)
    around[1:-1] = hashes
    before, after = around[:-2].copy(), around[2:].copy()
    inner = bounds[:-1][np.diff(bounds) > 0]
    before[inner] = 0
    after[inner[1:] - 1] = 0
    _, different = np.unique(mix(mix(before + np.uint64(1)) + hashes) + mix(after), return_index=True)
    words, first, counts = np.unique(hashes[different], return_index=True, return_counts=True)
    raw, first = data.tobytes(), different[first]
    return {w: (n, raw[starts[i] : ends[i]]) for w, n, i in zip(words.tolist(), counts.tolist(), first.tolist(), strict=True)}


@dataclass
class ToxicityModel:
    """Both dictionaries, the hashes of known ordinary words, and the weights of the score."""

    ordinary: bytes
    toxic: bytes
    known: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list:
        import zstandard

        parameters = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, window_log=17, chain_log=15, hash_log=15, search_log=5, min_match=4,
            target_length=32, strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        made = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            made.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary))
        return made

    def features(self, texts: pa.Array, compressors: list) -> np.ndarray:
        """Three numbers for each row: a constant, the largest saving of a window, and the savings of all windows."""
        data, starts, ends, hashes, bounds = _words(texts)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        telling = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        rows = np.searchsorted(telling, bounds)
        raw, (ordinary, toxic) = data.tobytes(), compressors
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        for row, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            if a == b:
                continue
            words = [raw[i:j] for i, j in zip(starts[telling[a:b]].tolist(), ends[telling[a:b]].tolist(), strict=True)]
            words += (words * WINDOW)[: max(WINDOW - len(words), 0) + (len(words) % STEP)]  # fill the last window
            savings = []
            for i in range(0, len(words) - WINDOW + 1, STEP):
                window = b" %b " % b" ".join(words[i : i + WINDOW])
                savings.append(len(ordinary.compress(window)) - len(toxic.compress(window)))
            clear = [s for s in savings if s > 1]
            out[row, 1:] = max(clear, default=0), np.log1p(sum(clear))
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-features @ self.weights))


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a light penalty, by Newton's method."""
    weights, penalty = np.zeros(features.shape[1]), np.diag([0.01, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (p - toxic) + penalty @ weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the ``text`` of at most ``rows`` documents that ``labels`` marks as ``toxic`` (1) or not (0).

    They are chosen by a hash of their id, before any text is read. Rows without a label or id are left out,
    and of rows that repeat an id one is used. Without toxic examples, or with empty tables, every document
    scores below 0.5.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    order = F.xxhash64("doc_id").alias("order")
    present = id_and_text(docs).select("doc_id").distinct().join(marked, "doc_id").select("doc_id", "toxic", order)
    chosen = present.orderBy("order", "doc_id").limit(rows)  # so few that every task can have them
    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic", "order").agg(F.min("text").alias("text")).select("text", "toxic", "order")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            model = _learn(pa.Table.from_batches(batches).sort_by([("order", "ascending"), ("text", "ascending")]))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # One task learns from the bounded sample; only the model comes to the driver.
    models = sample.repartition(1).mapInArrow(learn, "model binary").collect()
    if not models:
        return ToxicityModel(b" " * 64, b" " * 64, np.zeros(0, np.uint64), np.array([-5.0, 0.0, 0.0]))
    return pickle.loads(models[0].model)


def _learn(table: pa.Table) -> ToxicityModel:
    """Dictionaries from two thirds of the labelled texts, and the weights of the score from the rest."""
    texts, toxic = table.column("text").cast(pa.large_string()).combine_chunks(), table.column("toxic").to_numpy()
    calibrate = np.arange(len(toxic)) % 3 == 0
    bad, good = (_surroundings(texts.filter(pa.array(~calibrate & (toxic == label)))) for label in (1, 0))
    bad_total, good_total = sum(n for n, _ in bad.values()), sum(n for n, _ in good.values())
    typical = {
        h for h, (n, word) in bad.items()
        if n >= MIN_SURROUNDINGS and len(word) > 3 and n * good_total > RATE_RATIO * bad_total * (1 + good.get(h, (0,))[0])
    }
    ordinary = sorted(((n, word) for h, (n, word) in good.items() if h not in typical))
    known = sorted((n, h) for h, (n, _) in good.items() if n > 1 and h not in typical)[-KNOWN_WORDS:]
    base = b" ".join(word for _, word in ordinary)[-DICTIONARY_BYTES:]
    extra = b" ".join(word for _, word in sorted(bad[h] for h in typical))[-DICTIONARY_BYTES:]
    model = ToxicityModel(
        b" " * len(extra) + b" %b " % base, b"%b %b " % (extra, base), np.array(sorted(h for _, h in known), np.uint64), np.zeros(3)
    )
    chosen = pa.array(calibrate)
    model.weights = _fit(model.features(texts.filter(chosen), model.compressors()), toxic[calibrate])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1: the higher, the likelier the text is toxic.

    NULL and empty texts have the score of a text without any evidence. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    names = docs.columns

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        compressors = model.compressors()
        for batch in small_batches(batches, 4 << 20):
            scores = model.score(model.features(batch.column("text"), compressors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "toxicity"])

    return docs.mapInArrow(rate, docs.withColumn("toxicity", F.lit(0.0)).schema)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, toxic`` of the ``labels`` table of a folder."""
    return spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from four fifths of the labelled documents and score all documents."""
    docs = read_documents(spark, folder)
    model = train(docs.where(~is_held_out(5, 0)), read_labels(spark, folder))
    return score_toxicity(id_and_text(docs), model).select(
        "doc_id", is_held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
