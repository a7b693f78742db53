"""Align the tokens of two tokenizers over the same bytes, and count which ids stand for each other.

Both token sequences of a text cover the same bytes. Places where a token ends in both cut them
into groups. Most groups are one token on each side with the same bytes. For those, a table made
once from the two vocabularies gives the second id from the first, so they are counted in a vector
as long as the first vocabulary, whatever the number of texts. Only the other groups are counted as
pairs of ids, and only those pairs are shuffled.

A link joins the two tokens that end at the same byte. Counts of links over all texts tell how to
carry embeddings, probabilities or vocabularies over from one tokenizer to the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.chunks import text_encoder
from marketlens.llm.documents import id_and_text, read_documents, small_batches
from marketlens.llm.hashing import flat_text
from marketlens.llm.sentencepiece_spans import span_encoder
from marketlens.session import work_dir

STORED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"
)


class TokenBytes:
    """The bytes of every token of a vocabulary, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, end to end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def byte_level_tokens(path: str) -> TokenBytes:
    """Token bytes of a byte-level ``tokenizers`` file.

    Its entries write visible Latin-1 bytes as their own character, and the others, in order, as the
    characters from U+0100 on.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return TokenBytes([bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else b"" for e in entries])


def piece_tokens(path: str) -> TokenBytes:
    """Token bytes of a sentencepiece model; control pieces have none."""
    processor = span_encoder(path).processor

    def piece(i: int) -> bytes:
        text = processor.id_to_piece(i)
        if processor.is_byte(i):
            return bytes([int(text[3:5], 16)])
        return b"" if processor.is_control(i) or processor.is_unknown(i) else text.replace("▁", " ").encode()

    return TokenBytes([piece(i) for i in range(processor.vocab_size())])


def same_bytes(a: TokenBytes, b: TokenBytes) -> np.ndarray:
    """For each id of ``a``, the id of ``b`` with the same bytes, or -1; the last one, where several have them."""
    known = {t: i for i, t in enumerate(b.tokens) if t}
    return np.array([known.get(t, -1) for t in a.tokens], dtype=np.int64)


class DecimalLists:
    """Writes ids as decimal text with a given mark after each, for whole batches."""

    def __init__(self, size: int):
        width = len(str(size))
        digits = np.arange(size).astype(f"S{width}")
        self.chars = np.zeros((size, width + 1), dtype=np.uint8)
        self.chars[:, :width] = digits.view(np.uint8).reshape(size, width)
        self.lengths = np.char.str_len(digits).astype(np.int64)

    def write(self, ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text, and where each id's part ends."""
        chars, lengths = self.chars[ids], self.lengths[ids]
        chars[np.arange(len(ids)), lengths] = marks
        return chars[np.arange(chars.shape[1]) <= lengths[:, None]].tobytes(), np.cumsum(lengths + 1)


@dataclass
class Groups:
    """Tokens of both sides, and how many tokens of each side a group takes."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    last_a: np.ndarray  # index of each group's last token
    last_b: np.ndarray


class Aligner:
    """Aligns batches of text; a worker keeps it from task to task."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.encoder_a, self.encoder_b = text_encoder(byte_level_file, special=False), span_encoder(piece_file)
        self.a, self.b = byte_level_tokens(byte_level_file), piece_tokens(piece_file)
        self.same = same_bytes(self.a, self.b)
        self.lists = DecimalLists(max(len(self.a.tokens), len(self.b.tokens)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and row bounds of both sides; a row whose tokens don't join to its text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        space = pc.if_else(pc.greater(pc.binary_length(texts), 0), " ", "").cast(pa.large_string())
        spaced = pc.binary_join_element_wise(space, texts, pa.scalar("", pa.large_string()))
        ids_a, bounds_a = self.encoder_a.encode(spaced)
        ids_b, _, _, bounds_b = self.encoder_b.encode(texts)
        data, offsets = flat_text(spaced)
        joined_a, joined_b = self.a.joined(ids_a), self.b.joined(ids_b)
        if np.array_equal(joined_a, data) and np.array_equal(joined_b, data):
            return ids_a, bounds_a, ids_b, bounds_b
        good = np.ones(len(texts), dtype=bool)
        for sizes, ids, bounds, joined in ((self.a.sizes, ids_a, bounds_a, joined_a), (self.b.sizes, ids_b, bounds_b, joined_b)):
            at = np.concatenate([[0], np.cumsum(sizes[ids])])[bounds]
            for row in np.flatnonzero(good):
                good[row] = np.array_equal(joined[at[row] : at[row + 1]], data[offsets[row] : offsets[row + 1]])
        out = []
        for ids, bounds in ((ids_a, bounds_a), (ids_b, bounds_b)):
            counts = np.diff(bounds)
            out += [ids[np.repeat(good, counts)], np.concatenate([[0], np.cumsum(counts * good)])]
        return tuple(out)

    def group(self, ids_a: np.ndarray, ids_b: np.ndarray) -> Groups:
        """Cut both sequences where a token ends in both."""
        ends_a, ends_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        return Groups(ids_a, ids_b, np.searchsorted(ends_a, common), np.searchsorted(ends_b, common))

    def text(self, g: Groups) -> tuple[bytes, np.ndarray]:
        """``a1,a2|b1;a3|b2,b3;`` for all groups, and where the text of each group ends."""
        marks_a, marks_b = np.full(len(g.ids_a), ord(","), np.uint8), np.full(len(g.ids_b), ord(","), np.uint8)
        marks_a[g.last_a], marks_b[g.last_b] = ord("|"), ord(";")
        sizes_a, sizes_b = np.diff(g.last_a, prepend=-1), np.diff(g.last_b, prepend=-1)
        order_a = np.arange(len(g.ids_a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
        order_b = np.arange(len(g.ids_b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
        ids, marks = np.empty(len(order_a) + len(order_b), np.int64), np.empty(len(order_a) + len(order_b), np.uint8)
        ids[order_a], ids[order_b], marks[order_a], marks[order_b] = g.ids_a, g.ids_b, marks_a, marks_b
        text, ends = self.lists.write(ids, marks)
        return text, ends[order_b[g.last_b]]


def _counted(rows: np.ndarray, values: np.ndarray, n_rows: int, size: int) -> list[pa.Array]:
    """Each row's distinct values and how often it has them, as two list arrays."""
    keys, times = np.unique(rows * size + values, return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(n_rows + 1) * size), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (keys % size, times.astype(np.int32))]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*files: str) -> Aligner:
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document with its groups in short; stored in the shared folder, as several counts read it.

    ``same`` and ``same_times`` hold ids of the first tokenizer that stand alone against an id with the
    same bytes. ``pairs`` and ``pair_times`` hold the links of all other groups, as first id times the
    second vocabulary's size plus second id. A text that is NULL or empty, or that a tokenizer changes,
    has no tokens. Repeated rows count each time, and an empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        size_a, size_b = len(aligner.a.tokens), len(aligner.b.tokens)
        for batch in small_batches(batches, 1 << 20):
            ids_a, bounds_a, ids_b, bounds_b = aligner.encode(batch.column("text"))
            g = aligner.group(ids_a, ids_b)
            text, ends = aligner.text(g)
            n = batch.num_rows
            first_group = np.searchsorted(g.last_a, bounds_a)  # of each row, with the end
            cuts = np.concatenate([[0], ends])[first_group]
            hashes = [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            link_a, link_b = ids_a[g.last_a].astype(np.int64), ids_b[g.last_b].astype(np.int64)
            alone = (np.diff(g.last_a, prepend=-1) == 1) & (np.diff(g.last_b, prepend=-1) == 1)
            alone &= aligner.same[link_a] == link_b
            rows = np.repeat(np.arange(n), np.diff(first_group))
            same = _counted(rows[alone], link_a[alone], n, size_a)
            pairs = _counted(rows[~alone], (link_a * size_b + link_b)[~alone], n, size_a * size_b)
            counts = [pa.array(np.diff(x), pa.int64()) for x in (bounds_a, bounds_b, first_group)]
            columns = [batch.column("row"), batch.column("doc_id"), *counts, pa.array(hashes, pa.string()), same[0].cast(pa.list_(pa.int32())), same[1], *pairs]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in STORED.split(", ")])

    folder = work_dir(docs.sparkSession, "aligned-tokens")
    numbered = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    numbered.mapInArrow(align, STORED).write.parquet(folder)
    return docs.sparkSession.read.schema(STORED).parquet(folder)


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """The column ``n`` of ``rows`` by ``id``, of which there are ``size`` at most."""
    table, out = rows.toArrow(), np.zeros(size, dtype=np.int64)
    out[table["id"].to_numpy()] = table["n"].to_numpy()
    return out


def same_byte_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each of the ``size`` ids of the first tokenizer stands alone against the same bytes.

    Each task adds its texts up in one vector and sends its ids with their sums, so what is shuffled and
    collected is bounded by the vocabulary.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("same", "same_times"))
            np.add.at(total, ids, times)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    summed = aligned.select("same", "same_times").mapInArrow(add_up, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return _vector(summed, size)


def link_counts(aligned: DataFrame, byte_level_file: str, piece_file: str) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Links of all documents together.

    Returns the counts of same-bytes ids, whether each is its partner's most frequent one, and the
    table ``pair, n, best`` of all other pairs. Tokens of a pair that isn't alone differ in length, so
    no pair is counted in both places.
    """
    spark, aligner = aligned.sparkSession, _aligner(byte_level_file, piece_file)
    size_b = len(aligner.b.tokens)
    same_n = same_byte_counts(aligned, len(aligner.a.tokens))
    links = aligned.select(F.explode(F.arrays_zip("pairs", "pair_times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.pair_times").alias("n"))
    folder = work_dir(spark, "token-pairs")
    links.write.parquet(f"{folder}/counted")
    links = spark.read.schema("pair long, n long").parquet(f"{folder}/counted")
    top = _vector(links.groupBy((F.col("pair") % size_b).alias("id")).agg(F.max("n").alias("n")), size_b)
    used = np.flatnonzero(same_n)
    np.maximum.at(top, aligner.same[used], same_n[used])
    highest = spark.createDataFrame(pa.table({"b": np.arange(size_b), "top": top}))
    pairs = links.withColumn("b", F.col("pair") % size_b).join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    # Stored, so that the planner knows the size: documents' links are only shuffled to a table too large to send to them.
    pairs.write.parquet(f"{folder}/compared")
    return same_n, (same_n > 0) & (same_n == top[aligner.same]), spark.read.schema("pair long, n long, best boolean").parquet(f"{folder}/compared")


def score_alignments(aligned: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every document.

    ``n_best`` counts links that no other link of the same second id outnumbers in all documents;
    ``count_sum`` adds up how often the link of each group occurs in all documents.
    """
    same_n, same_best, pairs = link_counts(aligned, byte_level_file, piece_file)
    columns = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("same", "same_times"))
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("same")).to_numpy(zero_copy_only=False))])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[bounds]) for v in (times * same_best[ids], times * same_n[ids])]
            kept = [batch.column(c) for c in (*columns, "pairs", "pair_times")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums)], [*columns, "pairs", "pair_times", "best", "total"])

    schema = STORED.split(", same ")[0] + ", pairs array<long>, pair_times array<int>, best long, total long"
    looked_up = aligned.mapInArrow(look_up, schema)
    links = looked_up.select(*columns, "best", "total", F.explode_outer(F.arrays_zip("pairs", "pair_times")).alias("x"))
    links = links.select(*columns, F.col("best").alias("same_best"), "total", F.col("x.pairs").alias("pair"), F.col("x.pair_times").alias("times"))
    met = links.join(pairs, "pair", "left")
    per_document = met.groupBy(*columns, "same_best", "total").agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("pair_best"),
        F.coalesce(F.sum(F.col("times") * F.col("n")), F.lit(0)).alias("pair_total"),
    )
    return per_document.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("same_best") + F.col("pair_best")).alias("n_best"),
        (F.col("total") + F.col("pair_total")).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document line up."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return score_alignments(align_documents(read_documents(spark, folder), *files), *files)
