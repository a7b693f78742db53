"""Pack documents into training sequences by cutting them into power-of-two lengths.

A document of n tokens is cut, largest piece first, into the powers of two that make up n, with
as many pieces of the maximal length as fit. Each piece is a sequence of its own, so no sequence
holds text of two documents, none needs padding, and batches are built from sequences of equal
length. Their numbers start with the length's exponent: sorting by ``sequence_id`` groups equal
lengths.

No row is shuffled: the pieces of a document come from the task that read it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.chunks import text_encoder
from marketlens.llm.documents import id_and_text, read_documents, small_batches

SEQUENCE_TOKENS = 2048
END_ID = 1

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(n_tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The lengths a document of ``n_tokens`` is cut into: powers of two, descending, at most ``longest``."""
    full, rest = divmod(n_tokens, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``longest`` must be a power of two. ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers; ``start`` counts the document's ids before it; ``offset`` is always 0. An
    empty or NULL text is its end id alone. Repeated rows are packed as often as they occur, and
    an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in small_batches(batches, 1 << 20):
            ids, bounds = encoder.encode(batch.column("text"))
            ids = ids.astype("<u4")
            rows = []
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                tokens = np.append(ids[first:last], np.array(end_id, dtype="<u4")).tobytes()
                at, total = 0, len(tokens) // 4
                for length in piece_lengths(total, longest):
                    rows.append((doc_id, at, length, tokens[4 * at : 4 * (at + length)], total))
                    at += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])

    bucket = F.round(F.log2(F.col("length"))).cast("long")
    return id_and_text(docs).mapInArrow(cut, _PIECES).select(
        "*",
        (F.shiftleft(bucket, 58) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of up to 2,048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, folder), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
