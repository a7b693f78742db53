"""Store token ids of documents in files whose documents can be read one by one.

A file is a series of independent zstandard frames, one for each document, and ends with the seek
table of the zstandard seekable format: a skippable frame that lists every frame's compressed
size, decompressed size and checksum (the low 32 bits of its XXH64). Any zstandard tool can
decompress such a file; a reader that knows the table fetches only the frames it wants and checks
them. A frame holds a header (document id, whether there is one, bytes per id) and then the ids.

Documents are range-partitioned and sorted by id, so files and the documents in them are in
ascending order. Tasks write under names of their own; the index, which is written last, lists the
files that count. A repeated task therefore leaves at most an unlisted file behind.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlens.llm.chunks import text_encoder
from marketlens.llm.documents import id_and_text, read_documents, small_batches
from marketlens.session import work_dir

END_ID = 2

_HEADER = struct.Struct("<q?B")  # document id, whether it has one, bytes per id
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # frames, descriptor (bit 7: with checksums), magic number
_INDEX = "file string, documents long, tokens long, first_doc_id long"


class ChecksumError(ValueError):
    """A frame doesn't match its checksum in the seek table."""


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The skippable frame that ends a seekable file."""
    body = b"".join(_ENTRY.pack(*e) for e in entries) + _FOOTER.pack(len(entries), 0x80, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frame_content(doc_id: int | None, ids: np.ndarray) -> bytes:
    """What a document's frame holds before compression."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return _HEADER.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes()


class TokenFileReader:
    """Reads single documents of one file. ``entries`` holds the seek table."""

    def __init__(self, path: str):
        import zstandard

        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        self.decompressor = zstandard.ZstdDecompressor()
        size = self.file.size()
        count, _, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} does not end with a seek table")
        table = self.file.read_at(count * _ENTRY.size, size - _FOOTER.size - count * _ENTRY.size)
        self.entries = np.frombuffer(table, dtype="<u4").reshape(count, 3).astype(np.int64)
        self.starts = np.cumsum(self.entries[:, 0]) - self.entries[:, 0]

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, index: int) -> tuple[int | None, np.ndarray]:
        """The document id and the token ids (unsigned 32-bit) of the document at ``index``."""
        import xxhash

        packed, size, checksum = self.entries[index].tolist()
        frame = self.file.read_at(packed, int(self.starts[index]))
        content = self.decompressor.decompress(frame, max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ChecksumError(f"document {index} is damaged")
        doc_id, known, width = _HEADER.unpack_from(content)
        return doc_id if known else None, np.frombuffer(content, dtype=f"<u{width}", offset=_HEADER.size).astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every document, add ``end_id`` to each, and write the files and their index below ``folder``.

    Returns the index: ``file, documents, tokens, first_doc_id``, one row for each file. An empty or
    NULL text is its end id alone; a NULL ``doc_id`` comes first and stays NULL; repeated rows are
    written as often as they occur; an empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        encoder, compressor = text_encoder(tokenizer_file), zstandard.ZstdCompressor(level=1)
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        out, entries, tokens, first = None, [], 0, None
        for batch in small_batches(batches, 4 << 20):
            if out is None:
                system, path = fs.FileSystem.from_uri(name)
                system.create_dir(os.path.dirname(path), recursive=True)
                out, first = system.open_output_stream(path, compression=None), batch.column("doc_id")[0].as_py()
            ids, bounds = encoder.encode(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = np.append(ids[a:b], np.uint32(end_id))
                content = frame_content(doc_id, own)
                frame = compressor.compress(content)
                out.write(frame)
                entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
                tokens += len(own)
        if out is not None:
            out.write(seek_table(entries))
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "documents": [len(entries)], "tokens": [tokens], "first_doc_id": [first]},
                schema=pa.schema([("file", "string"), ("documents", "int64"), ("tokens", "int64"), ("first_doc_id", "int64")]),
            )

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Every document of the files in ``index``: ``doc_id, start, ids``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids of all documents
    before this one. Only the index, one row for each file, is summed in a single task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                reader, rows, size = TokenFileReader(file), [], 0
                for i in range(len(reader)):
                    doc_id, ids = reader.read(i)
                    rows.append((doc_id, start, ids.tobytes()))
                    start, size = start + len(ids), size + ids.nbytes
                    if size > 4 << 20 or i == len(reader) - 1:
                        columns = zip(*rows, strict=True)
                        kinds = (pa.int64(), pa.int64(), pa.binary())
                        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "ids"])
                        rows, size = [], 0

    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files, read them back, and give length and checksum of each."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_files(read_documents(spark, folder), tokenizer, work_dir(spark, "token-files"))
    return read_token_files(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
