"""SentencePiece encoding that tells which bytes of the original text each piece covers.

Text is normalised first, as the model file says: its compiled character map (a double-array trie
followed by the replacement strings) replaces the longest prefix it knows, again and again. Each
normalised byte remembers the source byte it comes from. The pieces of the normalised text lie end
to end, so their lengths give their place there, and the recorded alignment gives their place in
the source.

Models whose map is empty and which keep all spaces need no per-character work: a whole batch is
aligned at once.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.chunks import BatchEncoder
from marketlens.llm.documents import id_and_text, read_documents, small_batches

_SPACE_MARK = "▁"
#: Pieces that would span one of the places where the batch encoder cuts.
_SPANS_CUT = re.compile(rf"[A-Za-zÀ-ɏ][\x00-@\[-`{{-\x7f]|[^{_SPACE_MARK}]{_SPACE_MARK}|\n")
#: Appended to a model, these override its normaliser: no map, no added prefix, spaces kept.
_AS_IS = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, message[at : at + size]
            at += size


class Normalizer:
    """The normaliser of a model: character map, added prefix space, and removal of extra spaces."""

    def __init__(self, model: bytes):
        spec: dict[int, int | bytes] = {}
        for number, value in _fields(model):
            if number == 3:
                spec.update(_fields(value))
        charsmap = spec.get(2, b"")
        self.prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        size = struct.unpack_from("<I", charsmap)[0] if charsmap else 0
        self.trie = np.frombuffer(charsmap, dtype="<u4", count=size // 4, offset=4).tolist() if size else []
        self.strings = charsmap[4 + size :]

    @property
    def keeps_text(self) -> bool:
        return not self.trie and not self.squeeze

    def unmark(self, text: str) -> tuple[bytes, np.ndarray]:
        """:meth:`normalize` for models that keep text: only the mark for a space is read as a space."""
        source = text.encode("utf-8")
        out, origin, at = bytearray(b" " if source and self.prefix else b""), [0] if source and self.prefix else [], 0
        for i, part in enumerate(source.split(_SPACE_MARK.encode())):
            if i:
                out += b" "
                origin.append(at)
                at += len(_SPACE_MARK.encode())
            out += part
            origin += range(at, at + len(part))
            at += len(part)
        return bytes(out), np.array([*origin, len(source)], dtype=np.int64)

    def longest_prefix(self, text: bytes, at: int) -> tuple[bytes, int]:
        """The replacement of the longest known prefix of ``text[at:]`` and its length, or else one character."""
        found = None
        if self.trie:
            node = self._child(0)
            for i in range(at, len(text)):
                node ^= text[i]
                unit = self.trie[node] if node < len(self.trie) else 0
                if unit & 0x800000FF != text[i]:
                    break
                node ^= self._child(unit, root=False)
                if unit >> 8 & 1:
                    found = self.trie[node] & 0x7FFFFFFF, i + 1 - at
        if found:
            start, length = found
            return self.strings[start : self.strings.index(b"\0", start)], length
        length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        return text[at : at + length], length

    def _child(self, unit: int, root: bool = True) -> int:
        """The offset from a node to its children."""
        unit = self.trie[0] if root else unit
        return unit >> 10 << ((unit & 0x200) >> 6)

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes the source byte it comes from, with the end."""
        source = text.encode("utf-8")
        out, origin = bytearray(), []
        at, after_space = 0, self.squeeze
        while at < len(source):
            piece, length = self.longest_prefix(source, at)
            if after_space:
                piece = piece.lstrip(b" ")
            if piece:
                if not out and self.prefix:
                    out += b" "
                    origin.append(at)
                out += piece
                origin += [at] * len(piece)
                after_space = self.squeeze and piece.endswith(b" ")
            at += length
        end = len(source)
        while self.squeeze and out.endswith(b" "):
            out.pop()
            end = origin.pop()
        return bytes(out), np.array([*origin, end], dtype=np.int64)


class SpanEncoder:
    """Ids and source spans of the pieces of whole texts, and text from ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = file.read()
        self.normalizer = Normalizer(model)
        self.processor = SentencePieceProcessor(model_proto=model)
        plain = SentencePieceProcessor(model_proto=model + _AS_IS)
        pieces = [plain.id_to_piece(i) for i in range(plain.vocab_size())]
        special = [plain.is_byte(i) or plain.is_control(i) or plain.is_unknown(i) for i in range(len(pieces))]
        # A byte piece covers one byte, and the mark for a space covers the space.
        self.sizes = np.array(
            [1 if s else len(p.replace(_SPACE_MARK, " ").encode()) for p, s in zip(pieces, special, strict=True)]
        )
        self.unknown = plain.unk_id()
        cuttable = not any(_SPANS_CUT.search(p) for p, s in zip(pieces, special, strict=True) if not s)

        def encode(texts: list[str]) -> list[np.ndarray]:
            return [np.array(ids, dtype=np.uint32) for ids in plain.encode(texts, num_threads=1)]

        self.batches = BatchEncoder(encode, lambda chunk: cuttable)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all rows end to end, the source bytes where each piece starts and ends, and the rows' bounds."""
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        marked = self.normalizer.keeps_text and pc.any(pc.match_substring(texts, _SPACE_MARK)).as_py()
        if self.normalizer.keeps_text and not marked:
            origins = None
            if self.normalizer.prefix:
                prefix = pc.if_else(pc.greater(pc.binary_length(texts), 0), " ", "").cast(pa.large_string())
                texts = pc.binary_join_element_wise(prefix, texts, pa.scalar("", pa.large_string()))
        else:
            normalize = self.normalizer.unmark if marked else self.normalizer.normalize
            normal, origins = zip(*map(normalize, texts.to_pylist()), strict=True)
            texts = pa.array([n.decode("utf-8", "replace") for n in normal], pa.large_string())
        ids, bounds = self.batches.encode(texts)
        if self.unknown >= 0 and (ids == self.unknown).any():
            raise ValueError("this model has no pieces for single bytes, so unknown text has no exact span")
        lengths = self.sizes[ids]
        ends = np.cumsum(lengths)
        per_row = np.diff(bounds)
        first = np.concatenate([[0], ends])[bounds[:-1]]
        ends -= np.repeat(first, per_row)
        starts = ends - lengths
        if origins is None:
            shift = int(self.normalizer.prefix)
            return ids, np.maximum(starts - shift, 0), np.minimum(ends - shift, np.repeat(sizes, per_row)), bounds
        for origin, a, b in zip(origins, bounds[:-1], bounds[1:], strict=True):
            starts[a:b], ends[a:b] = origin[starts[a:b]], origin[ends[a:b]]
        return ids, starts, ends, bounds


_encoders: dict[str, SpanEncoder] = {}


def span_encoder(path: str) -> SpanEncoder:
    """The worker's encoder for a model file; it keeps its table of chunks from task to task."""
    if path not in _encoders:
        _encoders[path] = SpanEncoder(path)
    return _encoders[path]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id, ids, starts, ends`` (arrays; byte offsets in the original text).

    Ids are exactly those of the sentencepiece library without begin and end ids. A NULL or empty
    text has empty arrays; repeated rows give repeated results; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(model_file)
        for batch in small_batches(batches, 1 << 20):
            *values, bounds = encoder.encode(batch.column("text"))
            offsets = pa.array(bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in values]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of each row's ``ids``: ``doc_id, n_tokens, ids_sha256, text``.

    ``ids_sha256`` is the hash of the decimal ids joined by commas.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = span_encoder(model_file).processor
        for batch in small_batches(batches, 4 << 20):
            ids = batch.column("ids").to_pylist()
            hashes = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids]
            texts = [processor.decode(x) if x else "" for x in ids]
            columns = [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(hashes), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "text"])

    columns = "doc_id long, n_tokens long, ids_sha256 string, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decode, columns)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces, decode it again, and give the hashes of ids and decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_documents(spark, folder), model), model)
    return decoded.selectExpr("doc_id", "n_tokens", "ids_sha256", "sha2(text, 256) AS decoded_sha256")
