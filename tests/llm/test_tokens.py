"""Token ids, files, sequences and pieces equal what the tokenizer libraries give for whole texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.chunks import text_encoder
from marketlens.llm.packing import pack_documents, piece_lengths
from marketlens.llm.sentencepiece_spans import SpanEncoder, _fields, decode_pieces, encode_pieces
from marketlens.llm.token_files import ChecksumError, TokenFileReader, read_token_files, write_token_files
from marketlens.session import work_dir
from tests.llm.conftest import TEXTS


def library_ids(path: str, end: int) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def test_token_files_round_trip(spark, documents, no_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    index = write_token_files(documents, path, work_dir(spark, "tokens"))
    rows = sorted(read_token_files(index).collect(), key=lambda r: r.start)
    expected = library_ids(path, 2)
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 4])
    start = 0
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert (r.start, ids) == (start, expected[r.doc_id])
        start += len(ids)
    assert read_token_files(write_token_files(no_documents, path, work_dir(spark, "tokens"))).count() == 0


def test_token_file_is_seekable_and_checked(spark, documents, tokenizer_dir):
    import zstandard

    index = write_token_files(documents, f"{tokenizer_dir}/byte_bpe_50k.json", work_dir(spark, "tokens"))
    path = index.first().file.removeprefix("file:")
    reader = TokenFileReader(path)
    assert reader.read(len(reader) - 1)[0] is not None
    with open(path, "rb") as file:
        whole = file.read()
    assert zstandard.ZstdDecompressor().stream_reader(whole, read_across_frames=True).read()
    reader.entries[0, 2] ^= 1  # a made-up damage
    with pytest.raises(ChecksumError):
        reader.read(0)


def test_packing_covers_every_id_once(documents, no_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    expected, pieces = library_ids(path, 1), {}
    rows = pack_documents(documents.dropDuplicates(["doc_id"]), path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    for doc_id, ids in enumerate(expected):
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids
        assert [r.length for r in own] == piece_lengths(len(ids))
    assert pack_documents(no_documents, path).count() == 0


def test_piece_lengths():
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]
    assert piece_lengths(1) == [1]


def test_pieces_equal_the_library_and_cover_the_source(documents, no_documents, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(documents, path)
    for r in encoded.collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text)
        assert r.ends[-1:] == ([len(text.encode())] if text else [])
        assert r.starts[1:] == r.ends[:-1]
    assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_pieces(no_documents, path).count() == 0


@pytest.mark.parametrize("flags", [b"\x20\x00", b"\x20\x01", b"\x18\x00\x20\x01"])
def test_compiled_character_map(tokenizer_dir, tmp_path, flags):
    """A model with a character map normalises as the library does; flags set added prefix and space removal."""
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

    rules = dict(_fields(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()))[3] + flags
    size, length = b"", len(rules)
    while length > 127:
        size, length = size + bytes([length & 127 | 128]), length >> 7
    path = tmp_path / "mapped.model"
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        path.write_bytes(file.read() + b"\x1a" + size + bytes([length]) + rules)
    library = SentencePieceProcessor(model_file=str(path))
    texts = ["  a  ﬁ  Ａ ½ x  ", "", "   ", "plain text", "é と"]
    ids, starts, ends, bounds = SpanEncoder(str(path)).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text)
        assert all(0 <= s <= e <= len(text.encode()) for s, e in zip(starts[a:b], ends[a:b], strict=True))


def test_checksum_is_of_little_endian_ids():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\1\0\0\0")


def test_texts_of_special_strings_equal_plain_library_calls(tokenizer_dir):
    """Random texts of spaces, marks, letters and the strings of special tokens; all made up."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    pick = random.Random(1)
    parts = ["▁", " ", "  ", "a", "Word", "é", "\n", ".", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</s>", "<|", "12"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(9))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, bounds = text_encoder(f"{tokenizer_dir}/{name}").encode(pa.array(texts))
        library = Tokenizer.from_file(f"{tokenizer_dir}/{name}").encode_batch(texts, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [e.ids for e in library]
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    ids, starts, ends, bounds = SpanEncoder(path).encode(pa.array(texts))
    library = SentencePieceProcessor(model_file=path)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == library.encode(text)
        assert starts[a + 1 : b].tolist() == ends[a : b - 1].tolist() if b > a else not text
        assert b == a or ends[b - 1] == len(text.encode())
