"""Aligned tokens, their groups and their counts equal a token-by-token walk over library output."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from marketlens.llm.token_alignment import align_documents, byte_level_tokens, piece_tokens, same_bytes, score_alignments
from tests.llm.conftest import TEXTS

#: Texts that a tokenizer changes or that hold its special strings; all made up.
ODD = ["a ▁ b", "▁", "<s> x </s> <unk> <0x41>", "<|endoftext|>a", "\u0000\u0001 \x7f", "ﬁ ½ 𝒳 👩‍👩‍👧 é", "tab\tand\r\nline", "same words same words"]


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


def ends(ids, tokens):
    out, at = [], 0
    for i in ids:
        at += len(tokens.tokens[i])
        out.append(at)
    return out


def walk(texts: list[str | None], files) -> list[tuple]:
    """The expected columns after ``doc_id``, from one group after another."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    a, b = byte_level_tokens(files[0]), piece_tokens(files[1])
    found, links = [], Counter()
    for text in texts:
        ids_a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = second.encode(text) if text else []
        if any(b"".join(v.tokens[i] for i in ids) != (" " + text).encode() for v, ids in ((a, ids_a), (b, ids_b)) if text):
            ids_a, ids_b = [], []
        groups, at_a, at_b = [], 0, 0
        ends_a, ends_b = ends(ids_a, a), ends(ids_b, b)
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
            groups.append((ids_a[at_a:to_a], ids_b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        found.append((len(ids_a), len(ids_b), groups))
        links.update((x[-1], y[-1]) for x, y in groups)
    top = Counter()
    for (_, y), n in links.items():
        top[y] = max(top[y], n)
    rows = []
    for n_a, n_b, groups in found:
        own = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows.append((n_a, n_b, len(groups), len(own), sum(links[p] == top[p[1]] for p in own), sum(links[p] for p in own), digest))
    return rows


def test_alignment_equals_a_walk_over_tokens(spark, files):
    texts = [*TEXTS, *ODD, *TEXTS[4:6]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row long, same string")
    rows = sorted(tuple(r) for r in score_alignments(align_documents(docs, *files), *files).collect())
    assert rows == [(i, *r) for i, r in enumerate(walk(texts, files))]


def test_repeated_rows_count_each_time_and_empty_tables_give_no_rows(spark, documents, no_documents, files):
    rows = [tuple(r) for r in score_alignments(align_documents(documents, *files), *files).collect()]
    assert sorted(rows) == sorted((i, *r) for i, r in zip([*range(len(TEXTS)), 4], walk([*TEXTS, TEXTS[4]], files), strict=True))
    assert score_alignments(align_documents(no_documents, *files), *files).count() == 0


def test_identity_map_has_the_same_bytes(files):
    a, b = byte_level_tokens(files[0]), piece_tokens(files[1])
    same = same_bytes(a, b)
    assert (same >= 0).sum() > 10_000
    assert all(a.tokens[i] == b.tokens[j] for i, j in enumerate(same) if j >= 0)
