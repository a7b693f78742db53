"""Small made-up documents with the odd cases every text operator must stand."""

from __future__ import annotations

import os

import pytest

#: Invented texts; the credentials in them are made up.
TEXTS = [
    None, "", " \n ", "one", "Some words of text, twice. Some words of text, twice.", "a  b\n\n c \n", "x\t\n b", "é—.a 日本 x ×.÷",
    "Login user=bob key Ab3dEf6hIj9lMn2pQr5tUv8x done", "password: abcdefghijkl12 and AKIAABCDEFGHIJKLMN or 0123456789abcdef0123",
    "Ab3dEf6hIj9lMn2pQr5tUv8x alone", "Licensed under CC BY 4.0.\nAll rights reserved. all RIGHTS reserved", "<|endoftext|> it's </s>",
    " ".join(f"word{i % 977}" for i in range(20_000)),
]


@pytest.fixture(scope="session")
def documents(spark):
    """All texts, a repeated row, and columns whose names operators use themselves."""
    rows = [(i, t, "h", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, source string, row long, words string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
