"""Words of a text as column expressions: runs of letters, digits and all beyond ASCII, A-Z in lower case."""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter kept.

    Text that is all ASCII takes the faster general function, which gives the same there.
    """
    general = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(general)


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none where it is NULL or has no letter or digit."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
