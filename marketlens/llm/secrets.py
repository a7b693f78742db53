"""Find credentials in text, also those whose parts only tell in company.

Three kinds are certain enough by themselves: values assigned to a name such as ``password``
(``assign``), cloud access key ids (``access``) and long hexadecimal strings (``hex``).

Others are weak: a mixed string of twenty or more characters may be a key or just an identifier.
It is reported (``linked``) only if a complementary part is near: an access key id, an assigned
user or client name, or the address of a service. Texts are scanned once. Weak candidates and
complementary parts then meet in an interval join. A part before a candidate is near if its end is
near the candidate's start, a part behind it if its start is near the candidate's end. These places
are put into stretches of ``REACH`` characters, those of parts also into the neighbouring one, so
candidates of any length are compared with all that is near, and with nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.documents import free_name, id_and_text, read_documents, small_batches, stored, with_row_key
from marketlens.session import work_dir

REACH = 200
KINDS = ("assign", "access", "hex", "linked")

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Candidates and complementary parts of the links.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
NAME = re.compile(r"""(?i:user(?:_?name)?|login|client_?id|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[^\s"']+""", re.ASCII)
ADDRESS = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+")
PARAMETER = re.compile(r"[?&][A-Za-z_][A-Za-z0-9_.-]*=")

_SPANS = "array<struct<start:long,kind:int,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the three certain kinds, in order; code points, ends exclusive."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def weak_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings that mix upper case, lower case and digits and don't overlap a certain span."""
    found = []
    for m in MIXED.finditer(text):
        word = m[0]
        mixed = any(map(str.isdigit, word)) and any(map(str.isupper, word)) and any(map(str.islower, word))
        if mixed and not any(start < m.end() and m.start() < end for start, _, end in certain):
            found.append((m.start(), 3, m.end()))
    return found


def complementary_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Access key ids, assigned user or client names, addresses of services and names of parameters in these."""
    found = [span for span in certain if span[1] == 1]
    if "=" in text or ":" in text:
        found += [(m.start(), 3, m.end()) for m in NAME.finditer(text)]
    if "://" in text:
        for m in ADDRESS.finditer(text):
            found.append((m.start(), 3, m.end()))
            found += [(m.start() + p.start(), 3, m.start() + p.end()) for p in PARAMETER.finditer(m[0])]
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``start, kind, end`` in that order.

    ``kind`` is an index into :data:`KINDS`. Positions are code points, ends exclusive. A NULL or
    empty text has no spans; repeated rows give repeated results; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns: tuple[list, list, list] = ([], [], [])
            for text in batch.column("text").to_pylist():
                certain = certain_spans(text)
                weak = weak_spans(text, certain)
                near = complementary_spans(text, certain) if weak else []
                for column, spans in zip(columns, (certain, weak, near), strict=True):
                    column.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            arrays = [batch.column("row"), batch.column("doc_id"), *(pa.array(c, _SPAN_TYPE) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "certain", "weak", "near"])

    rows = id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scanned = rows.mapInArrow(scan, f"row long, doc_id long, certain {_SPANS}, weak {_SPANS}, near {_SPANS}")
    scanned = stored(scanned, work_dir(docs.sparkSession, "secret-parts"))

    def places(side: str, *found: tuple[int, str, int]) -> DataFrame:
        """Each part of a side once for each edge that can be near, its place, and the stretch it is put into."""
        edges = [F.struct(F.lit(e).alias("edge"), F.col(f"part.{at}").alias("at"), (F.floor(F.col(f"part.{at}") / REACH) + k).alias("stretch")) for e, at, k in found]
        return scanned.select("row", F.explode(side).alias("part")).select("row", "part", F.explode(F.array(*edges)).alias("x")).select("row", "part", "x.*")

    weak = places("weak", (0, "start", 0), (1, "end", 0)).alias("w")
    near = places("near", (0, "end", 0), (0, "end", 1), (1, "start", 0), (1, "start", -1)).alias("n")
    same = (F.col("w.row") == F.col("n.row")) & (F.col("w.edge") == F.col("n.edge")) & (F.col("w.stretch") == F.col("n.stretch"))
    apart = F.when(F.col("w.edge") == 0, F.col("w.at") - F.col("n.at")).otherwise(F.col("n.at") - F.col("w.at"))
    linked = weak.join(near, same & apart.between(0, REACH), "left_semi").groupBy("row").agg(F.collect_set("part").alias("linked"))
    spans = F.array_sort(F.concat("certain", F.coalesce("linked", F.array().cast(_SPANS))))
    return scanned.select("row", "doc_id", "certain").join(linked, "row", "left").select("doc_id", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    Every row loses the secrets of its own text, whether its id is NULL, repeated or neither. NULL texts
    stay NULL, an empty table gives no rows, and columns of any other name are passed on. Only linked
    secrets are joined with the texts; the certain ones are found again as a text is rewritten.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, last = [], batch.num_columns - 1
            index = batch.schema.get_field_index("text")
            for text, linked in zip(batch.column(index).to_pylist(), batch.column(last).to_pylist(), strict=True):
                spans = [(s["start"], s["kind"], s["end"]) for s in linked] if linked else certain_spans(text or "")
                parts, at = [], 0
                for start, kind, end in spans:
                    if end > at:
                        if start >= at:
                            parts += [text[at:start], f"[{KINDS[kind]}]"]
                        at = end
                texts.append("".join([*parts, text[at:]]) if parts else text)
            yield batch.set_column(index, "text", pa.array(texts, pa.string())).remove_column(last)

    keyed, key = with_row_key(docs)
    spans = free_name(keyed, "spans")
    found = find_secrets(keyed.select(F.col(key).alias("doc_id"), "text")).where(F.exists("spans", lambda s: s.kind == 3))
    found = found.select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    return keyed.join(found, key, "left").select(*[f"`{c}`" for c in docs.columns], spans).mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a hash of their places, and all places."""
    found = find_secrets(read_documents(spark, folder))
    certain = F.filter("spans", lambda s: s.kind < 3)
    kinds = F.transform("spans", lambda s: s.kind)
    count = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in range(3)]
    count = [n.cast("long").alias(f"n_{KINDS[k]}") for k, n in enumerate(count)]
    return found.select("doc_id", *count, F.sha2(spans_text(certain), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
