"""Raw CSV extracts: read them as text, clean the header, rename and type the columns.

Extracts carry a header line, quote text fields, double a quote inside text, and leave a
NULL as an empty unquoted field. Free-text comments hold commas, quotes and CR LF line
breaks, so records may span lines; such files are read whole by one task each
(``multiLine``), and parallelism comes from the number of files. Turn ``multi_line`` off
for extracts without free text so large files split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.schema import CSV_HEADERS, SCHEMAS
from marketlens.sources.conform import conform_types

# Stand-in the parser gives a quoted empty field, so that "" stays an empty string while
# an unquoted empty field becomes NULL.
_EMPTY_MARK = "\u0001"


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """All-text rows of the CSV files at ``path`` (file, folder or glob) with a header line."""
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _clean_name(name: str) -> str:
    stripped = name.strip().lstrip("\ufeff").strip()
    if len(stripped) >= 2 and stripped[0] == stripped[-1] == '"':
        stripped = stripped[1:-1].replace('""', '"').strip()
    return stripped


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip spaces, a byte-order mark and enclosing quotes from column names; values untouched."""
    return df.toDF(*[_clean_name(c) for c in df.columns])


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the parser's stand-in for a quoted empty field back into an empty string."""
    return df.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename extract headers to column names; unmapped columns pass through."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def read_extract(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """A typed table from its CSV extract: scan, clean headers, rename, conform by name.

    Columns are matched by name, so their order in the file does not matter. Text columns
    keep their text exactly (``NA`` stays text, spaces stay); see
    ``marketlens.sources.conform`` for the typed columns.
    """
    raw = restore_empty_strings(trim_headers(csv_scan(spark, path, multi_line)))
    return conform_types(rename_columns(raw, CSV_HEADERS.get(table, {})), SCHEMAS[table])


def write_extract(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS", split_by: str | None = None) -> None:
    """Write ``df`` as CSV extract files: header, quoted text, doubled quotes, NULL as empty.

    Spark's writer quotes a field only when needed; readers of this module accept both. With ``split_by``,
    each value of that column gets an extract of its own, in the folder ``path/<split_by>=<value>``.
    """
    (
        df.write.partitionBy(*[split_by] if split_by else [])
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("lineSep", "\n")
        .csv(path)
    )
