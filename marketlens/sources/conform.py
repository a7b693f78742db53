"""Convert all-text extracts to the declared column types and report what fails.

Rules, by declared type:

- Text columns keep their text exactly; only a missing field is NULL (``NA`` is text).
- Other columns treat the missing-value tokens below as NULL, after trimming spaces.
- Integers parse through a decimal, so ``40.0`` is 40 while ``40.5`` fails.
- Decimals round half away from zero to their scale (``1.005`` is 1.01) and fail on
  overflow; timestamps fail on impossible dates such as 30 February.

Every conversion is a ``try_cast``: a bad value becomes NULL instead of failing the job,
and :func:`conversion_failures` lists the values that did so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Text that pandas' CSV reader treats as missing by default; non-text columns read these as NULL.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _present(text: Column) -> Column:
    """The trimmed text, or NULL when it is missing or a missing-value token."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin(*MISSING_TOKENS), trimmed)


def convert(text: Column, dtype: T.DataType) -> Column:
    """``text`` converted to ``dtype`` by the rules above; NULL when it cannot be."""
    if isinstance(dtype, T.StringType):
        return text
    value = _present(text)
    if isinstance(dtype, _INTEGRAL):
        wide = value.try_cast("decimal(38,10)")
        whole = wide == F.floor(wide)
        return F.when(whole, wide.try_cast(dtype))
    return value.try_cast(dtype)


def conform_types(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, matched by name in ``raw`` and converted; missing ones are NULL."""
    have = set(raw.columns)
    out = []
    for field in schema.fields:
        if field.name in have:
            out.append(convert(F.col(field.name).cast("string"), field.dataType).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*out)


def conversion_failures(raw: DataFrame, schema: T.StructType, table_name: str = "") -> DataFrame:
    """Values present in ``raw`` that do not convert: ``table_name, column_name, value, rows``.

    The extract is scanned once: rows with a failure are kept, their typed columns are
    unpivoted to (column, value) cells and grouped, so one bad value repeated a million
    times is one row with its count.
    """
    checked = [f for f in schema.fields if f.name in raw.columns and not isinstance(f.dataType, T.StringType)]
    if not checked:
        return raw.sparkSession.createDataFrame([], "table_name string, column_name string, value string, rows bigint")
    failed = {
        f.name: _present(F.col(f.name).cast("string")).isNotNull()
        & convert(F.col(f.name).cast("string"), f.dataType).isNull()
        for f in checked
    }
    any_failed = F.lit(False)
    for flag in failed.values():
        any_failed = any_failed | flag
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f.name).cast("string").alias("value"),
                    failed[f.name].alias("failed"),
                )
                for f in checked
            ]
        )
    ).alias("cell")
    return (
        raw.where(any_failed)
        .select(cells)
        .where(F.col("cell.failed"))
        .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows")
    )


def as_text(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Every column of ``df`` as text, timestamps in ``timestamp_format``: an all-text extract."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.date_format(F.col(f.name), timestamp_format).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)
