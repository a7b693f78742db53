"""Constraint checks that return their violations as DataFrames.

Parquet tables cannot enforce keys, references or checks, so each rule is a Spark job
over the data: key counts are grouped aggregations (partial aggregation collapses a hot
key before the shuffle), references are anti joins of distinct child values against
parent keys, and value rules are filters. The loader runs the same rules row by row to
decide whether a batch may be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, SCORE_RANGE, TEXT_LIMITS, text_columns
from marketlens.sources.conform import conversion_failures


def key_text(df: DataFrame, keys: tuple[str, ...] | list[str]) -> Column:
    """Key parts as text joined by ``|`` (integers in plain digits); NULL if any part is NULL."""
    parts = [F.col(k).cast("string") for k in keys]
    return F.concat_ws("|", *parts) if len(parts) > 1 else parts[0]


def _any_null(keys) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def check_primary_key(df: DataFrame, keys: tuple[str, ...] | list[str], table_name: str = "") -> DataFrame:
    """Key values held by two or more rows, and one row for rows with a NULL key part.

    Columns ``table_name, key_value, copies``. Comparison is exact. The table is grouped
    once by its key (partial aggregation collapses a hot key before the shuffle); only the
    violating groups go on to a second, small aggregation that folds every NULL-key group
    into the single NULL row.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    null_key = _any_null(keys)
    violations = counted.where(null_key | (F.col("copies") > 1)).select(
        F.when(null_key, F.lit(None).cast("string")).otherwise(key_text(counted, keys)).alias("key_value"),
        "copies",
    )
    return violations.groupBy("key_value").agg(F.sum("copies").alias("copies")).select(
        F.lit(table_name).alias("table_name"), "key_value", F.col("copies").cast("long").alias("copies")
    )


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`check_primary_key` over every keyed table present in ``tables``."""
    found = [
        check_primary_key(tables[name], keys, name) for name, keys in PRIMARY_KEYS.items() if name in tables
    ]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, label: str = ""
) -> DataFrame:
    """Distinct non-NULL child values with no parent row: ``child, value, rows``.

    The child is counted per value first (one partial row per value and task), then anti
    joined against the parent's distinct keys; both sides of the join are de-duplicated.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(parents, "value", "left_anti").select(
        F.lit(label).alias("child"), F.col("value").cast("string").alias("value"), "rows"
    )


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`check_foreign_key` over every declared reference between ``tables``."""
    found = [
        check_foreign_key(tables[c], cc, tables[p], pc, f"{c}.{cc}")
        for c, cc, p, pc in FOREIGN_KEYS
        if c in tables and p in tables
    ]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def check_not_null(df: DataFrame, id_column: str, columns: list[str], table_name: str = "") -> DataFrame:
    """One row per row and required column that is NULL: ``table_name, row_id, column_name``.

    An empty or blank string is a value.
    """
    found = None
    for c in columns:
        part = df.where(F.col(c).isNull()).select(
            F.lit(table_name).alias("table_name"),
            F.col(id_column).cast("string").alias("row_id"),
            F.lit(c).alias("column_name"),
        )
        found = part if found is None else found.unionByName(part)
    return found


def not_null_violations(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers without ``customer_unique_id`` and orders without ``order_status``."""
    return check_not_null(customers, "customer_id", ["customer_unique_id"], "customers").unionByName(
        check_not_null(orders, "order_id", ["order_status"], "shop_orders")
    )


def check_range(df: DataFrame, column: str = "score", low: int = SCORE_RANGE[0], high: int = SCORE_RANGE[1]) -> DataFrame:
    """Rows whose value lies outside ``[low, high]``; NULL passes."""
    return df.where(~F.col(column).between(low, high))


def score_range_violations(reviews: DataFrame, low: int = SCORE_RANGE[0], high: int = SCORE_RANGE[1]) -> DataFrame:
    """Reviews scored outside ``[low, high]``: ``review_id, order_id, score``."""
    return check_range(reviews, "score", low, high).select("review_id", "order_id", "score")


def check_text_lengths(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Values longer than their column's limit: ``table_name, column_name, value, length``.

    Lengths are in Unicode code points (a decomposed accent counts twice); trailing spaces
    count. The table is scanned once: its limited columns are unpivoted to rows and one
    filter compares each value with its column's limit.
    """
    columns = columns if columns is not None else [c for c in df.columns if c in TEXT_LIMITS]
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, value string, length int")
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.lit(TEXT_LIMITS[c]).alias("limit"),
                )
                for c in columns
            ]
        )
    ).alias("cell")
    unpivoted = df.where(
        _any_long(columns)
    ).select(cells)
    return unpivoted.select(
        F.lit(table_name).alias("table_name"),
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.value").alias("value"),
        F.char_length("cell.value").alias("length"),
        F.col("cell.limit").alias("limit"),
    ).where(F.col("length") > F.col("limit")).drop("limit")


def _any_long(columns: list[str]) -> Column:
    """True when any of ``columns`` exceeds its limit; prunes rows before the unpivot."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.char_length(F.col(c)) > F.lit(TEXT_LIMITS[c]))
    return cond


def text_length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`check_text_lengths` over every table in ``tables``."""
    found = [check_text_lengths(df, name, text_columns(name)) for name, df in tables.items()]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def check_types(raw: DataFrame, table: str) -> DataFrame:
    """Type problems of an all-text extract of ``table``: ``column_name, value, rows, problem``.

    ``problem`` is ``unconvertible`` for a value that does not convert to its declared
    type (unparseable, impossible date, numeric overflow) and ``too_long`` for text over
    its declared limit. Each distinct value is one row with its count.
    """
    failures = conversion_failures(raw, SCHEMAS[table], table).select(
        "column_name", "value", "rows", F.lit("unconvertible").alias("problem")
    )
    limited = [c for c in text_columns(table) if c in raw.columns]
    long_text = (
        check_text_lengths(raw, table, limited)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "value", "rows", F.lit("too_long").alias("problem"))
    )
    return failures.unionByName(long_text)
