"""Read the marketplace tables from a folder of Parquet files with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan because the frame is a
    plain relation; callers select and filter on it lazily.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Scan several tables at once, in the order named."""
    return [read_table(spark, folder, name) for name in names]


def stream_path(folder: str, name: str) -> str:
    """A path pattern a file stream can watch for ``<folder>/<name>.parquet``.

    File streams need a folder or glob, not a single file; the one-character class keeps
    the match exact whether the table is one file or a folder of part files.
    """
    base = table_path(folder, name)
    return f"{base[:-1]}[{base[-1]}]"
