"""Helpers every text operator shares: which columns are read, and Arrow batches as Python text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.session import work_dir

_IS_KEY = "unique_row_key"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, also where ids are NULL or repeat; and that column's name.

    The rows are stored with their keys, so keys stay the same however often they are read. Rows that
    :func:`number_rows` has numbered are returned as they are. Other columns named alike are left alone.
    """
    for field in docs.schema:
        if field.metadata.get(_IS_KEY):
            return docs, field.name
    keyed = number_rows(docs)
    return stored(keyed, work_dir(docs.sparkSession, "keyed")), keyed.columns[-1]


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row as last column. It must be written before it is used more than once."""
    return docs.select("*", F.monotonically_increasing_id().alias(free_name(docs, "row_key"), metadata={_IS_KEY: True}))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the name with underscores behind it if ``docs`` has such a column."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it from there. Shuffle files behind it are removed once it is written."""
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller got from ``work_dir`` in this run and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only ``doc_id``, ``text`` (NULL becomes empty) and the named columns.

    Other columns are pruned from the scan, so their names can't clash with an operator's own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, *more)


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of data, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
