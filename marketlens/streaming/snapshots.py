"""Per-batch snapshot tables written from ``foreachBatch``.

A micro-batch may be replayed after a failure with the same batch id. Each batch therefore
writes its output into its own ``batch_id=<n>`` partition with dynamic partition
overwrite: a replay replaces that partition with the same rows, so every batch's output
lands exactly once. A small file names the newest batch, so readers of the current result open
that one only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.streaming.pointer import pointer_path, read_pointer, write_pointer

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the snapshot of ``batch_id`` under ``path``, replacing any earlier try."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )
    write_pointer(df.sparkSession, pointer_path(path), {BATCH: int(batch_id)})


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch's rows under ``path`` with their ``batch_id``; empty if nothing was written.

    Read with the snapshot's declared schema, so a folder holding only empty batches reads
    as empty rather than failing schema inference.
    """
    return _read(spark, path, f"{schema}, {BATCH} long")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the newest batch under ``path``, without ``batch_id``; no older batch is listed.

    ``schema`` is the snapshot's DDL schema, used when nothing has been written yet.
    """
    newest = read_pointer(spark, pointer_path(path))
    if newest is None:
        return spark.createDataFrame([], schema)
    return _read(spark, f"{path}/{BATCH}={newest[BATCH]}", schema)
