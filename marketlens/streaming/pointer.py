"""A small file that names the newest published version, replaced as a whole.

Readers open one file of a fixed name, so they list no older versions, and what the file names was
complete before the file was written. It goes through Hadoop's file layer, which reaches the same
storage as Spark's tables do.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target = _path(spark, path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_pointer(spark: SparkSession, path: str, value: dict) -> None:
    """Store ``value`` at ``path`` in one step: readers see the earlier value or this one."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    fresh, target = _path(spark, f"{path}.{uuid.uuid4().hex}"), _path(spark, path)
    out = target.getFileSystem(conf).create(fresh, False)
    try:
        out.write(bytearray(json.dumps(value).encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    modes = spark.sparkContext._gateway.new_array(rename, 1)
    modes[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(fresh, target, modes)


def read_pointer(spark: SparkSession, path: str) -> dict | None:
    """The value stored at ``path``, or None before the first one."""
    if not path_exists(spark, path):
        return None
    target = _path(spark, path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()


def pointer_path(root: str) -> str:
    return os.path.join(root, "_current.json")  # readers of tables skip names like this
