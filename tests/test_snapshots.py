"""Per-batch snapshots: a replayed batch replaces its own rows, readers see the newest batch."""

from __future__ import annotations

import os

from marketlens.streaming import snapshots


def test_replayed_batch_replaces_its_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    schema = "week string, n bigint"
    snapshots.write_batch(spark.createDataFrame([("2021-01", 1)], schema), path, 0)
    snapshots.write_batch(spark.createDataFrame([("2021-01", 2), ("2021-02", 5)], schema), path, 1)
    snapshots.write_batch(spark.createDataFrame([("2021-01", 3), ("2021-02", 6)], schema), path, 1)
    everything = sorted((r["batch_id"], r["week"], r["n"]) for r in snapshots.read_all(spark, path, schema).collect())
    assert everything == [(0, "2021-01", 1), (1, "2021-01", 3), (1, "2021-02", 6)]
    latest = sorted(tuple(r) for r in snapshots.read_latest(spark, path, schema).collect())
    assert latest == [("2021-01", 3), ("2021-02", 6)]


def test_nothing_written_reads_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "never")
    assert snapshots.read_latest(spark, path, "week string, n bigint").count() == 0
    assert snapshots.read_all(spark, path, "week string, n bigint").count() == 0
