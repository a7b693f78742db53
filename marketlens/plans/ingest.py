"""All-or-nothing load of the eight marketplace extracts into typed tables.

The loader validates every extract before it writes any table: a row is bad when its
primary key is NULL in a part or held by another row (all copies are bad), when a
reference has no parent, when a required value is missing, when a review score lies
outside 1 to 5, when text exceeds its declared limit, or when its key is already stored
in the target (a repeated load). Parents may also be stored already. Each load writes its
tables into folders of its own, and one commit record then makes all of them visible.

The keys and references of all extracts are stacked and grouped once
(``marketlens.operators.faults``). That leaves the faulty keys, which a second scan of each
extract meets again. Rows from CSV files are counted, and held against the rules for single rows, while
they are written, so only tables that faulty keys concern are scanned again. Free-text columns never
cross the network, a hot key or a group of copies is combined before it does, and the verdicts reach
the driver as sixteen numbers.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from marketlens.operators.faults import breaks_rule, judge_rows, parent_entries, references, row_entries, stored_faults
from marketlens.schema import PRIMARY_KEYS, SCHEMAS, TABLES
from marketlens.session import work_dir
from marketlens.sources.catalog import add_partition, create_tables
from marketlens.sources.csv_extract import read_extract
from marketlens.sources.tables import read_table
from marketlens.streaming.pointer import path_exists

REPORT_SCHEMA = "table_name string, rows_read bigint, bad_rows bigint, loaded boolean, rows_written bigint"

# Folder of the target that lists its loads, with the rows that each has stored per table.
LOADS = "loads"
LOAD_SCHEMA = "load_id string, rows map<string, bigint>"


def committed_loads(spark: SparkSession, target: str) -> list[str]:
    """Ids of the loads whose rows count as stored under ``target``."""
    path = os.path.join(target, LOADS)
    if not path_exists(spark, path):
        return []
    return sorted(r["load_id"] for r in spark.read.schema("load_id string").parquet(path).collect())


def stored_table(spark: SparkSession, target: str, table: str, loads: list[str] | None = None) -> DataFrame:
    """The rows of ``table`` that loads have stored under ``target``; no rows before the first load.

    Files of loads that failed or were refused are not listed as loads, so they are never read. Give
    ``loads`` to read several tables as of the same loads, which are then listed once.
    """
    paths = [_load_path(target, table, load) for load in (committed_loads(spark, target) if loads is None else loads)]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def stored_counts(spark: SparkSession, target: str) -> dict[str, int]:
    """How many rows of each table loads have stored under ``target``, as the list of loads tells."""
    total = dict.fromkeys(TABLES, 0)
    if path_exists(spark, os.path.join(target, LOADS)):
        for load, rows in spark.read.schema(LOAD_SCHEMA).parquet(os.path.join(target, LOADS)).collect():
            for table in TABLES:
                # Loads listed without their numbers of rows are counted.
                total[table] += rows[table] if rows else stored_table(spark, target, table, [load]).count()
    return total


def _load_path(target: str, table: str, load: str) -> str:
    return os.path.join(target, table, f"load={load}")


def validate_extracts(
    spark: SparkSession, extracts: dict[str, DataFrame], target: str | None = None, seen: dict[str, tuple[int, int]] | None = None
) -> dict[str, tuple[int, int]]:
    """``{table: (rows_read, bad_rows)}`` for every extract.

    Each extract is scanned twice: once for the keys of all tables together, and once to judge its rows.
    If ``seen`` tells the rows of each table, and how many break a rule by themselves, the second scan is
    left out where no faulty key concerns a table.
    """
    entries = [row_entries(t, extracts[t]) for t in PRIMARY_KEYS]
    if target and (loads := committed_loads(spark, target)):
        entries += [parent_entries(t, stored_table(spark, target, t, loads), stored=True) for t in PRIMARY_KEYS]
    path = work_dir(spark, "load-faults")
    faults, verdicts, counts = stored_faults(entries, path), dict(seen or {}), None
    faulty = {t for t in PRIMARY_KEYS if path_exists(spark, os.path.join(path, f"owner={t}"))}
    for table in TABLES:
        if seen and not faulty & {table, *[parent for _, parent in references(table)]}:
            continue
        counted = judge_rows(table, extracts[table], faults).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.size("bad") > 0).alias("bad_rows"),
        )
        counts = counted if counts is None else counts.unionByName(counted)
    return verdicts | {r["table_name"]: (r["rows_read"], r["bad_rows"]) for r in ([] if counts is None else counts.collect())}


def write_load(extracts: dict[str, DataFrame], target: str, load: str) -> dict[str, tuple[int, int]]:
    """Write each extract once below ``target``, as part of ``load``.

    Returns the rows written per table, and how many of them break a rule by themselves. Nobody sees these
    rows until :func:`commit_load` lists the load.
    """
    written = {}
    for table in TABLES:
        seen = Observation(f"rows_written_{table}")
        observed = extracts[table].observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(breaks_rule(table)).alias("broken"))
        observed.write.parquet(_load_path(target, table, load))
        written[table] = (seen.get["rows"], seen.get["broken"])
    return written


def declare_tables(spark: SparkSession, target: str, database: str) -> None:
    """Show the tables under ``target`` in the catalog as ``database``, with the rows of committed loads only.

    Call it again after a load. New rows appear table by table, parents first, so no reader sees a row
    before the rows it refers to; :func:`stored_table` shows all tables of a load at once.
    """
    create_tables(spark, database, target, partition="load")
    for load in committed_loads(spark, target):
        for table in TABLES:
            add_partition(spark, f"{database}.{table}", "load", load)


def commit_load(spark: SparkSession, target: str, load: str, written: dict[str, tuple[int, int]]) -> None:
    """Make all eight tables of ``load`` part of ``target`` at once, by adding one file."""
    spark.createDataFrame([(load, {t: rows for t, (rows, _) in written.items()})], LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(target, LOADS))


def _report(spark: SparkSession, verdicts: dict[str, tuple[int, int]], written: dict[str, tuple[int, int]] | None) -> DataFrame:
    rows = [(t, *verdicts[t], written is not None, written[t][0] if written else 0) for t in TABLES]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _clean(verdicts: dict[str, tuple[int, int]]) -> bool:
    return all(bad == 0 for _, bad in verdicts.values())


def load_extracts(spark: SparkSession, extracts: dict[str, DataFrame], target: str) -> DataFrame:
    """Validate all eight extracts, then add them to the tables under ``target`` only if all are clean.

    Returns ``table_name, rows_read, bad_rows, loaded, rows_written`` per table. Rows stored by
    earlier loads count as parents, and their keys can't be loaded again. A load that fails midway
    leaves nothing that :func:`stored_table` reads, so it can simply be run again.
    """
    before = committed_loads(spark, target)
    verdicts, written = validate_extracts(spark, extracts, target), None
    if _clean(verdicts):
        load = uuid.uuid4().hex
        written = write_load(extracts, target, load)
        if committed_loads(spark, target) != before:  # another load has ended since; its keys are taken now
            verdicts = validate_extracts(spark, extracts, target)
            if not _clean(verdicts):
                return _report(spark, verdicts, None)
        commit_load(spark, target, load, written)
    return _report(spark, verdicts, written)


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight extracts of ``folder``, each read with its declared schema."""
    return {t: read_table(spark, folder, t) for t in TABLES}


def read_csv_extracts(spark: SparkSession, manifest: dict[str, str]) -> dict[str, DataFrame]:
    """The eight extracts from CSV files named by ``manifest`` (table -> file, folder or glob).

    Each file is scanned as text, its header cleaned and renamed, and its values converted
    to the declared types by column name. Only the reviews extract carries free text with
    line breaks, so only it is read record-by-record across lines; the others split freely.
    A table that the manifest lacks has no new rows.
    """
    unknown = sorted(set(manifest) - set(TABLES))
    if unknown:
        raise ValueError(f"manifest names unknown tables {unknown}")
    return {
        t: read_extract(spark, manifest[t], t, multi_line=(t == "reviews")) if t in manifest else spark.createDataFrame([], SCHEMAS[t])
        for t in TABLES
    }


def load_csv_manifest(spark: SparkSession, manifest: dict[str, str], target: str) -> DataFrame:
    """Load the CSV extracts of ``manifest`` all or nothing into ``target`` and report each table.

    The text is parsed once: typed rows go straight to their final place and are validated there.
    Only a clean load is committed; the files of a refused one stay unlisted.
    """
    load = uuid.uuid4().hex
    written = write_load(read_csv_extracts(spark, manifest), target, load)
    extracts = {t: spark.read.schema(SCHEMAS[t]).parquet(_load_path(target, t, load)) for t in TABLES}
    verdicts = validate_extracts(spark, extracts, target, written)
    if not _clean(verdicts):
        return _report(spark, verdicts, None)
    commit_load(spark, target, load, written)
    return _report(spark, verdicts, written)


DELIVERY_SCHEMA = "delivery int, table_name string, rows_read bigint, bad_rows bigint, loaded boolean, rows_stored bigint"


def load_deliveries(spark: SparkSession, manifests: list[dict[str, str]], target: str, database: str | None = None) -> DataFrame:
    """Load successive CSV deliveries into ``target``, each all or nothing, and report every table after each.

    A delivery may lack tables. Rows may refer to rows of earlier deliveries. With ``database``, the tables
    are also kept in the catalog.
    """
    rows = []
    for number, manifest in enumerate(manifests, 1):
        report = {r["table_name"]: r for r in load_csv_manifest(spark, manifest, target).collect()}
        if database:
            declare_tables(spark, target, database)
        stored = stored_counts(spark, target)
        rows += [(number, t, report[t]["rows_read"], report[t]["bad_rows"], report[t]["loaded"], stored[t]) for t in TABLES]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)
