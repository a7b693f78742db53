"""Catalog tables and SQL over the marketplace model.

``create_tables`` declares the eight typed tables in a database; ``append_table`` adds rows
to one by column name; ``publish_table`` replaces a table's contents by switching it to a
freshly written version; ``register_views`` exposes a folder of tables to ``spark.sql`` so
that analysts can query the model in SQL and get the same lazily planned DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import SCHEMAS, TABLES
from marketlens.session import work_dir
from marketlens.sources.tables import read_table


def _quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def publish_table(df: DataFrame, table: str) -> str:
    """Make ``df`` the contents of catalog table ``table``; returns the new version's folder.

    The rows are written to a fresh folder below the shared checkpoint folder, and only
    then is the table pointed at it, in one catalog update: a reader sees the old version
    or the new one, never a partial table, and a job that fails part-way leaves the table
    as it was. Frames already reading the old version keep reading it. Earlier versions
    are left in place for readers in flight; nothing is deleted. If the table has other
    columns, this raises ``ValueError`` and leaves it alone.
    """
    spark = df.sparkSession
    location = work_dir(spark, "table-version")
    df.write.parquet(location)
    name = _quoted(table)
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.parquet(location).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {name}")
            return location
        raise ValueError(f"{table} has other columns than the new rows; the table is left as it was")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return location


def create_tables(spark: SparkSession, database: str, location: str | None = None, partition: str | None = None) -> list[str]:
    """Create ``database`` and the eight empty typed Parquet tables in it (existing ones are kept).

    With ``partition``, the tables lie in the folders ``location/<table>/<partition>=<value>`` and show
    only the partitions that :func:`add_partition` names.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    created = []
    for name in TABLES:
        qualified = f"`{database}`.`{name}`"
        if partition:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}, `{partition}` string) USING parquet "
                f"PARTITIONED BY (`{partition}`) LOCATION '{location}/{name}'"
            )
        elif not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", source="parquet", schema=SCHEMAS[name])
        created.append(qualified)
    return created


def add_partition(spark: SparkSession, table: str, partition: str, value: str) -> None:
    """Let ``table`` show the rows of one more partition; does nothing if it does already."""
    spark.sql(f"ALTER TABLE {_quoted(table)} ADD IF NOT EXISTS PARTITION (`{partition}` = '{value}')")


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to the catalog table ``table``, matching columns by name."""
    target_columns = df.sparkSession.table(table).columns
    df.select(*target_columns).write.mode("append").insertInto(table)


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register each table of ``folder`` as a temporary view under its own name."""
    for name in TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(TABLES)


def sql_query(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Run Spark SQL ``text`` over the tables of ``folder``, registered under their names."""
    register_views(spark, folder)
    return spark.sql(text)
