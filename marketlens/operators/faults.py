"""Find keys that repeat and references without a parent, for any number of tables at once.

Every row gives an entry for its own key and one for each value that refers to another table. All
entries of all tables are stacked and grouped once by the table that owns the key. A group then tells
how many rows hold a key, whether a parent exists, and whether someone refers to it. Only faulty keys
are left, usually few, so rows are told apart by a second scan and joins that the planner can broadcast.

A hot seller, product or order costs one partial row per task, as entries are combined before they are
shuffled. Keys travel as 128-bit hashes, whatever their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.schema import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCORE_RANGE, TEXT_LIMITS, text_columns

FAULTS = "key struct<a: bigint, b: bigint>, repeated boolean, missing boolean, dropped boolean, copied boolean, owner string"


def references(table: str) -> list[tuple[str, str]]:
    """``(column, parent table)`` of every reference that ``table`` declares."""
    return [(column, parent) for child, column, parent, _ in FOREIGN_KEYS if child == table]


def key_hash(*parts: str) -> Column:
    """A 128-bit hash of a key's columns; NULL if one of them is NULL."""
    text = [F.col(p).cast("string") for p in parts]
    value = F.struct(F.xxhash64(*text).alias("a"), F.xxhash64(F.lit(1), *text).alias("b"))
    return F.when(reduce(Column.__and__, [t.isNotNull() for t in text]), value)


def _entry(owner: str, *keys: str, **facts: Column | int | bool) -> Column:
    values = {"own": 0, "stored": False, "known": False, "kept": False, "used": False, "content": None, **facts}
    types = {"own": "long", "content": "long"}
    columns = [(v if isinstance(v, Column) else F.lit(v)).cast(types.get(name, "boolean")).alias(name) for name, v in values.items()]
    return F.struct(F.lit(owner).alias("owner"), key_hash(*keys).alias("key"), *columns)


def row_content(df: DataFrame) -> Column:
    """A 64-bit hash of all values of a row, and of where it has NULLs."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def row_entries(table: str, df: DataFrame, copies_allowed: bool = False) -> DataFrame:
    """Entries of the new rows of a keyed table: their own key, and the values that refer to other tables.

    Only with ``copies_allowed`` are other columns read, to tell copies from rows that differ.
    """
    entries = [_entry(parent, column, used=True) for column, parent in references(table)]
    entries.append(_entry(table, *PRIMARY_KEYS[table], own=1, known=True, kept=True, content=row_content(df) if copies_allowed else None))
    return df.select(F.inline(F.array(*entries))).where("key IS NOT NULL")


def parent_entries(table: str, df: DataFrame, stored: bool = False, kept: Column | None = None) -> DataFrame:
    """Entries of rows that are there already: ``stored`` ones take their keys, and any can be a parent.

    ``kept`` tells which rows are still there for others to refer to; all, if not given.
    """
    return df.select(F.inline(F.array(_entry(table, *PRIMARY_KEYS[table], stored=stored, known=True, kept=F.lit(True) if kept is None else kept))))


def key_faults(entries: list[DataFrame], copies_allowed: bool = False) -> DataFrame:
    """The faulty keys among all ``entries``, as ``FAULTS``.

    ``repeated``: several rows hold the key, or a stored one does; with ``copies_allowed``, several that
    differ. ``missing``: a row refers to it, but no row holds it. ``dropped``: only rows that aren't kept do.
    ``copied``: several rows hold it, equal or not; such keys are listed too with ``copies_allowed``.
    """
    groups = reduce(DataFrame.unionByName, entries).groupBy("owner", "key").agg(
        F.sum("own").alias("own"),
        *[F.max(c).alias(c) for c in ("stored", "known", "kept", "used")],
        F.min("content").alias("low"),
        F.max("content").alias("high"),
    )
    several = F.col("low") != F.col("high") if copies_allowed else F.col("own") > 1
    flags = [
        ((F.col("own") > 0) & (several | F.col("stored"))).alias("repeated"),
        (F.col("used") & ~F.col("known")).alias("missing"),
        (F.col("used") & F.col("known") & ~F.col("kept")).alias("dropped"),
        (F.col("own") > 1).alias("copied"),
    ]
    return groups.select("key", *flags, "owner").where("repeated OR missing OR dropped" + " OR copied" * copies_allowed)


def stored_faults(entries: list[DataFrame], path: str, copies_allowed: bool = False) -> DataFrame:
    """:func:`key_faults`, written to ``path`` by owner, so that the planner knows the size of each table's faults."""
    key_faults(entries, copies_allowed).write.partitionBy("owner").parquet(path)
    return entries[0].sparkSession.read.schema(FAULTS).parquet(path)


def distinct_rows(table: str, df: DataFrame, faults: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with their number of ``copies``; only rows whose key is copied or NULL are grouped."""
    columns = df.columns
    if table not in PRIMARY_KEYS:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    copied = faults.where((F.col("owner") == table) & F.col("copied")).select(F.col("key").alias("_key"), F.lit(True).alias("_copied"))
    marked = df.withColumn("_key", key_hash(*PRIMARY_KEYS[table])).join(copied, "_key", "left")
    single = F.col("_key").isNotNull() & F.col("_copied").isNull()
    again = marked.where(~single).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return marked.where(single).select(*columns, F.lit(1).cast("long").alias("copies")).unionByName(again)


def row_reasons(table: str) -> list[Column]:
    """What a row can do wrong by itself, each as text or NULL."""
    rules = [(F.col(k).isNull(), f"no_key:{k}") for k in PRIMARY_KEYS.get(table, ())]
    rules += [(F.col(c).isNull(), f"required:{c}") for c in REQUIRED_COLUMNS.get(table, ())]
    rules += [(F.char_length(c) > TEXT_LIMITS[c], f"too_long:{c}") for c in text_columns(table)]
    if table == "reviews":
        rules.append((~F.col("score").between(*SCORE_RANGE), "out_of_range:score"))
    return [F.when(broken, F.lit(reason)) for broken, reason in rules]


def breaks_rule(table: str) -> Column:
    """Whether a row does something wrong by itself."""
    return F.coalesce(F.lit(None).cast("string"), *row_reasons(table)).isNotNull()


def judge_rows(table: str, df: DataFrame, faults: DataFrame) -> DataFrame:
    """``df`` with ``bad`` and ``orphaned``: arrays of reasons, empty where a row is fine.

    A bad row breaks a rule by itself, shares its key, or refers to a key that nobody holds. An orphaned
    one refers to rows that aren't kept. ``faults`` should be stored, so that its size is known.
    """
    # Reasons and hashes are worked out before the joins, so that a count of bad rows carries no text through them.
    judged, bad, orphaned = df.withColumn("_bad", F.array_compact(F.array(F.lit(None).cast("string"), *row_reasons(table)))), [], []
    for i, (column, _) in enumerate(references(table)):
        judged = judged.withColumn(f"_ref_{i}", key_hash(column))
    if table in PRIMARY_KEYS:
        own = faults.where((F.col("owner") == table) & F.col("repeated")).select(F.col("key").alias("_key"), F.lit(True).alias("_own"))
        judged = judged.withColumn("_key", key_hash(*PRIMARY_KEYS[table])).join(own, "_key", "left")
        bad.append(F.when(F.col("_own"), F.lit("repeated_key")))
    for i, (column, parent) in enumerate(references(table)):
        lost = faults.where((F.col("owner") == parent) & (F.col("missing") | F.col("dropped"))).select(F.col("key").alias(f"_ref_{i}"), F.col("missing").alias(f"_missing_{i}"))
        judged = judged.join(lost, f"_ref_{i}", "left")
        bad.append(F.when(F.col(f"_missing_{i}"), F.lit(f"no_parent:{column}")))
        orphaned.append(F.when(~F.col(f"_missing_{i}"), F.lit(f"dropped_parent:{column}")))
    reasons = [F.array_compact(F.array(*found).cast("array<string>")) for found in (bad, orphaned)]
    return judged.select(*df.columns, F.concat("_bad", reasons[0]).alias("bad"), reasons[1].alias("orphaned"))
