"""Several small tables as one: a row for each stored row and figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def figures(table: DataFrame, label: str | None, value_type: str) -> DataFrame:
    """``label, figure, value`` for every column of ``table`` but ``label``; without one, ``label`` is NULL."""
    names = [c for c in table.columns if c != label]
    cells = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast(value_type).alias("value")) for c in names])
    shown = F.col(label) if label else F.lit(None)
    return table.select(shown.cast("string").alias("label"), F.inline(cells))


def stacked(tables: dict[str, DataFrame], name: str, labels: dict[str, str | None], value_type: str) -> DataFrame:
    """:func:`figures` of every table in ``tables``, with its name in the column ``name``."""
    parts = [figures(t, labels[key], value_type).select(F.lit(key).alias(name), "label", "figure", "value") for key, t in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
