"""DataFrame-to-DataFrame operators: KPIs, audits, constraint checks, rankings and alerts.

Each operator takes the tables it reads as DataFrames and returns a lazy DataFrame.
Where a result can be stated in SQL, a ``<name>.sql`` file beside the operator modules
holds that statement in DuckDB's dialect over the raw tables (see ``marketlens.reference``).
"""

from __future__ import annotations

from marketlens.reference import statements


def reference_sql(name: str) -> str:
    """Text of the ``<name>.sql`` statement kept beside the operators."""
    return statements(__package__)[name]


def reference_sql_names() -> list[str]:
    """Names of all statements kept beside the operators."""
    return list(statements(__package__))
