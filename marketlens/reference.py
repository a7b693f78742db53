"""Reference statements kept beside the code they describe.

A ``<name>.sql`` file in a package states in DuckDB's dialect, over the raw tables, what
the job of the same name returns. Tests run both and compare; nothing in the library
executes these statements.
"""

from __future__ import annotations

from importlib import resources


def statements(package: str) -> dict[str, str]:
    """``{name: text}`` of every ``<name>.sql`` file in ``package``."""
    found = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))


LIBRARY_PACKAGES = ("marketlens.operators", "marketlens.streaming", "marketlens.plans")


def library_statements() -> dict[str, str]:
    """Statements of every library package, by job name."""
    merged: dict[str, str] = {}
    for package in LIBRARY_PACKAGES:
        merged.update(statements(package))
    return merged
