"""DuckDB SQL that states what a query returns, for checking results.

Each ``.sql`` file sits beside the operator module that computes the same
table and is named after the result. The SQL reads the raw source tables
as views of the same names and turns NaN into null itself, as the library
does on read.
"""

from __future__ import annotations

from importlib import resources

# Packages whose folders hold result SQL files.
_SQL_PACKAGES = ("capsight.operators", "capsight.sources", "capsight.plans")


def oracle_queries() -> dict[str, str]:
    """Result name -> DuckDB SQL text, for every SQL file of the library."""
    out = {}
    for package in _SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
