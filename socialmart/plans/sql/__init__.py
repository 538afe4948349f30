"""DuckDB SQL that states independently what a query returns, used to test it.

Each file is named for what it computes; the tables are the source extracts, queried as
views named after them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Files that check only part of a query's result, e.g. without generated ids.
PARTIAL = {"scd2_merge_values"}


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statements(include_partial: bool = False) -> dict[str, str]:
    """Every statement by name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))
            if include_partial or p.stem not in PARTIAL}
