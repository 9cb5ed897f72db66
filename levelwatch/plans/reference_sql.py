"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

Each ``<name>.sql`` file beside this module is the reference for the query of that
name, over tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
