"""DuckDB SQL that states what some jobs return, for checking them.

Each statement runs over the input tables registered as views under their
names. The SQL lives in ``.sql`` files beside this module, one per job,
named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every ``.sql`` file present."""
    if not _SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
