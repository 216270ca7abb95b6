"""DuckDB SQL stating what some jobs return, used to check them.

Each statement runs over the input tables registered as views under their
own names.  Jobs that read HTML have no SQL statement; their tests build
small pages and compare with hand-written expectations instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    """Every ``sql/<query>.sql`` file keyed by query name."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
