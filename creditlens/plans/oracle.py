"""Reference SQL of the ready-made jobs, for checking them against DuckDB.

Each ``<job>.sql`` file beside the job code states, over the raw tables
registered as views under their names, what the job returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def library_sql() -> dict[str, str]:
    """Job name -> reference SQL text, for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
