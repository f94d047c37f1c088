"""DuckDB statements that state what some queries return, for testing the Spark jobs.

Each statement is the ``.sql`` file of the same name beside this module,
written for DuckDB over the tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statements() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
