"""Expected-result SQL kept beside the jobs: ``<query name>.sql`` files in this folder.

Each file states in plain SQL (DuckDB dialect, tables as views under their names)
what one query returns; the test suite compares the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
