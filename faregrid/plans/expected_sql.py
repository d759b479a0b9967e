"""DuckDB statements of the expected result of some reports, used to test them.

Each ``<report>.sql`` file in this folder is one statement over the tables registered as views
under their names (``search_results``, ``search_staging``, ``search_lines``). They work on the
nested columns with DuckDB's own unnesting, so they share no code with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The DuckDB statement of report ``name``."""
    return (_HERE / f"{name}.sql").read_text()
