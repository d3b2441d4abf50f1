"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file reads the input tables as views under their table names and
computes the job's result with its usual parameters.  The tests run both
and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
