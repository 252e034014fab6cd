"""Reference SQL for the reports, one DuckDB query per file.

Each ``<query>.sql`` states what the query of the same name returns, over
the tables registered as views under their own names.  Tests run both and
compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
