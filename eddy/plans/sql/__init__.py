"""SQL statements (DuckDB dialect) that state what a job returns, one file per job.

They read the same tables, registered as views under their table names, and serve as
independent checks of the Spark jobs.  A job whose result cannot be stated exactly in SQL
(sketch estimates, data placement) has no statement.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
