"""SQL statements (DuckDB dialect) that state what some jobs return.

Each statement is a .sql file beside the job code, in `plans/sql/`, named
after the job. They read the stored tables as views named after the tables
and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements(folder: str = "") -> dict[str, str]:
    """Every SQL statement in `plans/sql/`, by job name.

    Those in the folder `by_position` leave out payloads as text, which SQL cannot state for bytes
    that are not valid UTF-8, and give the other columns.
    """
    return {p.stem: p.read_text() for p in sorted((SQL_DIR / folder).glob("*.sql"))}
