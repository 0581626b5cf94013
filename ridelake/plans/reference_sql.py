"""Reference SQL (DuckDB dialect) stating what each exactly-defined query returns.

Each ``sql/<query>.sql`` file is one SELECT over the gold relations that
``sql/star.sql`` derives from the four text sources, so the reference starts
from the same raw tables as the Spark jobs and checks their parsing
independently.  The tables are expected as views named ``riders``,
``stations``, ``trips``, ``payments``, ``trip_archives`` and ``kiosk_accounts``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str | None:
    """Full reference query for ``name``, or None when the query has no exact reference."""
    path = SQL_DIR / f"{name}.sql"
    if name == "star" or not path.exists():
        return None
    return f"WITH {_read('star')}\nSELECT * FROM (\n{_read(name)}\n) AS q"


def reference_queries() -> dict[str, str]:
    """Every query with a reference, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")
    return {n: reference_sql(n) for n in names}
