"""Expected-result statements, in DuckDB's SQL, of what each job returns.

Each ``<job>.sql`` file states one job's result over the raw tables,
registered as views under their table names.  A file whose first line reads
``-- with: silver`` (or ``-- with: silver, warehouse``) builds on the shared
common table expressions in ``silver.sql`` and ``warehouse.sql``; a final
comma says that the file goes on with expressions of its own.  The test
suite runs each statement on DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent
_SHARED = ("silver", "warehouse")


def available() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    return sorted(p.stem for p in _FOLDER.glob("*.sql") if p.stem not in _SHARED)


def expected_sql(name: str) -> str:
    """The complete expected-result statement for job ``name``."""
    text = (_FOLDER / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return text
    shared = [part.strip() for part in first[len("-- with:"):].split(",") if part.strip()]
    ctes = ",\n".join((_FOLDER / f"{part}.sql").read_text().strip() for part in shared)
    body = "\n".join(text.splitlines()[1:])
    return f"WITH\n{ctes}{',' if first.endswith(',') else ''}\n{body}"
