"""DuckDB SQL that states what each job returns, for testing the jobs.

Each ``sql/<job>.sql`` file is the body of one job's query over the raw
tables (registered as views under their table names).  ``sql/warehouse.sql``
holds the shared common table expressions that load the warehouse: the
loaded cars (``cars``), the typed and de-duplicated feed (``typed``,
``deduped``) and the accepted sales (``sales``).
"""

from __future__ import annotations

from importlib import resources

__all__ = ["query_sql", "available"]


def _read(name: str) -> str:
    return resources.files("autoledger").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have DuckDB SQL."""
    folder = resources.files("autoledger").joinpath("sql")
    return sorted(
        p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "warehouse.sql"
    )


def query_sql(name: str) -> str:
    """The complete DuckDB query of job ``name``."""
    ctes = _read("warehouse").strip()
    body = _read(name).strip()
    return f"WITH\n{ctes}\nSELECT * FROM (\n{body}\n) AS result"
