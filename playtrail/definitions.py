"""Reference SQL for the queries whose results can be specified exactly.

Each definition is stored in the ``sql`` directory of its query's package and targets DuckDB, with
the input tables registered as views. The definitions favour clarity over scalability, and the
tests compare the Spark jobs' output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = ("incremental", "jobs", "plans", "quality", "sources", "streaming")
_SHARED_CTES_PATH = _PACKAGE / "sources" / "sql" / "shared_tables.sql"


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_find_sql_files())


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL as a complete statement."""
    return prepend_shared_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prefix ``query`` with the CTEs shared by all reference queries."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def _find_sql_files() -> dict[str, Path]:
    paths = (
        path
        for package in _QUERY_PACKAGES
        for path in _PACKAGE.glob(f"{package}/sql/*.sql")
    )
    return {path.stem: path for path in paths if path != _SHARED_CTES_PATH}
