"""Reference DuckDB SQL for the corpus queries whose results can be specified exactly."""

from __future__ import annotations

from pathlib import Path


def load_corpus_query_sql(name: str) -> str:
    """Load the SQL for the named query, which expects its input tables as views."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
