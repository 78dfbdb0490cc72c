"""Reference SQL implementations of the queries.

The ``sql`` folder next to a query's module contains ``<query name>.sql``, written in DuckDB's dialect against
views named after the tables. The statements favour readability over scalability and are used to verify results.
"""

from __future__ import annotations

from importlib import resources


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by query name."""
    folders = (
        package / "sql"
        for package in resources.files("stallwise").iterdir()
        if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }
