"""Plain-SQL statements of what queries return, kept beside the plans as .sql files.

Each file states one result in SQL that DuckDB runs over the same tables
(registered as views under their names); the tests compare the Spark plans
with them.
"""

from __future__ import annotations

from importlib import resources


def sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all SQL statements in this package."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
