"""DuckDB reference queries over the same tables, used to independently validate results.

Queries that parse payloads are excluded because DuckDB handles duplicate JSON keys and trailing text differently.
"""

from importlib import resources


def read_sql(query_name: str) -> str:
    """Return the SQL statement equivalent to the named query."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL equivalent."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )
