"""Expected results of the queries, stated as one DuckDB statement per file.

Each file is named after the query it states and reads the input tables as
views of the same name. Tests run these statements with DuckDB over the same
parquet files and compare the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB statement of the expected result of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have a DuckDB statement of their result."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
