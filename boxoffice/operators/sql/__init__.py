"""Reference SQL, one file per query, stating in plain SQL what the Spark jobs of the same
name return. It runs on DuckDB over the same exports (each table a view of its own name,
timestamps in UTC) and serves as an independent statement of the results in tests."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
