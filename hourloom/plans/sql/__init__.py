"""Reference DuckDB SQL for each job's result, querying views named after the landing tables.

The queries are written for clarity rather than scale and share no code with the jobs. Each can use
the common CTEs in `_terms.sql`, such as `current_entries`.
"""

from __future__ import annotations

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (path.name for path in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def with_common_ctes(query: str) -> str:
    return f"{_read_sql_file('_terms')}\nSELECT * FROM (\n{query}\n)"


def build_query(job_name: str) -> str:
    """Build the full query for a job, including the common CTEs."""
    return with_common_ctes(_read_sql_file(job_name))
