"""Independent SQL statements of what the analytics jobs return.

Each ``<job>.sql`` file states a job's result in plain SQL over the landing tables
registered as views under their own names (DuckDB dialect).  The test suite runs the
statement and the Spark job over the same small tables and compares the answers, so the
files document what each job returns in a second, declarative form.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement for one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
