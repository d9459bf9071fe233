"""Ready-to-run jobs: each function takes a session and the folder holding the
tables, reads what it needs with fixed schemas and returns the result plan.

Reference SQL for a job, where its result can be stated in SQL, sits beside
the job module as ``<job>.sql``; it is written for DuckDB over views named
after the tables and is used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text for job ``name``, or None when there is none."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    d = resources.files(__package__)
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))


def open_columns(sql: str) -> set[str]:
    """Columns a reference SQL leaves open (declared as ``-- open columns: a, b``)."""
    out: set[str] = set()
    for line in sql.splitlines():
        line = line.strip()
        if line.startswith("-- open columns:"):
            out |= {c.strip() for c in line.split(":", 1)[1].split(",") if c.strip()}
    return out


def exact_reference_sql_names() -> list[str]:
    """Jobs whose reference SQL states every output column exactly."""
    return [n for n in reference_sql_names() if not open_columns(reference_sql(n))]
