"""Reference SQL kept beside each job.

Where a job's result can be stated as one plain SQL query over the landed
tables (registered as views under their table names), that query is shipped
as ``<job name>.sql`` next to the job's module, with the job's standard
parameters written in. The test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources

DOMAINS = ("sensors", "markets", "snapshots", "catalog", "places")
PACKAGES = tuple(f"hearth.plans.{d}" for d in DOMAINS) + ("hearth.streaming",)


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    for package in PACKAGES:
        f = resources.files(package).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in PACKAGES:
        for f in resources.files(package).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out
