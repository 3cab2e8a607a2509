"""The jobs: functions of (spark, source_dir) returning report DataFrames.

Some jobs have a reference SQL statement beside their module, ``<job>.sql``,
written for DuckDB over the raw source tables registered as views under their
own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement stored as ``tillflow/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
