"""The named queries. Each public query function takes ``(spark, raw_dir)``.

Most queries carry a SQL text (DuckDB dialect) stating their result, in a
``.sql`` file of the same name in this folder; the test suite runs it over the
same tables and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text (DuckDB dialect) that states the result of query ``name``."""
    return (resources.files(__package__) / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
