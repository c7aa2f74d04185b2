"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file runs over views named like the input tables. Files
may include the shared event-table and contest-pool definitions with a
``-- @event_table`` or ``-- @contest_pools`` line. The tests compare every
Spark query with its reference SQL.
"""

from __future__ import annotations

from importlib.resources import files

_INCLUDES = ("event_table", "contest_pools")


def _read(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    text = _read(name)
    for inc in _INCLUDES:
        text = text.replace(f"-- @{inc}\n", _read(inc).rstrip().rstrip(",") + "\n")
    return text


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in _INCLUDES)
