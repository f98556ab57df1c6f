"""Reference SQL for DuckDB that states what each query returns, computed from the raw
inputs registered as views `feed_pages`, `population_pages` and `what_if_requests`.

`typed_tables.sql` rebuilds the typed tables with regular expressions over the XML text,
independently of Spark's XML reader; each `<query>.sql` then states one result over them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "regiopanel.plans.sql"
_PREFIX = "typed_tables.sql"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir()
                  if p.name.endswith(".sql") and p.name != _PREFIX)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    files = resources.files(_PACKAGE)
    return files.joinpath(_PREFIX).read_text() + files.joinpath(f"{name}.sql").read_text()
