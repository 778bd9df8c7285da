"""Predefined queries over a folder of Parquet extracts, each a function of ``(spark, folder)``.

A query that runs a job uses its own scratch warehouse under the shared checkpoint folder and reads
the results back, which previews a load without modifying a real warehouse. The ``sql`` folder
contains equivalent DuckDB queries as an independent check.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__) / "sql"


def queries_with_sql() -> list[str]:
    """Return the names of the queries that have a DuckDB reference SQL file."""
    names = (path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def expected_sql(name: str) -> str:
    """Return the DuckDB SQL for a query's expected result, excluding its ``unchecked_columns``."""
    return with_ctes(_read_sql(name))


def unchecked_columns(name: str) -> list[str]:
    """Return the columns that SQL cannot reproduce: generated keys, estimates and predictions."""
    header_match = re.match("-- Left open: (.*)", _read_sql(name))
    return header_match[1].split(", ") if header_match else []


def with_ctes(sql: str) -> str:
    """Prepend the shared CTEs, such as ``star_sales``, which read views named after the extracts."""
    return f"WITH\n{_read_sql('_terms')}SELECT * FROM (\n{sql})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
