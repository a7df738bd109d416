"""Plain-SQL statements of what the jobs return, used to test them.

Each ``<name>.sql`` file under ``tillsight/**/sql/`` states one job's result
over views named after the input tables (``purchases``, ``customers``,
``model_fits``, ``csv_lines``) in a SQL dialect with ``quantile_cont``,
``epoch_us`` and list indexing (DuckDB's).  The tests run these statements on
the same Parquet files and compare the rows with the Spark job.
"""

from __future__ import annotations

import pathlib

_ROOT = pathlib.Path(__file__).resolve().parent


def _index() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("**/sql/*.sql"))}


def names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(_index())


def statement(name: str) -> str:
    """The SQL statement of job ``name``."""
    return _index()[name].read_text()


def all_statements() -> dict[str, str]:
    return {name: path.read_text() for name, path in _index().items()}
