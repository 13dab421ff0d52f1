"""Load the reference ``.sql`` files packaged with the queries, used to verify results in DuckDB."""

from __future__ import annotations

from importlib.resources import files
from types import ModuleType


def read_package_sql(module: ModuleType, name: str) -> str:
    """Read ``<name>.sql`` from the package that contains ``module``."""
    return (files(module.__package__) / f"{name}.sql").read_text(encoding="utf-8")
