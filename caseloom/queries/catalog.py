"""Discover queries by name and build runnable DuckDB statements from their ``.sql`` files.

A SQL file declares its dependencies on other SQL files with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return every function in the subpackages that has a ``data_dir`` parameter, keyed by name."""
    subpackages = sorted(
        file.parent.name for file in Path(__file__).parent.glob("*/__init__.py")
    )
    return {
        name: member
        for subpackage in subpackages
        for name, member in vars(
            importlib.import_module(f"{__package__}.{subpackage}")
        ).items()
        if inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    }


def has_sql_file(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _texts()


def build_sql_statement(name: str) -> str:
    """Build a complete statement from a SQL file, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
