"""Registry of the built-in queries and the reference SQL available for most of them.

Each package's `queries` module defines functions that take a session and an archive directory. Its `sql` directory
contains independent DuckDB implementations, which the tests use to verify the query results.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "star",
    "marts",
    "quality",
    "ingest",
    "plans",
    "styles",
    "scouting",
    "dashboards",
    "networks",
    "prediction",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"pitchlake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by file stem."""
    root = Path(__file__).parent
    return {
        path.stem: path
        for package in PACKAGES
        for path in sorted(root.glob(f"{package}/sql/*.sql"))
    }


def build_sql(name: str) -> str:
    """Build a SQL query over the archive tables, recursively including its `-- uses:` dependencies as CTEs."""
    files, ctes = list_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
