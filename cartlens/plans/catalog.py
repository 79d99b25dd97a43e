"""Registry of plans by name, with equivalent reference SQL for those expressible in SQL.

The SQL targets DuckDB over the standard tables and is not optimized for scale. It documents the
semantics of each result, and the tests validate the plans against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from cartlens.plans import (
    affinities,
    audiences,
    behaviour,
    estimates,
    features,
    learning,
    loading,
    prediction,
    rankings,
    steps,
    streams,
    suspects,
)


def public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, excluding imports, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


PLANS = public_functions(
    rankings,
    audiences,
    loading,
    features,
    prediction,
    behaviour,
    suspects,
    affinities,
    estimates,
    learning,
    streams,
    steps,
)


def equivalent_sql() -> dict[str, str]:
    """Return reference queries by plan name, with their shared subqueries prepended as CTEs."""
    subqueries = _read_sql_files("sql/shared")
    statements = {}
    for name, body in _read_sql_files("sql").items():
        ctes = ",\n".join(
            f"{dep} AS (\n{subqueries[dep]})"
            for dep in _resolve_subquery_dependencies(body, subqueries)
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body
    return statements


def _read_sql_files(folder: str) -> dict[str, str]:
    entries = sorted(
        (resources.files(__package__) / folder).iterdir(), key=lambda file: file.name
    )
    return {
        f.name.removesuffix(".sql"): f.read_text()
        for f in entries
        if f.name.endswith(".sql")
    }


def _resolve_subquery_dependencies(sql: str, subqueries: dict[str, str]) -> list[str]:
    """Return the shared subqueries that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name for name in subqueries if re.search(rf"(FROM|JOIN) {name}\b", sql)
    ]
    ordered_deps = [
        dep
        for name in direct_deps
        for dep in [*_resolve_subquery_dependencies(subqueries[name], subqueries), name]
    ]
    return list(dict.fromkeys(ordered_deps))
