"""Discovery of ``run_`` functions, which the CLI exposes as named queries."""

from __future__ import annotations

import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.warehouse import open_tables

Query = Callable[[SparkSession, str], DataFrame]

# Packages to scan for queries, mapped to their query name prefix.
_PACKAGE_PREFIXES = {"plans": "", "jobs": "", "models": "", "streaming": "stream_"}
# Parameter types that can be set from a string, mapped to their parser.
_OPTION_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    datetime.date: datetime.date.fromisoformat,
}


def discover_queries(*packages: str) -> dict[str, Query]:
    """Map query names to ``(spark, data_dir)`` functions in the given packages (default: all)."""
    queries = {}
    for package_name in packages or _PACKAGE_PREFIXES:
        package = importlib.import_module(f"stockflow.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in vars(importlib.import_module(module.name)).items():
                if name.startswith("run_"):
                    queries[
                        _PACKAGE_PREFIXES[package_name] + name.removeprefix("run_")
                    ] = function
    return queries


def _get_report_function(query: Query) -> Callable[..., DataFrame] | None:
    """Return the tables-to-DataFrame function that the query wraps, or None for a job."""
    candidate = getattr(
        inspect.getmodule(query), query.__name__.removeprefix("run_"), None
    )
    type_hints = getattr(candidate, "__annotations__", {})
    return (
        candidate
        if "tables" in type_hints and type_hints["return"] == "DataFrame"
        else None
    )


def summary(query: Query) -> str:
    """Return the query's one-line description, taken from its docstring."""
    return inspect.getdoc(_get_report_function(query) or query).splitlines()[0]


def get_query_options(query: Query) -> dict[str, object]:
    """Return the query parameters that can be set from a string, with their defaults."""
    parameters = inspect.signature(
        _get_report_function(query) or query
    ).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _OPTION_PARSERS
    }


def with_options(query: Query, *assignments: str) -> Query:
    """Return the query with the given ``name=value`` option overrides applied."""
    defaults, overrides = get_query_options(query), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(f"there is no option {name}; found {sorted(defaults)}")
        overrides[name] = _OPTION_PARSERS[type(defaults[name])](raw_value)
    if not overrides:
        return query
    return lambda spark, data_dir: _get_report_function(query)(
        open_tables(spark, data_dir), **overrides
    )
