"""Registry of all built-in queries, discovered from the ``mirepoix.queries`` package."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

import mirepoix.queries

_MODULE_NAMES = [
    module.name for module in pkgutil.iter_modules(mirepoix.queries.__path__)
]
_MODULES = {
    name: import_module(f"mirepoix.queries.{name}")
    for name in _MODULE_NAMES
    if not name.startswith("inputs")
}

QUERIES = {
    name: function
    for module in _MODULES.values()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL = {
    name: statement
    for name, function in QUERIES.items()
    if (
        statement := getattr(
            _MODULES.get(f"{function.__module__.rpartition('.')[2]}_sql"),
            name.upper(),
            None,
        )
    )
}


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Collect query results concurrently, since a single query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).collect(), QUERIES[name]
            )
            for name in names
        }


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of the selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in dependent_tests))
