"""Catalog of the queries that run on a recorded dataset, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "stats",
    "reports",
    "streaming",
    "plans",
    "audits",
    "insights",
    "sketches",
    "network",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each `queries` module. All take (spark, data_dir)."""
    modules = [import_module(f"eventpulse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
