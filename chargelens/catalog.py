"""Registry of built-in queries. Each takes a SparkSession and a folder of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "history",
    "streaming",
    "reports",
    "geo",
    "estimates",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's `queries` module, in definition order."""
    module = import_module(f"chargelens.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
