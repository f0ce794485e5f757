"""Registry of the library's queries by name, used by the CLI and the tests.

A query is a public function ``(spark, data_dir) -> DataFrame`` that runs one job on a
folder of Parquet tables. It is defined in the same module as the transformations it wraps.
"""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "jobs",
    "quality",
    "breaks",
    "rematch",
    "analytics",
    "models",
    "streaming",
    "steps",
)


@cache
def all_queries() -> dict[str, Query]:
    """Discover all queries in ``QUERY_PACKAGES`` and return them by name, in package order."""
    queries = {}
    for package in (import_module(f"evenbooks.{name}") for name in QUERY_PACKAGES):
        for module_info in iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name))
            queries.update(
                {
                    name: member
                    for name, member in members.items()
                    if _is_query(member, module_info.name)
                }
            )
    return queries


def _is_query(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
