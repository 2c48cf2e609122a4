"""Discover built-in queries: public functions whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("jobs", "orders", "streaming", "reports", "models")


def discover_queries() -> dict[str, QueryFunction]:
    queries = {}
    for name in _QUERY_PACKAGES:
        package = importlib.import_module(f"orderloom.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            queries |= dict(inspect.getmembers(module, _is_query))
    return {name: query for name, query in queries.items() if not name.startswith("_")}


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__.removeprefix("orderloom.").partition(".")[0]
        in _QUERY_PACKAGES
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
