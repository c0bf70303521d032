"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "intake",
    "landing",
    "curation",
    "audit",
    "spending",
    "commerce",
    "identity",
    "live",
    "learned",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's ``queries`` module, in definition order."""
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
