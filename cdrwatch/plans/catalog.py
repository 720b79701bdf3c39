"""Catalog of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.plans import (
    archive,
    clustering,
    forests,
    live,
    results,
    review,
    samples,
    steps,
    tuning,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    archive,
    samples,
    clustering,
    forests,
    review,
    tuning,
    results,
    live,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return every function in the query modules with the signature `(spark, data_dir)`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
