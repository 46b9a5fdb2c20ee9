"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from patronage.queries import (
    deliveries,
    estimates,
    etl,
    governance,
    history,
    insights,
    outlets,
    predictions,
    quality,
    reports,
    scoring,
    streams,
)

MODULES = (
    etl,
    outlets,
    quality,
    scoring,
    reports,
    deliveries,
    history,
    insights,
    streams,
    estimates,
    predictions,
    governance,
)


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in MODULES
    for name, query in discover_queries(module).items()
}
