"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlens.queries import (
    attrition,
    evaluation,
    intake,
    managers,
    model,
    pay,
    preparation,
    risk,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    intake,
    preparation,
    risk,
    attrition,
    pay,
    model,
    evaluation,
    managers,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
