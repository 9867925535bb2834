"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.queries import (
    bronze,
    end_to_end,
    features,
    gold,
    landing,
    repairs,
    silver,
    stored_models,
    training,
    trials,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    landing,
    bronze,
    silver,
    gold,
    repairs,
    features,
    trials,
    stored_models,
    training,
    end_to_end,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
