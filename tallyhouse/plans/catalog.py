"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    all_reports,
    deliveries,
    evaluation,
    event_log,
    league,
    models,
    play,
    sales,
    sensors,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sales,
    deliveries,
    league,
    play,
    event_log,
    sensors,
    evaluation,
    models,
    streams,
    all_reports,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
