"""Registry of all predefined plans, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import (
    dashboard,
    gold,
    landed,
    learning,
    quality,
    reports,
    silver,
    streams,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (landed, silver, gold, dashboard, quality, reports, learning, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
