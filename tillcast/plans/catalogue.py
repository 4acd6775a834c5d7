"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import (
    calendar,
    intraday,
    occupancy,
    reports,
    sales,
    streams,
    studies,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        reports,
        intraday,
        calendar,
        sales,
        occupancy,
        streams,
        upkeep,
        studies,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
