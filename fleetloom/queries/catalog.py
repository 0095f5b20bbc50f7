"""Catalog of built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from fleetloom.queries import (
    bookings,
    driving,
    feeds,
    forecasts,
    runs,
    safety,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feeds, bookings, safety, upkeep, driving, runs, streams, forecasts)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
