"""Registry of the predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from hirelake.queries import (
    analytics,
    audits,
    cleaning,
    dashboard,
    ingest,
    learning,
    market,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        cleaning,
        analytics,
        dashboard,
        market,
        audits,
        learning,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
