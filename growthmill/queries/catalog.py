"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growthmill.queries import (
    audit,
    feed,
    forecasts,
    lifetime,
    marketing,
    profiles,
    steps,
    touches,
)

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame


QUERIES: dict[str, Query] = {
    name: function
    for module in (
        marketing,
        touches,
        lifetime,
        forecasts,
        feed,
        profiles,
        audit,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_query(function)
}
