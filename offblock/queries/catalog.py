"""Catalog of built-in queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "ingest",
    "reports",
    "row_features",
    "delay_history",
    "airports",
    "encoding",
    "feature_tables",
    "sampling",
    "models",
    "evaluation",
    "estimates",
    "upkeep",
    "streams",
)


def discover_queries(*module_names: str) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions that take ``data_dir`` and are defined in the given modules."""
    queries = {}
    for module_name in module_names:
        module = importlib.import_module(f"{__package__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries[name] = function
    return queries
