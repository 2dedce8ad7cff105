"""Ready-made jobs: functions of (spark, folder_of_tables) returning a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = ("clicks", "counters", "events", "offsets", "visitors", "words")
_HELPERS = {"weblog_messages", "clicks", "requests"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name, found in the plan modules."""
    import importlib
    found = {}
    for module_name in _MODULES:
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in _HELPERS and params[:2] == ["spark", "root"]):
                found[name] = fn
    return found
