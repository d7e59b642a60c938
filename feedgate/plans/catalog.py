"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans import (
    decoding,
    delivery,
    feed_health,
    history,
    monitoring,
    people,
    producing,
    rule_upkeep,
    validation,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        decoding,
        validation,
        people,
        delivery,
        monitoring,
        feed_health,
        history,
        rule_upkeep,
        producing,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
