"""Helpers that control when and how often Spark evaluates an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform, when


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines projected expressions into the filter, so a predicate on six parsed
    fields would parse each message seven times. Filters on a generator's output are not pushed
    down, while filters on other columns still reach the scan.
    """
    return explode(array(expression))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def case_when(*cases: tuple[Column, object]) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs. Returns null if no condition matches."""
    expression = when(*cases[0])
    for case in cases[1:]:
        expression = expression.when(*case)
    return expression
