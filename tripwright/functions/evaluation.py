"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that its expression is not inlined into downstream filters.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at every
    reference. A generator blocks this, while filters on other columns are still pushed down.
    """
    return F.explode_outer(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
