"""Helpers for combining conditions and avoiding repeated evaluation of expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, lit, transform


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps those rows."""
    return coalesce(condition, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once and bind it for reuse within ``body``."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Predicate pushdown inlines an expression into every filter pushed below it. Wrapping the value
    in a generator prevents this, as the optimizer cannot push those filters below the generator.
    """
    return explode(array(value))
