"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches ``predicate``, or null."""
    return F.get(F.filter(values, predicate), 0)


def last_where(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that matches ``predicate``, or null."""
    return F.try_element_at(F.filter(values, predicate), F.lit(-1))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` reuses it."""
    return F.get(F.transform(F.array(value), func), 0)
