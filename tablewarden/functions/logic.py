"""Column expression helpers for conditions and reports."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(column) for column in columns)


def first_matching_label(cases: Iterable[tuple[str | Column, Column]]) -> Column:
    """Return the label of the first `(label, condition)` pair whose condition is true, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases), F.lit(None)
    )


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
