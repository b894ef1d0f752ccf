"""Small helpers for combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sequence, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def index_range(count: Column) -> Column:
    """Return an array of indices from 0 to ``count`` - 1. ``count`` must be at least 1."""
    return sequence(lit(0), count - 1)


def first_matching_label(
    *, otherwise: str | None = None, **conditions: Column
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Returns 0 rather than null if no rows match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
