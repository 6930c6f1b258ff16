"""General helpers for building expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    The optimizer inlines a projected expression into every filter that references it, which would
    reparse a document for each predicate. Filters are not pushed down through a generator.
    """
    return F.explode(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Can be nested inside other expressions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in names)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))
