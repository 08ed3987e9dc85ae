"""General column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases), F.lit(default)
    )


def nulls_last(value: ColumnOrName) -> Column:
    """Build a sort key for ``min`` and ``min_by`` that orders nulls last."""
    value = as_column(value)
    return F.struct(value.isNull().alias("missing"), value.alias("value"))


def max_by_weight(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: return the value with the largest weight. Ties go to the smallest, nulls last."""
    return F.min_by(value, F.struct(-as_column(weight), nulls_last(value)))


def all_not_null(*column_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this allows filter pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))
