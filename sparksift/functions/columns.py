"""Column helpers shared across the library."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
NamedColumns = Mapping[str, Column]


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnLike] | None) -> list[Column]:
    return [as_column(column).alias(name) for name, column in (columns or {}).items()]


def record(**fields: ColumnLike) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def encode_composite_key(keys: Iterable[str]) -> Column:
    """Serialize the key columns to a JSON string that is unique to each combination of values."""
    return F.to_json(
        F.struct(*keys), {"timestampFormat": "yyyyMMddHHmmssSSSSSS", "timeZone": "UTC"}
    )


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation is true (two-valued logic)."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_columns(operator.and_, conditions, True)


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_columns(operator.or_, conditions, False)


def sum_of(values: Iterable[Column]) -> Column:
    return _reduce_columns(operator.add, values, 0)


def product_of(values: Iterable[Column]) -> Column:
    return _reduce_columns(operator.mul, values, 1)


def _reduce_columns(combine, columns: Iterable[Column], identity) -> Column:
    columns = list(columns)
    return reduce(combine, columns) if columns else F.lit(identity)


def count_true(conditions: Iterable[Column]) -> Column:
    return sum_of(holds(condition).cast("int") for condition in conditions)


def matching_labels(conditions: NamedColumns) -> Column:
    """Return the names of the conditions that a row matches, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_label(
    conditions: NamedColumns, default: str | None = None
) -> Column:
    """Return the name of the first condition that a row matches, or `default` if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(default),
    )


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def score_key(score: ColumnLike) -> Column:
    """Quantize a score to integer millionths, so floating-point summation order does not decide ranking ties."""
    return F.floor(as_column(score) * 1e6 + 0.5)


def inclusive_range(first: Column | int, last: Column | int) -> Column:
    """Return the integers from `first` to `last` inclusive, or an empty array where `sequence` would count down."""
    first, last = F.lit(first), F.lit(last)
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())


def let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive array referenced in one would be
    recomputed for every element. Aggregating an empty array passes the initial value straight to the finish function.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))
