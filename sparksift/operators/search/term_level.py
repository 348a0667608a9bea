"""Term-level queries on exact, unanalyzed values. A multi-valued field matches if any of its values does."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions import ip
from sparksift.functions.columns import (
    ColumnLike,
    all_of,
    any_of,
    as_column,
    count_true,
    let,
)
from sparksift.functions.patterns import fits, wildcard_to_regex
from sparksift.functions.times import Interval
from sparksift.operators.search.query import Clause, Corpus, Query, query


@query
def match_all(corpus: Corpus, boost: float = 1.0) -> Clause:
    return Clause.constant(F.lit(True), boost)


@query
def match_none(corpus: Corpus) -> Clause:
    return Clause.constant(F.lit(False))


@query
def term(corpus: Corpus, field: str, value) -> Clause:
    return Clause.constant(
        corpus.any_value(field, lambda field_value: field_value == value)
    )


@query
def terms(corpus: Corpus, field: str, values: Sequence) -> Clause:
    """Match any of `values`. Use on the id field to select documents by id."""
    return Clause.constant(
        corpus.any_value(field, lambda field_value: field_value.isin(*values))
    )


@query
def terms_set(
    corpus: Corpus, field: str, values: Sequence, minimum: ColumnLike
) -> Clause:
    """Match documents containing at least `minimum` of `values` (evaluated per document), and always at least one."""
    match_count = count_true(
        term(field, value)(corpus).matches for value in dict.fromkeys(values)
    )
    return Clause(
        (match_count >= as_column(minimum)) & (match_count > 0),
        match_count.cast("double"),
    )


@query
def in_range(
    corpus: Corpus, field: str, *, gt=None, gte=None, lt=None, lte=None
) -> Clause:
    """Match documents where a single value satisfies all the given bounds."""
    bounds = (
        (operator.gt, gt),
        (operator.ge, gte),
        (operator.lt, lt),
        (operator.le, lte),
    )

    def is_in_range(value: Column) -> Column:
        return all_of(
            [
                value.isNotNull(),
                *(
                    compare(value, bound)
                    for compare, bound in bounds
                    if bound is not None
                ),
            ]
        )

    return Clause.constant(corpus.any_value(field, is_in_range))


@query
def stored_range(
    corpus: Corpus, field: str, low, high, relation: str = "intersects"
) -> Clause:
    """Match stored ranges (structs of `low` and `high`) that intersect, contain or are within the given range."""
    predicates = {
        "intersects": lambda stored: (stored["low"] <= high) & (stored["high"] >= low),
        "contains": lambda stored: (stored["low"] <= low) & (stored["high"] >= high),
        "within": lambda stored: (stored["low"] >= low) & (stored["high"] <= high),
    }
    return Clause.constant(corpus.any_value(field, predicates[relation]))


def relative_range(
    field: str, now: datetime, interval: Interval, start: int, end: int
) -> Query:
    """Match whole intervals relative to the one containing `now`; `start=-1, end=0` is the previous interval."""
    return in_range(
        field, gte=interval.floor(F.lit(now), start), lt=interval.floor(F.lit(now), end)
    )


@query
def exists(corpus: Corpus, field: str) -> Clause:
    """Match documents with a non-null value in `field`. An empty string counts; an empty array does not."""
    return Clause.constant(corpus.any_value(field, F.isnotnull))


@query
def prefix(corpus: Corpus, field: str, value: str) -> Clause:
    return Clause.constant(
        corpus.any_value(field, lambda field_value: field_value.startswith(value))
    )


@query
def regexp(corpus: Corpus, field: str, pattern: str) -> Clause:
    """Match the entire value against a Java regular expression."""
    return Clause.constant(
        corpus.any_value(field, lambda field_value: fits(field_value, pattern))
    )


def wildcard(field: str, pattern: str) -> Query:
    """Match the entire value against a wildcard pattern, where ? is one character and * is zero or more."""
    return regexp(field, wildcard_to_regex(pattern))


@query
def in_networks(corpus: Corpus, field: str, *cidrs: str) -> Clause:
    """Match IP addresses in any of the CIDR blocks, regardless of address notation."""

    def is_in_any_network(address: Column) -> Column:
        return let(
            ip.address_key(address),
            lambda key: any_of(ip.in_network(key, cidr) for cidr in cidrs),
        )

    return Clause.constant(corpus.any_value(field, is_in_any_network))
