"""Positional matching. Spans are sorted arrays of structs with `start` and an exclusive `end`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    all_of,
    as_column,
    holds,
    let,
    record,
)


def _span(start: Column, end: Column) -> Column:
    return record(start=start, end=end)


def matching_spans(terms: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return a span for each term that satisfies `predicate`, such as a prefix, wildcard or fuzzy match."""
    return F.array_compact(
        F.transform(
            terms, lambda term, pos: F.when(predicate(term), _span(pos, pos + 1))
        )
    )


def term_spans(terms: ColumnLike, *query_terms: str) -> Column:
    return matching_spans(terms, lambda term: term.isin(*query_terms))


def prefix_spans(terms: ColumnLike, prefix: str) -> Column:
    return matching_spans(terms, lambda term: term.startswith(prefix))


def phrase_spans(terms: ColumnLike, phrase: Sequence[str | None]) -> Column:
    """Return a span for each occurrence of a phrase. None matches any single position."""

    def match_at(_: Column, pos: Column) -> Column:
        is_match = all_of(
            F.get(terms, pos + offset) == term
            for offset, term in enumerate(phrase)
            if term is not None
        )
        return F.when(is_match, _span(pos, pos + len(phrase)))

    return F.array_compact(F.transform(terms, match_at))


def union_spans(*spans: ColumnLike) -> Column:
    return F.sort_array(F.array_distinct(F.concat(*spans)))


def near(
    first: ColumnLike, second: ColumnLike, slop: int, in_order: bool = True
) -> Column:
    """Extend each span of `first` through the next span of `second`, keeping pairs at most `slop` terms apart."""
    if not in_order:
        return union_spans(near(first, second, slop), near(second, first, slop))

    def extend_span(span: Column, others: Column) -> Column:
        next_span = F.get(others, _count_starting_before(others, span["end"]))
        return let(
            next_span,
            lambda other: F.when(
                other["start"] - span["end"] <= slop, _span(span["start"], other["end"])
            ),
        )

    return let(
        as_column(second),
        lambda others: F.array_compact(
            F.transform(first, lambda s: extend_span(s, others))
        ),
    )


def minimal_intervals(
    first: ColumnLike, second: ColumnLike, max_gaps: int, ordered: bool = False
) -> Column:
    """Return the intervals bounded by one span from each input that contain no shorter such interval."""

    def filter_minimal(spans: Column) -> Column:
        return _filter_by_relation(
            spans,
            spans,
            lambda span, other: _contains(span, other) & (span != other),
            keep=False,
        )

    return let(near(first, second, max_gaps, ordered), filter_minimal)


def all_near(clauses: ColumnLike, slop: int, in_order: bool = False) -> Column:
    """Return the minimal intervals in which every clause matches at a distinct position.

    `clauses` is an array of any number of ascending position lists, such as the starts of single-term spans. They may
    come from different fields with aligned positions. The gaps in an interval may total at most `slop`
    positions. Without `in_order`, any two lists must be disjoint, or one must be a subset of the other.
    """

    def match_at(position_lists: Column, start: Column) -> Column:
        def assign_position(assigned: Column, positions: Column) -> Column:
            min_position = (
                F.coalesce(F.array_max(assigned) + 1, start) if in_order else start
            )
            candidates = F.slice(
                positions,
                _bisect_left(positions, min_position) + 1,
                F.array_size(assigned) + 1,
            )
            return let(
                F.get(F.array_except(candidates, assigned), 0),
                lambda pos: _append_position(assigned, pos),
            )

        def build_interval(assigned: Column) -> Column:
            end = F.array_max(assigned) + 1
            is_match = (F.array_min(assigned) == start) & (
                end - start - F.array_size(assigned) <= slop
            )
            return F.when(is_match, _span(start, end))

        return F.aggregate(
            position_lists,
            F.array().cast("array<int>"),
            assign_position,
            build_interval,
        )

    def filter_minimal(intervals: Column) -> Column:
        return F.filter(
            intervals,
            lambda span, index: ~holds(
                F.get(intervals, index + 1)["end"] == span["end"]
            ),
        )

    def find_intervals(position_lists: Column) -> Column:
        starts = (
            F.get(position_lists, 0)
            if in_order
            else F.sort_array(F.array_distinct(F.flatten(position_lists)))
        )
        return let(
            F.array_compact(
                F.transform(starts, lambda start: match_at(position_lists, start))
            ),
            filter_minimal,
        )

    # Assign the shortest lists first, so greedily taking the first free position never blocks a later clause.
    shortest_first = F.sort_array(
        F.transform(
            clauses, lambda clause: record(size=F.array_size(clause), own=clause)
        )
    )["own"]
    return let(as_column(clauses) if in_order else shortest_first, find_intervals)


def _append_position(assigned: Column, position: Column) -> Column:
    return F.when(F.isnotnull(position), F.array_append(assigned, position))


def within_first(spans: ColumnLike, end: int) -> Column:
    """Return the spans that lie within the first `end` positions."""
    return F.filter(spans, lambda span: span["end"] <= end)


def containing(spans: ColumnLike, little: ColumnLike, keep: bool = True) -> Column:
    """Return the spans that contain a span from `little`. Set `keep` to False to invert the filter."""
    return _filter_by_relation(spans, little, _contains, keep)


def within(spans: ColumnLike, big: ColumnLike, keep: bool = True) -> Column:
    return _filter_by_relation(
        spans, big, lambda span, other: _contains(other, span), keep
    )


def overlapping(
    spans: ColumnLike,
    others: ColumnLike,
    keep: bool = True,
    pre: int = 0,
    post: int = 0,
) -> Column:
    """Return the spans that overlap one of `others` when padded by `pre` and `post` positions."""
    return _filter_by_relation(
        spans,
        others,
        lambda span, other: other["end"] > span["start"] - pre,
        keep,
        pre,
        post,
    )


def excluding(
    spans: ColumnLike, others: ColumnLike, pre: int = 0, post: int = 0
) -> Column:
    return overlapping(spans, others, False, pre, post)


def before(spans: ColumnLike, others: ColumnLike) -> Column:
    return let(
        F.array_max(as_column(others)["start"]),
        lambda max_start: F.filter(spans, lambda span: span["end"] <= max_start),
    )


def after(spans: ColumnLike, others: ColumnLike) -> Column:
    return let(
        F.array_min(as_column(others)["end"]),
        lambda min_end: F.filter(spans, lambda span: span["start"] >= min_end),
    )


def widths(spans: ColumnLike) -> Column:
    return F.transform(spans, lambda span: span["end"] - span["start"])


def _contains(big: Column, little: Column) -> Column:
    return (big["start"] <= little["start"]) & (little["end"] <= big["end"])


def _bisect_left(
    ordered: Column,
    target: Column,
    key: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Count the elements of a sorted array that are less than `target`, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            key(F.get(ordered, next_count - 1)) < target, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.log2(F.array_size(ordered) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
    )


def _count_starting_before(spans: Column, position: Column) -> Column:
    return _bisect_left(spans, position, lambda span: span["start"])


def _filter_by_relation(
    spans: ColumnLike,
    others: ColumnLike,
    relation,
    keep: bool,
    pre: int = 0,
    post: int = 0,
) -> Column:
    """Filter spans by whether `relation` holds with any of `others`, testing only those close enough to overlap."""

    def filter_spans(other_spans: Column, max_width: Column) -> Column:
        def is_related(span: Column) -> Column:
            hi = _count_starting_before(other_spans, span["end"] + post)
            candidates = let(
                _count_starting_before(other_spans, span["start"] - pre - max_width),
                lambda lo: F.slice(other_spans, lo + 1, hi - lo),
            )
            return F.exists(candidates, lambda other: relation(span, other))

        return F.filter(spans, lambda span: is_related(span) == keep)

    return let(
        as_column(others),
        lambda other_spans: let(
            F.array_max(widths(other_spans)),
            lambda max_width: filter_spans(other_spans, max_width),
        ),
    )


def phrase_matches_at(
    terms: ColumnLike, phrase: Column, start: Column, slop: Column | int
) -> Column:
    """Check whether each phrase term i matches at a distinct position in [`start` + i, `start` + i + `slop`].

    The ranges have equal length, so greedily assigning the first free position never blocks a later term.
    A gap (null term) in the phrase needs no position.
    """

    def assign_position(assigned: Column, term: Column) -> Column:
        min_position = start + F.array_size(assigned)
        candidates = F.filter(
            F.sequence(min_position, min_position + slop),
            lambda pos: (F.get(terms, pos) == term) & ~F.array_contains(assigned, pos),
        )
        return let(
            F.when(term.isNull(), -1).otherwise(F.get(candidates, 0)),
            lambda pos: _append_position(assigned, pos),
        )

    return holds(
        F.array_size(F.aggregate(phrase, F.array().cast("array<int>"), assign_position))
        > 0
    )
