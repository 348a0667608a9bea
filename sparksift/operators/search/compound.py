"""Compound queries that combine other queries or modify their scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.arrays import summarize
from sparksift.functions.columns import (
    all_of,
    any_of,
    count_true,
    holds,
    score_key,
    sum_of,
)
from sparksift.functions.scoring import (
    proximity_score,
    combine,
    required_matches,
    saturation,
)
from sparksift.operators.search.query import Clause, Corpus, QueryLike, query


def apply_boost(clause: Clause, boost: float) -> Clause:
    return clause if boost == 1 else Clause(clause.matches, clause.score * boost)


def match_at_least(clauses: Sequence[Clause], minimum: str | int = 1) -> Clause:
    """Require `minimum` matching clauses, as parsed by `required_matches`, and sum their scores."""
    conditions = [clause.matches for clause in clauses]
    if minimum == 1 or not clauses:
        meets_minimum = any_of(conditions)
    else:
        meets_minimum = count_true(conditions) >= required_matches(
            F.lit(str(minimum)), F.lit(len(clauses))
        )
    return Clause(meets_minimum, sum_of(clause.score_or_zero for clause in clauses))


def disjunction_max(clauses: Sequence[Clause], tie_breaker: float = 0.0) -> Clause:
    """Match if any clause matches. The score is the maximum plus `tie_breaker` times the sum of the others."""
    any_match = match_at_least(clauses)
    max_score = F.array_max(
        F.array(F.lit(0.0), *(clause.score_or_zero for clause in clauses))
    )
    return Clause(
        any_match.matches,
        (
            max_score + tie_breaker * (any_match.score - max_score)
            if tie_breaker
            else max_score
        ),
    )


@query
def boolean(
    corpus: Corpus,
    must: Sequence[QueryLike] = (),
    should: Sequence[QueryLike] = (),
    filters: Sequence[QueryLike] = (),
    must_not: Sequence[QueryLike] = (),
    minimum_should_match: str | int | None = None,
) -> Clause:
    """Combine queries, summing the `must` and `should` scores. `filters` and `must_not` do not affect the score.

    Unless `minimum_should_match` is set, one `should` clause is required when there is no `must` or filter, and
    none otherwise. `must_not` keeps documents that lack the field.
    """
    required = [corpus.clause(subquery) for subquery in must]
    conditions = [
        clause.matches for clause in (*map(corpus.clause, filters), *required)
    ]
    conditions += [
        ~holds(corpus.unmarked().clause(subquery).matches) for subquery in must_not
    ]
    optional = match_at_least(
        [corpus.clause(subquery) for subquery in should], minimum_should_match or 1
    )
    if should and (minimum_should_match or not (must or filters)):
        conditions.append(optional.matches)
    return Clause(
        all_of(conditions), sum_of(clause.score for clause in (*required, optional))
    )


@query
def boost(corpus: Corpus, wanted: QueryLike, factor: float) -> Clause:
    return apply_boost(corpus.clause(wanted), factor)


@query
def constant_score(corpus: Corpus, wanted: QueryLike, score: float = 1.0) -> Clause:
    return Clause.constant(corpus.clause(wanted).matches, score)


@query
def dis_max(
    corpus: Corpus, queries: Sequence[QueryLike], tie_breaker: float = 0.0
) -> Clause:
    return disjunction_max(
        [corpus.clause(subquery) for subquery in queries], tie_breaker
    )


@query
def boosting(
    corpus: Corpus, positive: QueryLike, negative: QueryLike, negative_boost: float
) -> Clause:
    """Match `positive`, multiplying the score by `negative_boost` where `negative` also matches."""
    clause = corpus.clause(positive)
    return Clause(
        clause.matches,
        clause.score
        * F.when(corpus.clause(negative).matches, negative_boost).otherwise(1.0),
    )


@query
def script_score(
    corpus: Corpus, wanted: QueryLike, formula: Callable[[Column], Column]
) -> Clause:
    """Replace the score with `formula(score)`. The formula may also reference any field."""
    clause = corpus.clause(wanted)
    return Clause(clause.matches, formula(clause.score))


@query
def function_score(
    corpus: Corpus,
    wanted: QueryLike,
    functions: Sequence[Column | tuple[QueryLike, Column | float]],
    score_mode: str = "multiply",
    boost_mode: str = "multiply",
    max_boost: float | None = None,
    min_score: float | None = None,
) -> Clause:
    """Combine a query's score with per-document scoring functions.

    Each function is a Column, or a (filter, value) pair that applies only to documents matching the filter.
    `score_mode` combines the function values. `boost_mode` combines the result with the score, or can 'replace' it.
    """
    clause = corpus.clause(wanted)
    values = [
        (
            function
            if isinstance(function, Column)
            else F.when(corpus.clause(function[0]).matches, function[1])
        )
        for function in functions
    ]
    factor = F.least(
        F.coalesce(combine(values, score_mode), F.lit(1.0)), F.lit(max_boost)
    )
    score = (
        factor
        if boost_mode == "replace"
        else combine([clause.score, factor], boost_mode)
    )
    if min_score is None:
        return Clause(clause.matches, score)
    return Clause(
        F.when(clause.matches, score_key(score) >= round(min_score * 1e6)), score
    )


@query
def rank_feature(
    corpus: Corpus, field: str, pivot: float | None = None, exponent: float = 1
) -> Clause:
    """Match documents with a positive feature value, scored from 0 to 1. `pivot` defaults to the geometric mean."""
    feature, _ = corpus.values(field)
    resolved_pivot = (
        corpus.documents.agg(F.exp(F.avg(F.ln(feature)))).scalar()
        if pivot is None
        else pivot
    )
    return Clause(feature > 0, saturation(feature, resolved_pivot, exponent))


@query
def distance_feature(corpus: Corpus, distance: Column, pivot: float) -> Clause:
    """Score documents by temporal or spatial proximity. Smaller distances score higher."""
    return Clause(distance.isNotNull(), proximity_score(distance, pivot))


def inner_hits(corpus: Corpus, path: str, wanted: QueryLike) -> Column:
    """Return the nested objects at `path` that match the entire query, as (`score`, `offset`, `element`) structs."""

    def match_element(element: Column, offset: Column) -> Column:
        clause = corpus.inside(path, element).clause(wanted)
        hit = F.struct(
            clause.score.alias("score"),
            offset.alias("offset"),
            element.alias("element"),
        )
        return F.when(element.isNotNull() & clause.matches, hit)

    return F.array_compact(F.transform(corpus.values(path)[0], match_element))


@query
def nested(
    corpus: Corpus, path: str, wanted: QueryLike, score_mode: str = "avg"
) -> Clause:
    """Match if any nested object at `path` matches the entire query. `score_mode` is avg, max, min, sum or none."""
    hits = inner_hits(corpus, path, wanted)
    return Clause(
        F.array_size(hits) > 0,
        F.lit(0.0) if score_mode == "none" else summarize(hits["score"], score_mode),
    )


@query
def scored_by(
    corpus: Corpus, wanted: QueryLike, field: str, formula: Callable[[Column], Column]
) -> Clause:
    """Score matches by applying `formula` to `field`, which may belong to a nested object."""
    return Clause(corpus.clause(wanted).matches, formula(corpus.values(field)[0]))
