"""Full-text queries on analyzed fields, scored by the corpus's similarity model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions import spans
from sparksift.functions.columns import (
    all_of,
    any_of,
    count_true,
    inclusive_range,
    sum_of,
)
from sparksift.functions.edits import auto_fuzziness, edit_distance
from sparksift.operators.search.compound import (
    match_at_least,
    disjunction_max,
    apply_boost,
)
from sparksift.operators.search.query import Clause, Corpus, Query, query


def _mark_term(corpus: Corpus, field: str, word: str) -> None:
    corpus.mark(field, lambda: spans.term_spans(corpus.terms(field), word))


def _build_term_clause(
    corpus: Corpus, field: str, word: str, boost: float = 1.0
) -> Clause:
    _mark_term(corpus, field, word)
    return apply_boost(corpus.term_clause(field, word), boost)


def _distinct_terms(corpus: Corpus, field: str, text: str) -> list[str]:
    return list(dict.fromkeys(corpus.analyze(field, text)))


@query
def match(
    corpus: Corpus,
    field: str,
    text: str,
    operator: str = "or",
    minimum_should_match: str | int = 1,
    fuzziness: str | int = 0,
) -> Clause:
    """Match any, all ('and') or `minimum_should_match` of the terms in `text`, summing their scores."""
    words = _distinct_terms(corpus, field, text)
    clauses = [
        (
            fuzzy(field, w, fuzziness)(corpus)
            if fuzziness
            else _build_term_clause(corpus, field, w)
        )
        for w in words
    ]
    return match_at_least(
        clauses, {"or": minimum_should_match, "and": "100%"}[operator]
    )


@query
def fuzzy(
    corpus: Corpus,
    field: str,
    word: str,
    fuzziness: str | int = "auto",
    prefix_length: int = 0,
    max_expansions: int = 50,
) -> Clause:
    """Match terms within `fuzziness` edits of `word`. Each edit lowers the score.

    Expansions are ranked by edit distance, then descending document frequency.
    """
    query_term, term = F.lit(word), F.col("term")
    max_edits = auto_fuzziness(query_term) if fuzziness == "auto" else F.lit(fuzziness)
    candidates = (
        corpus.vocabulary(field)
        .filter(
            term.startswith(word[:prefix_length])
            & (F.abs(F.length(term) - len(word)) <= max_edits)
        )
        .select(
            "term",
            "df",
            edit_distance(query_term, term).alias("edits"),
            max_edits.alias("allowed"),
        )
        .orderBy(F.asc_nulls_last("edits"), F.desc("df"), "term")
        .take(max_expansions)
    )
    expansions = [
        row for row in candidates if row.edits is not None and row.edits <= row.allowed
    ]
    return disjunction_max(
        [
            _build_term_clause(corpus, field, row.term, 1 / (1 + row.edits))
            for row in expansions
        ]
    )


def _score_phrase(
    corpus: Corpus, field: str, words: Sequence[str | None], phrase_frequency: Column
) -> Clause:
    """Score a phrase using the phrase frequency as each word's term frequency."""
    term_stats = [corpus.stats(field, word) for word in words if word is not None]
    has_all_terms = all_of(stats.tf > 0 for stats in term_stats)
    score = sum_of(
        corpus.similarity(replace(stats, tf=phrase_frequency)) for stats in term_stats
    )
    return Clause(
        has_all_terms & (phrase_frequency > 0), score if words else F.lit(1.0)
    )


@query
def match_phrase(corpus: Corpus, field: str, text: str, slop: int = 0) -> Clause:
    """The terms in sequence. One word in between needs `slop` 1, and two swapped words need 2."""
    words = corpus.phrase(field, text)
    terms = corpus.terms(field)
    if not words:
        return Clause.constant(F.lit(False))

    def is_phrase_start(span: Column) -> Column:
        starts = inclusive_range(span["start"] - slop, span["start"])
        return F.exists(
            starts,
            lambda start: spans.phrase_matches_at(terms, F.lit(words), start, slop),
        )

    matches = (
        F.filter(spans.term_spans(terms, words[0]), is_phrase_start)
        if slop
        else spans.phrase_spans(terms, words)
    )
    padding = {"pre": len(words) - 1 + slop, "post": slop} if slop else {}
    corpus.mark(
        field,
        lambda: spans.overlapping(spans.term_spans(terms, *words), matches, **padding),
    )
    return _score_phrase(corpus, field, words, F.array_size(matches))


@query
def match_phrase_prefix(
    corpus: Corpus, field: str, text: str, max_expansions: int = 50
) -> Clause:
    """Match a phrase, expanding its last word to the first `max_expansions` terms with that prefix."""
    words = corpus.phrase(field, text)
    terms = corpus.terms(field)
    if not words:
        return Clause.constant(F.lit(False))
    *leading, prefix = words
    completions = (
        corpus.vocabulary(field)
        .filter(F.col("term").startswith(prefix))
        .orderBy("term")
    )
    matches = spans.term_spans(
        terms, *(row.term for row in completions.take(max_expansions))
    )
    if leading:
        matches = spans.near(spans.phrase_spans(terms, leading), matches, slop=0)
    corpus.mark(field, lambda: matches)
    return _score_phrase(corpus, field, leading, F.array_size(matches))


@query
def match_bool_prefix(
    corpus: Corpus, field: str, text: str, operator: str = "or"
) -> Clause:
    """Match the terms in any order, treating the last as a prefix."""
    words = corpus.analyze(field, text)
    clauses = [
        _build_term_clause(corpus, field, word) for word in dict.fromkeys(words[:-1])
    ]
    if words:
        clauses.append(any_term(field, lambda term: term.startswith(words[-1]))(corpus))
    return match_at_least(clauses, {"or": 1, "and": "100%"}[operator])


@query
def any_term(corpus: Corpus, field: str, test: Callable[[Column], Column]) -> Clause:
    """Match if any term in the analyzed field satisfies `test`, such as a prefix or pattern check. The score is 1."""
    corpus.mark(field, lambda: spans.matching_spans(corpus.terms(field), test))
    return Clause.constant(F.exists(corpus.terms(field), lambda term: test(term)))


@query
def multi_match(
    corpus: Corpus,
    fields: Mapping[str, float],
    text: str,
    mode: str = "best_fields",
    tie_breaker: float = 0.0,
) -> Clause:
    """Match across multiple fields, each with its own boost.

    'best_fields' scores by the best field, 'most_fields' sums all fields, and 'best_per_term' uses each term's best
    field. 'cross_fields' is 'best_per_term' with blended statistics, so rarity in one field does not inflate a score.
    """
    if mode == "cross_fields":
        words = dict.fromkeys(
            word for field in fields for word in corpus.analyze(field, text)
        )
        return match_at_least(
            [
                disjunction_max(
                    _build_blended_clauses(corpus, fields, word), tie_breaker
                )
                for word in words
            ]
        )
    clauses = [
        {
            word: _build_term_clause(corpus, field, word, boost)
            for word in _distinct_terms(corpus, field, text)
        }
        for field, boost in fields.items()
    ]
    if mode == "best_per_term":
        words = dict.fromkeys(word for field in clauses for word in field)
        return match_at_least(
            [
                disjunction_max(
                    [field[w] for field in clauses if w in field], tie_breaker
                )
                for w in words
            ]
        )
    per_field = [match_at_least(list(field.values())) for field in clauses]
    return {
        "best_fields": lambda: disjunction_max(per_field, tie_breaker),
        "most_fields": lambda: match_at_least(per_field),
    }[mode]()


def _build_blended_clauses(
    corpus: Corpus, fields: Mapping[str, float], word: str
) -> list[Clause]:
    clauses = []
    for field, stats in corpus.blended_stats(list(fields), word).items():
        _mark_term(corpus, field, word)
        clauses.append(Clause(stats.tf > 0, corpus.similarity(stats) * fields[field]))
    return clauses


def count_rare_and_frequent_terms(
    corpus: Corpus, field: str, text: str, cutoff: float
) -> tuple[Column, Column]:
    """Count the rare and the frequent terms of `text` that a document contains.

    A term is frequent if the fraction of documents containing it exceeds `cutoff`.
    """
    term_stats = [
        corpus.stats(field, word) for word in _distinct_terms(corpus, field, text)
    ]
    is_frequent = [
        F.zeroifnull(F.try_divide(stats.df, stats.docs)) > cutoff
        for stats in term_stats
    ]
    is_present = [stats.tf > 0 for stats in term_stats]
    frequent_count = count_true(
        present & frequent for present, frequent in zip(is_present, is_frequent)
    )
    return count_true(is_present) - frequent_count, frequent_count


@query
def common_terms(corpus: Corpus, field: str, text: str, cutoff: float = 0.01) -> Clause:
    """Match on rare terms, using frequent terms only for scoring. If no query term is rare, all must match."""
    clauses = [
        _build_term_clause(corpus, field, word)
        for word in _distinct_terms(corpus, field, text)
    ]
    rare_count, frequent_count = count_rare_and_frequent_terms(
        corpus, field, text, cutoff
    )
    is_match = any_of(clause.matches for clause in clauses) & (
        (rare_count > 0) | (frequent_count == len(clauses))
    )
    return Clause(is_match, match_at_least(clauses).score)


def positional_query(
    field: str, rule: Callable[..., Column], aligned_fields: Sequence[str] = ()
) -> Query:
    """Build a span or interval query. `rule` computes spans from the field's terms using `functions.spans`.

    `rule` also receives the terms of any `aligned_fields`, which contain the same text with different analyzers.
    The score approaches 1 as the number of spans grows, and narrower spans carry more weight.
    """

    def build_clause(corpus: Corpus) -> Clause:
        matches = rule(*(corpus.terms(name) for name in (field, *aligned_fields)))
        corpus.mark(field, lambda: matches)
        weight = F.aggregate(
            spans.widths(matches), F.lit(0.0), lambda acc, width: acc + 1 / width
        )
        return Clause(F.array_size(matches) > 0, 1 - 1 / (1 + weight))

    return build_clause
