"""Run a single query against a DataFrame.

A query is a function that maps a `Corpus` to two Columns: a match predicate and a score. Rows are scored
within their partitions, so the table is never shuffled. Term statistics come from a single aggregation over
the whole table, which Catalyst prunes when the score is unused.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from sparksift.functions.analysis import (
    Analyzer,
    has_position_gaps,
    occurrences,
    standard,
    term_count,
)
from sparksift.functions.arrays import extract_nested_value, field_values
from sparksift.functions.columns import (
    ColumnLike,
    alias_columns,
    any_of,
    holds,
    matching_labels,
)
from sparksift.functions.scoring import BM25, Similarity, TermStats
from sparksift.operators.text.vocabulary import document_frequencies
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import materialize

_Arguments = ParamSpec("_Arguments")
_POSITION_GAP = 100


@dataclass(frozen=True)
class Clause:
    """A match predicate and its score. A null `matches` counts as false; `score` is valid only for matching rows."""

    matches: Column
    score: Column

    @classmethod
    def constant(cls, matches: Column, score: float = 1.0) -> Clause:
        return cls(matches, F.lit(float(score)))

    @property
    def score_or_null(self) -> Column:
        return F.when(self.matches, self.score)

    @property
    def score_or_zero(self) -> Column:
        return F.when(self.matches, self.score).otherwise(0.0)


class Corpus:
    """The query context for a table. Tracks the helper columns that queries request, which `select` then adds."""

    def __init__(
        self,
        documents: DataFrame,
        analyzers: Mapping[str, Analyzer] | None = None,
        similarity: Similarity = BM25,
    ):
        self.documents = documents
        self.similarity = similarity
        self._analyzers = analyzers or {}
        self._fields: dict[str, int] = {}
        self._terms: dict[tuple[int, str], int] = {}
        self._blends: dict[tuple[str, ...], int] = {}
        self._scores: dict[str, Column] = {}
        self._elements: dict[str, tuple[Column, DataType]] = {}
        self._vocabularies: dict[str, DataFrame] = {}
        self._marks: dict[str, list[Callable[[], Column]]] = {}

    def clause(self, query: QueryLike) -> Clause:
        """Compile a query to a clause. A boolean Column is treated as a query with a constant score of 1."""
        return Clause.constant(query) if isinstance(query, Column) else query(self)

    def values(self, field: str) -> tuple[Column, bool]:
        """Return the column for a dotted field path and whether it is multi-valued (an array)."""
        for path, (element, data_type) in reversed(self._elements.items()):
            if field.startswith(f"{path}."):
                return extract_nested_value(
                    element, data_type, field.removeprefix(f"{path}.").split(".")
                )
        return field_values(self.documents.schema, field)

    def any_value(self, field: str, predicate: Callable[[Column], Column]) -> Column:
        values, is_array = self.values(field)
        return (
            F.exists(values, lambda value: predicate(value))
            if is_array
            else predicate(values)
        )

    def inside(self, path: str, element: Column) -> Corpus:
        """Return a scoped corpus that resolves fields under the array at `path` against a single `element`."""
        data_type = self.documents.schema
        for name in path.split("."):
            data_type = data_type[name].dataType
            data_type = (
                data_type.elementType if isinstance(data_type, ArrayType) else data_type
            )
        scoped = copy(self)
        scoped._elements = {**self._elements, path: (element, data_type)}
        return scoped

    def analyzer(self, field: str) -> Analyzer:
        return self._analyzers.get(field, standard)

    def phrase(self, field: str, text: str) -> list[str | None]:
        """Analyze query text with the field's analyzer, leaving None for each token removed between terms."""
        single_row_df = self.documents.sparkSession.sql("VALUES (0)")
        terms = single_row_df.select(self.analyzer(field)(F.lit(text))).first()[0] or []
        positions = [pos for pos, term in enumerate(terms) if term is not None]
        return terms[positions[0] : positions[-1] + 1] if positions else []

    def analyze(self, field: str, text: str) -> list[str]:
        return [term for term in self.phrase(field, text) if term is not None]

    def vocabulary(self, field: str) -> DataFrame:
        """Return each `term` in a field with its `df`. Computed once and shared by all clauses that expand terms."""
        if field not in self._vocabularies:
            self._vocabularies[field] = materialize(
                document_frequencies(self.documents, self.analyzed(field))
            )
        return self._vocabularies[field]

    def mark(self, field: str, get_spans: Callable[[], Column]) -> None:
        """Register a callback that returns the spans a clause matches in a field, for optional highlighting."""
        self._marks.setdefault(field, []).append(get_spans)

    def marked_spans(self, field: str) -> list[Column]:
        return [get_spans() for get_spans in self._marks.get(field, [])]

    def unmarked(self) -> Corpus:
        """Return a copy of the corpus for clauses whose matches should not be highlighted."""
        corpus = copy(self)
        corpus._marks = {}
        return corpus

    def analyzed(self, field: str) -> Column:
        """Return an expression for a field's terms. Null position gaps stop phrases from matching across values."""
        values, is_array = self.values(field)
        analyzer = self.analyzer(field)
        if not is_array:
            return analyzer(values)
        gap = F.array_repeat(F.lit(None).cast("string"), _POSITION_GAP)
        return F.flatten(
            F.array_compact(
                F.transform(values, lambda value: F.concat(analyzer(value), gap))
            )
        )

    def _length(self, field: str, terms: ColumnLike) -> Column:
        has_gaps = self.values(field)[1] or has_position_gaps(self.analyzer(field))
        return term_count(F.array_compact(terms) if has_gaps else terms)

    def is_nested(self, field: str) -> bool:
        return any(field.startswith(f"{path}.") for path in self._elements)

    def terms(self, field: str) -> Column:
        """Return a field's terms, analyzed once per row and shared across clauses."""
        return (
            self.analyzed(field)
            if self.is_nested(field)
            else F.col(f"_terms{self._number(field)}")
        )

    def stats(self, field: str, term: str) -> TermStats:
        """Return a term's statistics over all documents with any term in the field, regardless of query filters."""
        field_idx = self._number(field)
        term_idx = self._terms.setdefault((field_idx, term), len(self._terms))
        return TermStats(
            tf=(
                occurrences(self.terms(field), term)
                if self.is_nested(field)
                else F.col(f"_tf{term_idx}")
            ),
            dl=self._length(field, self.terms(field)),
            df=F.col(f"_stats.df{term_idx}"),
            docs=F.col(f"_stats.docs{field_idx}"),
            avgdl=F.col(f"_stats.avgdl{field_idx}"),
        )

    def blended_stats(self, fields: Sequence[str], term: str) -> dict[str, TermStats]:
        """Return a term's per-field statistics, using the maximum `df` and combined document count of `fields`."""
        stats_by_field = {field: self.stats(field, term) for field in fields}
        blend_idx = self._blends.setdefault(tuple(fields), len(self._blends))
        blended = {
            "df": F.array_max(
                F.array(*(stats.df for stats in stats_by_field.values()))
            ),
            "docs": F.col(f"_stats.any{blend_idx}"),
        }
        return {
            field: replace(stats, **blended) for field, stats in stats_by_field.items()
        }

    def term_clause(self, field: str, term: str) -> Clause:
        """Return a clause matching documents that contain `term`, scored once per row and shared across clauses."""
        stats = self.stats(field, term)
        if self.is_nested(field):
            return Clause(stats.tf > 0, self.similarity(stats))
        score_column = f"_score{self._terms[self._number(field), term]}"
        if score_column not in self._scores:
            self._scores[score_column] = F.when(stats.tf > 0, self.similarity(stats))
        return Clause(stats.tf > 0, F.col(score_column))

    def _number(self, field: str) -> int:
        return self._fields.setdefault(field, len(self._fields))

    def select(
        self,
        *extra_columns: ColumnLike,
        where: Column | None = None,
        scored: bool = True,
    ) -> DataFrame:
        """Select the document columns plus `extra_columns`. These and `where` may reference helper columns.

        If `scored` is false, Catalyst can prune unused statistics and scores.
        """
        enriched = self._with_helpers(
            with_once if scored else lambda df, columns: df.withColumns(columns)
        )
        filtered = enriched if where is None else enriched.filter(where)
        return filtered.select(
            *(f"`{name}`" for name in self.documents.columns), *extra_columns
        )

    def _with_helpers(
        self, add_columns: Callable[[DataFrame, dict[str, Column]], DataFrame]
    ) -> DataFrame:
        analyzed = with_once(
            self.documents,
            {f"_terms{n}": self.analyzed(f) for f, n in self._fields.items()},
        )
        if not self._terms:
            return analyzed
        aggregates, tf_columns = {}, {}
        for (field_idx, term), term_idx in self._terms.items():
            tf_columns[f"_tf{term_idx}"] = occurrences(f"_terms{field_idx}", term)
            aggregates[f"df{term_idx}"] = F.count_if(
                F.array_contains(f"_terms{field_idx}", term)
            )
        for field, field_idx in self._fields.items():
            length = F.nullifzero(self._length(field, f"_terms{field_idx}"))
            aggregates |= {
                f"docs{field_idx}": F.count(length),
                f"avgdl{field_idx}": F.avg(length),
            }
        for fields, blend_idx in self._blends.items():
            has_terms = (
                self._length(field, f"_terms{self._fields[field]}") > 0
                for field in fields
            )
            aggregates[f"any{blend_idx}"] = F.count_if(any_of(has_terms))
        statistics = {
            "_stats": analyzed.agg(F.struct(*alias_columns(aggregates))).scalar()
        }
        return add_columns(
            add_columns(with_once(analyzed, tf_columns), statistics), self._scores
        )


Query = Callable[[Corpus], Clause]
QueryLike = Query | Column


def query(
    build: Callable[Concatenate[Corpus, _Arguments], Clause],
) -> Callable[_Arguments, Query]:
    """Turn a clause builder into a query factory. Its first argument, the corpus, is supplied when the query runs."""

    @wraps(build)
    def make_query(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> Query:
        return lambda corpus: build(corpus, *args, **kwargs)

    return make_query


def search(
    documents: DataFrame, search_query: QueryLike, score: str = "score", **settings
) -> DataFrame:
    """Return the matching documents with their scores. `settings` are passed to `Corpus`."""
    corpus = Corpus(documents, **settings)
    clause = corpus.clause(search_query)
    return corpus.select(clause.score.cast("double").alias(score), where=clause.matches)


def filter_matches(
    documents: DataFrame, search_query: QueryLike | None, **settings
) -> DataFrame:
    """Return the matching documents without scores, or all documents if `search_query` is None."""
    if search_query is None:
        return documents
    corpus = Corpus(documents, **settings)
    return corpus.select(where=corpus.clause(search_query).matches, scored=False)


def with_match_flag(
    documents: DataFrame, search_query: QueryLike, flag_column: str, **settings
) -> DataFrame:
    """Add a non-null boolean column indicating whether each document matches."""
    corpus = Corpus(documents, **settings)
    return corpus.select(
        holds(corpus.clause(search_query).matches).alias(flag_column), scored=False
    )


def count(
    documents: DataFrame, queries: Mapping[str, QueryLike], **settings
) -> DataFrame:
    """Count the matches for each named query in a single scan, plus one scan per field that needs term expansion."""
    corpus = Corpus(documents, **settings)
    predicates = {
        f"_meets{i}": corpus.clause(search_query).matches
        for i, search_query in enumerate(queries.values())
    }
    counts = F.map_from_arrays(
        F.lit(list(queries)), F.array(*map(F.count_if, predicates))
    ).alias("counts")
    return (
        corpus.select(*alias_columns(predicates), scored=False)
        .agg(counts)
        .select(F.explode("counts").alias("query", "doc_count"))
    )


def with_matched_queries(
    documents: DataFrame, queries: Mapping[str, QueryLike], **settings
) -> DataFrame:
    """Add a `matched` column with the sorted names of the queries that each document matches."""
    corpus = Corpus(documents, **settings)
    predicates = {
        name: corpus.clause(queries[name]).matches for name in sorted(queries)
    }
    return corpus.select(matching_labels(predicates).alias("matched"), scored=False)


def with_scores(
    documents: DataFrame, queries: Mapping[str, QueryLike], **settings
) -> DataFrame:
    """Return the documents that match any query, with one score column per query (null where it does not match)."""
    corpus = Corpus(documents, **settings)
    clauses = {
        name: corpus.clause(search_query) for name, search_query in queries.items()
    }
    scores = {name: clause.score_or_null for name, clause in clauses.items()}
    return corpus.select(
        *alias_columns(scores),
        where=any_of(clause.matches for clause in clauses.values()),
    )
