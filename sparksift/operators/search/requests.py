"""Search request features: faceting, pinned results, rescoring and score explanations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import alias_columns, any_of, holds, record, sum_of
from sparksift.functions.scoring import Similarity, combine
from sparksift.operators.aggregations.buckets import terms_buckets
from sparksift.operators.search.paging import score_sort_order
from sparksift.operators.search.query import Corpus, QueryLike, filter_matches, search
from sparksift.plans.projection import union_with_labels
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import materialize


def faceted_search(
    documents: DataFrame,
    id_column: str,
    query: QueryLike,
    facets: Sequence[str],
    post_filter: QueryLike | None = None,
    size: int = 10,
    facet_size: int | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return a page of hits with `rank` and `total_hits`, and a DataFrame of ranked counts per facet field.

    Facets are computed over all matches. `post_filter` filters the hits without affecting facets or scores.
    """
    corpus = Corpus(documents)
    clause = corpus.clause(query)
    passes_filter = (
        F.lit(True)
        if post_filter is None
        else holds(corpus.clause(post_filter).matches)
    )
    scored = corpus.select(
        clause.score.alias("score"), passes_filter.alias("_shown"), where=clause.matches
    )
    columns = dict.fromkeys([id_column, *(field.partition(".")[0] for field in facets)])
    matches = materialize(scored.select(*columns, "score", "_shown"))

    filtered = matches.filter("_shown").drop("_shown")
    hits = top_rows(filtered, score_sort_order(id_column), size).withColumn(
        "total_hits", filtered.groupBy().count().scalar()
    )
    return hits, {
        field: terms_buckets(matches, field, size=facet_size) for field in facets
    }


def pinned(
    documents: DataFrame,
    id_column: str,
    ids: Sequence,
    organic: QueryLike,
    size: int = 10,
) -> DataFrame:
    """Return the pinned documents in `ids` order with a null score, followed by the top organic hits."""
    corpus = Corpus(documents)
    clause = corpus.clause(organic)
    is_pinned = F.col(id_column).isin(*ids)
    hits = corpus.select(
        is_pinned.alias("pinned"),
        F.when(~is_pinned, clause.score).alias("score"),
        where=is_pinned | clause.matches,
    )
    pin_position = F.nullifzero(F.array_position(F.lit(list(ids)), F.col(id_column)))
    return top_rows(
        hits, [F.asc_nulls_last(pin_position), *score_sort_order(id_column)], size
    )


def rescore(
    hits: DataFrame,
    id_column: str,
    second_score: Column,
    window_size: int,
    size: int,
    by: Sequence[str] = (),
    query_weight: float = 1.0,
    rescore_weight: float = 1.0,
    score_mode: str = "sum",
) -> DataFrame:
    """Rerank `hits`, keeping their original `score` and `rank` as `first_score` and `first_rank`.

    The expensive second score is computed only for the top `window_size` hits. Hits outside the window, or with
    a null second score, keep their weighted first score.
    """
    first_pass = hits.withColumnsRenamed({"score": "first_score", "rank": "first_rank"})
    weighted_second = F.when(
        F.col("first_rank") <= window_size, second_score * rescore_weight
    )
    combined_score = combine(
        [F.col("first_score") * query_weight, F.col("_second")], score_mode
    )
    scored = (
        first_pass.withColumn("_second", weighted_second)
        .withColumn("score", combined_score)
        .drop("_second")
    )
    return top_rows(scored, score_sort_order(id_column), size, by)


def explain(
    documents: DataFrame,
    id_column: str,
    field: str,
    text: str,
    models: Mapping[str, Similarity],
    **settings,
) -> DataFrame:
    """Return one row per document and matching query term, with term statistics and a score per model.

    A model is any function of `TermStats`. `doc_<model>` is the document's total score, repeated on each row.
    """
    corpus = Corpus(documents, **settings)
    stats = {term: corpus.stats(field, term) for term in corpus.analyze(field, text)}
    if not stats:
        raise ValueError(f"'{text}' has no terms to explain")

    def explain_term(term: str) -> Column:
        stat = stats[term]
        scores = {name: model(stat) for name, model in models.items()}
        return F.when(
            stat.tf > 0,
            record(
                term=F.lit(term),
                tf=stat.tf,
                dl=stat.dl,
                df=stat.df,
                idf=stat.idf,
                **scores,
            ),
        )

    explanations = F.array_compact(F.array(*map(explain_term, stats))).alias("_parts")
    totals = {
        f"doc_{name}": sum_of(
            F.zeroifnull(F.get("_parts", index)[name]) for index in range(len(stats))
        )
        for name in models
    }
    hits = corpus.select(
        explanations, where=any_of(stat.tf > 0 for stat in stats.values())
    )
    return hits.select(id_column, F.inline("_parts"), *alias_columns(totals))


def search_tables(
    tables: Mapping[str, DataFrame],
    query: QueryLike,
    filters: Mapping[str, QueryLike] | None = None,
    boosts: Mapping[str, float] | None = None,
) -> DataFrame:
    """Search tables with different schemas and union the hits, applying optional per-table filters and boosts.

    `index_name` identifies each hit's source table. Columns missing from that table are null.
    """

    def search_table(name: str) -> DataFrame:
        filtered = filter_matches(
            search(tables[name], query), (filters or {}).get(name)
        )
        return filtered.withColumn(
            "score", F.col("score") * (boosts or {}).get(name, 1.0)
        )

    return union_with_labels(
        "index_name", {name: search_table(name) for name in tables}
    )
