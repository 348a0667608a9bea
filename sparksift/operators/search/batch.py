"""Batch search: run a table of queries by joining query terms to document terms."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import Analyzer, standard, term_counts
from sparksift.functions.columns import record, score_key
from sparksift.functions.scoring import BM25, Similarity, TermStats
from sparksift.operators.search.accumulate import top_k_by_score_sum
from sparksift.operators.text.texts import Texts
from sparksift.plans.joins import fits_broadcast, join_on, lookup_join, salted_join
from sparksift.plans.partitions import repartition_before_fan_out
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import checkpointed, materialize
from sparksift.sources.store import Store

# Analyzers never emit an empty term, so it is a safe sentinel for document-level rows.
DOCUMENT_SENTINEL_TERM = ""
_FREQUENCY_SAMPLE_FRACTION = 0.02
_COMMON_TERMS, _COMMON_TERM_BYTES = 10_000, 64


@dataclass(frozen=True)
class PairFilter:
    """A predicate on query-document pairs and the columns it needs from each side. Column names must not overlap."""

    condition: Column | None = None
    query_columns: Sequence[str] = ()
    document_columns: Sequence[str] = ()


NO_FILTER = PairFilter()


@dataclass(frozen=True)
class Postings:
    """An inverted index: posting `rows` (document `id`, term, tf, dl) and `statistics` (term, df, docs, avgdl)."""

    rows: DataFrame
    statistics: DataFrame
    id: str


def _build_postings_with_sentinel(
    documents: Texts, terms: DataFrame | None, keep: Sequence[str]
) -> DataFrame:
    """Build the postings, plus a `DOCUMENT_SENTINEL_TERM` row for each text with at least one term."""
    entries = F.array_append(
        term_counts("terms"), record(term=F.lit(DOCUMENT_SENTINEL_TERM), tf="dl")
    )
    non_empty = (
        documents.analyzed(*keep)
        .withColumn("dl", F.array_size("terms"))
        .filter("dl > 0")
    )
    rows = non_empty.select(documents.id, *keep, "dl", F.inline(entries))
    if terms is not None:
        term_filter = terms.select(
            F.explode(F.array("term", F.lit(DOCUMENT_SENTINEL_TERM))).alias("term")
        ).distinct()
        rows = lookup_join(
            rows, term_filter, ["term"], "left_semi", spread_by=documents.id
        )
    return materialize(rows)


def build_postings(
    documents: Texts, terms: DataFrame | None = None, keep: Sequence[str] = ()
) -> Postings:
    """Analyze the documents once and materialize their postings, optionally limited to the `term` values in `terms`."""
    rows = _build_postings_with_sentinel(documents, terms, keep)
    is_sentinel = F.col("term") == DOCUMENT_SENTINEL_TERM
    corpus_stats = (
        rows.filter(is_sentinel)
        .agg(record(docs=F.count("*"), avgdl=F.avg("dl")))
        .scalar()
    )
    frequencies = (
        rows.filter(~is_sentinel).groupBy("term").agg(F.count("*").alias("df"))
    )
    statistics = frequencies.withColumn("_corpus", corpus_stats).select(
        "term", "df", "_corpus.docs", "_corpus.avgdl"
    )
    return Postings(rows.filter(~is_sentinel), statistics, documents.id)


def get_most_frequent_terms(statistics: DataFrame) -> DataFrame:
    """Return the rows with the highest `df`. A few thousand terms account for most postings in natural text.

    Term count and length are capped, so the result is at most about 1 MB and can be broadcast for any corpus.
    """
    short_terms = statistics.filter(F.octet_length("term") <= _COMMON_TERM_BYTES)
    return checkpointed(short_terms.orderBy(F.desc("df")).limit(_COMMON_TERMS))


def join_terms(
    postings: DataFrame,
    query_terms: DataFrame,
    document_id: str,
    where: Column | None = None,
) -> DataFrame:
    """Join document postings to query terms. The result is partitioned by document.

    The postings of a frequent term fan out to every query that contains it. If the query terms can be broadcast,
    the postings are repartitioned before the join to avoid shuffling the fanned-out rows.
    """
    query_terms = checkpointed(query_terms)
    if not fits_broadcast(query_terms):
        return salted_join(
            postings, query_terms, ["term"], spread_by=document_id, where=where
        ).repartition(document_id)
    relevant = postings.join(
        F.broadcast(query_terms.select("term")), "term", "left_semi"
    )
    return join_on(
        repartition_before_fan_out(relevant, document_id),
        F.broadcast(query_terms),
        ["term"],
        where=where,
    )


def rank_postings(
    queries: Texts,
    postings: Postings,
    size: int = 10,
    only: PairFilter = NO_FILTER,
    similarity: Similarity = BM25,
) -> DataFrame:
    """Return the top documents matching any term of each query, with `rank`, `score` and `total_hits`."""
    return _select_top_hits(
        _compute_term_scores(queries, postings, only, similarity),
        queries.id,
        postings.id,
        size,
    )


def _compute_term_scores(
    queries: Texts, postings: Postings, only: PairFilter, similarity: Similarity
) -> DataFrame:
    """Compute a `score` for each term shared by a query and a document, partitioned by document."""
    query_terms = queries.distinct_terms(*only.query_columns).join(
        postings.statistics, "term"
    )
    matches = join_terms(postings.rows, query_terms, postings.id, only.condition)
    return matches.select(
        queries.id,
        postings.id,
        similarity(TermStats.from_columns()).cast("double").alias("score"),
    )


def _select_top_hits(
    scores: DataFrame, query_id: str, document_id: str, size: int
) -> DataFrame:
    top_hits = top_k_by_score_sum(
        scores.sortWithinPartitions(document_id),
        query_id,
        document_id,
        document_id,
        size,
    )
    return top_hits.drop("shared_terms")


def multi_search(
    documents: Texts,
    queries: Texts,
    size: int = 10,
    only: PairFilter = NO_FILTER,
    similarity: Similarity = BM25,
) -> DataFrame:
    """Build postings from the documents and run `rank_postings`. Filters apply to the hits, not the statistics."""
    postings = build_postings(
        documents, queries.distinct_terms(), only.document_columns
    )
    return rank_postings(queries, postings, size, only, similarity)


def scripted_search(
    documents: Texts,
    queries: Texts,
    formula: Callable[[Column], Column],
    only: PairFilter = NO_FILTER,
    min_score: float = 0.0,
    size: int = 10,
    similarity: Similarity = BM25,
) -> DataFrame:
    """Search like `multi_search`, but apply `formula` to each match's text score and drop hits below `min_score`.

    The formula may reference the document columns and query parameters listed in `only`.
    """
    postings = build_postings(documents, queries.distinct_terms())
    term_scores = _compute_term_scores(queries, postings, NO_FILTER, similarity)
    matches = term_scores.groupBy(documents.id, queries.id).agg(
        F.sum("score").alias("score")
    )
    fields = documents.rows.select(documents.id, *only.document_columns).hint(
        "shuffle_hash"
    )
    parameters = queries.rows.select(queries.id, *only.query_columns)
    pairs = lookup_join(
        matches.join(fields, documents.id),
        parameters,
        [queries.id],
        spread_by=documents.id,
        where=only.condition,
    )
    scored = with_once(pairs, {"score": formula(F.col("score")).cast("double")})
    return _select_top_hits(
        scored.filter(score_key("score") >= round(min_score * 1e6)),
        queries.id,
        documents.id,
        size,
    )


def cross_fields_search(
    documents: DataFrame,
    id_column: str,
    boosts: Mapping[str, float],
    queries: Texts,
    size: int = 10,
    analyzer: Analyzer = standard,
    similarity: Similarity = BM25,
) -> DataFrame:
    """For each query, return the top documents that contain all its terms across the fields in `boosts`.

    Each term is scored by its best field. It uses its maximum document frequency across fields, and the document
    count covers all documents with a term in any field, so being rare in one field does not inflate its score.
    """
    fields = Texts(
        documents.unpivot(id_column, list(boosts), "field", "_text"),
        id_column,
        "_text",
        analyzer,
    )
    rows = _build_postings_with_sentinel(fields, queries.distinct_terms(), ["field"])
    is_sentinel = F.col("term") == DOCUMENT_SENTINEL_TERM
    avg_lengths = F.array(
        *(F.avg(F.when(F.col("field") == name, F.col("dl"))) for name in boosts)
    )
    corpus_stats = (
        rows.filter(is_sentinel)
        .agg(record(docs=F.count_distinct(id_column), lengths=avg_lengths))
        .scalar()
    )
    frequencies = (
        rows.filter(~is_sentinel)
        .groupBy("term", "field")
        .count()
        .groupBy("term")
        .agg(F.max("count").alias("df"))
    )
    query_terms = (
        queries.distinct_terms()
        .join(frequencies, "term")
        .withColumn("_corpus", corpus_stats)
    )

    field_index = F.array_position(F.lit(list(boosts)), F.col("field")).cast("int")
    stats = TermStats(
        *map(F.col, ("tf", "dl", "df", "_corpus.docs")),
        F.element_at("_corpus.lengths", field_index),
    )
    score = similarity(stats) * F.element_at(
        F.lit([float(boost) for boost in boosts.values()]), field_index
    )
    full_matches = (
        join_terms(rows.filter(~is_sentinel), query_terms, id_column)
        .groupBy(id_column, queries.id, "term_count", "term")
        .agg(F.max(score).alias("score"))
        .groupBy(id_column, queries.id, "term_count")
        .agg(F.sum("score").alias("score"), F.count("*").alias("_held"))
        .filter("_held = term_count")
    )
    return _select_top_hits(full_matches, queries.id, id_column, size)


def save_multi_search(
    documents: Texts,
    queries: Texts,
    size: int,
    destination: str,
    only: PairFilter = NO_FILTER,
) -> DataFrame:
    """Write the result of `multi_search` to the `hits` table and return it."""
    return Store(documents.rows.sparkSession, destination).save(
        "hits", multi_search(documents, queries, size, only)
    )


def sample_term_frequencies(documents: Texts) -> DataFrame:
    """Count the `frequency` of each `term` in a small document sample, which is enough to identify common terms."""
    sample = replace(
        documents, rows=documents.rows.sample(_FREQUENCY_SAMPLE_FRACTION, seed=0)
    )
    return sample.tokens().groupBy("term").agg(F.count("*").alias("frequency"))


def with_anchor_word(
    queries: DataFrame, query_id: str, frequencies: DataFrame
) -> DataFrame:
    """Add the rarest of each query's `words` in the corpus as `word`, and its index as `anchor`.

    A query that requires all its words can use any one as the join key, so the choice only affects performance.
    `frequencies` has one `frequency` per `term`. Missing words count as rarest, and ties go to the longest word.
    """
    words = queries.select(
        query_id, "words", F.posexplode("words").alias("anchor", "term")
    ).dropna(subset="term")
    sort_key = record(
        frequency=F.zeroifnull("frequency"),
        brevity=-F.length("term"),
        word="term",
        anchor="anchor",
        words="words",
    )
    anchors = (
        words.join(frequencies.hint("merge"), "term", "left")
        .groupBy(query_id)
        .agg(F.min(sort_key).alias("_choice"))
    )
    return anchors.select(query_id, "_choice.words", "_choice.word", "_choice.anchor")


def match_all_words(
    documents: Texts,
    queries: DataFrame,
    query_id: str,
    expansions: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the query-document pairs where each of the query's distinct `words` matches a document term.

    `expansions` maps a `word` to each matching `term` and its `cost`. A pair's cost sums the minimum cost per word.
    """
    expansions = checkpointed(expansions.select("word", "term", "cost"))
    matched_terms = lookup_join(
        documents.distinct_terms(*keep), expansions, ["term"], spread_by=documents.id
    )
    counts = (
        expansions.join(sample_term_frequencies(documents).hint("merge"), "term")
        .groupBy("word")
        .sum("frequency")
    )
    anchors = with_anchor_word(queries, query_id, counts.toDF("term", "frequency"))
    costs = (
        repartition_before_fan_out(matched_terms, documents.id)
        .groupBy(documents.id, *keep, "word")
        .agg(F.min("cost").alias("cost"))
        .groupBy(documents.id, *keep)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("_costs")
        )
    )
    # An unmatched word has a null cost, which makes the sum null.
    total_cost = F.aggregate(
        "words", F.lit(0), lambda acc, word: acc + F.try_element_at("_costs", word)
    )
    probes = costs.withColumn("word", F.explode(F.map_keys("_costs")))
    pairs = lookup_join(
        probes, anchors, ["word"], spread_by=documents.id, where=total_cost.isNotNull()
    )
    return pairs.select(query_id, documents.id, *keep, total_cost.alias("cost"))
