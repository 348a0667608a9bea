"""Batch search with query expansion: fuzzy, synonym and prefix matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.edits import (
    MAX_EDITS,
    auto_fuzziness,
    deletion_keys,
    edit_distance,
)
from sparksift.operators.search.batch import match_all_words
from sparksift.operators.text.rules import TextRules, generate_inflections, with_stems
from sparksift.operators.text.texts import Texts
from sparksift.operators.text.vocabulary import document_frequencies
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import with_once
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import checkpointed, materialize


def find_similar_terms(
    words: DataFrame, vocabulary: DataFrame, max_edits: Column | int
) -> DataFrame:
    """Pair each `word` with the vocabulary terms within `max_edits` of it, adding their edit `distance`."""
    max_deletions = max_edits if isinstance(max_edits, int) else MAX_EDITS
    candidates = lookup_join(
        vocabulary.withColumn("_key", F.explode(deletion_keys("term", max_deletions))),
        words.withColumn("_key", F.explode(deletion_keys("word", max_deletions))),
        ["_key"],
        spread_by="term",
        where=F.abs(F.length("term") - F.length("word")) <= max_edits,
    )
    distances = with_once(
        candidates.drop("_key").distinct(), {"distance": edit_distance("word", "term")}
    )
    return distances.filter(F.col("distance") <= max_edits)


def fuzzy_search(
    documents: Texts, queries: Texts, size: int = 10, max_expansions: int = 50
) -> DataFrame:
    """For each query, return the documents that match all its words with the fewest `edits`.

    Each word expands to at most `max_expansions` terms, ranked by edit distance, then descending document frequency.
    """
    words = queries.tokens().selectExpr("term AS word").distinct()
    similar = find_similar_terms(
        words,
        document_frequencies(documents.rows, documents.terms),
        auto_fuzziness("word"),
    )
    expansions = top_rows(
        similar, ["distance", F.desc("df"), "term"], max_expansions, ["word"]
    )
    query_words = queries.analyzed().withColumn("words", F.array_distinct("terms"))
    hits = materialize(
        match_all_words(
            documents,
            query_words,
            queries.id,
            expansions.withColumnRenamed("distance", "cost"),
        )
    )
    totals = hits.groupBy(queries.id).agg(F.count("*").alias("total_hits"))
    top_hits = top_rows(hits, ["cost", documents.id], size, [queries.id]).join(
        totals, queries.id
    )
    return top_hits.selectExpr(
        queries.id, "rank", documents.id, "cost AS edits", "total_hits"
    )


def extract_content_words(queries: Texts, rules: TextRules) -> DataFrame:
    """Return each query's distinct `words` with stop words removed. Queries with no remaining words are dropped."""
    filtered = lookup_join(
        queries.distinct_terms(),
        rules.words("stop"),
        ["term"],
        "left_anti",
        spread_by=queries.id,
    )
    return filtered.groupBy(queries.id).agg(F.collect_list("term").alias("words"))


def synonym_search(documents: Texts, queries: Texts, rules: TextRules) -> DataFrame:
    """Return the query-document pairs where every content word of the query matches by stem or synonym.

    `is_literal` flags pairs that also match without expansion. Documents are not stemmed; instead, each query
    word is expanded to all terms that reduce to an accepted stem.
    """
    query_words = checkpointed(extract_content_words(queries, rules))
    synonyms = (
        rules.of_kind("synonym")
        .filter("NOT contains(replacement, ' ')")
        .select("match_text", "replacement")
    )
    variants = (
        query_words.select(F.explode("words").alias("word"))
        .selectExpr("word", "word AS term")
        .union(synonyms)
    )
    accepted_stems = checkpointed(
        with_stems(variants.distinct(), rules, ["suffix"]).select("word", "stem")
    )
    inflections = generate_inflections(accepted_stems, rules).join(
        rules.words("stop"), "term", "left_anti"
    )
    expansions = accepted_stems.join(inflections, "stem").withColumn(
        "cost", F.expr("int(term != word)")
    )
    hits = match_all_words(documents, query_words, queries.id, expansions)
    return hits.select(queries.id, documents.id, F.expr("cost = 0").alias("is_literal"))


def join_on_prefix(
    df: DataFrame,
    text: str,
    prefixes: DataFrame,
    spread_by: str,
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to `prefixes` where the `text` column starts with `prefix`."""
    lengths = prefixes.agg(F.collect_set(F.length("prefix"))).scalar()
    join_keys = F.transform(
        F.filter("_lengths", lambda length: length <= F.length(text)),
        lambda n: F.left(text, n),
    )
    keyed = df.withColumn("_lengths", lengths).select(
        *df.columns, F.explode(join_keys).alias("prefix")
    )
    return lookup_join(keyed, prefixes, ["prefix"], spread_by=spread_by, where=where)


def _unfinished(documents: Texts, queries: Texts) -> tuple[DataFrame, DataFrame]:
    """Return the queries split into `leading` words and a final `prefix`, and every `term` that completes a prefix."""
    last_pos = F.array_max(
        F.transform("terms", lambda term, pos: F.when(term.isNotNull(), pos))
    )
    parsed = (
        queries.analyzed(gaps=True)
        .withColumn("_last", last_pos)
        .filter("_last IS NOT NULL")
    )
    parsed = parsed.selectExpr(
        queries.id, "slice(terms, 1, _last) AS leading", "terms[_last] AS prefix"
    )
    vocabulary = documents.tokens().select("term").distinct()
    return parsed, join_on_prefix(
        vocabulary, "term", parsed.select("prefix").distinct(), "term"
    )


def phrase_prefix_search(
    documents: Texts, queries: Texts, max_expansions: int = 50, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the query-document pairs where the query matches as a phrase, treating its last word as a prefix.

    The prefix expands to the first `max_expansions` matching terms in code point order.
    """
    parsed, completions = _unfinished(documents, queries)
    expanded_queries = parsed.join(
        top_rows(completions, ["term"], max_expansions, ["prefix"]), "prefix"
    )
    lookback = F.least(
        F.col("pos"), parsed.agg(F.max(F.array_size("leading"))).scalar()
    )
    tokens = (
        documents.analyzed(*keep, gaps=True)
        .select("*", F.posexplode("terms").alias("pos", "term"))
        .select(
            documents.id,
            *keep,
            "term",
            F.slice("terms", F.col("pos") - lookback + 1, lookback).alias("_before"),
        )
    )
    word_matches = F.zip_with(
        F.reverse("leading"),
        F.reverse("_before"),
        lambda word, term: word.isNull() | (word == term),
    )
    leading_words_match = F.forall(word_matches, lambda is_match: is_match)
    hits = lookup_join(
        tokens,
        expanded_queries,
        ["term"],
        spread_by=documents.id,
        where=leading_words_match,
    )
    return hits.select(queries.id, documents.id, *keep).distinct()


def bool_prefix_search(
    documents: Texts, queries: Texts, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the query-document pairs where all query words match in any order, treating the last as a prefix."""
    parsed, completions = _unfinished(documents, queries)
    prefix_key = F.concat("prefix", F.lit("\N{HORIZONTAL ELLIPSIS}"))
    expansions = completions.select(prefix_key.alias("word"), "term").union(
        queries.tokens().select("term", "term").distinct()
    )
    query_words = parsed.withColumn(
        "words", F.array_append(F.array_distinct("leading"), prefix_key)
    )
    return match_all_words(
        documents,
        query_words,
        queries.id,
        expansions.withColumn("cost", F.lit(0)),
        keep,
    ).drop("cost")
