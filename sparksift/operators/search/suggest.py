"""Corpus-based spelling correction and autocomplete suggesters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import shingles
from sparksift.functions.columns import alias_columns, matching_labels, record
from sparksift.functions.edits import MAX_EDITS
from sparksift.functions.geo import Geohash, is_complete
from sparksift.functions.normalizers import normalize, squeeze_spaces
from sparksift.operators.search.batch import NO_FILTER, PairFilter
from sparksift.operators.search.expansion import find_similar_terms, join_on_prefix
from sparksift.operators.search.paging import score_sort_order
from sparksift.operators.text.texts import Texts
from sparksift.operators.text.vocabulary import document_frequencies
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import with_once
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import materialize

# Candidate filter per suggest mode. `df` is the candidate's document frequency and `_own_df` the input word's.
_SUGGEST_MODES = {"always": "true", "popular": "df > _own_df", "missing": "_own_df = 0"}


def term_suggest(
    documents: Texts,
    queries: Texts,
    modes: Sequence[str] = ("missing",),
    size: int = 5,
    max_edits: int = MAX_EDITS,
    min_word_length: int = 4,
    prefix_length: int = 1,
) -> DataFrame:
    """Suggest corrections for each distinct query word, ranked by edit distance, then highest document frequency."""
    words = (
        queries.tokens()
        .selectExpr("term AS word")
        .filter(F.length("word") >= min_word_length)
        .distinct()
    )
    matches = materialize(
        find_similar_terms(
            words, document_frequencies(documents.rows, documents.terms), max_edits
        )
    )
    exact_matches = matches.filter("distance = 0").selectExpr("word", "df AS _own_df")
    candidates = (
        matches.filter(
            f"distance > 0 AND left(word, {prefix_length}) = left(term, {prefix_length})"
        )
        .join(exact_matches, "word", "left")
        .fillna({"_own_df": 0})
        .withColumn(
            "suggest_mode",
            F.explode(
                matching_labels({mode: F.expr(_SUGGEST_MODES[mode]) for mode in modes})
            ),
        )
    )
    ranked = top_rows(
        candidates, ["distance", F.desc("df"), "term"], size, ["suggest_mode", "word"]
    )
    return ranked.selectExpr(
        "suggest_mode", "word AS token", "rank", "term AS suggestion", "distance", "df"
    )


@dataclass(frozen=True)
class BigramCounts:
    """Corpus counts of a `word`, the preceding word (`before`) and their bigram (`pair`).

    `tokens` is the total token count and `terms` is the vocabulary size.
    """

    word: Column
    before: Column
    pair: Column
    tokens: Column
    terms: Column

    @property
    def alone(self) -> Column:
        """The word's unigram probability, with add-one smoothing."""
        return F.try_divide(self.word + 1, self.tokens + self.terms)


Smoothing = Callable[[BigramCounts], Column]


def stupid_backoff(discount: float = 0.4) -> Smoothing:
    return lambda counts: F.when(
        counts.pair > 0, counts.pair / counts.before
    ).otherwise(discount * counts.alone)


def laplace(alpha: float = 1.0) -> Smoothing:
    return lambda counts: F.try_divide(
        counts.pair + alpha, counts.before + alpha * counts.terms
    )


def linear(bigram_weight: float = 0.7, unigram_weight: float = 0.3) -> Smoothing:
    return (
        lambda counts: bigram_weight * counts.pair / (counts.before + 0.5)
        + unigram_weight * counts.alone
    )


def phrase_suggest(
    documents: Texts,
    queries: Texts,
    smoothings: Mapping[str, Smoothing],
    size: int = 1,
    min_word_length: int = 4,
) -> DataFrame:
    """Return the most likely phrases per query and smoothing method, using a bigram language model of the corpus.

    Candidates are the original query and its variants with a single edit to one word.
    """
    ngrams = documents.analyzed().select(
        F.explode(F.concat("terms", shingles("terms", 2))).alias("term")
    )
    counts = materialize(ngrams.groupBy("term").count())
    vocabulary = counts.filter("NOT contains(term, ' ')")
    keys = [queries.id, "suggestion", "changed"]

    candidate_tokens = _generate_candidate_phrases(
        queries, vocabulary.select("term"), min_word_length
    ).selectExpr(*keys, "terms", "posexplode(terms) AS (pos, word)")
    lookups = candidate_tokens.selectExpr(
        *keys,
        "pos",
        "explode(map('word', word, 'before', get(terms, pos - 1), 'pair', get(terms, pos - 1) || ' ' || word))"
        " AS (_role, term)",
    )
    with_counts = (
        lookup_join(lookups, counts, ["term"], "left", spread_by=queries.id)
        .groupBy(*keys, "pos")
        .agg(
            *(
                F.expr(f"sum(if(_role = '{role}', zeroifnull(count), 0)) AS {role}")
                for role in ("word", "before", "pair")
            )
        )
        .withColumn(
            "_corpus",
            vocabulary.agg(record(tokens=F.sum("count"), terms=F.count("*"))).scalar(),
        )
    )
    stats = BigramCounts(
        *map(F.col, ("word", "before", "pair", "_corpus.tokens", "_corpus.terms"))
    )
    is_first = F.col("pos") == 0
    scores = {
        name: F.sum(F.ln(F.when(is_first, stats.alone).otherwise(model(stats))))
        for name, model in smoothings.items()
    }
    scored = (
        with_counts.groupBy(*keys)
        .agg(*alias_columns(scores))
        .unpivot(keys, list(scores), "smoothing", "score")
    )
    ranked = top_rows(
        scored, score_sort_order("suggestion"), size, [queries.id, "smoothing"]
    )
    return ranked.select(
        queries.id, "smoothing", "rank", "suggestion", "score", "changed"
    )


def _generate_candidate_phrases(
    queries: Texts, vocabulary: DataFrame, min_word_length: int
) -> DataFrame:
    originals = queries.analyzed().filter("array_size(terms) > 0")
    words = originals.selectExpr("*", "posexplode(terms) AS (pos, word)").filter(
        F.length("word") >= min_word_length
    )
    corrections = find_similar_terms(
        words.select("word").distinct(), vocabulary, 1
    ).filter("distance = 1")
    variants = words.join(corrections, "word").selectExpr(
        queries.id,
        "transform(terms, (old, at) -> if(at = pos, term, old)) AS terms",
        "true AS changed",
    )
    candidates = originals.withColumn("changed", F.lit(False)).unionByName(variants)
    return candidates.withColumn("suggestion", F.array_join("terms", " "))


def completion_suggest(
    documents: Texts,
    queries: Texts,
    weight: Column,
    size: int = 5,
    context: PairFilter = NO_FILTER,
) -> DataFrame:
    """Return the highest-weighted distinct completions for each query prefix, ignoring case and extra whitespace.

    `context` restricts each query to documents in its category.
    """
    entries = _normalized(documents, "suggestion").select(
        documents.id, "suggestion", weight.alias("weight"), *context.document_columns
    )
    prefixes = _normalized(queries, "prefix").select(
        queries.id, "prefix", *context.query_columns
    )
    completions = join_on_prefix(
        entries, "suggestion", prefixes, documents.id, context.condition
    )
    order = [F.desc("weight"), documents.id]
    deduplicated = top_rows(completions, order, 1, [queries.id, "suggestion"])
    return top_rows(deduplicated, order, size, [queries.id]).select(
        queries.id, "rank", "suggestion", documents.id, "weight"
    )


def geo_completion(
    documents: Texts,
    queries: Texts,
    geo_field: str,
    origins: DataFrame,
    weight: Column,
    grid: Geohash,
    boosts: tuple[float, float] = (2.0, 1.0),
    size: int = 5,
) -> DataFrame:
    """Return the top completions from nearby documents for each query prefix and origin.

    `origins` has an id column and a point column. A document's `weight` is multiplied by `boosts[0]` if any point in
    `geo_field` is in the origin's cell, or else by `boosts[1]` if any is in a neighbouring cell. The prefix match and
    the cell match are both equi-joins.
    """
    origin_id, origin = origins.columns
    origin_cells = origins.filter(is_complete(origin)).select(
        origin_id, F.inline(grid.neighbourhood(origin))
    )
    cells = F.array_distinct(
        F.transform(
            F.filter(geo_field, lambda pt: is_complete(pt)), lambda pt: grid.number(pt)
        )
    )
    entries = _normalized(documents, "suggestion").filter(F.array_size(geo_field) > 0)
    candidates = entries.select(
        documents.id, "suggestion", weight.alias("_weight"), cells.alias("_cells")
    )

    prefixes = _normalized(queries, "prefix").select(queries.id, "prefix")
    matches = join_on_prefix(
        candidates, "suggestion", prefixes, documents.id
    ).withColumn("cell", F.explode("_cells"))
    nearby = lookup_join(
        matches.drop("_cells"), origin_cells, ["cell"], spread_by=documents.id
    )
    score = F.when(F.bool_or("is_own"), boosts[0]).otherwise(boosts[1]) * F.col(
        "_weight"
    )
    scored = nearby.groupBy(
        queries.id, origin_id, documents.id, "suggestion", "_weight"
    ).agg(score.alias("score"))
    ranked = top_rows(
        scored, [F.desc("score"), documents.id], size, [queries.id, origin_id]
    )
    return ranked.select(
        queries.id, origin_id, "rank", documents.id, "suggestion", "score"
    )


def _normalized(texts: Texts, name: str) -> DataFrame:
    return with_once(
        texts.rows, {name: normalize(texts.field, [F.lower, squeeze_spaces])}
    ).filter(f"{name} != ''")
