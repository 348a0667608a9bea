"""Phrase and proximity search for a table of queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import term_positions
from sparksift.functions.columns import inclusive_range, record
from sparksift.functions.spans import all_near, phrase_matches_at, widths
from sparksift.operators.search.batch import with_anchor_word, sample_term_frequencies
from sparksift.operators.text.texts import Texts
from sparksift.plans.joins import lookup_join
from sparksift.plans.partitions import repartition_before_fan_out
from sparksift.plans.projection import with_once


def phrase_search(
    documents: Texts,
    queries: Texts,
    slop: int = 0,
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Return the query-document pairs where a query of two or more words matches as a phrase within `slop`.

    `min_slop` is the slop of the closest match, and `exact_count` is the number of exact matches. Each phrase is
    joined on its rarest word only, then checked against a token window around each occurrence of that word. If
    `frequencies` for `with_anchor_word` are not provided, they are estimated from the documents.
    """
    phrases = (
        queries.analyzed(gaps=True)
        .filter("size(array_compact(terms)) > 1")
        .withColumnRenamed("terms", "words")
    )
    window_radius = (
        (phrases.agg(F.max(F.array_size("words"))).first()[0] or 1) - 1 + slop
    )
    tokens = (
        documents.analyzed(gaps=True)
        .select("*", F.posexplode("terms").alias("pos", "word"))
        .selectExpr(
            documents.id,
            "word",
            f"least(pos, {window_radius}) AS _at",
            f"slice(terms, greatest(pos - {window_radius}, 0) + 1, {2 * window_radius + 1}) AS _around",
        )
    )
    all_in_window = F.forall(
        "words", lambda word: word.isNull() | F.array_contains("_around", word)
    )
    anchors = with_anchor_word(
        phrases,
        queries.id,
        sample_term_frequencies(documents) if frequencies is None else frequencies,
    )
    candidates = lookup_join(
        tokens, anchors, ["word"], spread_by=documents.id, where=all_in_window
    )

    def update_min_slop(acc: Column, candidate_slop: Column) -> Column:
        exact_start = F.col("_at") - F.col("anchor")
        starts = inclusive_range(exact_start - candidate_slop, exact_start)
        has_match = F.exists(
            starts,
            lambda start: phrase_matches_at(
                "_around", F.col("words"), start, candidate_slop
            ),
        )
        return F.coalesce(acc, F.when(has_match, candidate_slop))

    min_slop = F.aggregate(
        inclusive_range(0, slop), F.lit(None).cast("int"), update_min_slop
    )
    matches = with_once(candidates, {"_slop": min_slop}).filter("_slop IS NOT NULL")
    return matches.groupBy(queries.id, documents.id).agg(
        F.min("_slop").alias("min_slop"),
        F.expr("int(count_if(_slop = 0))").alias("exact_count"),
    )


def proximity_search(
    documents: Texts,
    queries: Texts,
    slop: int,
    stem: Callable[[Column], Column] = lambda term: term,
) -> DataFrame:
    """Return the query-document pairs where all query words occur, in any order, with at most `slop` gap positions.

    The last word is matched against a second field that holds each term's `stem` at the same positions. Each pair has
    `min_gaps`, `ordered_gaps` if the words also occur in order, the number of minimal `intervals`, and the start of
    the first (`first_start`). Only the positions of query terms are shuffled, and each query is joined on one word.
    """

    def to_stem_token(term: Column) -> Column:
        return F.concat(stem(term), F.lit("\N{HORIZONTAL ELLIPSIS}"))

    last_pos = F.array_size("terms") - 1
    words = F.transform(
        "terms",
        lambda term, pos: F.when(pos == last_pos, to_stem_token(term)).otherwise(term),
    )
    analyzed_queries = queries.analyzed().select(queries.id, words.alias("words"))
    entries = F.concat(
        term_positions("terms"), term_positions(F.transform("terms", to_stem_token))
    )
    postings = documents.analyzed(gaps=True).select(documents.id, F.inline(entries))
    query_terms = analyzed_queries.select(F.explode("words").alias("term")).distinct()
    doc_positions = (
        repartition_before_fan_out(
            lookup_join(
                postings, query_terms, ["term"], "left_semi", spread_by=documents.id
            ),
            documents.id,
        )
        .groupBy(documents.id)
        .agg(
            F.map_from_entries(
                F.collect_list(record(term="term", positions="positions"))
            ).alias("_held")
        )
    )

    has_all_words = F.forall("words", lambda word: F.map_contains_key("_held", word))
    doc_words = doc_positions.withColumn("word", F.explode(F.map_keys("_held")))
    frequencies = sample_term_frequencies(documents).withColumn(
        "term", F.explode(F.array("term", to_stem_token(F.col("term"))))
    )
    anchors = with_anchor_word(
        analyzed_queries,
        queries.id,
        frequencies.groupBy("term").agg(F.sum("frequency").alias("frequency")),
    )
    candidates = lookup_join(
        doc_words, anchors, ["word"], spread_by=documents.id, where=has_all_words
    )
    word_positions = F.transform("words", lambda word: F.col("_held")[word])
    return (
        with_once(candidates, {"_near": all_near(word_positions, slop)})
        .filter("array_size(_near) > 0")
        .select(
            queries.id,
            documents.id,
            (F.array_min(widths("_near")) - F.array_size("words")).alias("min_gaps"),
            (
                F.array_min(widths(all_near(word_positions, slop, in_order=True)))
                - F.array_size("words")
            ).alias("ordered_gaps"),
            F.array_size("_near").alias("intervals"),
            F.get("_near", 0)["start"].alias("first_start"),
        )
    )
