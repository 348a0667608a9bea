"""Significant terms aggregations and graph exploration over significant co-occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import inclusive_range
from sparksift.functions.significance import Frequencies, Heuristic, share_lift
from sparksift.operators.aggregations.buckets import (
    MAX_TREE_BUCKETS,
    aggregate,
    explode_distinct,
)
from sparksift.operators.search.paging import score_sort_order
from sparksift.operators.search.query import QueryLike, filter_matches
from sparksift.operators.text.duplicates import find_repeated_positions
from sparksift.operators.text.texts import Texts
from sparksift.operators.text.vocabulary import document_frequencies
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import union_all, with_once
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import checkpointed, materialize

_SEED_VERTEX = ""


def _rank_by_significance(
    counts: DataFrame,
    by: Sequence[str],
    heuristic: Heuristic,
    size: int,
    min_doc_count: int,
) -> DataFrame:
    """Score and rank terms per group. Expects the columns `term`, `doc_count`, `size`, `bg_count` and `bg_size`."""
    frequencies = Frequencies()
    candidates = counts.filter(
        (F.col("doc_count") >= min_doc_count) & frequencies.is_overrepresented
    )
    return top_rows(
        candidates.withColumn("score", heuristic(frequencies)),
        score_sort_order("term"),
        size,
        by,
    )


def _row_count(df: DataFrame) -> Column:
    return F.lit(df.count()).cast("long")


def significant_terms(
    df: DataFrame,
    field: str,
    bucket: str,
    heuristic: Heuristic = share_lift,
    size: int = 10,
    min_doc_count: int = 3,
) -> DataFrame:
    """Return the terms that are overrepresented for each value of `bucket`, relative to the whole table.

    The result has `rank`, `score` and the columns that `Frequencies` reads by default.
    """
    counts = materialize(
        aggregate(explode_distinct(df, field, "term"), [bucket, "term"])
    )
    background = (
        counts.groupBy("term")
        .agg(F.sum("doc_count").alias("bg_count"))
        .filter(F.col("bg_count") >= min_doc_count)
    )
    sizes = df.groupBy(bucket).agg(F.count("*").alias("size"))
    foreground = lookup_join(
        counts.filter(F.col("doc_count") >= min_doc_count),
        sizes,
        [bucket],
        spread_by="term",
    )
    term_stats = lookup_join(
        foreground, background, ["term"], spread_by=bucket
    ).withColumn("bg_size", _row_count(df))
    return _rank_by_significance(term_stats, [bucket], heuristic, size, min_doc_count)


class TextBackground:
    """Background document frequencies of a corpus, reusable for scoring any number of its subsets."""

    def __init__(self, texts: Texts):
        self._texts = texts
        self._counts = materialize(
            document_frequencies(texts.rows, texts.terms).withColumnRenamed(
                "df", "bg_count"
            )
        )

    def significant_words(
        self,
        foreground: QueryLike,
        filter_duplicate_text: bool = False,
        heuristic: Heuristic = share_lift,
        size: int = 10,
        min_doc_count: int = 3,
    ) -> DataFrame:
        """Return the significant words in the matches, optionally skipping passages seen in an earlier match."""
        corpus = self._texts
        matches = Texts(
            filter_matches(corpus.rows, foreground),
            corpus.id,
            corpus.field,
            corpus.analyzer,
        )
        texts, terms = matches.analyzed(), F.col("terms")
        if filter_duplicate_text:
            texts = texts.join(
                find_repeated_positions(matches, within_text=False), corpus.id, "left"
            )
            deduped_positions = F.array_except(
                inclusive_range(0, F.array_size(terms) - 1), "repeated"
            )
            terms = F.coalesce(
                F.transform(deduped_positions, lambda pos: F.get("terms", pos)), terms
            )
        counts = (
            document_frequencies(texts, terms)
            .withColumnRenamed("df", "doc_count")
            .join(self._counts, "term")
        )
        term_stats = counts.withColumns(
            {"size": _row_count(matches.rows), "bg_size": _row_count(corpus.rows)}
        )
        return _rank_by_significance(term_stats, [], heuristic, size, min_doc_count)


def explore_graph(
    df: DataFrame,
    field: str,
    seed: QueryLike,
    hops: int = 1,
    size: int = 5,
    min_doc_count: int = 3,
    heuristic: Heuristic = share_lift,
) -> tuple[DataFrame, DataFrame]:
    """Traverse significant co-occurrences of an array field's values, starting from a seed query.

    At hop 0 the source is '' and represents the query's matches. At each later hop, every term found in the
    previous hop links to its top `size` unvisited terms. Returns the vertices (`term`, `depth`, `weight`) and
    the edges (`hop`, `source`, `target`, `doc_count`, `weight`).
    """
    if size ** (hops + 1) > MAX_TREE_BUCKETS:
        raise ValueError(f"a walk may reach {MAX_TREE_BUCKETS} terms per hop")
    terms = F.array_remove(F.array_distinct(F.array_compact(field)), _SEED_VERTEX)
    background = materialize(
        document_frequencies(df, terms)
        .filter(F.col("df") >= min_doc_count)
        .toDF("term", "bg_count")
    )
    bg_size = _row_count(df)

    seeds = filter_matches(df, seed)
    sources = seeds.select(
        F.lit(_SEED_VERTEX).alias("source"),
        _row_count(seeds).alias("size"),
        terms.alias("_terms"),
    )
    edges_by_hop: list[DataFrame] = []
    for hop in range(hops + 1):
        counts = aggregate(
            sources.select("source", "size", F.explode("_terms").alias("term")),
            ["source", "size", "term"],
        )
        if edges_by_hop:
            counts = counts.join(
                F.broadcast(union_all(edges_by_hop).select("term")), "term", "left_anti"
            )
        term_stats = counts.join(background, "term").withColumn("bg_size", bg_size)
        top_terms = _rank_by_significance(
            term_stats, ["source"], heuristic, size, min_doc_count
        )
        edges_by_hop.append(checkpointed(top_terms.withColumn("hop", F.lit(hop))))

        frontier = (
            edges_by_hop[-1].selectExpr("term AS source", "bg_count AS size").distinct()
        )
        exploded = with_once(df, {"_terms": terms}).select(
            "_terms", F.explode("_terms").alias("source")
        )
        sources = exploded.join(F.broadcast(frontier), "source")

    edges = union_all(edges_by_hop).selectExpr(
        "hop", "source", "term AS target", "doc_count", "score AS weight"
    )
    vertices = edges.groupBy(F.col("target").alias("term")).agg(
        F.min("hop").alias("depth"), F.max("weight").alias("weight")
    )
    return vertices, edges
