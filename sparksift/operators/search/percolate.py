"""Percolation (reverse search): find the stored queries that match each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.analysis import term_counts
from sparksift.functions.columns import record
from sparksift.functions.scoring import required_matches
from sparksift.operators.search.batch import (
    NO_FILTER,
    DOCUMENT_SENTINEL_TERM,
    PairFilter,
    join_terms,
)
from sparksift.operators.text.texts import Texts


def percolate(
    documents: Texts,
    queries: Texts,
    minimum_should_match: Column,
    only: PairFilter = NO_FILTER,
    wordless_match_all: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per matching document and stored query, including the document's `keep` columns.

    `matched_terms` counts the distinct query terms in the document, and `occurrences` is their total frequency.
    `matched_terms` must reach `required_terms`, which `required_matches` derives from each query's
    `minimum_should_match`. A query with no terms matches every document that passes its filters if
    `wordless_match_all` is set, and no documents otherwise.
    """
    stored_queries = Texts(
        queries.rows.withColumn("_minimum", minimum_should_match),
        queries.id,
        queries.field,
        queries.analyzer,
    )
    distinct_terms = F.array_distinct("terms")
    join_keys = F.when(F.array_size("terms") > 0, distinct_terms).when(
        F.lit(wordless_match_all), F.lit([DOCUMENT_SENTINEL_TERM])
    )
    query_terms = stored_queries.analyzed("_minimum", *only.query_columns).select(
        queries.id,
        *only.query_columns,
        required_matches("_minimum", F.array_size(distinct_terms)).alias(
            "required_terms"
        ),
        F.explode(join_keys).alias("term"),
    )
    passthrough_columns = list(dict.fromkeys([*keep, *only.document_columns]))
    entries = F.array_append(
        term_counts("terms"), record(term=F.lit(DOCUMENT_SENTINEL_TERM), tf=F.lit(0))
    )
    postings = documents.analyzed(*passthrough_columns).select(
        documents.id, *passthrough_columns, F.inline(entries)
    )
    return (
        join_terms(postings, query_terms, documents.id, only.condition)
        .groupBy(documents.id, queries.id, *keep, "required_terms")
        .agg(
            F.expr("int(count_if(tf > 0)) AS matched_terms"),
            F.expr("int(sum(tf)) AS occurrences"),
        )
        .filter("matched_terms >= required_terms")
    )
