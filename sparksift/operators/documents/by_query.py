"""Reindex, update and delete the documents that match a query.

Each job writes a store's `documents` table and records its counts in the commit metadata.
The source is never modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.columns import NamedColumns, first_matching_label
from sparksift.operators.documents.patches import VERSION
from sparksift.operators.search.compound import boolean
from sparksift.operators.search.query import QueryLike, with_match_flag, filter_matches
from sparksift.sources.store import Store


def reindex(
    spark: SparkSession,
    source: str,
    destination: str,
    query: QueryLike | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> Store:
    """Copy matching documents from a Parquet table, applying an optional transform. Versions are reset to 1."""
    store = Store(spark, destination)
    store.require_apart_from(source)
    matches = filter_matches(spark.read.parquet(source), query)
    reindexed = (transform(matches) if transform else matches).withColumn(
        VERSION, F.lit(1).cast("long")
    )
    with store.commit(read=matches.count()) as commit:
        commit.notes["created"] = commit.replace("documents", reindexed).count()
    return store


def update_by_query(
    documents: DataFrame,
    query: QueryLike,
    assignments: NamedColumns,
    destination: str,
    noop: Column | None = None,
) -> Store:
    """Apply `assignments` to matching documents and increment their version, except where `noop` is true.

    The `result` column is 'updated', 'noop' or 'unmatched'.
    """
    result = first_matching_label(
        {
            "unmatched": ~F.col("_matches"),
            "noop": F.lit(False) if noop is None else noop,
        },
        "updated",
    )
    updates = {**assignments, VERSION: F.col(VERSION) + 1}
    is_updated = F.col("result") == "updated"
    updated_df = (
        with_match_flag(documents, query, "_matches")
        .withColumn("result", result)
        .withColumns(
            {
                name: F.when(is_updated, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    )
    store = Store(documents.sparkSession, destination)
    with store.commit() as commit:
        written_df = commit.replace("documents", updated_df.drop("_matches"))
        counts = written_df.agg(
            F.count_if(is_updated).alias("updated"),
            F.expr("count_if(result = 'noop') AS noops"),
        )
        commit.notes.update(counts.first().asDict())
    return store


def delete_by_query(documents: DataFrame, query: QueryLike, destination: str) -> Store:
    """Write the documents that do not match `query` to `destination`."""
    store = Store(documents.sparkSession, destination)
    with store.commit() as commit:
        remaining_df = commit.replace(
            "documents", filter_matches(documents, boolean(must_not=[query]))
        )
        commit.notes["deleted"] = documents.count() - remaining_df.count()
    return store
