"""Searches that join two tables: parent-child queries, id lookups and terms lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions.arrays import field_values
from sparksift.functions.columns import alias_columns, record
from sparksift.operators.search.paging import score_sort_order
from sparksift.plans.joins import lookup_join
from sparksift.plans.ranking import top_rows


def multi_get(documents: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return one row per distinct id in `ids`, with `times_requested`, `found` and the document's columns."""
    request_counts = ids.groupBy(id_column).agg(F.count("*").alias("times_requested"))
    joined = request_counts.join(
        documents.select(F.lit(True).alias("found"), "*"), id_column, "left"
    )
    return joined.fillna({"found": False})


def terms_lookup(
    documents: DataFrame, id_column: str, field: str, lookup: DataFrame, path: str
) -> DataFrame:
    """Return the documents with a `field` value that appears at `path` in any row of `lookup`."""
    lookup_column, lookup_is_array = field_values(lookup.schema, path)
    lookup_values = lookup.select(
        (F.explode(lookup_column) if lookup_is_array else lookup_column).alias("_value")
    ).distinct()
    values, is_array = field_values(documents.schema, field)
    if not is_array:
        keyed_docs = documents.withColumn("_value", values)
        return lookup_join(
            keyed_docs, lookup_values, ["_value"], "left_semi", spread_by=id_column
        ).drop("_value")
    doc_values = documents.select(id_column, F.explode(values).alias("_value"))
    matches = lookup_join(
        doc_values, lookup_values, ["_value"], "left_semi", spread_by=id_column
    )
    return documents.join(matches, id_column, "left_semi")


def has_child(
    parents: DataFrame,
    child_hits: DataFrame,
    join_key: str,
    child_id: str,
    min_children: int = 1,
    max_children: int | None = None,
    inner_hits: int = 0,
) -> DataFrame:
    """Return the parents of scored child hits, with a `children` count and the sum, max, min and avg child score.

    If `inner_hits` is set, also list the ids of that many top-scoring children. Children are partially aggregated
    before any shuffle, so a parent can have any number of them.
    """
    agg_funcs = {
        "score_sum": F.sum,
        "score_max": F.max,
        "score_min": F.min,
        "score_avg": F.avg,
    }
    child_stats = child_hits.groupBy(join_key).agg(
        F.count("*").alias("children"),
        *alias_columns({name: func("score") for name, func in agg_funcs.items()}),
    )
    child_stats = child_stats.filter(F.col("children") >= min_children)
    if max_children is not None:
        child_stats = child_stats.filter(F.col("children") <= max_children)
    if inner_hits:
        top_children = top_rows(
            child_hits, score_sort_order(child_id), inner_hits, [join_key]
        )
        ranked_ids = F.sort_array(F.collect_list(record(rank="rank", id=child_id)))[
            "id"
        ]
        child_stats = child_stats.join(
            top_children.groupBy(join_key).agg(ranked_ids.alias("inner_hits")), join_key
        )
    return parents.join(child_stats, join_key)


def without_child(
    parents: DataFrame, child_hits: DataFrame, join_key: str
) -> DataFrame:
    """Return the parents that have no child in `child_hits`."""
    return parents.join(child_hits.select(join_key).distinct(), join_key, "left_anti")


def has_parent(
    children: DataFrame,
    parent_hits: DataFrame,
    join_key: str,
    child_id: str,
    parent_columns: Sequence[str] = ("score",),
) -> DataFrame:
    """Return the children of the parent hits, with `parent_columns` joined from each parent."""
    return lookup_join(
        children,
        parent_hits.select(join_key, *parent_columns),
        [join_key],
        spread_by=child_id,
    )
