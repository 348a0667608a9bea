"""Aggregations across nested arrays and parent-child relations, in both directions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, NamedColumns, alias_columns, total
from sparksift.operators.aggregations.buckets import aggregate, explode_distinct


def nested_buckets(
    df: DataFrame,
    path: str,
    field: str,
    metrics: NamedColumns,
    parent_metrics: NamedColumns | None = None,
) -> DataFrame:
    """Group the elements of an array of structs by `field` and compute `metrics` over those elements.

    `parent_metrics` are computed over each bucket's distinct parent documents, which are counted in `parent_docs`.
    """
    element_stats = aggregate(
        df.select(F.inline(path)).filter(F.isnotnull(field)), [field], metrics
    )
    if parent_metrics is None:
        return element_stats
    parent_stats = aggregate(
        explode_distinct(df, f"{path}.{field}", "_key"), ["_key"], parent_metrics
    )
    return element_stats.join(
        parent_stats.withColumnsRenamed({"_key": field, "doc_count": "parent_docs"}),
        field,
    )


def children_buckets(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    field: str,
    parent_metrics: NamedColumns,
    child_means: Mapping[str, ColumnLike],
) -> DataFrame:
    """Group all parents by `field` and compute parent and child metrics for each bucket."""
    joined = parents.join(
        _preaggregate_children(children, [join_key], child_means), join_key, "left"
    )
    return _aggregate_joined_buckets(joined, field, parent_metrics, child_means)


def parent_buckets(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    field: str,
    parent_metrics: NamedColumns,
    child_means: Mapping[str, ColumnLike],
) -> DataFrame:
    """Group children that have a parent by `field` and compute metrics over each bucket's distinct parents."""
    joined = parents.join(
        _preaggregate_children(children, [join_key, field], child_means), join_key
    )
    return _aggregate_joined_buckets(joined, field, parent_metrics, child_means)


def _preaggregate_children(
    children: DataFrame, keys: list[str], means: Mapping[str, ColumnLike]
) -> DataFrame:
    """Aggregate children to one row per key before the join, so parents with many children do not cause skew."""
    partial_aggs = {
        f"_{agg_fn.__name__}_{name}": agg_fn(value)
        for name, value in means.items()
        for agg_fn in (F.sum, F.count)
    }
    return children.groupBy(*keys).agg(
        F.count("*").alias("_children"), *alias_columns(partial_aggs)
    )


def _aggregate_joined_buckets(
    joined: DataFrame,
    field: str,
    metrics: NamedColumns,
    means: Mapping[str, ColumnLike],
) -> DataFrame:
    counts = {"parent_docs": F.count("*"), "child_docs": total("_children")}
    averages = {
        name: F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}"))
        for name in means
    }
    grouped = joined.filter(F.isnotnull(field)).groupBy(F.col(field).alias("key"))
    return grouped.agg(*alias_columns({**counts, **metrics, **averages}))
