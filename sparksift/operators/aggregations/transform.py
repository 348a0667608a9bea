"""Pivoting an event log into a stored table with one document per entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    NamedColumns,
    alias_columns,
    all_of,
    encode_composite_key,
)
from sparksift.operators.search.query import QueryLike, filter_matches
from sparksift.sources.store import Store


def entity_id(keys: Sequence[str]) -> Column:
    """Return a deterministic id by hashing the entity's key columns."""
    return F.md5(encode_composite_key(keys))


def transform_pivot(
    source: DataFrame,
    groups: Mapping[str, ColumnLike],
    aggregations: NamedColumns,
    destination: str,
    query: QueryLike | None = None,
) -> DataFrame:
    """Write and return the `entities` table, with one row and `doc_id` per group. A rerun overwrites it.

    Rows with a null grouping key are dropped. Column types are inferred from the aggregations.
    """
    if not groups or not aggregations:
        raise ValueError("a transform needs at least one group and one aggregation")
    if duplicate_names := sorted({"doc_id", *groups} & set(aggregations)):
        raise ValueError(f"the names {duplicate_names} are used twice")
    try:
        grouped = (
            filter_matches(source, query)
            .filter(all_of(map(F.isnotnull, groups.values())))
            .groupBy(*alias_columns(groups))
        )
        entities = grouped.agg(*alias_columns(aggregations)).select(
            *groups, entity_id(list(groups)).alias("doc_id"), *aggregations
        )
    except AnalysisException as error:
        raise ValueError(
            f"the transform does not fit its source: {error.getMessage()}"
        ) from error
    store = Store(source.sparkSession, destination)
    store.require_settings(groups=list(groups))
    return store.save("entities", entities, groups=list(groups))
