"""Bucket aggregations by term, filter and composite key.

Every bucket has a `doc_count` plus any requested `metrics`. To nest buckets, pass the parent keys in `by`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.arrays import field_values
from sparksift.functions.columns import (
    ColumnLike,
    NamedColumns,
    alias_columns,
    all_of,
    as_column,
    holds,
    matching_labels,
    total,
)
from sparksift.functions.geo import Geohash, MapTiles, has_valid_coordinates
from sparksift.functions.patterns import fits
from sparksift.operators.search.paging import (
    SortKey,
    to_sort_columns,
    page,
    sorts_after,
)
from sparksift.plans.joins import join_on
from sparksift.plans.projection import union_all
from sparksift.plans.ranking import top_rows, with_rank
from sparksift.plans.scratch import checkpointed, materialize

# Maximum number of buckets in a terms tree. Bounds the broadcast size at each level.
MAX_TREE_BUCKETS = 10_000


def aggregate(
    df: DataFrame, by: Sequence[ColumnLike] = (), metrics: NamedColumns | None = None
) -> DataFrame:
    """Return one bucket per key combination, including null keys, or a single global bucket if `by` is empty."""
    return df.groupBy(*by).agg(
        *alias_columns({"doc_count": F.count("*"), **(metrics or {})})
    )


def explode_distinct(
    df: DataFrame, field: str, key: str = "key", missing=None
) -> DataFrame:
    """Emit each row once per distinct value of `field`. Rows with no value use `missing`, or are dropped if unset."""
    values, is_array = field_values(df.schema, field)
    exploded = df.withColumn(
        key,
        (
            F.explode_outer(F.array_distinct(F.array_compact(values)))
            if is_array
            else values
        ),
    )
    return (
        exploded.filter(F.isnotnull(key))
        if missing is None
        else exploded.withColumn(key, F.coalesce(key, F.lit(missing)))
    )


def terms_buckets(
    df: DataFrame,
    field: str,
    size: int | None = 10,
    by: Sequence[str] = (),
    metrics: NamedColumns | None = None,
    order: Column | None = None,
    min_doc_count: int = 1,
    missing=None,
    include: str | None = None,
) -> DataFrame:
    """Return the top values of `field` as `key`, with a `rank` by count or by a custom `order` on keys and metrics.

    Counts are exact. `include` filters keys by pattern. If `size` is None and `by` is empty, all values are ranked.
    """
    exploded = explode_distinct(df, field, missing=missing)
    buckets = aggregate(
        exploded if include is None else exploded.filter(fits("key", include)),
        [*by, "key"],
        metrics,
    )
    filtered = buckets.filter(F.col("doc_count") >= min_doc_count)
    sort_cols = [F.desc("doc_count") if order is None else order, "key"]
    if size is None and not by:
        return with_rank(filtered, sort_cols).withColumn(
            "rank", F.col("rank").cast("int")
        )
    return top_rows(filtered, sort_cols, size or 2**31 - 1, by)


def top_hits(
    df: DataFrame,
    buckets: DataFrame,
    by: Sequence[str],
    sort_keys: Sequence[SortKey],
    size: int,
) -> DataFrame:
    """Join each bucket to its top `size` rows, numbered by `hit_rank`."""
    return join_on(
        buckets,
        top_rows(df, to_sort_columns(sort_keys), size, by, "hit_rank"),
        by,
        null_safe=True,
    )


def rare_terms(
    df: DataFrame,
    field: str,
    max_doc_count: int = 1,
    metrics: NamedColumns | None = None,
) -> DataFrame:
    """Return all values that occur in at most `max_doc_count` documents."""
    return aggregate(explode_distinct(df, field), ["key"], metrics).filter(
        F.col("doc_count") <= max_doc_count
    )


@dataclass(frozen=True, eq=False)
class TermsLevel:
    """One level of `terms_tree`. `order` may reference the field, `doc_count` and the sums; defaults to count desc."""

    field: str
    size: int = 10
    order: Column | None = None
    min_doc_count: int = 1


def terms_tree(
    df: DataFrame,
    levels: Sequence[TermsLevel],
    sums: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Compute nested terms aggregations in a single scan, rolling up every level from the leaf counts.

    Each row is a top bucket with its `depth`, its keys down to that depth, its `rank` among its siblings, and
    `other_count`: the number of its parent's documents that have a value at this depth but are in no top bucket.
    """
    sums, fields = sums or {}, [level.field for level in levels]
    leaves = materialize(
        aggregate(df, fields, {name: total(value) for name, value in sums.items()})
    )
    sum_exprs = alias_columns({name: F.sum(name) for name in ("doc_count", *sums)})
    level_dfs, max_buckets = [], 1
    for depth, level in enumerate(levels):
        max_buckets *= level.size
        if max_buckets > MAX_TREE_BUCKETS:
            raise ValueError(
                f"a tree may keep {MAX_TREE_BUCKETS} buckets; page through composite buckets instead"
            )
        parent_keys = fields[:depth]
        filtered_leaves = (
            leaves.join(F.broadcast(level_dfs[-1]), parent_keys, "left_semi")
            if level_dfs
            else leaves
        )
        buckets = (
            filtered_leaves.filter(F.isnotnull(level.field))
            .groupBy(*parent_keys, level.field)
            .agg(*sum_exprs)
        )
        sort_cols = [
            F.desc("doc_count") if level.order is None else level.order,
            level.field,
        ]
        top_df = top_rows(
            buckets.filter(F.col("doc_count") >= level.min_doc_count),
            sort_cols,
            level.size,
            parent_keys,
        )
        parent_totals = buckets.groupBy(*parent_keys).agg(
            F.sum("doc_count").alias("_valued")
        )
        top_df = (
            top_df.join(F.broadcast(parent_totals), parent_keys)
            if parent_keys
            else top_df.withColumn("_valued", parent_totals.scalar())
        )
        other_count = F.col("_valued") - F.sum("doc_count").over(
            Window.partitionBy(*parent_keys)
        )
        top_df = top_df.withColumns(
            {"depth": F.lit(depth + 1), "other_count": other_count}
        ).drop("_valued")
        level_dfs.append(top_df if level is levels[-1] else checkpointed(top_df))
    return union_all(level_dfs).select(
        "depth", *fields, "rank", "doc_count", *sums, "other_count"
    )


def filter_buckets(
    df: DataFrame,
    conditions: Mapping[object, Column],
    metrics: NamedColumns | None = None,
) -> DataFrame:
    """Return one bucket per named condition, including empty buckets. A document may match several.

    Use this for numeric, date, address and distance ranges, and for missing-value buckets.
    """
    buckets = aggregate(
        df.withColumn("key", F.explode(matching_labels(conditions))), ["key"], metrics
    )
    all_keys = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(conditions))).alias("key")
    )
    return all_keys.join(buckets, "key", "left").fillna({"doc_count": 0})


def in_span(value: ColumnLike, start=None, end=None) -> Column:
    """Check whether `value` is in the half-open range [start, end). Both bounds are optional; nulls never match."""
    value = as_column(value)
    lower = [] if start is None else [value >= start]
    upper = [] if end is None else [value < end]
    return all_of([value.isNotNull(), *lower, *upper])


def adjacency_matrix(
    df: DataFrame, conditions: NamedColumns, separator: str = "&"
) -> DataFrame:
    """Return non-empty buckets for each condition and pair of conditions. Rows are pre-aggregated by match pattern."""
    names = sorted(conditions)
    pattern_counts = df.groupBy(
        *(holds(conditions[name]).alias(f"_meets{i}") for i, name in enumerate(names))
    ).count()
    matches = {name: F.col(f"_meets{i}") for i, name in enumerate(names)}
    cells = matches | {
        f"{first}{separator}{second}": matches[first] & matches[second]
        for first, second in combinations(names, 2)
    }
    return (
        pattern_counts.withColumn("key", F.explode(matching_labels(cells)))
        .groupBy("key")
        .agg(F.sum("count").alias("doc_count"))
    )


def composite_page(
    df: DataFrame,
    sources: Sequence[SortKey],
    size: int,
    metrics: NamedColumns | None = None,
    after: Sequence | None = None,
) -> DataFrame:
    """Return the page of composite buckets following the `after` cursor. Earlier rows are dropped before grouping."""
    remaining = df if after is None else df.filter(sorts_after(sources, after))
    return page(
        aggregate(remaining, [source.value for source in sources], metrics),
        sources,
        size,
    )


def composite_pages(
    df: DataFrame,
    sources: Sequence[SortKey],
    size: int,
    metrics: NamedColumns | None = None,
) -> DataFrame:
    """Return all pages of `composite_page` at once, with 1-based `page` and `place` (position within the page)."""
    ranked = with_rank(
        aggregate(df, [source.value for source in sources], metrics),
        to_sort_columns(sources),
        "_rank",
    )
    paging_exprs = (
        f"int((_rank - 1) div {size} + 1) AS page",
        f"int((_rank - 1) % {size} + 1) AS place",
    )
    return ranked.selectExpr(*paging_exprs, "* EXCEPT (_rank)")


def sample(
    hits: DataFrame,
    sort_keys: Sequence[SortKey],
    size: int,
    diversify: str | None = None,
    max_per_value: int = 1,
) -> DataFrame:
    """Return the top hits for aggregation, keeping at most `max_per_value` per value of `diversify` if it is set."""
    if diversify:
        hits = top_rows(
            hits, to_sort_columns(sort_keys), max_per_value, [diversify], "_place"
        ).drop("_place")
    return hits.orderBy(*to_sort_columns(sort_keys)).limit(size)


def geo_grid(
    df: DataFrame,
    field: str,
    grid: Geohash | MapTiles,
    metrics: NamedColumns | None = None,
) -> DataFrame:
    """Return one bucket per non-empty `cell`. Groups by integer coordinates and builds cell names after aggregating."""
    x, y = grid.cell(field)
    cells = aggregate(
        df.filter(has_valid_coordinates(field)), [x.alias("_x"), y.alias("_y")], metrics
    )
    return cells.select(grid.name(F.col("_x"), F.col("_y")).alias("cell"), "*").drop(
        "_x", "_y"
    )


def grouped_report(
    df: DataFrame,
    keys: Mapping[str, ColumnLike],
    metrics: NamedColumns,
    sort_keys: Sequence[SortKey],
    having: Column | None = None,
) -> DataFrame:
    """Group by the key expressions, filter the groups with `having`, and add a global `rank`."""
    groups = aggregate(df, alias_columns(keys), metrics)
    return with_rank(
        groups if having is None else groups.filter(having), to_sort_columns(sort_keys)
    ).select("rank", *groups.columns)


def pivot(
    df: DataFrame,
    keys: Mapping[str, ColumnLike],
    field: str,
    columns: Mapping[str, str],
    metric: Column,
) -> DataFrame:
    """Pivot `field` into one metric column per listed value; `columns` maps the values to output column names."""
    pivoted = (
        df.filter(F.col(field).isin(*columns))
        .groupBy(*alias_columns(keys))
        .pivot(field, list(columns))
        .agg(metric)
    )
    return pivoted.toDF(*keys, *columns.values())
