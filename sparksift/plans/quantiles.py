"""Exact quantiles for groups of any size. Spark's `percentile` buffers all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, alias_columns, any_of, as_column
from sparksift.plans.joins import join_on
from sparksift.plans.ranking import range_partition_with_positions


def exact_percentiles(
    df: DataFrame,
    value: ColumnLike,
    percents: Mapping[str, float],
    by: Sequence[str] = (),
    frequency: ColumnLike | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group with non-null values, holding `value_count` and a column per entry of `percents`.

    Rows are weighted by `frequency`. Without `interpolate`, the nearest-rank method is used.
    Distinct values are counted and range-partitioned. The per-range totals identify the ranges
    that contain a target rank, and cumulative counts are computed only within those.
    """
    value_counts = (
        df.groupBy(*by, as_column(value).cast("double").alias("_value"))
        .agg(F.sum(F.lit(1) if frequency is None else frequency).alias("_n"))
        .filter("_value IS NOT NULL AND _n > 0")
    )
    partitioned = range_partition_with_positions(value_counts, [*by, "_value"])

    size = F.col("value_count")
    group_window = Window.partitionBy(*by)
    if interpolate:
        ranks = {
            name: (size - 1) * percent / 100 + 1 for name, percent in percents.items()
        }
    else:
        ranks = {
            name: F.greatest(F.ceil(size * percent / 100), F.lit(1))
            for name, percent in percents.items()
        }
    offset = F.col("_before")
    running_count = F.col("_through")
    target_ranges = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum("_n").alias("_inside"))
        .withColumn("value_count", F.sum("_inside").over(group_window))
        .withColumn("_through", F.sum("_inside").over(group_window.orderBy("_range")))
        .withColumn("_before", running_count - F.col("_inside"))
        .filter(
            any_of(
                (F.ceil(rank) > offset) & (F.floor(rank) <= running_count)
                for rank in ranks.values()
            )
        )
    )
    ranked = join_on(
        partitioned, target_ranges, [*by, "_range"], null_safe=True
    ).withColumn(
        "_through",
        offset + F.sum("_n").over(Window.partitionBy(*by, "_range").orderBy("_value")),
    )

    def value_at_rank(rank: Column) -> Column:
        low, high = (
            F.min(F.when(running_count >= round_fn(rank), F.col("_value")))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (rank - F.floor(rank))

    return ranked.groupBy(*by, size).agg(
        *alias_columns({name: value_at_rank(rank) for name, rank in ranks.items()})
    )
