"""Top-k, ranking and running aggregates that never process an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, NamedColumns, alias_columns
from sparksift.plans.joins import join_on
from sparksift.plans.scratch import materialize

# Up to this k, Spark by default limits each group to its top k rows before the shuffle.
_MAP_SIDE_LIMIT = 1000
# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    k: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per `by` group, or overall, ranked from 1. `order_by` must define a total order."""
    if by and k > _MAP_SIDE_LIMIT:
        ranked = with_preceding_aggregates(df, by, order_by, sums={rank: F.lit(1)})
        return ranked.filter(F.col(rank) < k).withColumn(
            rank, (F.col(rank) + 1).cast("int")
        )
    candidates = df if by else df.orderBy(*order_by).limit(k)
    ranked = candidates.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= k) if by else ranked


def range_partition_with_positions(
    df: DataFrame, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Sort into balanced range partitions, adding the zero-based partition ID `_range` and row offset `_place`.

    The result is materialized because Spark picks new range boundaries every time it executes a plan.
    """
    indexed = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    position_cols = {
        "_range": F.shiftright("_place", _ROW_BITS).cast("int"),
        "_place": F.col("_place") % (1 << _ROW_BITS),
    }
    return materialize(indexed.withColumns(position_cols))


def with_rank(
    df: DataFrame, order_by: Sequence[ColumnLike], rank: str = "rank"
) -> DataFrame:
    """Add a global row number starting at 1. Only one count per partition is collected to the driver."""
    partitioned = range_partition_with_positions(df, order_by)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))), initial=1
    )
    first_rank = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
    )
    return partitioned.withColumn(rank, first_rank + F.col("_place")).drop(
        "_range", "_place"
    )


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    sums: NamedColumns | None = None,
    maxima: NamedColumns | None = None,
) -> DataFrame:
    """Add running sums and maxima over each group's preceding rows. The first row gets 0 and null, respectively.

    A plain window would send a skewed group to one task. Here each window covers one range partition, and
    the group's aggregates from earlier partitions are carried over. Only one group can span a partition
    boundary, so there are fewer carryover rows than partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    exprs = {**sums, **maxima}
    agg_fns = {name: F.sum if name in sums else F.max for name in exprs}
    partitioned = range_partition_with_positions(df, [*by, *order_by])

    prior_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*by, "_range")
        .agg(
            *alias_columns({name: agg_fns[name](expr) for name, expr in exprs.items()})
        )
        .select(
            *by,
            "_range",
            F.count("*").over(prior_ranges).alias("_earlier"),
            *alias_columns(
                {
                    f"_carried_{name}": agg_fns[name](name).over(prior_ranges)
                    for name in exprs
                }
            ),
        )
        .filter("_earlier > 0")
    )

    prior_rows = (
        Window.partitionBy(*by, "_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = partitioned.withColumns(
        {name: agg_fns[name](expr).over(prior_rows) for name, expr in exprs.items()}
    )
    return join_on(
        partials, F.broadcast(carryover), [*by, "_range"], "left", null_safe=True
    ).select(
        *df.columns,
        *alias_columns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")
                for name in sums
            }
        ),
        *alias_columns({name: F.greatest(name, f"_carried_{name}") for name in maxima}),
    )
