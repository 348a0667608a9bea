"""Equal-width numeric and date histograms, including empty buckets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.analysis import term_counts
from sparksift.functions.arrays import field_values
from sparksift.functions.columns import NamedColumns, record
from sparksift.functions.times import Interval
from sparksift.operators.aggregations.buckets import aggregate
from sparksift.plans.projection import union_with_labels
from sparksift.plans.ranking import with_preceding_aggregates
from sparksift.plans.scratch import checkpointed

# Candidate intervals for `auto_date_histogram`. The first evenly divides all the others.
INTERVAL_LADDER = ("1m", "5m", "30m", "1h", "3h", "12h", "1d", "week", "month", "year")
_GAP_CHUNK_SIZE = 100_000


def fill_gaps(
    buckets: DataFrame, by: Sequence[str], fill_values: Mapping[str, object]
) -> DataFrame:
    """Add rows for missing `bucket` indices in each series, using `fill_values` where given and null elsewhere.

    A series has one row per bucket, so its length depends on its time span rather than the data volume.
    """
    next_bucket = F.lead("bucket").over(Window.partitionBy(*by).orderBy("bucket"))
    filled = (
        buckets.withColumn("_last", F.coalesce(next_bucket - 1, "bucket"))
        .selectExpr(
            "*", f"explode(sequence(bucket, _last, {_GAP_CHUNK_SIZE})) AS _piece"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_piece, least(_piece + {_GAP_CHUNK_SIZE - 1}, _last))) AS _number",
        )
    )
    is_original = F.col("_number") == F.col("bucket")
    value_cols = [name for name in buckets.columns if name not in (*by, "bucket")]
    return filled.select(
        *by,
        F.col("_number").alias("bucket"),
        *(
            F.when(is_original, F.col(name))
            .otherwise(fill_values.get(name))
            .alias(name)
            for name in value_cols
        ),
    )


def _fill_range(
    buckets: DataFrame, first: int | None, last: int | None, count_cols: Sequence[str]
) -> DataFrame:
    all_buckets = buckets.sparkSession.range(
        *((0,) if first is None else (first, last + 1))
    ).toDF("bucket")
    return all_buckets.join(buckets, "bucket", "left").fillna(0, list(count_cols))


def date_histogram(
    df: DataFrame,
    time: str,
    interval: Interval,
    by: Sequence[str] = (),
    metrics: NamedColumns | None = None,
    keep_empty: bool = True,
) -> DataFrame:
    """Return one row per series and time bucket, from each series' first non-empty bucket to its last.

    `bucket` is the consecutive bucket index, and `bucket_start` is the bucket's start timestamp.
    """
    buckets = aggregate(
        df.filter(F.isnotnull(time)),
        [*by, interval.number(time).alias("bucket")],
        metrics,
    )
    series = fill_gaps(buckets, by, {"doc_count": 0}) if keep_empty else buckets
    return series.withColumn("bucket_start", interval.start("bucket"))


def date_histograms(
    df: DataFrame,
    time: str,
    intervals: Sequence[Interval],
    by: Sequence[str] = (),
    metrics: NamedColumns | None = None,
) -> DataFrame:
    """Compute `date_histogram` for multiple intervals in a single pass; `bucket_unit` identifies the interval."""
    bucket_keys = F.array(
        *(
            record(bucket_unit=F.lit(interval.unit), bucket=interval.number(time))
            for interval in intervals
        )
    )
    buckets = aggregate(
        df.filter(F.isnotnull(time)).select("*", F.inline(bucket_keys)),
        ["bucket_unit", *by, "bucket"],
        metrics,
    )
    start_exprs = (
        F.when(F.col("bucket_unit") == interval.unit, interval.start("bucket"))
        for interval in intervals
    )
    return fill_gaps(buckets, ["bucket_unit", *by], {"doc_count": 0}).withColumn(
        "bucket_start", F.coalesce(*start_exprs)
    )


def range_histogram(
    ranges: DataFrame, start: str, end: str, interval: Interval
) -> DataFrame:
    """Count the time ranges (both ends inclusive) that are `intersecting`, `within` or `containing` each bucket.

    The output spans the first to the last bucket that any range overlaps. Counts are running sums of +1/-1 deltas
    at the range boundaries, so the cost per range does not depend on its length.
    """
    first = interval.number(start)
    last = interval.number(end)
    first_full_bucket = first + (F.col(start) > interval.floor(start)).cast("int")
    spans = {
        "intersecting": (first, last + 1),
        "within": (first, first + (first == last).cast("int")),
        "containing": (F.least(first_full_bucket, last), last),
    }
    delta_structs = [
        record(
            bucket=bucket, **{name: F.lit(sign * (name == relation)) for name in spans}
        )
        for relation, bounds in spans.items()
        for bucket, sign in zip(bounds, (1, -1))
    ]
    deltas = ranges.filter(F.col(start) <= F.col(end)).select(
        F.inline(F.array(*delta_structs))
    )
    net_deltas = deltas.groupBy("bucket").agg(
        *(F.sum(name).alias(f"_{name}") for name in spans)
    )
    filled = checkpointed(fill_gaps(net_deltas, [], {f"_{name}": 0 for name in spans}))
    prefix_sums = with_preceding_aggregates(
        filled, [], ["bucket"], {name: F.col(f"_{name}") for name in spans}
    )
    count_exprs = ((F.col(name) + F.col(f"_{name}")).alias(name) for name in spans)
    trimmed = prefix_sums.filter(F.col("bucket") < filled.agg(F.max("bucket")).scalar())
    return trimmed.select(interval.start("bucket").alias("bucket_start"), *count_exprs)


def auto_date_histogram(
    df: DataFrame,
    time: str,
    budgets: Sequence[int],
    zone: str = "UTC",
    candidate_units: Sequence[str] = INTERVAL_LADDER,
) -> DataFrame:
    """Return a histogram per `budget` (maximum bucket count), using the finest `chosen_interval` that fits it."""
    intervals = [Interval(unit, zone) for unit in candidate_units]
    base_histogram = checkpointed(
        date_histogram(df, time, intervals[0], keep_empty=False)
    )
    bounds = base_histogram.agg(
        F.min("bucket_start").alias("first"), F.max("bucket_start").alias("last")
    )
    extents = bounds.select(
        *(
            F.transform(F.array("first", "last"), interval.number)
            for interval in intervals
        )
    ).first()

    def build_histogram(budget: int) -> DataFrame:
        eligible_indices = (
            i
            for i, (first, last) in enumerate(extents)
            if first is None or last - first < budget
        )
        chosen_index = next(eligible_indices, len(intervals) - 1)
        interval = intervals[chosen_index]
        counts = base_histogram.groupBy(
            interval.number("bucket_start").alias("bucket")
        ).agg(F.sum("doc_count").alias("doc_count"))
        return _fill_range(counts, *extents[chosen_index], ["doc_count"]).select(
            interval.start("bucket").alias("bucket_start"),
            F.lit(interval.unit).alias("chosen_interval"),
            "doc_count",
        )

    return union_with_labels(
        "budget", {budget: build_histogram(budget) for budget in budgets}
    )


def histogram(
    df: DataFrame,
    field: str,
    interval: float,
    offset: float = 0,
    extended_bounds: Sequence[float] = (),
    metrics: NamedColumns | None = None,
) -> DataFrame:
    """Bucket a numeric field into [key, key + interval). `doc_count` counts documents; `value_count` counts values.

    `extended_bounds` can widen the bucket range but never narrows it.
    """

    def to_bucket_index(value: Column) -> Column:
        return F.floor((value - offset) / interval)

    values, is_array = field_values(df.schema, field)
    bucket_indices = F.transform(
        F.array_compact(values if is_array else F.array(values)), to_bucket_index
    )
    exploded = df.select(
        "*", F.inline(term_counts(bucket_indices)).alias("bucket", "_values")
    )
    buckets = checkpointed(
        aggregate(
            exploded, ["bucket"], {"value_count": F.sum("_values"), **(metrics or {})}
        )
    )

    data_bounds = buckets.agg(F.min("bucket"), F.max("bucket")).first()
    bounds = [bound for bound in data_bounds if bound is not None] + [
        math.floor((bound - offset) / interval) for bound in extended_bounds
    ]
    filled = _fill_range(
        buckets,
        min(bounds, default=None),
        max(bounds, default=None),
        ["doc_count", "value_count"],
    )
    return filled.select((F.col("bucket") * interval + offset).alias("key"), "*").drop(
        "bucket"
    )
