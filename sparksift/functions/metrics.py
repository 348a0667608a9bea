"""Metric aggregations. Each returns a Column or a dict of named Columns for use in any bucket aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, record, total

# Sketches with 2^14 registers have a relative error of about 0.8%.
_SKETCH_BITS = 14


def doc_count() -> Column:
    return F.count("*")


def stats(
    field: ColumnLike, missing: float | None = None, prefix: str = ""
) -> dict[str, Column]:
    """Compute count, min, max, sum and avg. Nulls are skipped, or replaced with `missing` if it is set."""
    value = field if missing is None else F.coalesce(field, F.lit(missing))
    aggregations = {
        "count": F.count,
        "min": F.min,
        "max": F.max,
        "sum": total,
        "avg": F.avg,
    }
    return {
        f"{prefix}{name}": agg_func(value) for name, agg_func in aggregations.items()
    }


def dispersion_stats(field: ColumnLike, sigma: float = 2) -> dict[str, Column]:
    """Extend `stats` with sum of squares, population variance and bounds `sigma` standard deviations from the mean."""
    stddev = F.stddev_pop(field)
    return {
        "sum_of_squares": total(F.pow(field, 2)),
        "variance": F.var_pop(field),
        "std_deviation": stddev,
        "upper_bound": F.avg(field) + sigma * stddev,
        "lower_bound": F.avg(field) - sigma * stddev,
    }


def value_count(values: ColumnLike) -> Column:
    """Count the non-null elements of an array field. This counts values, not documents."""
    return total(F.array_size(F.array_compact(values)))


def weighted_avg(value: ColumnLike, weight: ColumnLike) -> Column:
    weight = as_column(weight).cast("double")
    return F.try_divide(
        F.sum(as_column(value) * weight), F.sum(F.when(F.isnotnull(value), weight))
    )


def distinct_sketch(field: ColumnLike) -> Column:
    """Build a fixed-size HyperLogLog sketch. Use `merge_sketches` to combine sketches across buckets."""
    return F.hll_sketch_agg(F.when(F.isnotnull(field), F.xxhash64(field)), _SKETCH_BITS)


def merge_sketches(sketch: ColumnLike) -> Column:
    """Estimate the distinct count of the union of the sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def cardinality(field: ColumnLike, approx: bool = False) -> Column:
    return (
        F.hll_sketch_estimate(distinct_sketch(field))
        if approx
        else F.count_distinct(field)
    )


def approx_percentiles(
    field: ColumnLike, percents: Sequence[float], accuracy: int = 1000
) -> Column:
    """Return an array of percentiles from a mergeable sketch, with a relative rank error of at most 1/`accuracy`."""
    return F.percentile_approx(field, [percent / 100 for percent in percents], accuracy)


def percentile_rank(
    field: ColumnLike, value: float, frequency: ColumnLike | None = None
) -> Column:
    """Return the exact percentage of values at or below `value`."""
    return 100 * weighted_avg(
        (as_column(field) <= value).cast("int"),
        F.lit(1) if frequency is None else frequency,
    )


def first_value(field: ColumnLike, order_by: ColumnLike) -> Column:
    """Return the value with the smallest sort key. Nulls sort last, and ties go to the smallest value."""
    sort_key = record(
        late=F.isnull(order_by), at=order_by, empty=F.isnull(field), value=field
    )
    return F.min(sort_key)["value"]


def last_value(field: ColumnLike, order_by: ColumnLike) -> Column:
    """Return the value with the largest sort key. Ties go to the largest value."""
    return F.max(record(at=order_by, value=field))["value"]


def most_frequent(value: ColumnLike, count: ColumnLike) -> Column:
    """Return the mode from pre-aggregated value counts. Ties go to the smallest value."""
    return F.min(record(rarity=F.negative(count), value=value))["value"]


def entropy(count: ColumnLike) -> Column:
    """Compute Shannon entropy in bits from pre-aggregated symbol counts; return 0 for empty input."""
    total_count = F.sum(count)
    entropy_bits = (
        F.log2(total_count) - F.sum(as_column(count) * F.log2(count)) / total_count
    )
    return F.when(F.count(count) > 1, entropy_bits).otherwise(0.0)
