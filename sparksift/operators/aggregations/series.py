"""Pipeline aggregations over a series of buckets. Windows operate on aggregated buckets, never on raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions import metrics
from sparksift.functions.arrays import array_sum
from sparksift.functions.columns import (
    ColumnLike,
    alias_columns,
    as_column,
    let,
    record,
)
from sparksift.functions.times import Interval, millis
from sparksift.operators.aggregations.histograms import fill_gaps
from sparksift.plans.partitions import repartition_before_fan_out


class Series:
    """Window expressions over buckets, partitioned by `by` and ordered by the timestamp column `time`.

    Nulls are gaps. For methods that take a `gap_policy`, 'skip' ignores gaps and 'insert_zeros' treats them as 0.
    """

    def __init__(self, by: Sequence[str], time: str = "bucket_start"):
        self._time = time
        self._ordered = Window.partitionBy(*by).orderBy(time)

    def derivative(
        self, value: ColumnLike, unit: str | None = None, gap_policy: str = "skip"
    ) -> Column:
        """Return the change since the previous non-null bucket, as a rate per `unit` (e.g. '1m') if given."""
        value = _apply_gap_policy(value, gap_policy)
        delta = value - self._last_before(value)
        if unit is None:
            return delta
        time_ms = F.unix_millis(self._time)
        return delta / (
            (time_ms - self._last_before(F.when(value.isNotNull(), time_ms)))
            / millis(unit)
        )

    def serial_diff(
        self, value: ColumnLike, lag: int = 1, gap_policy: str = "skip"
    ) -> Column:
        value = _apply_gap_policy(value, gap_policy)
        return value - F.lag(value, lag).over(self._ordered)

    def cumulative_sum(self, value: ColumnLike) -> Column:
        return F.sum(F.zeroifnull(value)).over(
            self._ordered.rowsBetween(Window.unboundedPreceding, 0)
        )

    def carried_forward(self, value: ColumnLike) -> Column:
        """Forward-fill gaps with the last non-null value."""
        return F.coalesce(value, self._last_before(as_column(value)))

    def _last_before(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(
            self._ordered.rowsBetween(Window.unboundedPreceding, -1)
        )


def _apply_gap_policy(value: ColumnLike, gap_policy: str) -> Column:
    return {"skip": as_column, "insert_zeros": F.zeroifnull}[gap_policy](value)


def with_trailing_window(
    buckets: DataFrame, value: str, size: int, by: Sequence[str], shift: int = 0
) -> DataFrame:
    """Add a `trailing` array with the values of the previous `size` buckets, oldest first.

    `shift=1` includes the current bucket. Pass the array to the moving functions below or to any array expression.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy("bucket_start")
        .rowsBetween(shift - size, shift - 1)
    )
    return repartition_before_fan_out(buckets, *by).withColumn(
        "trailing", F.collect_list(value).over(window)
    )


def moving_std(values: ColumnLike) -> Column:
    """Return the population standard deviation."""
    size = F.array_size(values)
    squared_diffs = let(
        F.try_divide(array_sum(values), size),
        lambda mean: F.transform(values, lambda x: F.pow(x - mean, 2)),
    )
    return F.sqrt(F.try_divide(array_sum(squared_diffs), size))


def linear_avg(values: ColumnLike) -> Column:
    """Return the linearly weighted mean, with weights 1, 2, ... starting at the oldest value."""
    size = F.array_size(values)
    return F.try_divide(
        array_sum(F.transform(values, lambda x, i: x * (i + 1))), size * (size + 1) / 2
    )


def ewma(values: ColumnLike, alpha: float = 0.3) -> Column:
    return F.aggregate(
        values, F.get(values, 0), lambda level, x: alpha * x + (1 - alpha) * level
    )


def holt(values: ColumnLike, alpha: float = 0.3, beta: float = 0.1) -> Column:
    """Return the final level from double exponential smoothing (Holt 1957)."""

    def update(state: Column, x: Column) -> Column:
        level = alpha * x + (1 - alpha) * (state["level"] + state["trend"])
        return record(
            level=level,
            trend=beta * (level - state["level"]) + (1 - beta) * state["trend"],
        )

    initial_state = record(level=F.get(values, 0), trend=F.lit(0.0))
    return F.aggregate(F.slice(values, 2, F.array_size(values)), initial_state, update)[
        "level"
    ]


def holt_winters(
    values: ColumnLike,
    period: int,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.3,
    multiplicative: bool = False,
) -> Column:
    """Forecast the next value from level, trend and seasonality (Winters 1960).

    Returns null if there are fewer than two periods of values or a division by zero occurs. Smoothing is
    vectorized across all windows of the same length in a batch.
    """
    remove_component, apply_component = (
        (_safe_divide, np.multiply) if multiplicative else (np.subtract, np.add)
    )

    def forecast(history: np.ndarray) -> np.ndarray:
        level = history[:period].mean(axis=0)
        trend = (history[period : 2 * period].mean(axis=0) - level) / period
        seasonals = remove_component(history[:period], level)
        for t in range(period, len(history)):
            seasonal = seasonals[t % period]
            prev_level = level
            level = alpha * remove_component(history[t], seasonal) + (1 - alpha) * (
                level + trend
            )
            trend = beta * (level - prev_level) + (1 - beta) * trend
            seasonals[t % period] = (
                gamma * remove_component(history[t], level) + (1 - gamma) * seasonal
            )
        return np.where(
            np.isnan(seasonals).any(axis=0),
            np.nan,
            apply_component(level + trend, seasonals[len(history) % period]),
        )

    @F.arrow_udf("double")
    def forecast_batch(windows: pa.Array) -> pa.Array:
        lengths = windows.value_lengths().fill_null(0).to_numpy()
        predictions = np.full(len(windows), np.nan)
        for length in np.unique(lengths[lengths >= 2 * period]):
            mask = lengths == length
            predictions[mask] = forecast(
                windows.filter(mask).flatten().to_numpy().reshape(-1, length).T.copy()
            )
        return pa.array(predictions, from_pandas=True)

    return forecast_batch(as_column(values).cast("array<double>"))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)


def cumulative_cardinality(
    df: DataFrame, time: str, interval: Interval, field: str, by: Sequence[str]
) -> DataFrame:
    """Return exact counts per bucket: `distinct` values, first-seen (`new`) values, and the cumulative `total`."""
    deduplicated = (
        df.where(F.isnotnull(time))
        .select(*by, interval.number(time).alias("bucket"), field)
        .distinct()
    )
    is_first_seen = F.col("bucket") == F.min("bucket").over(
        Window.partitionBy(*by, field)
    )
    grouped = deduplicated.withColumn(
        "_new", F.when(is_first_seen, F.col(field))
    ).groupBy(*by, "bucket")
    counts = grouped.agg(F.count(field).alias("distinct"), F.count("_new").alias("new"))
    series = fill_gaps(counts, by, {"distinct": 0, "new": 0}).withColumn(
        "bucket_start", interval.start("bucket")
    )
    return series.withColumn("total", Series(by).cumulative_sum("new"))


def summarize_buckets(
    buckets: DataFrame,
    value: str,
    key: ColumnLike,
    by: Sequence[str],
    percents: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per series with summary statistics of `value` across its buckets.

    `min_keys` and `max_keys` list all buckets tied for the minimum and maximum. Percentiles are not interpolated.
    """
    window = Window.partitionBy(*by)
    non_null_df = buckets.where(F.isnotnull(value))
    extrema_fns = {"min_keys": F.min, "max_keys": F.max}
    with_extrema = non_null_df.withColumns(
        {
            name: F.when(F.col(value) == agg_fn(value).over(window), as_column(key))
            for name, agg_fn in extrema_fns.items()
        }
    )
    sorted_values = F.sort_array(F.collect_list(value))
    last_index = F.count(value) - 1
    percentiles = {
        name: F.get(sorted_values, F.floor((p * last_index + 50) / 100).cast("int"))
        for name, p in (percents or {}).items()
    }
    extrema_keys = {name: F.sort_array(F.collect_list(name)) for name in extrema_fns}
    return with_extrema.groupBy(*by).agg(
        *alias_columns(
            metrics.stats(value)
            | metrics.dispersion_stats(value)
            | extrema_keys
            | percentiles
        )
    )
