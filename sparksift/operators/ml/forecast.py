"""Forecasting for multiple time series in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions.columns import inclusive_range
from sparksift.functions.times import Interval
from sparksift.plans.partitions import repartition_before_fan_out

# A value is an outlier if its absolute deviation from the seasonal median exceeds this multiple of the
# series' 75th percentile deviation.
_OUTLIER_THRESHOLD = 4


def forecast(
    buckets: DataFrame,
    value_column: str,
    by: Sequence[str],
    interval: Interval,
    start: datetime,
    steps: int = 24,
    period: int = 24,
    min_buckets: int = 72,
    coverage: float = 0.95,
) -> DataFrame:
    """Forecast `predicted`, `lower_bound` and `upper_bound` for `steps` buckets from `start`, using earlier data.

    `buckets` is a date histogram whose gaps do not need to be filled. Each series with at least `min_buckets`
    values is fitted with a linear trend and a seasonal offset for every position in the `period`. The prediction
    interval is based on the `coverage` quantile of the series' absolute residuals.
    """
    start_bucket = interval.number(F.lit(start))
    history = buckets.filter(
        F.isnotnull(value_column) & (F.col("bucket") < start_bucket)
    ).select(
        *by,
        (F.col("bucket") - start_bucket).alias("t"),
        F.pmod("bucket", period).alias("slot"),
        F.col(value_column).alias("y"),
    )
    models = _fit(history, by, period, coverage).filter(F.col("size") >= min_buckets)

    t, margin = F.col("t"), F.col("margin")
    predicted = F.col("slope") * t + F.coalesce(
        F.try_element_at("offsets", F.pmod(start_bucket + t, period)), "mean_offset"
    )
    return models.withColumn("t", F.explode(inclusive_range(0, steps - 1))).select(
        *by,
        interval.start(start_bucket + t).alias("bucket_start"),
        predicted.alias("predicted"),
        (predicted - margin).alias("lower_bound"),
        (predicted + margin).alias("upper_bound"),
    )


def _fit(
    history: DataFrame, by: Sequence[str], period: int, coverage: float
) -> DataFrame:
    """Fit a least-squares model of `y` on `t` per series. Outliers count toward the margin but not the fit."""
    series_window = Window.partitionBy(*by)
    slot_window = Window.partitionBy(*by, "slot")
    t = F.col("t")
    y = F.col("y")
    slope = F.col("slope")
    fitted = (
        repartition_before_fan_out(history, *by)
        .withColumn("oddity", F.abs(y - F.median(y).over(slot_window)))
        .withColumn(
            "calm_t",
            F.when(
                F.col("oddity")
                <= _OUTLIER_THRESHOLD
                * F.percentile("oddity", 0.75).over(series_window),
                t,
            ),
        )
        .withColumn("dt", F.col("calm_t") - F.avg("calm_t").over(slot_window))
        .withColumn("slope", F.zeroifnull(F.regr_slope(y, "dt").over(series_window)))
        .withColumn("offset", F.avg(y - slope * F.col("calm_t")).over(slot_window))
    )
    # In-sample residuals underestimate forecast error, especially when there are few buckets per seasonal offset.
    num_buckets, num_params = F.count("*"), period + 1
    correction_factor = F.sqrt(
        (num_buckets + num_params) / F.greatest(num_buckets - num_params, F.lit(1))
    )
    return fitted.groupBy(*by).agg(
        num_buckets.alias("size"),
        F.first(slope).alias("slope"),
        F.avg("offset").alias("mean_offset"),
        F.map_from_entries(F.collect_set(F.struct("slot", "offset"))).alias("offsets"),
        (
            F.percentile(F.abs(y - slope * t - F.col("offset")), coverage)
            * correction_factor
        ).alias("margin"),
    )
