"""Time series aggregations for hosts and services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.arrays import summarize
from sparksift.functions.times import DAY, HOUR, local_date
from sparksift.jobs.shop import Shop
from sparksift.operators.aggregations import series
from sparksift.operators.aggregations.histograms import date_histogram


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates, day-over-day differences and running totals from each host's hourly metrics."""
    samples = Shop(spark, data_dir).table("host_metrics").dropna(subset="host")
    host_series = series.Series(["host"])
    hourly = date_histogram(
        samples,
        "ts",
        HOUR,
        ["host"],
        {"counter": F.max("sent_mb"), "cpu": F.max("cpu_pct")},
    )
    changes = hourly.select(
        "host",
        "bucket_start",
        "counter",
        "cpu",
        host_series.derivative("counter").alias("derivative"),
        host_series.derivative("counter", unit="1m").alias("per_minute"),
        host_series.serial_diff("cpu", 24, "insert_zeros").alias("day_diff"),
        host_series.cumulative_sum("doc_count").alias("running_samples"),
    )
    return changes.withColumn("mb_per_cpu", F.try_divide("derivative", "cpu"))


def cumulative_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's daily, new and cumulative distinct users."""
    requests = Shop(spark, data_dir).table("web_requests").dropna(subset="service")
    daily = series.cumulative_cardinality(requests, "ts", DAY, "email", ["service"])
    user_counts = daily.select(
        "service", local_date("bucket_start"), "distinct", "new", "total"
    )
    return user_counts.toDF("service", "day", "daily_users", "new_users", "total_users")


def moving_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight moving statistics of each host's CPU usage over the previous 12 non-empty hourly buckets."""
    samples = (
        Shop(spark, data_dir).table("host_metrics").dropna(subset=["host", "cpu_pct"])
    )
    hourly = date_histogram(
        samples, "ts", HOUR, ["host"], {"cpu": F.avg("cpu_pct")}, keep_empty=False
    )
    return series.with_trailing_window(hourly, "cpu", 12, ["host"]).select(
        "host",
        "bucket_start",
        "cpu",
        *(
            summarize("trailing", stat).alias(f"moving_{stat}")
            for stat in ("min", "max", "sum", "avg")
        ),
        series.moving_std("trailing").alias("moving_std"),
        series.linear_avg("trailing").alias("linear_avg"),
        series.ewma("trailing").alias("ewma"),
        series.holt("trailing").alias("holt"),
    )


def moving_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each host's hourly CPU usage from the previous 72 hours using Holt-Winters with daily seasonality."""
    samples = (
        Shop(spark, data_dir)
        .table("host_metrics")
        .filter("host IS NOT NULL AND cpu_pct > 0")
    )
    hourly = date_histogram(samples, "ts", HOUR, ["host"], {"cpu": F.avg("cpu_pct")})
    forward_filled = hourly.withColumn(
        "cpu", series.Series(["host"]).carried_forward("cpu")
    )
    full_window = F.when(F.array_size("trailing") == 72, F.col("trailing"))
    return series.with_trailing_window(forward_filled, "cpu", 72, ["host"]).select(
        "host",
        "bucket_start",
        "cpu",
        series.holt_winters(full_window, period=24).alias("additive"),
        series.holt_winters(full_window, period=24, multiplicative=True).alias(
            "multiplicative"
        ),
    )


def bucket_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each service's daily request counts, including the days with the highest and lowest counts."""
    requests = Shop(spark, data_dir).requests("ts", "service").dropna(subset="service")
    percentiles = {"p25": 25, "p50": 50, "p95": 95}
    day = local_date("bucket_start").cast("string")
    summary = series.summarize_buckets(
        date_histogram(requests, "ts", DAY, ["service"]),
        "doc_count",
        day,
        ["service"],
        percentiles,
    )
    return summary.selectExpr(
        "service",
        "int(count) AS day_count",
        "sum AS total",
        "avg AS mean",
        "std_deviation",
        "min AS min_count",
        "max AS max_count",
        "array_join(min_keys, ',') AS min_days",
        "array_join(max_keys, ',') AS max_days",
        *percentiles,
    )
