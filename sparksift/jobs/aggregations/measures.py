"""Metric aggregations over prices, traffic and accounts."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import metrics
from sparksift.functions.times import local_date
from sparksift.jobs.shop import Shop
from sparksift.operators.aggregations import statistics
from sparksift.operators.aggregations.buckets import aggregate

_PERCENTILES = {"p50": 50, "p95": 95, "p99": 99}


def extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, stock and tag statistics per department."""
    aggregations = {
        **metrics.stats("price", prefix="price_"),
        **metrics.dispersion_stats("price"),
        "stock_avg": metrics.stats("stock", missing=0)["avg"],
        "weighted_price": metrics.weighted_avg("price", "stock"),
        "tag_values": metrics.value_count("tags"),
    }
    return aggregate(
        Shop(spark, data_dir).table("products"), ["department"], aggregations
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's distinct clients and sessions per day, and overall by merging the daily sketches."""
    requests = (
        Shop(spark, data_dir).table("web_requests").dropna(subset=["ts", "service"])
    )
    sketches = {
        "clients": metrics.distinct_sketch("client_ip"),
        "sessions": metrics.distinct_sketch("session_id"),
    }
    daily = aggregate(requests, ["service", local_date("ts").alias("day")], sketches)
    periods = daily.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return periods.groupBy("service", "period").agg(
        F.sum("doc_count").alias("doc_count"),
        *(metrics.merge_sketches(name).alias(name) for name in sketches),
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles and dispersion per service."""
    requests = Shop(spark, data_dir).table("web_requests")
    ranks = {"rank_100": 100, "rank_500": 500}
    return statistics.approx_distribution(
        requests, "request_id", "duration_ms", ["service"], _PERCENTILES, ranks
    )


def histogram_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles per service from pre-aggregated host histograms."""
    samples = (
        Shop(spark, data_dir)
        .table("host_metrics")
        .dropna(subset="ts")
        .withColumn("day", local_date("ts"))
    )
    percentiles = statistics.histogram_percentiles(
        samples,
        "latency.vals",
        "latency.counts",
        ["service", "day"],
        _PERCENTILES,
        {"rank_100": 100},
    )
    return percentiles.withColumnRenamed("value_count", "total_count")


def string_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length and character distribution statistics for product titles per department."""
    return statistics.string_stats(
        Shop(spark, data_dir).table("products"), "title", ["department"]
    )


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution statistics and pairwise correlations for account usage metrics."""
    return statistics.matrix_stats(
        Shop(spark, data_dir).table("accounts"),
        ["visits", "tickets", "idle_days", "basket_avg"],
    )


def scripted_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes sent by status class for each service using a custom Python aggregation."""

    def accumulate_bytes(state: Counter, requests: pd.DataFrame) -> None:
        valid_rows = requests.dropna().astype("int64")
        valid_rows = valid_rows[valid_rows["status"].between(100, 599)]
        state.update(
            valid_rows.groupby(valid_rows["status"] // 100)["bytes_sent"]
            .sum()
            .to_dict()
        )

    def reduce_states(states: list[dict]) -> dict:
        totals = Counter()
        for state in states:
            totals.update(state)
        return {
            "ledger": ",".join(
                f"{status_class}xx={size}"
                for status_class, size in sorted(totals.items())
            ),
            "net_bytes": sum(
                size if status_class < 4 else -size
                for status_class, size in totals.items()
            ),
        }

    script = statistics.ScriptedMetric(
        init=Counter,
        map=accumulate_bytes,
        combine=dict,
        reduce=reduce_states,
        schema="ledger string, net_bytes bigint",
    )
    return statistics.scripted_metric(
        Shop(spark, data_dir).table("web_requests"),
        ["status", "bytes_sent"],
        ["service"],
        script,
    )


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and median absolute deviation per service over deduplicated requests."""
    requests = Shop(spark, data_dir).requests("service", "duration_ms")
    return statistics.exact_distribution(
        requests, "duration_ms", ["service"], {"p95": 95, "p99": 99}
    )
