"""Materialized summaries and rollups of the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import metrics
from sparksift.functions.columns import total
from sparksift.functions.times import DAY, local_date, parse_utc
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.aggregations import rollup, transform
from sparksift.operators.search.term_level import exists


def transform_pivot(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write one document per web session, with its duration, error count, and entry and exit URLs."""
    error_count = F.count_if(F.col("status") >= 500)
    aggregations = {
        "requests": F.count("*"),
        "started_at": F.min("ts"),
        "ended_at": F.max("ts"),
        "span_ms": F.floor(
            (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1000
        ),
        "errors": error_count,
        "error_rate": error_count / F.count("*"),
        "total_bytes": total("bytes_sent"),
        "distinct_urls": metrics.cardinality("url"),
        "entry_url": metrics.first_value("url", "ts"),
        "exit_url": metrics.last_value("url", "ts"),
    }
    requests = Shop(spark, data_dir).requests(
        "session_id", "ts", "status", "bytes_sent", "url"
    )
    return transform.transform_pivot(
        requests,
        {"session_id": "session_id"},
        aggregations,
        resolve_destination(spark, destination),
        exists("ts"),
    )


def rollup_build(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write an hourly rollup of request counts and durations by service, status and response size."""
    config = rollup.Rollup(
        "ts",
        "1h",
        ["service", "status"],
        {"size_bucket": ("bytes_sent", 10_000)},
        {"duration": "duration_ms"},
    )
    requests = Shop(spark, data_dir).deliveries(
        "ts", "service", "status", "bytes_sent", "duration_ms"
    )
    store = rollup.build_rollup(
        requests, config, resolve_destination(spark, destination), drop_copies=True
    )
    return store.read("summary").withColumnRenamed("bucket_start", "hour_start")


def rollup_search(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Report failed requests per day and service, using an hourly rollup up to a cutoff and raw rows after it."""
    requests = Shop(spark, data_dir).deliveries(
        "ts", "service", "status", "duration_ms"
    )
    cutoff = parse_utc("2024-04-01 12:00")
    config = rollup.Rollup(
        "ts", "1h", ["service", "status"], metrics={"duration": "duration_ms"}
    )
    store = rollup.build_rollup(
        requests,
        config,
        resolve_destination(spark, destination),
        until=cutoff,
        drop_copies=True,
    )
    daily = rollup.rollup_search(
        store,
        DAY,
        ["service"],
        ["duration"],
        F.col("status") >= 400,
        live=requests.distinct(),
    )
    return daily.select(
        local_date("bucket_start").alias("day"),
        "service",
        "doc_count",
        "duration_min",
        "duration_max",
        "duration_avg",
    )
