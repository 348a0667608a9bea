"""Streaming jobs that process all available files and return the cumulative result.

Windowed jobs accept `slack`, the maximum overlap between the arrival times of consecutive files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparksift.functions import json_values as js
from sparksift.functions.columns import total
from sparksift.functions.times import Interval
from sparksift.jobs.shop import SCHEMAS, Shop, resolve_destination
from sparksift.operators.ingest import enrich
from sparksift.operators.ingest import processors as do
from sparksift.operators.ingest.steps import route_rows
from sparksift.operators.ml.baseline import Baseline
from sparksift.operators.text.texts import Texts
from sparksift.plans.joins import fits_broadcast
from sparksift.sources.store import Store
from sparksift.streaming import tables
from sparksift.streaming.alerts import Watch
from sparksift.streaming.anomalies import AnomalyStream
from sparksift.streaming.delays import DelayCheck
from sparksift.streaming.feed import Feed
from sparksift.streaming.windows import SLACK, Measures, Timing, sessions, time_windows


def _request_timing(slack: str = SLACK) -> Timing:
    return Timing(event="ts", arrival="ingested_at", id="request_id", slack=slack)


def _read_requests(feed: Feed, *columns: str) -> DataFrame:
    return feed.read().select("request_id", "ts", "ingested_at", *columns)


def _server_error() -> Column:
    return F.when(F.col("status") >= 500, True)


def route_requests(
    requests: DataFrame, tiers: DataFrame, by_id: bool = False
) -> DataFrame:
    """Normalize requests, enrich them with the user's tier from a prebuilt lookup, and route them to weekly tables.

    `by_id` avoids shuffling the requests, which must be persisted, partitioned by ID and free of duplicate IDs.
    """
    enrich_fn = enrich.enrich_match_by_id if by_id else enrich.enrich_match
    cleaned = enrich_fn(requests, "request_id", "email", tiers).withColumns(
        {
            "http_method": F.upper("http_method"),
            "path": F.substring_index("url", "?", 1),
            "tier": F.col("matches")[0]["tier"],
        }
    )
    target_table = do.dated_name(
        F.when(_server_error(), "errors-").otherwise("web-"), "ts", Interval("week")
    )
    return route_rows(
        cleaned.drop("matches"), [do.fail(F.isnull("ts"), "no_time")], target_table
    )


def ingest_requests(
    spark: SparkSession,
    source: str,
    lookup: str,
    destination: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream request files from `source` through `route_requests` into a store, excluding health checks."""
    feed = Feed(
        spark, source, SCHEMAS["web_requests"], checkpoint, every=trigger_interval
    )
    requests = feed.read().filter("url IS DISTINCT FROM '/health'")

    def process_batch(batch: DataFrame) -> DataFrame:
        tiers = enrich.read_lookup(spark, lookup)
        if fits_broadcast(tiers):
            return route_requests(batch, tiers)
        return route_requests(batch.persist(StorageLevel.DISK_ONLY), tiers, by_id=True)

    return tables.stream_ingest(
        feed, requests, "request_id", process_batch, Store(spark, destination)
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate incoming requests, enrich them with the user's tier, and write them to weekly tables."""
    shop = Shop(spark, data_dir)
    destination = resolve_destination(spark, destination)
    enrich.build_lookup(
        shop.table("accounts"), "email", ["account_id", "tier"], f"{destination}/tiers"
    )
    ingest_requests(
        spark,
        shop.path("web_requests"),
        f"{destination}/tiers",
        destination,
        f"{destination}/checkpoint",
    )
    return (
        Store(spark, destination)
        .read("lines")
        .select("request_id", "target", "http_method", "path", "tier")
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the latest title for each product, tolerating replayed and out-of-order changes."""
    shop = Shop(spark, data_dir)
    destination = resolve_destination(spark, destination)
    feed = shop.feed("bulk_actions", destination)
    store = Store(spark, destination)
    changes = (
        feed.read()
        .filter(
            "op IN ('index', 'delete') AND product_id IS NOT NULL AND ext_version >= 0"
        )
        .select(
            "product_id",
            F.col("ext_version").alias("doc_version"),
            js.string_value(js.get_member(js.parse_object("payload"), "title")).alias(
                "title"
            ),
            "seq_no",
            (F.col("op") == "delete").alias("deleted"),
        )
    )
    tables.stream_upsert(
        feed,
        changes,
        "product_id",
        shop.table("products").select("product_id", "doc_version", "title"),
        store,
    )
    return tables.read_live_documents(store).select(
        "product_id", "doc_version", "seq_no", "title"
    )


def continuous_transform(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally update per-client aggregates as requests arrive."""
    destination = resolve_destination(spark, destination)
    feed = Shop(spark, data_dir).feed("web_requests", destination)
    store = Store(spark, destination)
    aggregations = {
        "requests": F.count("request_id"),
        "errors": F.count(_server_error()),
        "first_seen": F.min("ts"),
        "last_seen": F.max("ts"),
        "total_bytes": total("bytes_sent"),
        "avg_duration_ms": F.avg("duration_ms"),
    }
    requests = _read_requests(
        feed, "client_ip", "session_id", "status", "bytes_sent", "duration_ms"
    )
    tables.continuous_transform(
        feed,
        requests,
        "request_id",
        ["client_ip"],
        aggregations,
        store,
        {"sessions": "session_id"},
    )
    return store.read("entities").drop("doc_id")


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slack: str = SLACK,
) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity gap."""
    destination = resolve_destination(spark, destination)
    feed = Shop(spark, data_dir).feed("web_requests", destination)
    requests = _read_requests(feed, "client_ip", "status", "bytes_sent").dropna(
        subset="client_ip"
    )
    measures = Measures(
        counts={"requests": "request_id", "errors": _server_error()},
        sums={"total_bytes": F.zeroifnull("bytes_sent")},
    )
    session_windows = sessions(
        feed,
        requests,
        _request_timing(slack),
        ["client_ip"],
        measures,
        gap="30m",
        delay="2h",
    )
    session_windows.write_closed(f"{destination}/sessions")
    return session_windows.so_far(f"{destination}/sessions").select(
        "client_ip", "started_at", "ended_at", "requests", "errors", "total_bytes"
    )


def stream_rollup(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slack: str = SLACK,
) -> DataFrame:
    """Aggregate requests per service in 1-hour windows sliding every 15 minutes, allowing 10 minutes of lateness."""
    destination = resolve_destination(spark, destination)
    feed = Shop(spark, data_dir).feed("web_requests", destination)
    measures = Measures(
        counts={"doc_count": "request_id", "duration_count": "duration_ms"},
        sums={"total_bytes": F.zeroifnull("bytes_sent"), "duration_sum": "duration_ms"},
        maxima={"duration_max": "duration_ms"},
    )
    requests = _read_requests(feed, "service", "bytes_sent", "duration_ms")
    windows = time_windows(
        feed,
        requests,
        _request_timing(slack),
        ["service"],
        measures,
        "1h",
        slide="15m",
        delay="10m",
    )
    windows.write_closed(f"{destination}/summary")
    return windows.so_far(f"{destination}/summary").selectExpr(
        "window_start",
        "service",
        "doc_count",
        "total_bytes",
        "duration_max",
        "try_divide(duration_sum, duration_count) AS duration_avg",
    )


def watch_alerts(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slack: str = SLACK,
) -> DataFrame:
    """Alert, at most hourly per service, on 15-minute windows with 2+ server errors and an error rate of 20% or more."""
    destination = resolve_destination(spark, destination)
    feed = Shop(spark, data_dir).feed("web_requests", destination)
    requests = _read_requests(feed, "service", "status").dropna(subset="service")
    measures = Measures(counts={"requests": "request_id", "errors": _server_error()})
    windows = time_windows(
        feed, requests, _request_timing(slack), ["service"], measures, "15m", delay="1m"
    )
    watch = Watch(
        windows,
        ["service"],
        F.expr("errors >= 2 AND 5 * errors >= requests"),
        "60m",
        destination,
    )
    watch.run()
    return watch.so_far().select(
        "service", "window_start", "requests", "errors", "state"
    )


def stream_anomalies(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slack: str = SLACK,
) -> DataFrame:
    """Compute anomaly scores for each host's mean CPU usage as hourly windows close."""
    destination = resolve_destination(spark, destination)
    feed = Shop(spark, data_dir).feed("host_metrics", destination)
    samples = feed.read().select("host", "ts", "cpu_pct").dropna()
    measures = Measures(counts={"samples": "cpu_pct"}, sums={"load": "cpu_pct"})
    windows = time_windows(
        feed,
        samples,
        Timing(event="ts", arrival="ts", slack=slack),
        ["host"],
        measures,
        "1h",
    )
    detector = AnomalyStream(
        windows, ["host"], F.col("load") / F.col("samples"), Baseline("1h"), destination
    )
    detector.run()
    return detector.so_far().drop("skipped")


def stream_percolate(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Emit a notification when an incoming review of 2 stars or fewer matches all terms of a saved search."""
    shop = Shop(spark, data_dir)
    destination = resolve_destination(spark, destination)
    feed = shop.feed("reviews", destination)
    store = Store(spark, destination)
    negative_reviews = Texts(feed.read().filter("stars <= 2"), "review_id", "body")
    tables.stream_percolate(
        feed,
        negative_reviews,
        shop.searches(),
        F.lit("100%"),
        store,
        keep=["product_id"],
    )
    return store.read("notifications").select(
        "review_id", "search_id", "product_id", "occurrences"
    )


def delayed_data_check(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Find 15-minute buckets that received late requests after being finalized with a 2-minute delay."""
    requests = Shop(spark, data_dir).requests("ts", "ingested_at")
    check = DelayCheck(
        Store(spark, resolve_destination(spark, destination)),
        _request_timing(),
        span="15m",
        delay="2m",
    )
    check.finalize(requests)
    return check.recount(requests).drop("bucket_end", "annotation")
