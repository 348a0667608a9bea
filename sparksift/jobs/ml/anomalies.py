"""Anomaly detection jobs for web requests, logs and host metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.times import DAY, HOUR, Interval, parse_utc
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.aggregations.histograms import date_histogram
from sparksift.operators.ml import behavior
from sparksift.operators.ml.anomaly_job import AnomalyJob, Detector, run_anomaly_job
from sparksift.operators.ml.baseline import Rule
from sparksift.operators.ml.categorize import categorize, detect_category_anomalies
from sparksift.operators.ml.forecast import forecast
from sparksift.sources.store import Store

MAINTENANCE_WINDOW = (parse_utc("2024-04-02 02:00"), parse_utc("2024-04-02 06:00"))
FORECAST_START = parse_utc("2024-04-07")
# Request events can arrive up to two days late and may be duplicated.
_DELIVERY_OPTIONS = {"arrival": "ingested_at", "latency": "2d", "drop_copies": True}


def anomaly_event_rate(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Score each service's hourly request count, excluding a maintenance window and low-traffic hours."""
    low_traffic_rule = Rule([("actual", "<", 5), ("typical", "<", 5)])
    job = AnomalyJob(
        "ts",
        "1h",
        [Detector("count", rules=[low_traffic_rule])],
        ["service"],
        [MAINTENANCE_WINDOW],
        **_DELIVERY_OPTIONS,
    )
    requests = Shop(spark, data_dir).deliveries("ts", "ingested_at", "service")
    store = run_anomaly_job(requests, job, resolve_destination(spark, destination))
    return store.read("buckets").selectExpr(
        "service",
        "bucket_start",
        "bigint(actual) AS actual",
        "skipped",
        "typical",
        "score",
    )


def anomaly_metrics(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Score each service's hourly latency, bytes sent and distinct client count with seven detectors."""
    detectors = [
        *(
            Detector(name, "duration_ms")
            for name in ("high_mean", "median", "min", "max", "high_varp")
        ),
        Detector("non_null_sum", "bytes_sent"),
        Detector("low_distinct_count", "client_ip"),
    ]
    job = AnomalyJob("ts", "1h", detectors, ["service"], **_DELIVERY_OPTIONS)
    fields = "ts", "ingested_at", "service", "duration_ms", "bytes_sent", "client_ip"
    store = run_anomaly_job(
        Shop(spark, data_dir).deliveries(*fields),
        job,
        resolve_destination(spark, destination),
    )
    return store.read("buckets").drop("skipped", "is_open")


def anomaly_log_categories(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count application log messages per category and hour, and flag new categories and volume spikes."""
    lines = Shop(spark, data_dir).log_lines("app")
    output_dir = resolve_destination(spark, destination)
    store = detect_category_anomalies(
        lines, "line_id", "message", "received_at", "1h", output_dir
    )
    return store.read("buckets").selectExpr(
        "category",
        "bucket_start",
        "bigint(actual) AS actual",
        "zeroifnull(typical) AS typical",
        "score",
    )


def anomaly_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients whose mean response size in a 15-minute bucket is an outlier among all clients that day."""
    requests = Shop(spark, data_dir).requests("ts", "client_ip", "bytes_sent")
    return behavior.detect_population_anomalies(
        requests,
        "ts",
        "client_ip",
        F.avg("bytes_sent"),
        Interval("15m"),
        DAY,
        threshold=20,
    )


def anomaly_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rarity of each status code per service, and report the client that receives it most often."""
    requests = Shop(spark, data_dir).requests("ts", "service", "status", "client_ip")
    return behavior.detect_rare_values(
        requests, "ts", "status", "client_ip", "service", HOUR, rare_one_in=50
    ).selectExpr(
        "service",
        "status",
        "buckets AS hours_seen",
        "entities AS clients",
        "time_rarity",
        "population_rarity",
        "is_rare",
        "top_entity AS top_client",
        "top_count AS top_client_requests",
    )


def anomaly_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who are active at an hour of the day or week that is unusual for them."""
    return behavior.detect_unusual_hours(
        Shop(spark, data_dir).table("web_requests"), "ts", "email"
    )


def anomaly_info_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients whose query strings have unusually high information content, suggesting data exfiltration."""
    requests = (
        Shop(spark, data_dir)
        .requests("ts", "client_ip", "url")
        .filter(F.col("url").contains("?"))
    )
    return behavior.information_content(
        requests, "ts", "client_ip", F.get(F.split("url", r"\?", 2), 1), HOUR, factor=50
    )


def anomaly_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect requests made far from the user's typical location."""
    return behavior.detect_unusual_locations(
        Shop(spark, data_dir).requests("email", "geo"), "request_id", "email", "geo"
    )


def forecast_series(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Save a one-day forecast of each host's hourly CPU usage, and return it joined with the actual values."""
    samples = (
        Shop(spark, data_dir).table("host_metrics").dropna(subset=["host", "cpu_pct"])
    )
    hourly_df = date_histogram(
        samples, "ts", HOUR, ["host"], {"actual": F.avg("cpu_pct")}, keep_empty=False
    )
    forecast_df = Store(spark, resolve_destination(spark, destination)).save(
        "forecast", forecast(hourly_df, "actual", ["host"], HOUR, FORECAST_START)
    )
    comparison_df = forecast_df.join(hourly_df, ["host", "bucket_start"], "left")
    return comparison_df.select(
        "host", "bucket_start", "actual", "predicted", "lower_bound", "upper_bound"
    )


def categorize_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Categorize application log messages, and save each category with an example message."""
    categories = categorize(
        Shop(spark, data_dir).log_lines("app"), "line_id", "message", "received_at"
    )
    saved_categories = Store(spark, resolve_destination(spark, destination)).save(
        "categories", categories
    )
    return saved_categories.drop("example").withColumnRenamed(
        "example_id", "example_line_id"
    )
