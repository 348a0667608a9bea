"""Bucket aggregations over requests and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import ip
from sparksift.functions.columns import holds, score_key, total
from sparksift.functions.significance import Frequencies, chi_square, mutual_information
from sparksift.functions.times import DAY, HOUR, Interval, local_date, parse_utc
from sparksift.jobs.search.sorting import MOST_POPULAR_FIRST
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.aggregations import (
    buckets,
    histograms,
    relations,
    significance,
    tree,
)
from sparksift.operators.search.paging import SortKey
from sparksift.operators.search.term_level import in_range, prefix
from sparksift.plans.projection import union_with_labels, with_once
from sparksift.sources.store import Store


def aggregation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top services by request count, their top URLs by bytes sent, and each URL's lowest status codes."""
    levels = [
        buckets.TermsLevel("service", 5),
        buckets.TermsLevel("url", 10, F.desc("total_bytes"), min_doc_count=2),
        buckets.TermsLevel("status", 3, F.asc("status")),
    ]
    requests = Shop(spark, data_dir).requests("service", "url", "status", "bytes_sent")
    return buckets.terms_tree(requests, levels, {"total_bytes": "bytes_sent"})


def dashboard_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request metrics at three nested levels: day, its three slowest services, and status range."""
    metrics = {
        "avg_duration_ms": F.avg("duration_ms"),
        "median_duration_ms": tree.Percentile("duration_ms", 50),
        "max_bytes": F.max("bytes_sent"),
        "clients": F.count_distinct("client_ip"),
    }
    status_ranges = {"ok": (None, 400), "failed": (400, None), "server": (500, None)}
    conditions = {
        name: buckets.in_span("status", *bounds)
        for name, bounds in status_ranges.items()
    }
    levels = [
        tree.Histogram("day", "ts", DAY, metrics=metrics),
        tree.Terms("service", 3, F.desc(score_key("avg_duration_ms")), metrics=metrics),
        tree.Filters("status_range", conditions, metrics=metrics),
    ]
    requests = Shop(spark, data_dir).requests(
        "ts", "service", "status", "duration_ms", "bytes_sent", "client_ip"
    )
    return tree.bucket_tree(requests, levels).withColumn("day", local_date("day"))


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that overlap, fall within or fully span each hour."""
    requests = (
        Shop(spark, data_dir).table("web_requests").dropna(subset=["session_id", "ts"])
    )
    sessions = requests.groupBy("session_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at")
    )
    hourly_counts = histograms.range_histogram(sessions, "started_at", "ended_at", HOUR)
    return hourly_counts.withColumnsRenamed(
        {"within": "within_hour", "containing": "containing_hour"}
    )


def rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that appear on at most two products."""
    rare_tags = buckets.rare_terms(
        Shop(spark, data_dir).table("products"),
        "tags",
        2,
        {"first_product_id": F.min("product_id")},
    )
    return rare_tags.withColumnRenamed("key", "tag")


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most significant tags per department by chi-square score."""
    top_tags = significance.significant_terms(
        Shop(spark, data_dir).table("products"), "tags", "department", chi_square
    )
    return top_tags.withColumn(
        "mutual_information", mutual_information(Frequencies())
    ).selectExpr(
        "department",
        "rank",
        "term AS tag",
        "doc_count",
        "bg_count",
        "score AS chi_square",
        "mutual_information",
    )


def significant_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most significant words in low-rated reviews, with and without passage deduplication."""
    background = significance.TextBackground(Shop(spark, data_dir).review_bodies())
    results = {
        dedupe: background.significant_words(in_range("stars", lte=2), dedupe, size=20)
        for dedupe in (False, True)
    }
    return union_with_labels("deduplicated", results).select(
        "deduplicated", "rank", "term", "doc_count", "bg_count", "score"
    )


def graph_explore(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Traverse the tag co-occurrence graph from lamp products. Write the `vertices` table and return the edges."""
    products = Shop(spark, data_dir).table("products")
    vertices, edges = significance.explore_graph(
        products, "tags", prefix("category", "/home/lamp"), hops=3
    )
    Store(spark, resolve_destination(spark, destination)).save("vertices", vertices)
    return edges.withColumnsRenamed({"source": "source_tag", "target": "target_tag"})


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and offers in price buckets of width 25, covering at least 0 to 1500."""
    price_buckets = histograms.histogram(
        Shop(spark, data_dir).table("products"),
        "offers.price",
        25,
        offset=5,
        extended_bounds=(0, 1500),
    )
    return price_buckets.withColumnRenamed("key", "bucket_key")


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's requests by day, week and month in Amsterdam time, and by 90-minute interval."""
    requests = (
        Shop(spark, data_dir)
        .requests("ts", "service", "duration_ms")
        .dropna(subset="service")
    )
    intervals = [
        Interval(unit, "Europe/Amsterdam") for unit in ("day", "week", "month", "90m")
    ]
    series = histograms.date_histograms(
        requests,
        "ts",
        intervals,
        ["service"],
        {"avg_duration_ms": F.avg("duration_ms")},
    )
    return series.select(
        "bucket_unit", "service", "bucket_start", "doc_count", "avg_duration_ms"
    )


def auto_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests over time, choosing intervals that fit within 10, 100 and 1000 buckets."""
    return histograms.auto_date_histogram(
        Shop(spark, data_dir).requests("ts"), "ts", [10, 100, 1000]
    )


def range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket checkout requests by latency, month, network and missing tags, with a global bucket for all requests."""
    is_checkout = F.col("service") == "checkout"
    april_start = parse_utc("2024-04-01")
    requests = Shop(spark, data_dir).requests(
        "service", "duration_ms", "ts", "client_ip", "tags", "bytes_sent"
    )
    filters = {
        "fast": buckets.in_span("duration_ms", end=50),
        "medium": buckets.in_span("duration_ms", 50, 200),
        "slow": buckets.in_span("duration_ms", 150),
        "march": buckets.in_span("ts", end=april_start),
        "april": buckets.in_span("ts", april_start),
        "low_net": ip.in_address_range("address", "10.0.0.0", "10.100.0.0"),
        "v6_net": ip.in_network("address", "2001:db8::/32"),
        "spare_net": ip.in_network("address", "203.0.113.0/24"),
        "no_tags": ~holds(F.exists("tags", F.isnotnull)),
    }
    conditions = {name: is_checkout & cond for name, cond in filters.items()} | {
        "matches": is_checkout,
        "global": F.lit(True),
    }
    with_address = with_once(
        requests, {"address": F.when(is_checkout, ip.address_key("client_ip"))}
    )
    return buckets.filter_buckets(
        with_address, conditions, {"avg_bytes": F.avg("bytes_sent")}
    ).withColumnRenamed("key", "bucket_key")


def adjacency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests matching each of six filters and each pair of filters."""
    filters = {
        "failed": F.col("status") >= 500,
        "slow": F.col("duration_ms") >= 200,
        "signed_in": F.isnotnull("email"),
        "write": F.col("http_method").isin("POST", "PUT", "DELETE"),
        "retry": F.array_contains("tags", "retry"),
        "mobile": F.array_contains("tags", "mobile"),
    }
    requests = Shop(spark, data_dir).requests(
        "status", "duration_ms", "email", "http_method", "tags"
    )
    return buckets.adjacency_matrix(requests, filters).withColumnRenamed(
        "key", "bucket_key"
    )


def composite_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests by day, service and status in pages of 500 buckets, latest day first."""
    requests = (
        Shop(spark, data_dir)
        .requests("ts", "service", "status", "bytes_sent")
        .dropna(subset="ts")
    )
    sort_keys = [
        SortKey("day", descending=True),
        SortKey("service", nulls_first=True),
        SortKey("status", nulls_first=True),
    ]
    return buckets.composite_pages(
        requests.withColumn("day", local_date("ts")),
        sort_keys,
        500,
        {"total_bytes": total("bytes_sent")},
    )


def diversified_sampler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the 100 most popular sale items, with and without a two-per-brand cap, and aggregate by department."""
    hits = (
        Shop(spark, data_dir).table("products").filter(F.array_contains("tags", "sale"))
    )
    samples = {
        "plain": buckets.sample(hits, MOST_POPULAR_FIRST, 100),
        "diversified": buckets.sample(
            hits, MOST_POPULAR_FIRST, 100, diversify="brand", max_per_value=2
        ),
    }
    metrics = {"brands": F.count_distinct("brand"), "avg_price": F.avg("price")}
    return buckets.aggregate(
        union_with_labels("sampler", samples), ["sampler", "department"], metrics
    )


def nested_offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nested offers and their parent products by seller."""
    seller_stats = relations.nested_buckets(
        Shop(spark, data_dir).table("products"),
        "offers",
        "seller",
        {
            "in_stock_offers": F.count_if("in_stock"),
            "min_price": F.min("price"),
            "avg_price": F.avg("price"),
        },
        parent_metrics={
            "departments": F.count_distinct("department"),
            "parent_avg_price": F.avg("price"),
        },
    )
    return seller_stats.withColumnRenamed("doc_count", "offers")


def parent_child_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate child reviews by product department, and parent products by review rating."""
    shop = Shop(spark, data_dir)
    join_args = shop.table("products"), shop.table("reviews"), "product_id"
    metric_args = {"avg_price": F.avg("price")}, {"avg_stars": "stars"}
    results = {
        "children": relations.children_buckets(*join_args, "department", *metric_args),
        "parent": relations.parent_buckets(
            *join_args, "stars", *metric_args
        ).withColumn("key", F.col("key").cast("string")),
    }
    return union_with_labels("direction", results).withColumnRenamed(
        "key", "bucket_key"
    )


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tags per department, each with its three most popular products."""
    products = Shop(spark, data_dir).table("products").dropna(subset="department")
    top_tags = buckets.terms_buckets(
        products, "tags", 5, by=["department"], missing="untagged"
    )
    product_tags = buckets.explode_distinct(products, "tags", missing="untagged")
    return buckets.top_hits(
        product_tags, top_tags, ["department", "key"], MOST_POPULAR_FIRST, 3
    ).selectExpr(
        "department",
        "rank",
        "key AS tag",
        "doc_count",
        "hit_rank",
        "product_id",
        "popularity",
    )
