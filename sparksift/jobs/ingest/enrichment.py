"""Request enrichment with account, location and user-agent data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksift.functions.parsing import key_values, values_for_key
from sparksift.functions.times import local_date
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.aggregations.buckets import aggregate
from sparksift.operators.ingest import enrich
from sparksift.plans.projection import with_once
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Store


def enrich_match(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Enrich each request with the first account matching its email, and the IDs of up to three matches."""
    shop = Shop(spark, data_dir)
    fields = ["account_id", "tier", "country"]
    lookup = enrich.build_lookup(
        shop.table("accounts"),
        "email",
        fields,
        resolve_destination(spark, destination),
        max_matches=3,
    )
    enriched = enrich.enrich_match(
        shop.requests("email"), "request_id", "email", lookup
    )
    return enriched.selectExpr(
        "request_id",
        *(f"matches[0].{name} AS {name}" for name in fields),
        "matches.account_id AS account_ids",
    )


def enrich_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the country and city of the most specific network containing its client IP."""
    shop = Shop(spark, data_dir)
    enriched = enrich.enrich_ip(
        shop.requests("client_ip"), "request_id", "client_ip", shop.table("networks")
    )
    return enriched.select("request_id", "network.*")


def enrich_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the client family and major version parsed from its user-agent header."""
    shop = Shop(spark, data_dir)
    rules = (
        shop.rules()
        .of_kind("agent")
        .selectExpr("rule_id", "match_text AS pattern", "replacement AS family")
    )
    return enrich.enrich_user_agent(
        shop.requests("agent"), "request_id", "agent", rules
    ).drop("agent")


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the number of delivery zones containing its location and the first matching zone."""
    shop = Shop(spark, data_dir)
    enriched = enrich.enrich_geo(
        shop.requests("geo"),
        "request_id",
        "geo",
        shop.table("zones"),
        ["zone_id", "zone_name"],
    )
    return enriched.select("request_id", "zone_count", "zone.*")


def traffic_by_country(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Aggregate raw firewall logs by day and source IP country, and save the summary for a dashboard."""
    shop = Shop(spark, data_dir)
    lines = with_once(shop.log_lines("firewall"), {"pairs": key_values("message")})
    source_ip, verdict = (
        F.get(values_for_key(F.col("pairs"), key), 0) for key in ("src", "verdict")
    )
    ip_counts = aggregate(
        lines,
        [local_date("received_at").alias("day"), source_ip.alias("source")],
        {"denied": F.count_if(F.lower(verdict).isin("deny", "drop"))},
    )
    enriched = enrich.enrich_ip(
        materialize(ip_counts.dropna(subset="source")),
        "day",
        "source",
        shop.table("networks"),
    )
    country_counts = enriched.groupBy(
        "day", F.coalesce("network.country", F.lit("unknown")).alias("country")
    ).agg(
        F.sum("doc_count").alias("doc_count"),
        F.count("*").alias("sources"),
        F.sum("denied").alias("denied"),
    )
    day_window = Window.partitionBy("day")
    summary = country_counts.withColumns(
        {
            "day_share": F.col("doc_count") / F.sum("doc_count").over(day_window),
            "rank": F.row_number().over(
                day_window.orderBy(F.desc("doc_count"), "country")
            ),
        }
    )
    return Store(spark, resolve_destination(spark, destination)).save(
        "daily_traffic", summary
    )
