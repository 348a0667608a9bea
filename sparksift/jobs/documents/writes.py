"""Change feed merges, updates and deletes for stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.columns import holds, total
from sparksift.functions.times import parse_utc
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.documents import by_query, writes
from sparksift.operators.search.compound import boolean
from sparksift.operators.search.term_level import in_networks, in_range, term
from sparksift.plans.joins import join_on
from sparksift.plans.projection import union_with_labels


def bulk_apply(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the change feed into the catalogue and return the result of each action."""
    shop = Shop(spark, data_dir)
    store = writes.bulk_apply(
        shop.table("products"),
        shop.table("bulk_actions"),
        "product_id",
        resolve_destination(spark, destination),
    )
    return store.read("results").select("seq_no", "product_id", "result", "doc_version")


def partial_update(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Patch title, price, stock and dimensions in feed order. No-op updates do not increment the version."""
    shop = Shop(spark, data_dir)
    fields = ["title", "price", "stock", "dims"]
    store = writes.partial_update(
        shop.table("products"),
        shop.actions("update"),
        "product_id",
        fields,
        resolve_destination(spark, destination),
    )
    return store.read("documents").select(
        "product_id",
        "doc_version",
        "title",
        "price",
        "stock",
        "dims.width",
        "dims.height",
        "changes",
        "noops",
    )


def versioned_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert products under both versioning modes: `external` rejects equal versions, `external_gte` accepts them."""
    shop = Shop(spark, data_dir)
    destination = resolve_destination(spark, destination)
    actions = shop.actions("index", "delete").filter("ext_version >= 0")
    feed = writes.VersionedFeed(shop.table("products"), actions, "product_id")
    version_types = ("external", "external_gte")
    for version_type in version_types:
        feed.upsert(version_type, f"{destination}/{version_type}")

    decisions = union_with_labels(
        "version_type", {name: feed.decisions(name) for name in version_types}
    )
    accepted_seq_no = F.when(F.col("accepted"), F.col("seq_no"))
    return decisions.groupBy("version_type", "product_id").agg(
        F.max(F.greatest("stored_version", "ext_version")).alias("doc_version"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("conflicts"),
        F.max(accepted_seq_no).alias("winning_seq_no"),
        (~holds(F.max_by(F.col("op") == "delete", accepted_seq_no))).alias("is_live"),
    )


def update_by_query(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Discount clearance items outside the audio department by 20% and tag them 'reduced'."""
    query = boolean(
        filters=[term("tags", "clearance")], must_not=[term("department", "audio")]
    )
    tags = F.when(F.array_contains("tags", "reduced"), F.col("tags")).otherwise(
        F.array_append("tags", "reduced")
    )
    store = by_query.update_by_query(
        Shop(spark, data_dir).table("products"),
        query,
        {"price": F.col("price") * 0.8, "tags": tags},
        resolve_destination(spark, destination),
        noop=F.isnull("price"),
    )
    return store.read("documents").select(
        "product_id", "result", "doc_version", "price", "tags"
    )


def delete_by_query(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Delete non-canary requests that predate a cutoff or come from two networks, and report counts per service."""
    requests = Shop(spark, data_dir).table("web_requests")
    query = boolean(
        should=[
            in_range("ts", lt=parse_utc("2024-03-18")),
            in_networks("client_ip", "172.16.0.0/12", "2001:db8:100::/42"),
        ],
        must_not=[term("tags", "canary")],
    )
    remaining = by_query.delete_by_query(
        requests, query, resolve_destination(spark, destination)
    ).read("documents")
    counts_before = requests.groupBy("service").agg(F.count("*").alias("total"))
    counts_after = remaining.groupBy("service").agg(
        F.count("*").alias("remaining"), total("bytes_sent").alias("remaining_bytes")
    )
    counts = join_on(
        counts_before, counts_after, ["service"], "left", null_safe=True
    ).fillna(0)
    return counts.selectExpr(
        "service",
        "total",
        "total - remaining AS deleted",
        "remaining",
        "remaining_bytes",
    )
