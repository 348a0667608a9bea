"""Jobs that build, update and query the catalogue's persisted search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import json_values as js
from sparksift.jobs.search.saved import department_price_filter
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.search.batch import get_most_frequent_terms
from sparksift.operators.search.index import VERSION, SearchIndex
from sparksift.plans.joins import fits_broadcast, lookup_join
from sparksift.plans.scratch import checkpointed, materialize


def build_search_index(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Index titles and descriptions, and return the stored postings with their statistics."""
    index = SearchIndex(spark, resolve_destination(spark, destination))
    index.build(
        Shop(spark, data_dir).on_all_cores("products"),
        "product_id",
        ["title", "description"],
    )
    postings = _with_term_statistics(
        index.postings(), checkpointed(index.term_statistics())
    )
    # Safe to broadcast: the field statistics have only two rows, one per field.
    return postings.join(F.broadcast(index.field_statistics().drop("tokens")), "field")


def _with_term_statistics(postings: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Join term statistics onto the postings.

    If the vocabulary is too large to broadcast, broadcast the most frequent terms so most postings avoid a shuffle.
    """
    join_keys = ["field", "term"]

    def join_statistics(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            lookup_df,
            join_keys,
            spread_by="product_id",
            counts=lookup_df.withColumnRenamed("df", "count"),
        )

    if fits_broadcast(term_stats):
        return join_statistics(postings, term_stats)
    frequent_terms = F.broadcast(get_most_frequent_terms(term_stats))
    rare_term_postings = join_statistics(
        postings.join(frequent_terms, join_keys, "left_anti"),
        term_stats.join(frequent_terms, join_keys, "left_anti"),
    )
    return postings.join(frequent_terms, join_keys).unionByName(rare_term_postings)


def maintain_search_index(
    spark: SparkSession, data_dir: str, destination: str | None = None, batches: int = 3
) -> DataFrame:
    """Index the titles, apply the change feed in batches, and return the index's term statistics.

    The index tracks the last action applied to each product, so a rerun with the same destination applies only
    changes left by an interrupted run and newly arrived changes, even those below the `seq_no` high-water mark.
    """
    shop = Shop(spark, data_dir)
    index = SearchIndex(spark, resolve_destination(spark, destination))
    if not index.is_built:
        index.build(shop.table("products"), "product_id", ["title"])

    latest_payload = F.max_by(
        F.when(F.col("op") == "index", F.col("payload")), "seq_no"
    ).alias("payload")
    latest_actions = (
        shop.actions("index", "delete")
        .groupBy("product_id")
        .agg(F.max("seq_no").alias(VERSION), latest_payload)
    )
    title = js.string_value(js.get_member(js.parse_object("payload"), "title"))
    changes = materialize(
        index.pending(latest_actions).withColumn("title", title).drop("payload")
    )
    min_version, max_version = changes.agg(F.min(VERSION), F.max(VERSION)).first()
    for batch_no in range(0 if min_version is None else batches):
        start, end = (
            min_version + (max_version - min_version + 1) * i // batches
            for i in (batch_no, batch_no + 1)
        )
        index.update(changes.filter(F.col(VERSION).between(start, end - 1)))

    first_product_ids = (
        index.postings()
        .groupBy("term")
        .agg(F.min("product_id").alias("first_product_id"))
    )
    return index.term_statistics().drop("field").join(first_product_ids, "term")


def search_stored_index(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run the saved searches against the title index at the destination, building it first if it does not exist."""
    shop = Shop(spark, data_dir)
    index = SearchIndex(spark, resolve_destination(spark, destination))
    if not index.is_built:
        index.build(shop.on_all_cores("products"), "product_id", ["title"])
    return index.search("title", shop.searches())


def _build_or_refresh_index(
    shop: Shop, field: str, destination: str | None
) -> SearchIndex:
    """Build the index for `field` at the destination, or sync an existing one with the catalogue's versions."""
    index = SearchIndex(shop.spark, resolve_destination(shop.spark, destination))
    products = shop.on_all_cores("products").withColumnRenamed("doc_version", VERSION)
    if index.is_built:
        index.update(
            products.unionByName(index.deletions(products), allowMissingColumns=True)
        )
    else:
        index.build(products, "product_id", [field], ["department", "price"])
    return index


def indexed_filtered_search(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally index titles, and run the saved searches with department and price filters on the index alone."""
    shop = Shop(spark, data_dir)
    return _build_or_refresh_index(shop, "title", destination).search(
        "title", shop.searches(), only=department_price_filter()
    )


def indexed_phrase_search(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally index descriptions, and run the saved searches as phrase queries using stored term positions."""
    shop = Shop(spark, data_dir)
    return _build_or_refresh_index(shop, "description", destination).phrase_search(
        "description", shop.searches(), slop=2
    )
