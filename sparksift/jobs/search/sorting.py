"""Jobs that sort, paginate and collapse documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.arrays import summarize
from sparksift.functions.scoring import random_score
from sparksift.jobs.shop import Shop
from sparksift.operators.search.full_text import match
from sparksift.operators.search.paging import (
    SortKey,
    collapse,
    with_collation,
    to_sort_columns,
    page,
)
from sparksift.operators.search.query import filter_matches
from sparksift.plans.projection import union_with_labels
from sparksift.plans.ranking import with_rank
from sparksift.plans.scratch import materialize

MOST_POPULAR_FIRST = (SortKey("popularity", descending=True), SortKey("product_id"))


def sorted_pages(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the first three pages of products, sorted by each aggregate of their in-stock offer prices.

    Page 2 uses offset pagination; page 3 uses keyset pagination from the last row of page 2.
    """
    sort_key_by_mode = {
        "min": SortKey("sort_value"),
        "median": SortKey("sort_value", nulls_first=True),
        **dict.fromkeys(["max", "sum", "avg"], SortKey("sort_value", descending=True)),
    }
    prices = F.filter("offers", lambda offer: offer["in_stock"])["price"]
    price_aggregates = (
        F.round(summarize("prices", mode), 6).alias(mode) for mode in sort_key_by_mode
    )
    price_stats = materialize(
        Shop(spark, data_dir)
        .table("products")
        .withColumn("prices", prices)
        .select("product_id", *price_aggregates)
    )

    def fetch_pages(mode: str) -> DataFrame:
        hits = price_stats.select("product_id", F.col(mode).alias("sort_value"))
        sort_keys = [sort_key_by_mode[mode], SortKey("product_id")]
        pages = {
            1: page(hits, sort_keys, size),
            2: page(hits, sort_keys, size, offset=size),
        }
        if last_row := pages[2].filter(F.col("place") == size).first():
            pages[3] = page(
                hits, sort_keys, size, after=(last_row.sort_value, last_row.product_id)
            )
        return union_with_labels("page", pages)

    all_pages = union_with_labels(
        "sort_mode", {mode: fetch_pages(mode) for mode in sort_key_by_mode}
    )
    return all_pages.selectExpr(
        "sort_mode",
        f"(page - 1) * {size} + place AS rank",
        "page",
        "product_id",
        "sort_value",
    )


def sort_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by name using a case- and accent-insensitive German collation."""
    names = Shop(spark, data_dir).table("accounts").select("account_id", "full_name")
    return with_rank(
        names,
        to_sort_columns(
            [SortKey(with_collation("full_name", "de")), SortKey("account_id")]
        ),
    )


def random_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products in a reproducible random order for each of two seeds."""
    products = Shop(spark, data_dir).table("products").select("product_id")

    def rank_randomly(seed: int) -> DataFrame:
        return with_rank(
            products.withColumn("score", random_score("product_id", seed)),
            [F.desc("score"), "product_id"],
        )

    return union_with_labels("seed", {seed: rank_randomly(seed) for seed in (1, 2)})


def collapse_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse title matches for "steel" by brand, keeping the three most popular products per brand."""
    hits = filter_matches(
        Shop(spark, data_dir).table("products"), match("title", "steel")
    ).select("brand", "product_id", "popularity")
    collapsed = collapse(hits, "brand", MOST_POPULAR_FIRST, inner_hits=3)
    return collapsed.selectExpr(
        "int(group_rank) AS group_rank",
        "inner_rank",
        "brand",
        "group_hits",
        "product_id",
        "popularity",
    )
