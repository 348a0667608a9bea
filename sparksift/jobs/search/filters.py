"""Jobs that filter documents by exact values, ids, permissions and relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.analysis import occurrences, standard
from sparksift.functions.arrays import summarize
from sparksift.functions.columns import record
from sparksift.functions.scoring import field_value_factor
from sparksift.functions.times import Interval, parse_utc
from sparksift.jobs.shop import Shop
from sparksift.operators.search import access, relations
from sparksift.operators.search import term_level as exact
from sparksift.operators.search.compound import (
    boolean,
    function_score,
    inner_hits,
    scored_by,
)
from sparksift.operators.search.query import Corpus, search, with_matched_queries
from sparksift.operators.search.requests import search_tables
from sparksift.plans.projection import union_with_labels, with_once
from sparksift.plans.scratch import materialize
from sparksift.sources.tables import read_tables


def named_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the filters that each product matches."""
    clauses = {
        "all": exact.match_all(),
        "term": exact.term("department", "home"),
        "terms": exact.terms("tags", ["eco", "gift"]),
        "terms_set": exact.terms_set(
            "tags", ["sale", "new", "eco", "gift"], "required_matches"
        ),
        "range": exact.in_range("offers.price", gt=20, lte=25),
        "exists": exact.exists("tags"),
        "prefix": exact.prefix("category", "/kitchen/k"),
        "wildcard": exact.wildcard("brand", "?a*o"),
        "regexp": exact.regexp("title", "(?s).*[A-Z]{2}-[0-9]{3,4}"),
        "script": F.col("price") * F.col("stock") > 10_000,
        "not_sale": boolean(must_not=[exact.term("tags", "sale")]),
    }
    return with_matched_queries(
        Shop(spark, data_dir).table("products"), clauses
    ).select("product_id", "matched")


def search_across_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find last week's server errors and high-CPU hosts in one search across tables selected by wildcard patterns."""
    tables = read_tables(spark, data_dir, ["web_*", "host_*", "log_*", "-*_lines"])
    hits = search_tables(
        {
            name: table.withColumnRenamed(table.columns[0], "doc_id")
            for name, table in tables.items()
        },
        exact.relative_range(
            "ts",
            parse_utc("2024-04-03 10:00"),
            Interval("week", "Europe/Amsterdam"),
            -1,
            0,
        ),
        filters={
            "web_requests": exact.in_range("status", gte=500),
            "host_metrics": exact.in_range("cpu_pct", gte=40),
        },
        boosts={"web_requests": 2},
    )
    return hits.select(
        "index_name", "doc_id", "ts", "service", "status", "cpu_pct", "score"
    )


def multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every rated product by id, and flag the ids that do not exist."""
    shop = Shop(spark, data_dir)
    products = shop.table("products").select(
        "product_id", "doc_version", "title", "price"
    )
    return relations.multi_get(products, shop.table("ratings"), "product_id")


def restricted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row- and column-level security to accounts for the support role, the analyst role and both combined."""
    support_role = access.Role(
        exact.terms("country", ["XA", "XB"]), ["email", "country"]
    )
    analyst_role = access.Role(
        boolean(must_not=[exact.term("tier", "free")]),
        ["country", "tier", "yearly_spend"],
    )
    roles_by_reader = {
        "both": [support_role, analyst_role],
        "support": [support_role],
        "analyst": [analyst_role],
    }
    accounts = Shop(spark, data_dir).table("accounts")
    views = {
        name: access.apply_role_permissions(accounts, roles, always=["account_id"])
        for name, roles in roles_by_reader.items()
    }
    return union_with_labels("reader", views)


def terms_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products from brands followed by pro-tier customers in country XA."""
    shop = Shop(spark, data_dir)
    followers = shop.table("accounts").filter("tier = 'pro' AND country = 'XA'")
    products = shop.table("products").select("product_id", "brand", "title")
    return relations.terms_lookup(products, "product_id", "brand", followers, "follows")


def nested_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with in-stock and low-priced offers, counting as inner hits only the offers that are both."""
    offer_query = boolean(
        filters=[
            exact.term("offers.in_stock", True),
            exact.in_range("offers.price", lt=50),
        ]
    )
    corpus = Corpus(Shop(spark, data_dir).table("products"))
    offer_hits = inner_hits(
        corpus,
        "offers",
        scored_by(offer_query, "offers.price", lambda price: 50 - price),
    )
    cheapest_offer = F.array_min(
        F.transform(
            "hits",
            lambda hit: record(
                price=hit["element"]["price"],
                offset=hit["offset"],
                seller=hit["element"]["seller"],
            ),
        )
    )
    return corpus.select(
        offer_hits.alias("hits"), where=corpus.clause(offer_query).matches
    ).select(
        "product_id",
        F.array_size("hits").alias("inner_hits"),
        *(
            summarize("hits.score", mode).alias(f"score_{mode}")
            for mode in ("avg", "max", "min", "sum")
        ),
        cheapest_offer["offset"].alias("best_offset"),
        cheapest_offer["seller"].alias("best_seller"),
    )


def has_child_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a low-rated review containing 'broken' or 'refund' and no review containing 'perfect'."""
    shop = Shop(spark, data_dir)
    complaint_score = F.when(
        F.col("stars") <= 2,
        occurrences("terms", "broken") + occurrences("terms", "refund"),
    )
    scored_reviews = with_once(
        shop.on_all_cores("reviews"), {"terms": standard("body")}
    ).select(
        "review_id",
        "product_id",
        complaint_score.alias("score"),
        F.array_contains("terms", "perfect").alias("praises"),
    )
    matched_reviews = materialize(scored_reviews.filter("score > 0 OR praises"))
    candidate_products = relations.without_child(
        shop.table("products").select("product_id"),
        matched_reviews.filter("praises"),
        "product_id",
    )
    hits = relations.has_child(
        candidate_products,
        matched_reviews.filter("score > 0"),
        "product_id",
        "review_id",
        inner_hits=3,
    )
    return hits.drop("score_min")


def has_parent_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews of outdoor products priced at 50 or more, scored by the parent product's popularity."""
    shop = Shop(spark, data_dir)
    parent_query = boolean(
        filters=[exact.term("department", "outdoor"), exact.in_range("price", gte=50)]
    )
    parents = search(
        shop.table("products"),
        function_score(
            parent_query,
            [field_value_factor("popularity", "ln2p")],
            boost_mode="replace",
        ),
    )
    reviews = shop.table("reviews").select("review_id", "product_id", "stars")
    return relations.has_parent(reviews, parents, "product_id", "review_id")
