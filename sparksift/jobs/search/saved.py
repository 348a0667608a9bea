"""Batch jobs that run the queries in the saved searches table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import vectors
from sparksift.functions.columns import record
from sparksift.functions.geo import Geohash
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.search import (
    batch,
    evaluation,
    expansion,
    nearest,
    phrases,
    similar,
    suggest,
)
from sparksift.operators.search.percolate import percolate as match_stored_queries
from sparksift.operators.search.requests import rescore
from sparksift.operators.text.texts import Texts
from sparksift.plans.projection import union_with_labels
from sparksift.sources.store import Store

EMBEDDING_DIMENSIONS = 16
# Product filters of a saved search. Each applies only if the search sets it.
_DEPARTMENT_FILTER = "(only_department IS NULL OR department = only_department)"
_MAX_PRICE_FILTER = "(max_price IS NULL OR price <= max_price)"
_BANNED_TAGS_FILTER = "arrays_overlap(tags, banned_tags) IS NOT TRUE"


def department_price_filter(
    search_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
) -> batch.PairFilter:
    """Build the department and maximum price filter, optionally passing through extra search and product columns."""
    columns = ["only_department", "max_price", *search_columns], [
        "department",
        "price",
        *product_columns,
    ]
    return batch.PairFilter(
        F.expr(f"{_DEPARTMENT_FILTER} AND {_MAX_PRICE_FILTER}"), *columns
    )


def multi_search(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the top 10 title matches for each saved search, filtered by its department and maximum price."""
    shop = Shop(spark, data_dir)
    return batch.save_multi_search(
        shop.titles(),
        shop.searches(),
        10,
        resolve_destination(spark, destination),
        department_price_filter(),
    )


def script_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search's filtered matches by combining title relevance, embedding similarity and popularity."""
    shop = Shop(spark, data_dir)
    embedding = vectors.to_dense_vector("embedding", EMBEDDING_DIMENSIONS)
    products = shop.on_all_cores("products").withColumn("offered", embedding)
    searches = (
        shop.searches().rows.dropna(subset="embedding").withColumn("asked", embedding)
    )

    def combine_scores(relevance: Column) -> Column:
        popularity = F.greatest("popularity", F.lit(0.0))
        return relevance * (
            1 + F.zeroifnull(vectors.cosine("asked", "offered"))
        ) + popularity / (popularity + 10)

    inputs = Texts(products, "product_id", "title"), Texts(
        searches, "search_id", "query_text"
    )
    return batch.scripted_search(
        *inputs,
        combine_scores,
        department_price_filter(["asked"], ["offered", "popularity"]),
        min_score=2,
    )


def cross_fields_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per search that match all query terms across title, brand and description."""
    shop = Shop(spark, data_dir)
    boosts = {"title": 2, "brand": 1, "description": 1}
    return batch.cross_fields_search(
        shop.on_all_cores("products"), "product_id", boosts, shop.searches()
    )


def rank_eval(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Evaluate each search's top 10 hits against the ratings. Also write the `means` and `unrated` tables."""
    shop = Shop(spark, data_dir)
    join_keys = ("search_id", "product_id")
    searches = shop.searches()
    ratings = shop.table("ratings")
    with Store(spark, resolve_destination(spark, destination)).commit() as commit:
        hits = commit.replace(
            "hits", batch.multi_search(shop.titles(), searches).drop("total_hits")
        )
        metrics = commit.replace(
            "metrics", evaluation.rank_eval(searches.rows, hits, ratings, *join_keys)
        )
        commit.replace("means", evaluation.mean_metrics(metrics))
        commit.replace(
            "unrated", evaluation.find_unrated_hits(hits, ratings, *join_keys)
        )
    return metrics


def percolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the saved searches whose query and filters match each product."""
    shop = Shop(spark, data_dir)
    pair_filter = batch.PairFilter(
        F.expr(
            f"{_DEPARTMENT_FILTER} AND {_MAX_PRICE_FILTER} AND {_BANNED_TAGS_FILTER}"
        ),
        ["only_department", "max_price", "banned_tags"],
        ["department", "price", "tags"],
    )
    matches = match_stored_queries(
        shop.titles(), shop.searches(), F.col("min_match"), pair_filter
    )
    return matches.select("product_id", "search_id", "matched_terms", "required_terms")


def synonym_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's hits with and without stemming and synonym expansion."""
    shop = Shop(spark, data_dir)
    counts = (
        expansion.synonym_search(shop.descriptions(), shop.searches(), shop.rules())
        .groupBy("search_id")
        .agg(
            F.count_if("is_literal").alias("plain_hits"),
            F.count("*").alias("hits"),
            F.min(F.when(~F.col("is_literal"), F.col("product_id"))).alias(
                "first_gained_id"
            ),
        )
    )
    search_ids = expansion.extract_content_words(shop.searches(), shop.rules()).select(
        "search_id"
    )
    return search_ids.join(counts, "search_id", "left").fillna(
        0, ["plain_hits", "hits"]
    )


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 titles per search that match its terms with the lowest edit distance."""
    shop = Shop(spark, data_dir)
    return expansion.fuzzy_search(shop.titles(), shop.searches())


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that match each search as a phrase, with a slop of 2."""
    shop = Shop(spark, data_dir)
    return phrases.phrase_search(shop.descriptions(), shop.searches(), slop=2)


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a proximity search on descriptions for queries of 3+ terms. The last term may be singular or plural."""

    def singularize(term: Column) -> Column:
        return F.when(
            (F.length(term) > 3) & term.endswith("s"), F.left(term, F.length(term) - 1)
        ).otherwise(term)

    shop = Shop(spark, data_dir)
    searches = shop.searches()
    long_searches = replace(
        searches, rows=searches.rows.filter(F.array_size(searches.terms) >= 3)
    )
    return phrases.proximity_search(
        shop.descriptions(), long_searches, slop=12, stem=singularize
    )


def search_as_you_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title hit count and most popular product per search, treating its last term as a prefix."""
    shop = Shop(spark, data_dir)
    search_ids = (
        shop.searches().analyzed().filter("array_size(terms) > 0").select("search_id")
    )
    top_product_id = F.min(
        record(
            unknown=F.isnull("popularity"),
            obscurity=-F.col("popularity"),
            id="product_id",
        )
    )["id"]

    def summarize_hits(search_fn) -> DataFrame:
        matches = search_fn(shop.titles(), shop.searches(), keep=["popularity"])
        counts = matches.groupBy("search_id").agg(
            F.count("*").alias("hits"), top_product_id.alias("top_product_id")
        )
        return search_ids.join(counts, "search_id", "left").fillna({"hits": 0})

    summaries_by_type = {
        "phrase_prefix": summarize_hits(expansion.phrase_prefix_search),
        "bool_prefix": summarize_hits(expansion.bool_prefix_search),
    }
    return union_with_labels("match_type", summaries_by_type).select(
        "search_id", "match_type", "hits", "top_product_id"
    )


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 similar products for each product, based on the most distinctive terms in its description."""
    descriptions = Shop(spark, data_dir).descriptions()
    return similar.more_like_this(
        descriptions, unlike="stainless steel", max_query_terms=12, max_doc_freq=500
    )


def term_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest title terms for each query term, in each of the three suggest modes."""
    shop = Shop(spark, data_dir)
    return suggest.term_suggest(
        shop.titles(), shop.searches(), modes=["always", "popular", "missing"]
    )


def phrase_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely phrase suggestion per search under each of three bigram smoothing models."""
    shop = Shop(spark, data_dir)
    smoothing_models = {
        "stupid_backoff": suggest.stupid_backoff(),
        "laplace": suggest.laplace(),
        "linear": suggest.linear(),
    }
    return suggest.phrase_suggest(
        shop.titles(), shop.searches(), smoothing_models
    ).drop("rank")


def completion_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each search with the five most popular matching titles in its department."""
    shop = Shop(spark, data_dir)
    context = batch.PairFilter(
        F.expr(_DEPARTMENT_FILTER), ["only_department"], ["department"]
    )
    return suggest.completion_suggest(
        shop.titles(), shop.searches(), F.zeroifnull("popularity"), context=context
    )


def geo_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each search with titles of popular products that ship near each circular zone's center."""
    shop = Shop(spark, data_dir)
    centers = shop.table("zones").filter("kind = 'circle'").select("zone_id", "center")
    popularity = F.zeroifnull("popularity")
    return suggest.geo_completion(
        shop.titles(), shop.searches(), "ship_area", centers, popularity, Geohash(3)
    )


def rescore_with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 30 titles per search and rescore the first 20 using embedding similarity."""
    shop = Shop(spark, data_dir)
    searches = shop.table("searches").dropna(subset="embedding")
    hits = batch.multi_search(
        shop.titles(), Texts(searches, "search_id", "query_text"), size=30
    ).drop("total_hits")
    embedding = vectors.to_dense_vector("embedding", EMBEDDING_DIMENSIONS)
    hits_with_vectors = hits.join(
        searches.select("search_id", embedding.alias("asked")), "search_id"
    ).join(
        shop.table("products").select("product_id", embedding.alias("offered")),
        "product_id",
    )
    similarity = 1 + vectors.cosine("asked", "offered")
    rescored = rescore(
        hits_with_vectors,
        "product_id",
        similarity,
        window_size=20,
        size=30,
        by=["search_id"],
        query_weight=0.7,
        rescore_weight=1.2,
    )
    return rescored.selectExpr(
        "search_id",
        "rank",
        "product_id",
        "first_rank AS text_rank",
        "first_score AS text_score",
        "score",
    )


def _load_vectors(shop: Shop, field: str) -> tuple[nearest.Vectors, nearest.Vectors]:
    return (
        nearest.Vectors(shop.on_all_cores("products"), "product_id", field),
        nearest.Vectors(shop.table("searches"), "search_id", field),
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 products nearest to each search's embedding by exact kNN, under each of four metrics."""
    inputs = _load_vectors(Shop(spark, data_dir), "embedding")
    return nearest.vector_search(
        *inputs, EMBEDDING_DIMENSIONS, ["cosine", "dot", "l1", "l2"]
    )


def sparse_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per search by sparse topic vector similarity."""
    return nearest.sparse_vector_search(*_load_vectors(Shop(spark, data_dir), "topics"))
