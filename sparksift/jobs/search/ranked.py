"""Jobs that run individual full-text queries and tune their relevance scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import scoring, spans
from sparksift.functions.columns import alias_columns
from sparksift.functions.times import parse_utc
from sparksift.jobs.shop import Shop
from sparksift.operators.search import compound, full_text, highlight, requests
from sparksift.operators.search.full_text import match, multi_match
from sparksift.operators.search.query import Corpus, count, with_scores
from sparksift.operators.search.term_level import in_range, term
from sparksift.plans.projection import union_with_labels, with_once

# Reference date for computing the age of a listing.
TODAY = parse_utc("2024-04-08")


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for steel lamps and frames, and return facet counts per department and the top ten hits in 'home'."""
    query = compound.boolean(
        must=[match("description", "steel"), match("description", "lamp frame light")],
        filters=[in_range("price", gte=10, lte=200)],
        must_not=[term("tags", "clearance")],
    )
    products = Shop(spark, data_dir).on_all_cores("products")
    hits, facets = requests.faceted_search(
        products, "product_id", query, ["department"], term("department", "home")
    )
    sections = {
        "hit": hits.selectExpr(
            "rank", "department", "total_hits AS doc_count", "product_id", "score"
        ),
        "facet": facets["department"].withColumnRenamed("key", "department"),
    }
    return union_with_labels("section", sections)


def multi_field_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search titles and descriptions together, and compare three multi-match scoring strategies."""
    field_boosts = {"title": 2, "description": 1}
    query_text = "oak table lamp"
    queries = {
        "best_fields": multi_match(
            field_boosts, query_text, "best_fields", tie_breaker=0.3
        ),
        "most_fields": multi_match(field_boosts, query_text, "most_fields"),
        "per_term_best": multi_match(field_boosts, query_text, "best_per_term"),
    }
    return with_scores(Shop(spark, data_dir).on_all_cores("products"), queries).select(
        "product_id", *queries
    )


def common_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a common terms query, in which only low-frequency terms determine which products match."""
    query_args = "description", "the granite bucket with a frame", 0.1
    corpus = Corpus(Shop(spark, data_dir).on_all_cores("products"))
    clause = corpus.clause(full_text.common_terms(*query_args))
    rare_count, frequent_count = full_text.count_rare_and_frequent_terms(
        corpus, *query_args
    )
    columns = {
        "rare_terms": rare_count,
        "frequent_terms": frequent_count,
        "score": clause.score,
    }
    return corpus.select(*alias_columns(columns), where=clause.matches).select(
        "product_id", *columns
    )


def function_score(
    spark: SparkSession, data_dir: str, custom_factor: Column | None = None
) -> DataFrame:
    """Score lamps by text relevance, price, age, width, sale tag, popularity and `custom_factor`.

    The default `custom_factor` penalizes out-of-stock products.
    """
    if custom_factor is None:
        custom_factor = F.when(F.col("stock") == 0, 0.5)
    decays = {
        "price_decay": scoring.decay(F.col("price") - 50, scale=100, offset=10),
        "age_decay": scoring.decay(
            scoring.days_between("listed_at", F.lit(TODAY)), scale=90, curve="exp"
        ),
        "width_decay": scoring.decay(
            F.col("dims.width") - 60.0, scale=60, curve="linear"
        ),
    }
    score_functions = [
        *decays.values(),
        (term("tags", "sale"), 2.0),
        scoring.field_value_factor("popularity", "log2p"),
        custom_factor,
    ]
    corpus = Corpus(Shop(spark, data_dir).table("products"))
    text_query = match("title", "lamp")
    combined_clause = corpus.clause(
        compound.function_score(text_query, score_functions, min_score=0.05)
    )
    columns = {
        "text_score": corpus.clause(text_query).score,
        **decays,
        "score": combined_clause.score,
    }
    return corpus.select(*alias_columns(columns), where=combined_clause.matches).select(
        "product_id", *columns
    )


def promoted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pinned products first, then kitchen products by popularity and recency, demoting clearance items."""
    recency_boost = compound.distance_feature(
        scoring.days_between("listed_at", F.lit(TODAY)), pivot=30
    )
    kitchen_query = compound.boolean(
        must=[compound.constant_score(term("department", "kitchen"))],
        should=[compound.rank_feature("popularity"), recency_boost],
    )
    organic_query = compound.boosting(kitchen_query, term("tags", "clearance"), 0.5)
    hits = requests.pinned(
        Shop(spark, data_dir).table("products"),
        "product_id",
        [7, -1, 3, 12],
        organic_query,
        size=100,
    )
    return hits.select("rank", "product_id", "pinned", "score")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-term score breakdown of each hit for 'copper kettle' under several similarity models."""
    similarity_models = {
        "bm25": scoring.BM25,
        "bm25_tuned": scoring.bm25(k1=2, b=0.3),
        "tfidf": scoring.tf_idf,
        "boolean": scoring.boolean,
    }
    products = Shop(spark, data_dir).on_all_cores("products")
    explanations = requests.explain(
        products, "product_id", "description", "copper kettle", similarity_models
    )
    term_columns = "term", "tf", "dl", "df", "idf", "bm25", "bm25_tuned", "tfidf"
    return explanations.selectExpr(
        "product_id", *term_columns, "doc_bm25", "int(doc_boolean) AS doc_boolean"
    )


def span_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans of 'easy' or 'simple' near 'clean*': all, non-negated, and non-negated in the first 20 tokens."""
    claim_spans = spans.near(
        spans.term_spans("terms", "easy", "simple"),
        spans.prefix_spans("terms", "clean"),
        slop=2,
    )
    hits = with_once(
        Shop(spark, data_dir).descriptions().analyzed(), {"claims": claim_spans}
    ).filter("array_size(claims) > 0")
    return hits.withColumn(
        "kept",
        spans.excluding("claims", spans.term_spans("terms", "not"), pre=2, post=1),
    ).select(
        "product_id",
        F.array_size("claims").alias("spans"),
        F.array_size("kept").alias("kept_spans"),
        F.array_size(spans.within_first("kept", 20)).alias("early_spans"),
        F.array_min("kept.start").alias("first_start"),
    )


def interval_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unordered intervals of 'steel' near 'frame' or 'cover', and apply containment and overlap filters."""
    steel_spans = spans.term_spans("terms", "steel")
    part_spans = spans.term_spans("terms", "frame", "cover")
    descriptions = (
        Shop(spark, data_dir)
        .descriptions()
        .analyzed()
        .filter(F.array_contains("terms", "steel"))
    )
    hits = with_once(
        descriptions,
        {"found": spans.minimal_intervals(steel_spans, part_spans, max_gaps=4)},
    ).filter("array_size(found) > 0")
    filtered_intervals = {
        "containing_oak": spans.containing("found", spans.term_spans("terms", "oak")),
        "overlapping_stainless": spans.overlapping(
            "found", spans.phrase_spans("terms", ["stainless", "steel"])
        ),
        "handles_within": spans.within(spans.prefix_spans("terms", "handl"), "found"),
    }
    return hits.select(
        "product_id",
        F.array_size("found").alias("intervals"),
        F.array_size(
            spans.minimal_intervals(steel_spans, part_spans, max_gaps=4, ordered=True)
        ).alias("ordered_count"),
        (F.array_min(spans.widths("found")) - 2).alias("min_gaps"),
        *(
            F.array_size(intervals).alias(name)
            for name, intervals in filtered_intervals.items()
        ),
    )


def highlight_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight complaint terms in reviews, and extract a snippet around the first match."""
    highlighted_reviews = highlight.highlight(
        Shop(spark, data_dir).on_all_cores("reviews"),
        "body",
        "broken refund battery life",
    )
    return highlighted_reviews.select("review_id", "matches", "highlighted", "snippet")


def highlight_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight the title and description sentences with the most phrase, prefix and term matches."""
    fields = ["title", "description"]
    phrase_queries = (full_text.match_phrase(field, "steel frame") for field in fields)
    prefix_queries = (
        full_text.any_term(field, lambda token: token.startswith("clean"))
        for field in fields
    )
    query = compound.boolean(
        should=[*phrase_queries, *prefix_queries, match("title", "lamp")]
    )
    top_fragments = highlight.highlight_fragments(
        Shop(spark, data_dir).on_all_cores("products"), query, fields
    )
    return top_fragments.select("product_id", "field", "rank", "marks", "fragment")


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each query type without scoring, using one scan for the title vocabulary and one to count."""
    offer_query = compound.boolean(
        filters=[term("offers.in_stock", True), in_range("offers.price", lt=20)]
    )
    queries = {
        "most_words": match(
            "description", "oak copper kettle lamp", minimum_should_match="50%"
        ),
        "phrase": full_text.match_phrase("description", "stainless steel"),
        "sloppy_phrase": full_text.match_phrase("description", "easy clean", slop=1),
        "phrase_prefix": full_text.match_phrase_prefix("title", "steel la"),
        "bool_prefix": full_text.match_bool_prefix("title", "oak ta", "and"),
        "fuzzy": full_text.fuzzy("title", "lmap"),
        "early_span": full_text.positional_query(
            "description",
            lambda terms: spans.within_first(spans.term_spans(terms, "steel"), 5),
        ),
        "nested": compound.nested("offers", offer_query),
    }
    return count(Shop(spark, data_dir).on_all_cores("products"), queries)
