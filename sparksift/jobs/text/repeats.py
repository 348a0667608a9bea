"""Duplicate and near-duplicate detection for product listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.analysis import term_count
from sparksift.jobs.shop import Shop
from sparksift.operators.text import duplicates


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles by fingerprint, ignoring case, spelling variants and word order."""
    groups = duplicates.fingerprint_duplicates(
        Shop(spark, data_dir).table("products"), "product_id", "title"
    )
    return groups.withColumnRenamed("first_id", "first_product_id")


def minhash_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of descriptions with a Jaccard similarity of at least 0.8 over 3-word shingles."""
    return duplicates.find_near_duplicate_pairs(
        Shop(spark, data_dir).descriptions(), threshold=0.8, shingle_size=3
    )


def duplicate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each description that belong to previously seen 6-grams."""
    descriptions = Shop(spark, data_dir).descriptions()
    token_counts = descriptions.rows.select(
        "product_id", term_count(descriptions.terms).alias("tokens")
    )
    return token_counts.join(
        duplicates.find_repeated_positions(descriptions), "product_id", "left"
    ).select(
        "product_id",
        "tokens",
        term_count("repeated").alias("duplicate_tokens"),
        F.array_min("repeated").alias("first_duplicate_pos"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its duplicate group and the lowest product ID with a similar description."""
    groups = duplicates.first_similar(Shop(spark, data_dir).descriptions())
    return groups.selectExpr(
        "product_id", "group AS group_id", "copies", "first_similar AS first_similar_id"
    )
